"""Sales and tax aggregations by month, state, issuer and product."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    countDistinct,
    desc_nulls_first,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    try_add,
    when,
    xxhash64,
)

from carimbo.functions.amounts import cents, sum_cents, is_valid_price
from carimbo.functions.dates import issue_month
from carimbo.functions.text import is_known, fill_missing
from carimbo.lines.conditions import has_ncm, is_invoice, is_outbound, has_both_states
from carimbo.operators.dedupe import distinct_rows, top_n_per_group

# Label for a rolled-up grouping column in subtotal and grand total rows.
ALL = "ALL"

# 2^14 HyperLogLog registers give a standard error below 1% and use at most 16 KB per group.
_SKETCH_BITS = 14

_TAX_VALUE_COLUMNS = {
    "icms": "produto_icms_vicms",
    "pis": "produto_pis_vpis",
    "cofins": "produto_cofins_vcofins",
    "ipi": "produto_ipi_vipi",
}


def summarize_by_issue_date(lines: DataFrame) -> DataFrame:
    """Return the line count, document count and product value per issue date, including duplicate rows."""
    return lines.groupBy("data_emissao").agg(
        F.count("*").alias("line_count"),
        _document_count(),
        F.sum("produto_valor_total").alias("product_value"),
    )


def build_tax_rollup(lines: DataFrame) -> DataFrame:
    """Roll up outbound sales and taxes by month, state and issuer. ``detail_level`` 0 is the grand total."""
    group_cols = ["issue_month", "emisor_uf", "emisor_cnpj"]
    amounts = {
        "product_value": "produto_valor_total",
        "discount": "produto_desconto",
        **_TAX_VALUE_COLUMNS,
    }
    sales = distinct_rows(
        lines.filter(is_outbound()),
        issue_month(),
        fill_missing("emisor_uf"),
        fill_missing("emisor_cnpj"),
        "chave_acesso",
        *amounts.values(),
    )
    # Pre-aggregate by document because a rollup replicates its input once per level.
    documents = sales.groupBy(*group_cols, "chave_acesso").agg(
        F.count("*").alias("line_count"), *_sum_columns(amounts)
    )
    totals = documents.rollup(*group_cols).agg(
        (len(group_cols) - bit_count(grouping_id())).alias("detail_level"),
        _document_count(),
        *_sum_columns({name: name for name in ("line_count", *amounts)}),
    )
    labels = (coalesce(name, lit(ALL)).alias(name) for name in group_cols)
    return totals.select(
        "detail_level", *labels, "document_count", "line_count", *amounts
    )


def build_icms_ledger(lines: DataFrame) -> DataFrame:
    """Aggregate ICMS by issuer, month, operation code (CFOP) and tax status code (CST)."""
    amounts = {
        "product_value": "produto_valor_total",
        "icms_base": "produto_icms_vbc",
        "icms": "produto_icms_vicms",
        "icms_st": "produto_icms_vicmsst",
        "icms_retained": "produto_icms_vicmsstret",
        "icms_relieved": "produto_icms_vicmsdeson",
    }
    invoice_lines = distinct_rows(
        lines.filter(is_invoice()),
        fill_missing("emisor_cnpj"),
        issue_month(),
        fill_missing("produto_cfop"),
        fill_missing("produto_icms_cst"),
        *amounts.values(),
    )
    return (
        invoice_lines.groupBy(
            "emisor_cnpj", "issue_month", "produto_cfop", "produto_icms_cst"
        )
        .agg(F.count("*").alias("line_count"), *_sum_columns(amounts))
        .withColumn(
            "effective_rate", expr("IF(icms_base > 0, 100 * icms / icms_base, NULL)")
        )
    )


def summarize_state_flows(lines: DataFrame) -> DataFrame:
    """Aggregate outbound interstate invoice value and rate differential (DIFAL) by origin and destination state."""
    state_cols = ["emisor_uf", "cliente_uf"]
    amounts = {
        "difal_destination": "produto_difal_vicmsufdest",
        "difal_origin": "produto_difal_vicmsufremet",
        "poverty_fund": "produto_difal_vfcpufdest",
    }
    is_interstate = has_both_states() & (col("emisor_uf") != col("cliente_uf"))
    interstate_lines = lines.filter(
        is_outbound() & is_known("chave_acesso") & is_interstate
    )
    return (
        distinct_rows(
            interstate_lines,
            *state_cols,
            "chave_acesso",
            "total_vnf",
            *amounts.values(),
        )
        .groupBy(*state_cols, "chave_acesso")
        .agg(F.max("total_vnf").alias("invoice_value"), *_sum_columns(amounts))
        .groupBy(*state_cols)
        .agg(
            F.count("*").alias("document_count"),
            *_sum_columns({name: name for name in ("invoice_value", *amounts)}),
        )
    )


def get_top_taxed_products(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return each issuer's top ``count`` products by total tax on sales. Totals that overflow in cents rank first."""
    sales = distinct_rows(
        lines.filter(is_outbound() & is_known("emisor_cnpj") & is_known("produto_sku")),
        "emisor_cnpj",
        "produto_sku",
        reduce(try_add, map(cents, _TAX_VALUE_COLUMNS.values())).alias("tax"),
        cents("produto_valor_total").alias("value"),
    )
    product_totals = sales.groupBy("emisor_cnpj", "produto_sku").agg(
        *(sum_cents(name).alias(f"{name}_cents") for name in ("tax", "value")),
        F.count("*").alias("line_count"),
    )
    order_by = [desc_nulls_first("tax_cents"), "produto_sku"]
    ranked = top_n_per_group(
        product_totals, ["emisor_cnpj"], order_by, count, "rank_no"
    )
    return ranked.select(
        "emisor_cnpj",
        "rank_no",
        "produto_sku",
        "tax_cents",
        "value_cents",
        "line_count",
    )


def estimate_distinct_customers(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers per issuer state, by month and across ``ALL`` months, by merging HLL sketches."""
    # Hash the values first because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("cliente_cnpj_cpf"), _SKETCH_BITS)
    return (
        lines.filter(is_known("cliente_cnpj_cpf"))
        .groupBy(fill_missing("emisor_uf"), issue_month())
        .agg(sketch.alias("sketch"))
        .withColumn("issue_month", explode(array("issue_month", lit(ALL))))
        .groupBy("emisor_uf", "issue_month")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"))
    )


def estimate_price_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate unit price quantiles per NCM code and unit, including duplicate rows, with at most 0.1% rank error."""
    price_col = "produto_valor_unitario"
    quantiles = percentile_approx(price_col, [0.5, 0.9, 0.99], accuracy=1000)
    return (
        lines.filter(has_ncm() & is_valid_price(price_col))
        .groupBy("produto_ncm", fill_missing("produto_unidad"))
        .agg(
            F.count("*").alias("line_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def _sum_columns(columns_by_alias: dict[str, str]) -> list[Column]:
    return [F.sum(column).alias(alias) for alias, column in columns_by_alias.items()]


def _document_count() -> Column:
    return countDistinct(when(is_known("chave_acesso"), col("chave_acesso"))).alias(
        "document_count"
    )
