"""Business rule and data quality checks for documents and line items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    inline,
    least,
    lit,
    md5,
    regexp_replace,
    struct,
    substring,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)

from carimbo.documents.layout import COLUMNS, PARTITION_COLUMN, ColumnKind
from carimbo.functions.amounts import (
    cents,
    max_cents,
    sum_cents,
    round_to_four_decimals,
    is_valid_price,
)
from carimbo.functions.dates import INVALID_DATE, issue_month
from carimbo.functions.keys import check_digit, extract_document_key
from carimbo.functions.text import MISSING, is_known, full_match, fill_missing
from carimbo.lines.conditions import (
    has_classified_ncm,
    is_inbound,
    is_invoice,
    is_outbound,
    has_both_states,
)
from carimbo.operators.dedupe import distinct_rows, top_n_per_group
from carimbo.operators.joins import lookup_join
from carimbo.operators.ordering import exact_median, with_previous_value
from carimbo.sources.scratch import materialize

# Header fields encoded in the access key: (check name, column, 1-based start position, length).
KEY_FIELDS = (
    ("state", "ide_cuf", 1, 2),
    ("issuer", "emisor_cnpj", 7, 14),
    ("model", "ide_mod", 21, 2),
    ("series", "ide_serie", 23, 3),
    ("number", "numero_factura", 26, 9),
)

# Maps each measure to its declared total column and the item column that must sum to it.
RECONCILIATION_MEASURES = {
    "products": ("total_valor_produtos", "produto_valor_total"),
    "discount": ("total_desconto", "produto_desconto"),
    "icms": ("total_vicms", "produto_icms_vicms"),
    "ipi": ("total_vipi", "produto_ipi_vipi"),
    "pis": ("total_vpis", "produto_pis_vpis"),
    "cofins": ("total_vcofins", "produto_cofins_vcofins"),
}

TAXES = ("icms", "pis", "cofins", "ipi")
TOLERANCE_CENTS = 1
_HALF_CENT = 0.005

# The state code of a customer in another country.
FOREIGN_STATE_CODE = "EX"

# Each combination of these columns has its own document number sequence.
_SERIES_KEY_COLUMNS = ("emisor_cnpj", "ide_mod", "ide_serie")


def find_access_key_failures(lines: DataFrame) -> DataFrame:
    """Count the rows that fail access key validation, per document id and check, including duplicates."""
    is_malformed = col("key").isNull()
    failure_conditions = {
        "check_digit": ~col("key").endswith(check_digit("key").cast("string"))
    }
    for check, column, start, length in KEY_FIELDS:
        failure_conditions[check] = ~_strip_leading_zeros(
            substring("key", start, length)
        ).eqNullSafe(_strip_leading_zeros(col(column)))
    failures = array(
        *(when(failed, check) for check, failed in failure_conditions.items())
    )
    return (
        lines.withColumn("key", extract_document_key())
        .withColumn(
            "failed_check",
            explode(when(is_malformed, lit(["format"])).otherwise(failures)),
        )
        .filter(col("failed_check").isNotNull())
        .groupBy("chave_acesso", "failed_check")
        .agg(count("*").alias("line_count"))
    )


def find_total_mismatches(lines: DataFrame) -> DataFrame:
    """Find declared totals that differ from the sum of their line items, per invoice and measure.

    Amounts that overflow integer cents cannot be reconciled, so their invoice is reported with those amounts null.
    """
    amounts = (
        cents(name).alias(name)
        for pair in RECONCILIATION_MEASURES.values()
        for name in pair
    )
    measures = (
        struct(
            lit(measure).alias("measure"),
            max_cents(total_col).alias("declared_cents"),
            sum_cents(item_col).alias("items_cents"),
        )
        for measure, (total_col, item_col) in RECONCILIATION_MEASURES.items()
    )
    return (
        distinct_rows(
            lines.filter(is_invoice() & is_known("chave_acesso")),
            "chave_acesso",
            *amounts,
        )
        .groupBy("chave_acesso")
        .agg(inline(array(*measures)))
        .withColumn("gap_cents", try_subtract("declared_cents", "items_cents"))
        .filter(_exceeds_tolerance(col("gap_cents")))
    )


def find_tax_mismatches(lines: DataFrame) -> DataFrame:
    """Return one row per item and tax where the declared value differs from base times rate, or amounts overflow."""
    tax_amounts = array(*(_tax_amounts_struct(tax) for tax in TAXES))

    def is_mismatch(tax: Column) -> Column:
        return tax["levied"] & _exceeds_tolerance(
            try_subtract(tax["declared_cents"], tax["expected_cents"])
        )

    item_cols = ["chave_acesso", "produto_nro_item", "emisor_cnpj"]
    # Filter before deduplicating, so that only the few mismatched rows are shuffled.
    mismatched_lines = lines.filter(exists(tax_amounts, is_mismatch))
    findings = distinct_rows(
        mismatched_lines, *item_cols, F.filter(tax_amounts, is_mismatch).alias("wrong")
    )
    return findings.select(*item_cols, inline("wrong")).drop("levied")


def find_cfop_mismatches(lines: DataFrame) -> DataFrame:
    """Summarize, per issuer and CFOP, the items whose first CFOP digit does not match their direction and states."""
    is_checkable = (
        (is_inbound() | is_outbound())
        & full_match("produto_cfop", "[0-9]{4}")
        & has_both_states()
    )
    # Inbound codes start with 1 (intrastate), 2 (interstate) or 3 (international); outbound with 5, 6 or 7.
    is_intrastate = col("cliente_uf") == col("emisor_uf")
    scope_digit = (
        when(col("cliente_uf") == FOREIGN_STATE_CODE, 3)
        .when(is_intrastate, 1)
        .otherwise(2)
    )
    expected_prefix = (scope_digit + when(is_outbound(), 4).otherwise(0)).cast("string")
    checked_lines = distinct_rows(
        lines.filter(is_checkable),
        fill_missing("emisor_cnpj"),
        "produto_cfop",
        "produto_valor_total",
        (~col("produto_cfop").startswith(expected_prefix)).alias("wrong"),
    )
    return (
        checked_lines.groupBy("emisor_cnpj", "produto_cfop")
        .agg(
            count("*").alias("checked_lines"),
            count_if("wrong").alias("wrong_lines"),
            F.sum(when(col("wrong"), col("produto_valor_total"))).alias("wrong_value"),
        )
        .filter(col("wrong_lines") > 0)
    )


def find_numbering_gaps(lines: DataFrame) -> DataFrame:
    """Find gaps in the document numbers of each issuer's series, returning one row per gap."""
    numbers = (
        _get_numbered_documents(lines).select(*_SERIES_KEY_COLUMNS, "number").distinct()
    )
    return (
        with_previous_value(numbers, _SERIES_KEY_COLUMNS, "number", "previous")
        .filter("number > previous + 1")
        .selectExpr(
            *_SERIES_KEY_COLUMNS, "previous + 1 AS gap_start", "number - 1 AS gap_end"
        )
        .withColumn("missing_count", col("gap_end") - col("gap_start") + 1)
    )


def find_duplicate_numbers(lines: DataFrame) -> DataFrame:
    """Find numbers used by multiple documents in a series, with the minimum and maximum document id."""
    return (
        _get_numbered_documents(lines.filter(is_known("chave_acesso")))
        .distinct()
        .groupBy(*_SERIES_KEY_COLUMNS, "number")
        .agg(
            count("*").alias("document_count"),
            F.min("chave_acesso").alias("first_key"),
            F.max("chave_acesso").alias("last_key"),
        )
        .filter(col("document_count") > 1)
    )


def find_price_outliers(
    lines: DataFrame, factor: float = 8, min_lines: int = 10
) -> DataFrame:
    """Find items priced more than ``factor`` times above or below the exact median for their NCM code and unit."""
    group_cols = ["produto_ncm", "produto_unidad"]
    price_col = "produto_valor_unitario"
    comparable = lines.filter(
        has_classified_ncm()
        & col("produto_unidad").isNotNull()
        & is_valid_price(price_col)
    )
    items = materialize(
        distinct_rows(
            comparable, "chave_acesso", "produto_nro_item", *group_cols, price_col
        )
    )
    medians = exact_median(items, group_cols, price_col, "median_price", "group_lines")
    median = col("median_price")
    side = when(col(price_col) > median * factor, "high").when(
        col(price_col) < median / factor, "low"
    )
    items_with_median = lookup_join(
        items, medians.filter(col("group_lines") >= min_lines), group_cols
    )
    return items_with_median.withColumn("side", side).filter(col("side").isNotNull())


def sample_documents(lines: DataFrame, size: int = 5, seed: str = "audit") -> DataFrame:
    """Take a stratified sample of up to ``size`` documents per issuer and month, reproducible via a seeded hash."""
    stratum_cols = ["emisor_cnpj", "issue_month"]
    keyed_lines = lines.filter(is_known("chave_acesso"))
    documents = keyed_lines.select(
        fill_missing("emisor_cnpj"), issue_month(), "chave_acesso"
    ).distinct()
    sample_hash = md5(concat(lit(f"{seed}:"), "chave_acesso"))
    sampled = top_n_per_group(
        documents, stratum_cols, [sample_hash, "chave_acesso"], size, "draw_no"
    )
    stratum_sizes = documents.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return sampled.join(stratum_sizes, stratum_cols).select(
        *stratum_cols, "draw_no", "chave_acesso", "stratum_size", weight.alias("weight")
    )


def profile_completeness(lines: DataFrame) -> DataFrame:
    """Count null, default and populated values per document model and column, including duplicates.

    All columns are aggregated in a single pass; only the small result is unpivoted to long format.
    """
    defaults = {
        ColumnKind.TEXT: f"'{MISSING}'",
        ColumnKind.CHARGE: "'0', '0.0'",
        ColumnKind.AMOUNT: "0D",
        ColumnKind.LEVIED: "0D",
    }
    columns = {column.name: defaults[column.kind] for column in COLUMNS} | {
        PARTITION_COLUMN: f"'{INVALID_DATE}'"
    }
    counts_sql = ", ".join(
        f"struct('{name}' AS column_name, count({name}) AS filled, "
        f"count(CASE WHEN {name} IN ({default}) THEN 1 END) AS defaulted)"
        for name, default in columns.items()
    )
    return (
        lines.groupBy(fill_missing("ide_mod"))
        .agg(count("*").alias("row_count"), expr(f"array({counts_sql}) AS counts"))
        .selectExpr("ide_mod", "row_count", "inline(counts)")
        .selectExpr(
            "ide_mod AS model",
            "column_name",
            "row_count - filled AS null_count",
            "defaulted AS default_count",
            "filled - defaulted AS value_count",
        )
    )


def _get_numbered_documents(lines: DataFrame) -> DataFrame:
    numbered = lines.filter(full_match("numero_factura", "[0-9]{1,9}"))
    for name in _SERIES_KEY_COLUMNS:
        numbered = numbered.filter(is_known(name))
    return numbered.select(
        *_SERIES_KEY_COLUMNS,
        col("numero_factura").try_cast("bigint").alias("number"),
        "chave_acesso",
    )


def _strip_leading_zeros(digits: Column) -> Column:
    return regexp_replace(digits, r"\A0+", "")


def _exceeds_tolerance(diff_cents: Column) -> Column:
    return ~diff_cents.between(-TOLERANCE_CENTS, TOLERANCE_CENTS).eqNullSafe(True)


def _tax_amounts_struct(tax: str) -> Column:
    base = cents(f"produto_{tax}_vbc")
    rate = round_to_four_decimals(f"produto_{tax}_p{tax}")
    return struct(
        lit(tax).alias("tax"),
        base.alias("base_cents"),
        cents(f"produto_{tax}_v{tax}").alias("declared_cents"),
        F.round(try_divide(try_multiply(base, rate), lit(100)))
        .try_cast("bigint")
        .alias("expected_cents"),
        (col(f"produto_{tax}_vbc") >= _HALF_CENT).alias("levied"),
    )
