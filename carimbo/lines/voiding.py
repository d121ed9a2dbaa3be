"""Match cancellations to stored documents and remove those documents from the line item table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    lit,
    when,
)

from carimbo.functions.keys import extract_document_key
from carimbo.operators.joins import lookup_join
from carimbo.sources.parquet_table import ParquetTable
from carimbo.sources.scratch import materialize


def match_cancellations(cancellations: DataFrame, lines: DataFrame) -> DataFrame:
    """Enrich each cancelled ``access_key`` with a match status and its stored line count, date, issuer and value."""
    cancellations = materialize(cancellations)
    matched_documents = (
        lookup_join(
            lines.withColumn("access_key", extract_document_key()),
            cancellations,
            ["access_key"],
            "left_semi",
        )
        .groupBy("access_key")
        .agg(
            lit("voided").alias("status"),
            count("*").alias("line_count"),
            F.min("data_emissao").alias("data_emissao"),
            F.min("emisor_cnpj").alias("emisor_cnpj"),
            F.max("total_vnf").alias("invoice_value"),
        )
    )
    return cancellations.join(matched_documents, "access_key", "left").fillna(
        {"status": "not_stored", "line_count": 0}
    )


def remove_cancelled(
    table: ParquetTable, voided: ParquetTable, cancellations: DataFrame
) -> DataFrame:
    """Move all rows of cancelled documents from ``table`` to ``voided``, rewriting only the affected files.

    Rows are copied before they are deleted, so an interrupted run loses no data. Only occurrences missing from
    ``voided`` are appended, so the move is idempotent across retries and rebuilds of the line item table.
    Returns a summary of both tables by issue date after the move.
    """
    keys = table.read().select(
        "chave_acesso", extract_document_key().alias("access_key")
    )
    cancelled = lookup_join(
        keys, cancellations.select("access_key"), ["access_key"], "left_semi"
    )
    cancelled_keys = materialize(cancelled.select("chave_acesso").distinct())
    if affected_files := table.files_holding(cancelled_keys):
        candidate_rows = table.read_parts(affected_files)
        rows_to_move = lookup_join(
            candidate_rows, cancelled_keys, ["chave_acesso"], "left_semi"
        )
        voided.append(
            rows_to_move.exceptAll(
                lookup_join(
                    voided.read(), cancelled_keys, ["chave_acesso"], "left_semi"
                )
            )
        )
        table.replace_parts(
            affected_files,
            lookup_join(candidate_rows, cancelled_keys, ["chave_acesso"], "left_anti"),
        )
    return _summarize_cancellations_by_date(table.read(), voided.read())


def _summarize_cancellations_by_date(
    retained_lines: DataFrame, voided_lines: DataFrame
) -> DataFrame:
    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0.0))

    is_void = col("is_void")
    return (
        retained_lines.withColumn("is_void", lit(False))
        .unionByName(voided_lines.withColumn("is_void", lit(True)))
        .groupBy("data_emissao")
        .agg(
            count_if(~is_void).alias("kept_lines"),
            sum_if("produto_valor_total", ~is_void).alias("kept_value"),
            countDistinct(when(is_void, col("chave_acesso"))).alias("voided_documents"),
            count_if(is_void).alias("voided_lines"),
            sum_if("produto_valor_total", is_void).alias("voided_value"),
            sum_if("produto_icms_vicms", is_void).alias("voided_icms"),
        )
    )
