"""Append, upsert and compaction for the line item table. Each operation is atomic and returns a summary."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    expr,
    input_file_name,
    lit,
    split_part,
    when,
)

from carimbo.documents.error_log import ErrorLog
from carimbo.documents.flatten import flatten_headers, flatten_lines
from carimbo.documents.layout import LINE_SCHEMA
from carimbo.documents.parsing import (
    get_latest_versions,
    parse_documents,
    get_rejections,
    require_key,
)
from carimbo.operators.dedupe import select_with_fingerprint, top_n_per_group
from carimbo.operators.joins import lookup_join
from carimbo.sources.parquet_table import ROWS_PER_FILE, ParquetTable
from carimbo.sources.scratch import materialize

# Hash partitioning fills files unevenly, so target well below the size at which the writer rolls over to a new file.
_COMPACTED_FILE_ROWS = ROWS_PER_FILE // 2
_FILE_COUNT_TOLERANCE_FACTOR = 1.5

# Maximum ratio of duplicates to retained rows for which deduplication is left to the write task.
_DUPLICATE_RATIO_THRESHOLD = 0.1


def append_documents(
    table: ParquetTable, files: DataFrame, error_log: ErrorLog
) -> DataFrame:
    """Append the landed documents whose key is not in any partition of the table. Existing rows never change.

    Returns ``stored_lines``, ``new_documents``, ``new_lines`` and ``product_value`` per issue date.
    """
    new_documents = materialize(
        _prepare_incoming_documents(table, files, error_log).filter(~col("was_stored"))
    )
    table.append(flatten_lines(new_documents))
    appended_counts = (
        flatten_headers(new_documents, "line_count")
        .groupBy("data_emissao")
        .agg(count("*").alias("new_documents"), F.sum("line_count").alias("new_lines"))
    )
    return (
        _aggregate_line_totals(table.read(), "data_emissao")
        .join(appended_counts, "data_emissao", "left")
        .fillna(0, ["new_documents", "new_lines"])
        .selectExpr(
            "data_emissao",
            "line_count - new_lines AS stored_lines",
            "new_documents",
            "new_lines",
            "product_value",
        )
    )


def upsert_documents(
    table: ParquetTable, files: DataFrame, error_log: ErrorLog
) -> DataFrame:
    """Upsert the landed documents, replacing all existing rows for each key and rewriting only the affected files.

    Returns ``line_count``, ``product_value`` and ``outcome`` per key and issue date.
    """
    incoming = materialize(_prepare_incoming_documents(table, files, error_log))
    matched_keys = incoming.filter("was_stored").select("chave_acesso")

    def apply_upsert(existing: DataFrame) -> DataFrame:
        unchanged = lookup_join(existing, matched_keys, ["chave_acesso"], "left_anti")
        return unchanged.union(flatten_lines(incoming).selectExpr(*existing.columns))

    table.merge(matched_keys, apply_upsert)
    outcome = (
        when(col("was_stored"), "replaced")
        .when(~col("was_stored"), "inserted")
        .otherwise("kept")
    )
    return (
        _aggregate_line_totals(table.read(), "chave_acesso", "data_emissao")
        .join(incoming.select("chave_acesso", "was_stored"), "chave_acesso", "left")
        .withColumn("outcome", outcome)
        .drop("was_stored")
    )


def compact(table: ParquetTable) -> DataFrame:
    """Rewrite the partitions that contain duplicates or have more than 1.5 times their target file count.

    Rows are duplicates if their flat columns are equal, regardless of source file. Returns ``lines_before``,
    ``lines_after`` and ``product_value`` per issue date.
    """
    before = materialize(_compute_partition_stats(table.read()))
    to_compact = before.filter(
        col("has_repeats")
        | (col("files") > _FILE_COUNT_TOLERANCE_FACTOR * col("files_needed"))
    )
    # There is one row per issue date, so this is small enough to collect and broadcast.
    if partitions := to_compact.collect():
        low_dup_parts = [
            unquote(row.folder) for row in partitions if not row.has_many_repeats
        ]
        high_dup_parts = [
            unquote(row.folder) for row in partitions if row.has_many_repeats
        ]
        # Duplicates hash to the same write task and inflate its sort, so deduplicate the worst partitions first.
        rows = table.read_parts(low_dup_parts).unionByName(
            table.read_parts(high_dup_parts).dropDuplicates(LINE_SCHEMA.names)
        )
        with_file_counts = rows.join(
            broadcast(to_compact.select("data_emissao", "files_needed")), "data_emissao"
        )
        file_no = expr(
            f"IF(files_needed = 1, 0, pmod(xxhash64({', '.join(LINE_SCHEMA.names)}), files_needed))"
        )
        repartitioned = with_file_counts.withColumn("file_no", file_no).repartition(
            "data_emissao", "file_no"
        )
        deduped = _deduplicate_rows(repartitioned) if low_dup_parts else repartitioned
        table.folder.publish(
            lambda staged: table.write_files(deduped, staged, rebalance=False),
            low_dup_parts + high_dup_parts,
        )
    after = _aggregate_line_totals(table.read(), "data_emissao").withColumnRenamed(
        "line_count", "lines_after"
    )
    return before.select("data_emissao", "lines_before").join(after, "data_emissao")


def _deduplicate_rows(repartitioned: DataFrame) -> DataFrame:
    """Drop duplicate rows. Needs no shuffle, as the input is already partitioned by issue date and ``file_no``.

    Sorting by date first lets the writer reuse the window sort. ``dropDuplicates`` would add full-row hash tables.
    """
    # Sort by key and value early: they resolve most comparisons before the many header columns that items share.
    leading_cols = ["data_emissao", "file_no", "chave_acesso", "produto_valor_total"]
    dedup_cols = leading_cols + [
        name for name in LINE_SCHEMA.names if name not in leading_cols
    ]
    return top_n_per_group(repartitioned, dedup_cols, ["file_no"], 1, "copy_no")


def _compute_partition_stats(lines: DataFrame) -> DataFrame:
    """Compute the row count, duplicate flags, ``folder``, ``files`` and ``files_needed`` per issue date."""
    fingerprints = select_with_fingerprint(
        lines.selectExpr(*LINE_SCHEMA.names), "data_emissao"
    )
    dup_count = col("count") - 1
    # Also check for skew: all duplicates of a row hash to one file, however many files the partition has.
    has_many_dups = (avg(dup_count) > _DUPLICATE_RATIO_THRESHOLD) | (
        F.max(dup_count) > _DUPLICATE_RATIO_THRESHOLD * _COMPACTED_FILE_ROWS
    )
    row_stats = (
        fingerprints.groupBy(*fingerprints.columns)
        .count()
        .groupBy("data_emissao")
        .agg(
            F.sum("count").alias("lines_before"),
            (F.max("count") > 1).alias("has_repeats"),
            has_many_dups.alias("has_many_repeats"),
            ceil(count("*") / _COMPACTED_FILE_ROWS).alias("files_needed"),
        )
    )
    files = lines.select("data_emissao", input_file_name().alias("file")).distinct()
    folder = F.max(split_part("file", lit("/"), lit(-2))).alias("folder")
    return row_stats.join(
        files.groupBy("data_emissao").agg(count("*").alias("files"), folder),
        "data_emissao",
    )


def _prepare_incoming_documents(
    table: ParquetTable, files: DataFrame, error_log: ErrorLog
) -> DataFrame:
    """Return the latest version of each landed document with a ``was_stored`` flag, and log rejected files."""
    documents = materialize(require_key(parse_documents(files)))
    error_log.append(get_rejections(documents))
    existing_keys = (
        table.read()
        .select("chave_acesso")
        .distinct()
        .withColumn("was_stored", lit(True))
    )
    return (
        get_latest_versions(documents)
        .join(existing_keys, "chave_acesso", "left")
        .fillna(False, ["was_stored"])
    )


def _aggregate_line_totals(lines: DataFrame, *groups: str) -> DataFrame:
    return lines.groupBy(*groups).agg(
        count("*").alias("line_count"),
        F.sum("produto_valor_total").alias("product_value"),
    )
