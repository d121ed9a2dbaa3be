"""Batch pending access keys for download and reconcile the status of each key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from carimbo.documents.parsing import OK
from carimbo.functions.files import base_name, is_xml_name
from carimbo.functions.keys import extract_access_key, clean_listed_key, clean_state_key
from carimbo.operators.joins import lookup_join, union_by_name
from carimbo.operators.ordering import assign_batches
from carimbo.sources.publishing import OutputFolder

KEYS_PER_REQUEST = 500


def clean_listed_keys(key_list_df: DataFrame) -> DataFrame:
    """Return ``row_no`` and the cleaned ``chave_acesso`` for each row with a key, keeping duplicates."""
    return key_list_df.select(
        "row_no", clean_listed_key("raw_key").alias("chave_acesso")
    ).dropna()


def get_processed_keys(state_df: DataFrame) -> DataFrame:
    """Return the distinct processed keys as ``chave_acesso``."""
    return (
        state_df.select(clean_state_key("raw_key").alias("chave_acesso"))
        .dropna()
        .distinct()
    )


def batch_pending_keys(
    key_list_df: DataFrame, state_df: DataFrame, batch_size: int = KEYS_PER_REQUEST
) -> DataFrame:
    """Assign a ``batch_no`` and ``slot`` to each unprocessed key, in list order."""
    pending_df = lookup_join(
        clean_listed_keys(key_list_df),
        get_processed_keys(state_df),
        ["chave_acesso"],
        "left_anti",
    )
    return assign_batches(pending_df, ["row_no"], batch_size, "batch_no", "slot")


def build_requests(batches_df: DataFrame) -> DataFrame:
    """Collect ``requested_keys`` per ``batch_no`` in slot order. Each array is bounded by the batch size."""
    sorted_keys = sort_array(collect_list(struct("slot", "chave_acesso")))
    return batches_df.groupBy("batch_no").agg(
        sorted_keys["chave_acesso"].alias("requested_keys")
    )


def store_requests(requests_df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the requests as JSON Lines and read them back."""
    OutputFolder(requests_df.sparkSession, path).replace_all(requests_df.write.json)
    return requests_df.sparkSession.read.schema(requests_df.schema).json(path)


def reconcile_keys(
    key_list_df: DataFrame,
    state_df: DataFrame,
    files_df: DataFrame,
    lines_df: DataFrame,
) -> DataFrame:
    """Reconcile access keys across the key list, processed-key state, landed files and item table."""
    counts_df = _count_key_occurrences(
        times_listed=key_list_df.select(clean_listed_key("raw_key")),
        times_marked=state_df.select(clean_state_key("raw_key")),
        file_count=files_df.filter(is_xml_name("file_path")).select(
            _key_from_file_name()
        ),
        line_count=lines_df.select(extract_access_key("chave_acesso")),
    )
    in_state = col("times_marked") > 0
    status = (
        when(col("times_listed") == 0, "unlisted")
        .when(col("file_count") + col("line_count") > 0, "present")
        .when(in_state, "lost")
        .otherwise("pending")
    )
    return counts_df.withColumns({"in_state": in_state, "status": status}).select(
        "access_key", "times_listed", "in_state", "file_count", "line_count", "status"
    )


def check_state(
    state_df: DataFrame, documents_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Return each processed key's ``file_count`` and whether it is ``satisfied`` by a valid file or stored rows."""
    source_dfs = [
        state_df.select(
            clean_state_key("raw_key").alias("access_key"), lit(True).alias("marked")
        ),
        documents_df.select(
            _key_from_file_name().alias("access_key"),
            (col("status") == OK).alias("file_usable"),
        ),
        lines_df.select(
            extract_access_key("chave_acesso").alias("access_key"),
            lit(True).alias("stored"),
        ),
    ]
    return (
        union_by_name(source_dfs)
        .filter(col("access_key").isNotNull())
        .groupBy("access_key")
        .agg(
            count("file_usable").alias("file_count"),
            (count_if(col("file_usable") | col("stored")) > 0).alias("satisfied"),
            bool_or("marked").alias("marked"),
        )
        .filter("marked")
        .drop("marked")
    )


def _key_from_file_name() -> Column:
    return extract_access_key(base_name("file_path"))


def _count_key_occurrences(**sources: DataFrame) -> DataFrame:
    """Count rows per key in each single-column DataFrame, using one aggregation instead of outer joins."""
    tagged_dfs = (
        df.toDF("access_key").withColumn("place", lit(name))
        for name, df in sources.items()
    )
    count_exprs = (count_if(col("place") == name).alias(name) for name in sources)
    return union_by_name(tagged_dfs).dropna().groupBy("access_key").agg(*count_exprs)
