"""Land service responses: store their files, time the write and log metrics for every batch."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count_if,
    current_timestamp,
    explode,
    nullifzero,
    when,
)

from carimbo.downloads.deliveries import LandingStore, is_oversized, response_members
from carimbo.downloads.reports import compute_batch_metrics, aggregate_run_throughput
from carimbo.functions.files import base_name, strip_extension
from carimbo.sources.archives import BAD_ARCHIVE, XML
from carimbo.sources.layered_table import LayeredTable, latest
from carimbo.sources.parquet_table import ParquetTable
from carimbo.sources.scratch import materialize

_LOG_SCHEMA = (
    "batch_id bigint, run_date date, key_count int, zip_mb double, http_status int, download_seconds double, "
    "entry_count bigint, xml_count bigint, stored_files bigint, stored_bytes bigint, upload_seconds double, "
    "logged_at timestamp"
)


class LandingZone:
    """A directory containing the landed file ``store`` and a ``log`` with the latest entry for each batch."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.store = LandingStore(spark, f"{base_dir}/landed")
        self.log = LayeredTable(
            spark,
            f"{base_dir}/batch_log",
            _LOG_SCHEMA,
            latest(["batch_id"], ["logged_at"]),
        )
        self.rates = f"{base_dir}/run_rates"

    def land(self, responses_df: DataFrame, label: str | None = None) -> DataFrame:
        """Store the responses' XML files, log all batches (including failures) and return them with their counts.

        All batches share one write, so ``upload_seconds`` is the total extraction and write time prorated by
        stored bytes, or null if the batch stored nothing. ``oversized_keys`` lists the keys of intact files that
        were too large to store.
        """
        start_time = time.perf_counter()
        members_df = materialize(response_members(responses_df))
        self.store.land(members_df, label)
        elapsed = time.perf_counter() - start_time

        counts_df = materialize(_count_members(members_df))
        share = (
            nullifzero("stored_bytes")
            / counts_df.select(F.sum("stored_bytes")).scalar()
        )
        batches_df = (
            responses_df.join(counts_df, "batch_id", "left")
            .fillna(0, ["entry_count", "xml_count", "stored_files", "stored_bytes"])
            .withColumns(
                {
                    "upload_seconds": elapsed * share,
                    "oversized_keys": coalesce("oversized_keys", array()),
                }
            )
        )
        self.log.add(
            compute_batch_metrics(batches_df).withColumn(
                "logged_at", current_timestamp()
            ),
            label,
        )
        return batches_df

    def report_rates(self) -> None:
        """Overwrite the ``rates`` Parquet directory with each logged run's download and upload throughput."""
        throughput_df = aggregate_run_throughput(self.log.read())
        ParquetTable(
            throughput_df.sparkSession, self.rates, throughput_df.schema
        ).replace(throughput_df)


def get_completable_keys(batches_df: DataFrame) -> DataFrame:
    """Explode landed batches into one row per requested ``chave_acesso``, with a null ``batch_id`` if incomplete.

    A batch with at least one XML file completes all of its keys, except those whose file was too large to store.
    """
    is_complete = (col("xml_count") > 0) & ~array_contains(
        "oversized_keys", col("chave_acesso")
    )
    requested_df = batches_df.withColumn("chave_acesso", explode("requested_keys"))
    return requested_df.select(
        "chave_acesso", when(is_complete, col("batch_id")).alias("batch_id")
    )


def _count_members(members_df: DataFrame) -> DataFrame:
    is_xml = col("outcome") == XML
    is_stored = is_xml & ~is_oversized()
    return members_df.groupBy("batch_id").agg(
        count_if(col("outcome") != BAD_ARCHIVE).alias("entry_count"),
        count_if(is_xml).alias("xml_count"),
        count_if(is_stored).alias("stored_files"),
        F.sum(when(is_stored, col("size_bytes"))).alias("stored_bytes"),
        collect_set(
            when(is_oversized(), strip_extension(base_name("member_name")))
        ).alias("oversized_keys"),
    )
