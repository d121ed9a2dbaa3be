"""Progress and throughput reports built from recorded download responses. A run is all batches of one date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    size,
    to_date,
    when,
)

from carimbo.downloads.deliveries import HTTP_OK, with_xml_count
from carimbo.operators.joins import lookup_join
from carimbo.operators.ordering import with_running_totals
from carimbo.sources.scratch import materialize

PROJECTED_DOCUMENTS = 2_000_000


def compute_batch_metrics(batches: DataFrame) -> DataFrame:
    """Add ``run_date``, ``key_count`` and ``zip_mb``, and drop their source columns and the error text."""
    metrics = {
        "run_date": to_date("requested_at"),
        "key_count": size("requested_keys"),
        "zip_mb": coalesce(octet_length("zip_bytes") / 2**20, lit(0.0)),
    }
    return batches.withColumns(metrics).drop(
        "requested_at", "requested_keys", "zip_bytes", "error_text"
    )


def summarize_batches(responses: DataFrame) -> DataFrame:
    """Return one summary row per batch with its sizes, durations and usable XML file count."""
    return compute_batch_metrics(with_xml_count(responses)).fillna(
        0, ["download_seconds", "upload_seconds"]
    )


def compute_progress(responses: DataFrame) -> DataFrame:
    """Return each batch with its run's running total and an ETA based on the mean batch duration so far."""
    batches = materialize(summarize_batches(responses))
    runs = batches.groupBy("run_date").agg(count("*").alias("planned"))
    running_totals = with_running_totals(
        lookup_join(batches, runs, ["run_date"]),
        order=["batch_id"],
        totals={
            "done": lit(1),
            "running_xml": col("xml_count"),
            "seconds": col("download_seconds") + col("upload_seconds"),
        },
        groups=["run_date"],
    )
    return running_totals.selectExpr(
        "batch_id",
        "run_date",
        "key_count",
        "xml_count",
        "xml_count > 0 AS succeeded",
        "zip_mb",
        "running_xml",
        "100 * done / planned AS progress_pct",
        "(planned - done) * (seconds / done) AS eta_seconds",
    )


def compute_throughput(responses: DataFrame) -> DataFrame:
    """Compute failures, documents per second and projected hours for two million documents, per run."""
    return aggregate_run_throughput(summarize_batches(responses))


def aggregate_run_throughput(batches: DataFrame) -> DataFrame:
    """Like ``compute_throughput``, but for batches that are already summarized, such as a landing log."""
    run_totals = batches.groupBy("run_date").agg(
        count("*").alias("batches"),
        count_if(col("xml_count") == 0).alias("failed_batches"),
        F.sum("xml_count").alias("xml_count"),
        _sum_where("download_seconds", col("http_status") == HTTP_OK),
        _sum_where("upload_seconds", col("xml_count") > 0),
    )
    xml_count = col("xml_count")
    download_secs = col("download_seconds")
    upload_secs = col("upload_seconds")
    has_timings = (download_secs > 0) & (upload_secs > 0)
    projected_hours = (
        (download_secs + upload_secs) / xml_count * PROJECTED_DOCUMENTS / 3600
    )
    return run_totals.withColumns(
        {
            "download_rate": when(has_timings, xml_count / download_secs),
            "upload_rate": when(has_timings, xml_count / upload_secs),
            "hours_for_two_million": when(xml_count > 0, projected_hours).otherwise(
                0.0
            ),
        }
    )


def _sum_where(name: str, condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col(name))), lit(0.0)).alias(name)
