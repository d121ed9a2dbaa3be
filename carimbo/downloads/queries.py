"""Queries over the keys and recorded downloads in a snapshot directory. All writes go to scratch paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carimbo.documents.parsing import parse_documents
from carimbo.downloads import keys, reports
from carimbo.downloads.key_files import KeyState
from carimbo.downloads.landing import LandingZone
from carimbo.downloads.refetch import release_unsatisfied_keys
from carimbo.sources.scratch import materialize, new_scratch_path
from carimbo.sources.snapshot import read_table
from carimbo.sources.xml_files import read_xml_table


def pending_key_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write download requests for the pending keys and return each key's batch number and slot."""
    key_list_df = read_table(spark, data_dir, "key_list")
    state_df = read_table(spark, data_dir, "processed_keys")
    batches_df = keys.batch_pending_keys(key_list_df, state_df)
    keys.store_requests(keys.build_requests(batches_df), new_scratch_path(spark))
    return batches_df


def timed_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses into a new landing zone and return the batch log with this run's upload timings."""
    landing_zone = LandingZone(spark, new_scratch_path(spark))
    landing_zone.land(read_table(spark, data_dir, "download_batches"))
    landing_zone.report_rates()
    log_df = landing_zone.log.read().select(
        "batch_id", "entry_count", "stored_files", "stored_bytes", "upload_seconds"
    )
    return log_df.withColumn("upload_rate", col("stored_files") / col("upload_seconds"))


def download_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download batch with its yield, running total and estimated time remaining."""
    return reports.compute_progress(read_table(spark, data_dir, "download_batches"))


def download_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure and throughput metrics for each download run."""
    return reports.compute_throughput(read_table(spark, data_dir, "download_batches"))


def key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each access key: present, pending, lost or unlisted."""
    table_names = ("key_list", "processed_keys", "xml_files", "fiscal_lines")
    return keys.reconcile_keys(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def refetch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the processed-key state and return the keys released for re-download."""
    return release_unsatisfied_keys(
        _copy_of_state(spark, data_dir),
        parse_documents(read_xml_table(spark, data_dir), texts=[]),
        read_table(spark, data_dir, "fiscal_lines"),
        released_list=new_scratch_path(spark),
    )


def _copy_of_state(spark: SparkSession, data_dir: str) -> KeyState:
    state = KeyState(spark, new_scratch_path(spark))
    state.replace(
        keys.get_processed_keys(read_table(spark, data_dir, "processed_keys"))
    )
    return state
