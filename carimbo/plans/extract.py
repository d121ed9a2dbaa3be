"""Download documents for unprocessed keys, write them to the landing zone and update the key state."""

import logging
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    when,
)

from carimbo.downloads import deliveries, keys
from carimbo.downloads.key_files import KeyState, read_key_list
from carimbo.downloads.landing import LandingZone, get_completable_keys
from carimbo.downloads.service import DocumentService, download
from carimbo.operators.calls import DEFAULT_WORKERS
from carimbo.sources.parquet_table import ParquetTable
from carimbo.sources.scratch import materialize, new_scratch_path, temporary_scratch
from carimbo.sources.snapshot import SCHEMAS

log = logging.getLogger(__name__)

# Progress is checkpointed after each wave of requests, so this caps what an interrupted run downloads again.
REQUESTS_PER_WAVE = 20_000

_BATCH_SCHEMA = (
    "batch_id bigint, requested_at timestamp_ntz, requested_keys array<string>, http_status int, "
    "error_text string, xml_count bigint, oversized_keys array<string>"
)


class Fetch(NamedTuple):
    """A response source. ``waves`` maps requests to chunks of responses with the ``download_batches`` schema.

    If ``record_in`` is set, each wave is appended to that table with its upload times once it has landed.
    """

    waves: Callable[[DataFrame], Iterable[DataFrame]]
    record_in: str | None = None


def make_service_fetcher(
    service: DocumentService,
    responses_path: str,
    workers: int = DEFAULT_WORKERS,
    wave_size: int = REQUESTS_PER_WAVE,
) -> Fetch:
    """Create a fetcher that calls a live service in waves and records the responses for the download reports."""

    def fetch_waves(requests_df: DataFrame) -> Iterator[DataFrame]:
        started_at = datetime.now(UTC)
        # Sorted files enable data skipping, so each wave reads only its own requests.
        sorted_df = materialize(requests_df.orderBy("batch_no"))
        for offset in range(0, sorted_df.count(), wave_size):
            wave_df = sorted_df.filter(
                col("batch_no").between(offset + 1, offset + wave_size)
            )
            yield download(wave_df, service, started_at, workers)

    return Fetch(fetch_waves, responses_path)


def make_replay_fetcher(responses_df: DataFrame) -> Fetch:
    """Create a fetcher that replays all recorded responses, regardless of what is requested."""
    return Fetch(lambda requests_df: [responses_df])


def read_extracted_files(spark: SparkSession, output: str) -> DataFrame:
    """Read the extracted files landed under ``output``, in the parser's input schema."""
    return deliveries.as_xml_files(LandingZone(spark, output).store.read())


def extract_documents(
    spark: SparkSession,
    key_list: str,
    state: str,
    output: str,
    fetcher: Fetch,
    batch_size: int = keys.KEYS_PER_REQUEST,
    only_delivered: bool = False,
) -> DataFrame:
    """Run one extraction and return the resulting status of each listed key.

    Writes ``requests``, ``landed``, ``batch_log``, ``run_rates`` and ``failed_batches`` under ``output``. Keys are
    marked processed only after their batch's files are stored, so an interruption loses at most one wave's
    downloads. If a batch contains any XML file, all of its keys are marked processed; with ``only_delivered``,
    keys whose own file is missing are excluded.
    """
    listed_df = read_key_list(spark, key_list)
    key_state = KeyState(spark, state)
    prior_state_df = key_state.read()
    requests_df = keys.build_requests(
        keys.batch_pending_keys(listed_df, prior_state_df, batch_size)
    )

    landing = LandingZone(spark, output)
    batch_table = ParquetTable(spark, new_scratch_path(spark), _BATCH_SCHEMA)
    for responses_df in fetcher.waves(
        keys.store_requests(requests_df, f"{output}/requests")
    ):
        with temporary_scratch(spark):
            wave_df = landing.land(responses_df)
            if fetcher.record_in:
                ParquetTable(
                    spark, fetcher.record_in, SCHEMAS["download_batches"]
                ).append(wave_df)
            completed_df = get_completable_keys(wave_df).dropna().select("chave_acesso")
            key_state.add(
                completed_df.intersect(landing.store.keys())
                if only_delivered
                else completed_df
            )
            batch_table.append(wave_df)

    landing.report_rates()
    _report_failures(batch_table.read(), f"{output}/failed_batches")
    return _compute_key_status(
        listed_df,
        prior_state_df,
        _compute_key_outcomes(batch_table.read(), landing.store.keys(), only_delivered),
    )


def _report_failures(batches_df: DataFrame, path: str) -> None:
    size_error = concat(
        lit("too large to store: "), nullif(array_join("oversized_keys", ", "), lit(""))
    )
    failed_df = batches_df.filter(
        (col("xml_count") == 0) | size_error.isNotNull()
    ).select(
        "batch_id",
        "requested_at",
        "http_status",
        coalesce(
            "error_text", size_error, lit("no readable XML file in the response")
        ).alias("error_text"),
    )
    table = ParquetTable(batches_df.sparkSession, path, failed_df.schema)
    table.replace(failed_df)
    if failed_count := table.read().count():
        log.warning(
            "%d batches failed, and their keys stay pending: see %s", failed_count, path
        )


def _compute_key_outcomes(
    batches_df: DataFrame, landed_keys_df: DataFrame, only_delivered: bool
) -> DataFrame:
    """Return each key's ``requested`` and ``landed`` flags and the ID of the batch that completed it."""
    outcomes_df = (
        get_completable_keys(batches_df)
        .groupBy("chave_acesso")
        .agg(F.max("batch_id").alias("batch_id"), lit(True).alias("requested"))
        .join(landed_keys_df.withColumn("landed", lit(True)), "chave_acesso", "full")
    )
    if only_delivered:
        return outcomes_df.withColumn("batch_id", when(col("landed"), col("batch_id")))
    return outcomes_df


def _compute_key_status(
    listed_df: DataFrame, prior_state_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    status = (
        when(col("done"), "already_processed")
        .when(col("batch_id").isNotNull(), "downloaded")
        .when(col("requested"), "failed")
        .otherwise("pending")
    )
    return (
        keys.clean_listed_keys(listed_df)
        .groupBy("chave_acesso")
        .agg(count("*").alias("times_listed"))
        .join(
            keys.get_processed_keys(prior_state_df).withColumn("done", lit(True)),
            "chave_acesso",
            "left",
        )
        .join(outcomes_df, "chave_acesso", "left")
        .withColumns({"status": status, "file_landed": col("landed").isNotNull()})
        .select("chave_acesso", "times_listed", "status", "batch_id", "file_landed")
    )
