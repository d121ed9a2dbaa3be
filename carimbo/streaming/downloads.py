"""Streaming jobs that consume the key list and the document service's responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carimbo.downloads.key_files import KeyState
from carimbo.downloads.keys import clean_listed_keys
from carimbo.downloads.landing import LandingZone, get_completable_keys
from carimbo.functions.keys import clean_state_key
from carimbo.sources.parquet_table import ParquetTable
from carimbo.streaming.job import StreamingJob


class LandingStream(StreamingJob):
    """Extracts responses into the landing ``store``, and only then marks their keys as processed."""

    def __init__(self, spark: SparkSession, output: str, state: KeyState) -> None:
        super().__init__(spark, output)
        self._landing = LandingZone(spark, output)
        self.store = self._landing.store
        self._state = state

    def prepare(self, responses: DataFrame) -> DataFrame:
        return responses

    def apply(self, batch_df: DataFrame, label: str) -> None:
        landed_df = self._landing.land(batch_df, label)
        self._state.add(
            get_completable_keys(landed_df).dropna().select("chave_acesso"), label
        )


class NewKeysStream(StreamingJob):
    """Builds a deduplicated ``queue`` of unprocessed keys from a streaming key list.

    Keys are deduplicated against the queue itself. A second copy in Spark's state store would gain nothing, since
    every batch is already checked against the much larger processed-key state.
    """

    def __init__(self, spark: SparkSession, output: str, state: DataFrame) -> None:
        super().__init__(spark, output)
        self.queue = ParquetTable(
            spark, f"{output}/queue", "chave_acesso string, row_no bigint"
        )
        self._processed = state.select(clean_state_key("raw_key").alias("chave_acesso"))

    def prepare(self, key_list: DataFrame) -> DataFrame:
        return clean_listed_keys(key_list)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        seen_keys = self._processed.union(self.queue.read().select("chave_acesso"))
        batch_keys = batch_df.groupBy("chave_acesso").agg(
            F.min("row_no").alias("row_no")
        )
        # Semi-join first so Spark can broadcast a small batch and avoid shuffling the state.
        existing_keys = seen_keys.join(
            batch_keys, "chave_acesso", "left_semi"
        ).distinct()
        self.queue.append(
            batch_keys.join(existing_keys, "chave_acesso", "left_anti"), label
        )
