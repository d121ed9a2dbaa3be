"""Base class for streaming jobs, providing an output folder, checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carimbo.session import unless_set
from carimbo.sources.scratch import materialize, temporary_scratch

# State is unbounded without a watermark, so keep it on disk in RocksDB and upload only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``output``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply a micro-batch to the tables. After an interruption, the last batch is replayed with the same label."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If omitted, process the available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._handle)
            .trigger(**trigger)
        )
        # Each partition has a state store that commits on every batch, so the default of 200 is rarely appropriate.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with unless_set(self.spark, _STATE_SETTINGS | shuffle_conf):
            return writer.start(checkpointLocation=f"{self.output}/checkpoint")

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all new input and block until the query finishes."""
        self.start(*streams).awaitTermination()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so labels from a new checkpoint cannot collide with old ones.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Read the batch back in the job's session, as adaptive execution is disabled in a stateful query's session.
        with temporary_scratch(self.spark):
            self.apply(materialize(batch_df, self.spark), f"{query_id}-{batch_id}")
