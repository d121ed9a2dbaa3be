"""A Parquet table with an explicit schema that supports append, overwrite and merge by key."""

from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, substring_index
from pyspark.sql.types import StructType

from carimbo.session import unless_set
from carimbo.sources.publishing import OutputFolder
from carimbo.sources.scratch import materialize

ROWS_PER_FILE = 2_000_000

# Every file has a fixed overhead, so even a small write should use all cores when it spans many partitions.
_MANY_FILES_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in _parse_schema(schema)
    )
    return spark.range(0).selectExpr(*nulls).limit(0)


class ParquetTable:
    """A table backed by a Parquet folder. Writes are atomic, and idempotent when given a ``label``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = OutputFolder(spark, path)
        self.path = self.folder.path
        self.schema = _parse_schema(schema)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has not been written yet."""
        if self.folder.is_empty():
            return create_empty_df(self.spark, self.schema)
        return self._scan(self.path)

    def read_parts(self, relative_paths: Sequence[str]) -> DataFrame:
        """Read the given files or partition folders. Paths are relative to the table root."""
        if not relative_paths:
            return create_empty_df(self.spark, self.schema)
        return self._scan(
            *(f"{self.path}/{relative_path}" for relative_path in relative_paths)
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self.replace_parts([], df, label)

    def replace(self, df: DataFrame) -> None:
        self.replace_parts(self.folder.names(), df)

    def replace_parts(
        self, relative_paths: Iterable[str], df: DataFrame, label: str | None = None
    ) -> None:
        """Replace the given files or partition folders with ``df``. Paths are relative to the table root."""
        self.folder.publish(
            lambda staging_path: self.write_files(df, staging_path),
            relative_paths,
            label,
        )

    def write_files(self, df: DataFrame, path: str, rebalance: bool = True) -> None:
        """Write ``df`` in the table's layout to a new folder, such as a staging folder."""
        output_df = df.selectExpr(*self._quoted_names())
        if self.partition_by and rebalance:
            # Rebalancing produces one file per small partition and splits those too large for one task.
            output_df = output_df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        writer = output_df.write.partitionBy(*self.partition_by).option(
            "maxRecordsPerFile", ROWS_PER_FILE
        )
        with unless_set(self.spark, _MANY_FILES_SETTINGS if self.partition_by else {}):
            writer.parquet(path)

    def merge(
        self,
        keys_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Run a copy-on-write merge, rewriting only the files that contain a key in ``keys_df``.

        ``combine`` receives all rows from those files and returns their replacement, including any inserted rows.
        """
        if not self.folder.has_change(label):
            files = self.files_holding(keys_df)
            self.replace_parts(files, combine(self.read_parts(files)), label)

    def files_holding(self, keys_df: DataFrame) -> list[str]:
        """Collect the paths of files containing any given key, at most as many as planning a table scan lists."""
        if self.folder.is_empty():
            return []
        # A struct join key makes the join null-safe. Materializing the keys lets Spark broadcast a small set, or
        # use a join that adaptive execution can split for a large one.
        key = struct(*keys_df.columns).alias("key")
        lookup_keys = materialize(keys_df.select(key).distinct())
        file = substring_index(
            "_metadata.file_path", "/", -1 - len(self.partition_by)
        ).alias("file")
        files = (
            self.read()
            .select(key, file)
            .join(lookup_keys, "key", "left_semi")
            .select("file")
            .distinct()
        )
        return [unquote(row.file) for row in files.collect()]

    def _scan(self, *paths: str) -> DataFrame:
        # By default, partition discovery launches one listing task per partition folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with unless_set(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            return (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )

    def _quoted_names(self) -> list[str]:
        return [f"`{name}`" for name in self.schema.names]


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
