"""A merge-on-read table with one row per key, for frequent small updates without full rewrites."""

import uuid
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carimbo.operators.dedupe import latest_per_key
from carimbo.sources.parquet_table import ParquetTable

# Reduces rows to one per key. Combining partial results must give the same output as combining all rows at once.
CombineFn = Callable[[DataFrame], DataFrame]

LAYERS_PER_FOLD = 8


def latest(keys: Sequence[str], order_by: Sequence[str]) -> CombineFn:
    """Return a combine function that keeps the row with the greatest ``order_by`` values for each key."""
    return lambda rows: latest_per_key(rows, keys, order_by)


def sum_by_key(keys: Sequence[str]) -> CombineFn:
    """Return a combine function that sums all non-key columns for each key."""
    return lambda rows: rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.drop(*keys).columns)
    )


class LayeredTable:
    """A table that appends each change as a layer and merges the layers on read.

    Once a level has ``LAYERS_PER_FOLD`` layers, they are compacted into a single layer at the next level. Both the
    layer count and write amplification therefore grow logarithmically with the number of changes.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, combine: CombineFn
    ) -> None:
        self._table = ParquetTable(
            spark, path, f"{schema}, layer string", partition_by=["layer"]
        )
        self._columns = self._table.schema.names[:-1]
        self._combine = combine

    def add(self, rows: DataFrame, label: str | None = None) -> None:
        """Atomically append rows as a new layer, then compact if needed. Idempotent per ``label``."""
        self._put(rows, 0, [], label)
        for level in count():
            layers = [
                name
                for name in self._table.folder.names()
                if name.startswith(f"layer={level}-")
            ]
            if len(layers) < LAYERS_PER_FOLD:
                return
            self._put(self._table.read_parts(layers), level + 1, layers)

    def read(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        return (
            self._combined(self.entries())
            if self.has_several_layers()
            else self.entries().drop("layer")
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the merged rows for the given keys, filtering before the merge to reduce the shuffle."""
        return self._combined(
            self.entries().join(keys_df, keys_df.columns, "left_semi")
        )

    def entries(self) -> DataFrame:
        """Return the unmerged rows with their ``layer`` column, at most one per key and layer."""
        return self._table.read()

    def has_several_layers(self) -> bool:
        return len(self._table.folder.names()) > 1

    def _combined(self, rows: DataFrame) -> DataFrame:
        return self._combine(rows.select(*self._columns)).select(*self._columns)

    def _put(
        self,
        rows: DataFrame,
        level: int,
        replacing: list[str],
        label: str | None = None,
    ) -> None:
        writer = self._combined(rows).write
        layer = f"layer={level}-{uuid.uuid4().hex}"
        self._table.folder.publish(
            lambda staging_path: writer.parquet(f"{staging_path}/{layer}"),
            replacing,
            label,
        )
