"""Intermediate results, stored in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from carimbo.sources.filesystem import FileSystem

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_temporary_folder.get() or _get_shared_folder(spark)}/carimbo-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, using its own session unless ``spark`` is given.

    This avoids recomputation, enables column pruning and gives the planner accurate sizes for choosing joins.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate scratch data it wrote."""
    path = new_scratch_path(spark)
    with temporary_scratch(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder within the block and delete it on exit. Results must be saved inside the block."""
    folder = new_scratch_path(spark)
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        FileSystem(spark, folder).remove(folder)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carimbo-"))
    return sc.getCheckpointDir()
