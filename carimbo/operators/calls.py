"""Calling an external service from tasks."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carimbo.sources.scratch import materialize

# Services limit their callers, so the number of calls at a time must not grow with the cluster.
DEFAULT_WORKERS = 4


def call_per_row(
    requests: DataFrame,
    call: Callable[[dict], dict],
    schema: str,
    workers: int = DEFAULT_WORKERS,
) -> DataFrame:
    """Make one call per row, at most ``workers`` at a time.

    The results are stored before they are returned, so using them twice or losing an executor later does not
    repeat a call. A task that dies is run again, so the service must tolerate repeated requests.
    """
    fields = StructType.fromDDL(schema)
    tasks = requests.repartition(workers)
    return materialize(
        tasks.mapInArrow(partial(_call_rows, call, to_arrow_schema(fields)), fields)
    )


def describe_failure(error: Exception) -> str:
    """The text that is recorded for a call that raised. It is never empty."""
    return f"{type(error).__name__}: {error}"


def _call_rows(
    call: Callable[[dict], dict], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Results are handed on one by one: each may be large, and a call takes far longer than the handover."""
    for batch in batches:
        for request in batch.to_pylist():
            yield pa.RecordBatch.from_pylist([call(request)], schema)
