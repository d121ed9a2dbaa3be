"""Window functions over groups that are too large for one task.

A window shuffles an entire group, or the entire table if there are no groups, to a single task. Here the rows
are range-partitioned into ordered slices and the window runs within each slice. Aggregates over the preceding
slices come from a summary table with one row per slice and group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from carimbo.sources.scratch import materialize

Order = Sequence[Column | str]
Aggregate = Callable[[Column | str], Column]

_SLICE_KEYS = ["_group", "_slice"]


def with_running_totals(
    df: DataFrame,
    order: Order,
    totals: Mapping[str, Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum column for each entry in ``totals``, including the current row."""
    running_window = (
        Window.partitionBy(*_SLICE_KEYS)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (
            F.sum(value).over(running_window) + coalesce(col("_before")[name], lit(0))
        ).alias(name)
        for name, value in totals.items()
    )
    return _with_slice_summaries(df, groups, order, F.sum, totals).select(
        *_columns(df), *running_totals
    )


def with_row_numbers(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add global row numbers starting at 1, without gaps. Tied rows get consecutive numbers."""
    # The ID's lower 33 bits are the row index within the partition, which avoids a window and its shuffle.
    slice_row_no = monotonically_increasing_id() % 2**33 + 1
    sliced_df = materialize(
        _assign_slices(df, [], order)
        .sortWithinPartitions(*order)
        .withColumn("_in_slice", slice_row_no)
    )
    # Safe to broadcast: without groups there is one summary row per shuffle partition, regardless of input size.
    summary_df = broadcast(_summarize_slices(sliced_df, F.sum, {"rows": lit(1)}))
    row_no = coalesce("_before.rows", lit(0)) + col("_in_slice")
    return sliced_df.join(summary_df, _SLICE_KEYS).select(
        *_columns(df), row_no.alias(output_col)
    )


def assign_batches(
    df: DataFrame, order: Order, batch_size: int, batch_col: str, slot_col: str
) -> DataFrame:
    """Assign rows to consecutive batches of ``batch_size``. Batch numbers and slots within a batch are 1-based."""
    if batch_size < 1:
        raise ValueError(f"a batch must hold at least one row, not {batch_size}")
    return with_row_numbers(df, order, "_place").select(
        *_columns(df),
        expr(f"(_place - 1) div {batch_size} + 1").alias(batch_col),
        expr(f"int((_place - 1) % {batch_size} + 1)").alias(slot_col),
    )


def with_previous_value(
    df: DataFrame, groups: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the lag of ``value_col`` within each group, in ascending order. It is null for a group's first row."""
    slice_lag = lag(value_col).over(Window.partitionBy(*_SLICE_KEYS).orderBy(value_col))
    sliced_df = _with_slice_summaries(
        df, groups, [value_col], F.max, {output_col: col(value_col)}
    )
    return sliced_df.select(
        *_columns(df), coalesce(slice_lag, col("_before")[output_col]).alias(output_col)
    )


def exact_median(
    df: DataFrame,
    groups: Sequence[str],
    value_col: str,
    median_col: str,
    count_col: str,
) -> DataFrame:
    """Return each group's exact median and row count. Even-sized groups use the lower of the two middle values.

    ``percentile_disc`` holds all distinct values of a group in one task's memory. This function finds the slice
    that contains the median row and computes cumulative counts within that slice only.
    """
    frequencies_df = df.groupBy(*groups, value_col).agg(count("*").alias("_rows"))
    sliced_df = _with_slice_summaries(
        frequencies_df, groups, [value_col], F.sum, {"rows": col("_rows")}
    )
    offset = coalesce("_before.rows", lit(0))
    group_size = col("_whole.rows")
    median_slice_df = sliced_df.filter(
        (2 * offset < group_size) & (2 * (offset + col("_own.rows")) >= group_size)
    )
    cumulative_count = offset + F.sum("_rows").over(
        Window.partitionBy(*_SLICE_KEYS).orderBy(value_col)
    )
    return (
        median_slice_df.withColumn("_reached", cumulative_count)
        .filter(
            (2 * (col("_reached") - col("_rows")) < group_size)
            & (2 * col("_reached") >= group_size)
        )
        .select(*groups, col(value_col).alias(median_col), group_size.alias(count_col))
    )


def _with_slice_summaries(
    df: DataFrame,
    groups: Sequence[str],
    order: Order,
    agg_func: Aggregate,
    values: Mapping[str, Column],
) -> DataFrame:
    """Assign each row to a slice and join it to that slice's summary."""
    sliced_df = materialize(_assign_slices(df, groups, order))
    return sliced_df.join(_summarize_slices(sliced_df, agg_func, values), _SLICE_KEYS)


def _assign_slices(df: DataFrame, groups: Sequence[str], order: Order) -> DataFrame:
    """Range-partition rows into slices. The boundaries are randomly sampled, so the result must be materialized.

    The input partition ID breaks ties, so even duplicate rows can be spread across several slices.
    """
    group_key = struct(*groups) if groups else lit(0)
    return (
        df.withColumns({"_group": group_key, "_source": spark_partition_id()})
        .repartitionByRange(*groups, *order, "_source")
        .withColumn("_slice", spark_partition_id())
    )


def _summarize_slices(
    sliced_df: DataFrame, agg_func: Aggregate, values: Mapping[str, Column]
) -> DataFrame:
    """Per group, aggregate each slice (``_own``), its preceding slices (``_before``) and all slices (``_whole``)."""
    agg_df = sliced_df.groupBy(*_SLICE_KEYS).agg(
        *(agg_func(value).alias(name) for name, value in values.items())
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    frames = {
        "_before": group_window.rowsBetween(Window.unboundedPreceding, -1),
        "_whole": group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    window_aggs = (
        struct(*(agg_func(name).over(frame).alias(name) for name in values)).alias(
            frame_name
        )
        for frame_name, frame in frames.items()
    )
    return agg_df.select(*_SLICE_KEYS, struct(*values).alias("_own"), *window_aggs)


def _columns(df: DataFrame) -> list[str]:
    return [f"`{name}`" for name in df.columns]
