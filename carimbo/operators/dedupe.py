"""Deduplication by row or by key. Each operator reduces groups map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, expr, max_by, row_number, struct

_FINGERPRINT_COLUMNS = ("_odd_values", "_even_values", "_nulls")


def select_with_fingerprint(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus three 64-bit hashes that fingerprint the whole row for comparisons.

    The hashes cover the odd-position columns, the even-position columns and the null mask, since ``xxhash64``
    skips nulls. Two rows that differ in only one unselected column therefore differ in one of the three hashes.
    """
    quoted_cols = [f"`{name}`" for name in df.columns]
    inputs = (
        quoted_cols[::2],
        quoted_cols[1::2],
        [f"isnull({name})" for name in quoted_cols],
    )
    hashes = (
        f"xxhash64({', '.join(['0', *exprs])}) AS {name}"
        for name, exprs in zip(_FINGERPRINT_COLUMNS, inputs)
    )
    return df.select(*columns, *map(expr, hashes))


def distinct_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate like ``df.distinct().select(*columns)``, without shuffling the unselected columns."""
    return select_with_fingerprint(df, *columns).distinct().drop(*_FINGERPRINT_COLUMNS)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    If ``count_as`` is set, add a column of that name with the number of input rows per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    count_cols = [count_as] if count_as else []
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_latest"),
        *(count("*").alias(name) for name in count_cols),
    )
    return latest.select(*keys, "_latest.*", *count_cols)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_as: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark also applies the row number limit before the shuffle, so each task shuffles at most ``n`` rows per
    group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_as, rank).filter(col(rank_as) <= n)
