"""Skew-tolerant joins that distribute hot keys across tasks."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    to_date,
    xxhash64,
)

ROWS_PER_TASK = 1_000_000

# Caps the broadcast list of hot keys. Any key cut off by this limit accounts for under 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join a skewed fact table to a lookup table with few rows per key (inner, left, semi or anti).

    Adaptive query execution (AQE) detects skew from shuffle statistics, but splits hot keys only if both sides come
    directly from a shuffle. A lookup that was just aggregated by its key does not. Adding the key hash to the join
    keys forces that shuffle on both sides without changing the result, so no extra count or scan is needed.
    """
    key_hash = xxhash64(*keys)
    return _join(
        facts.withColumn("_salt", key_hash),
        lookup.withColumn("_salt", key_hash),
        keys,
        how,
        condition,
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join like ``lookup_join``, but salt many-to-many keys, where small inputs can fan out into many row pairs.

    Spark sizes tasks by their input and would assign such a key to a single task. Each hot key gets one salt per
    ``rows_per_task`` pairs, and only its lookup rows are replicated. Both sides are read twice, once to count keys.
    """
    key_hash = xxhash64(*keys)
    spark = facts.sparkSession
    tagged_keys = (
        facts.select(key_hash, lit(1))
        .union(lookup.select(key_hash, lit(0)))
        .toDF("_hot_key", "is_fact")
    )
    num_pairs = F.sum("is_fact").cast("double") * greatest(
        F.sum(1 - col("is_fact")), lit(1)
    )
    hot_keys = broadcast(
        tagged_keys.groupBy("_hot_key")
        .agg(least(ceil(num_pairs / rows_per_task), F.sum("is_fact")).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), "_hot_key")
        .limit(MAX_HOT_KEYS)
    )
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * spark.sparkContext.defaultParallelism,
    )

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(hot_keys, key_hash == col("_hot_key"), "left").withColumn(
            "_salt", salt
        )
        return salted.drop("_hot_key", "_salts", "_turn").repartition(
            num_partitions, *keys, "_salt"
        )

    num_salts = least(coalesce("_salts", lit(1)), lit(4 * num_partitions))
    # Assign salts round-robin so that duplicate rows are spread too. Sort first to keep task retries deterministic.
    row_index = monotonically_increasing_id() + spark_partition_id()
    sorted_facts = facts.sortWithinPartitions(xxhash64(*facts.columns))
    left = salt_and_repartition(
        sorted_facts.withColumn("_turn", row_index), col("_turn") % num_salts
    )
    return _join(
        left,
        salt_and_repartition(lookup, explode(sequence(lit(0), num_salts - 1))),
        keys,
        how,
        condition,
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null. Grouping the result by key replaces outer joins."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time_col: str,
    version_time_col: str,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time, or to nulls if there is none.

    ``versions`` must have one row per key and timestamp. Validity intervals are split at the start of each day with
    events, so an event is compared only with that day's intervals and no window function has to sort the events.
    """
    version_cols = [name for name in versions.columns if name != key]
    dated_events = events.withColumn("_day", to_date(event_time_col))
    changes = versions.select(
        key,
        col(version_time_col).alias("_from"),
        struct(*version_cols).alias("_version"),
    )
    day_starts = (
        dated_events.select(
            key,
            col("_day").cast(versions.schema[version_time_col].dataType).alias("_from"),
        )
        .distinct()
        .dropna()
    )
    window = Window.partitionBy(key).orderBy("_from")
    intervals = changes.unionByName(day_starts, allowMissingColumns=True).select(
        key,
        to_date("_from").alias("_day"),
        "_from",
        lead("_from").over(window).alias("_until"),
        last("_version", ignorenulls=True).over(window).alias("_version"),
    )
    event_ts = col(event_time_col)
    in_interval = (col("_from") <= event_ts) & (
        col("_until").isNull() | (event_ts < col("_until"))
    )
    return lookup_join(
        dated_events, intervals, [key, "_day"], "left", in_interval
    ).select(*events.columns, "_version.*")


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    lookup_aliases = {name: f"_lookup_{name}" for name in (*keys, "_salt")}
    if mismatched_keys := [
        name for name in keys if dict(facts.dtypes)[name] != dict(lookup.dtypes)[name]
    ]:
        raise TypeError(
            f"equal keys hash alike only if their types are equal, and those of {mismatched_keys} are not"
        )
    predicates = [col(name) == col(alias) for name, alias in lookup_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return facts.join(lookup.withColumnsRenamed(lookup_aliases), predicates, how).drop(
        "_salt", *lookup_aliases.values()
    )
