"""Per-row pseudorandom values that are stable across task retries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from carimbo.sources.scratch import materialize


def bounded_sample(df: DataFrame, key_col: str, size: int) -> DataFrame:
    """Return a materialized sample of the ``size`` rows with the lowest key hashes, or all rows if there are fewer.

    Rows with hashes far above the expected cutoff are filtered out first to keep the final sort task's input small.
    """
    df = materialize(df)
    hash_fraction = pmod(xxhash64(key_col), lit(2**53)) / 2**53
    return materialize(
        df.filter(hash_fraction * df.count() < 2 * size + 100)
        .orderBy(hash_fraction)
        .limit(size)
    )


def with_unique_random_draws(df: DataFrame, seed: int) -> DataFrame:
    """Add a unique 64-bit ``draw`` column by hashing the seed and each row's ``key``.

    Rows with duplicate keys, even heavily skewed ones, are rehashed with their position in the input. Positions
    can change between reads, so those rows alone are materialized.
    """
    hashed = df.withColumn("draw", xxhash64(lit(seed), "key"))
    collisions = materialize(
        hashed.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if collisions.isEmpty():
        return hashed
    position_hash = xxhash64("draw", monotonically_increasing_id())
    rehashed = materialize(
        hashed.join(collisions, "draw", "left_semi").withColumn("draw", position_hash)
    )
    return hashed.join(collisions, "draw", "left_anti").unionByName(rehashed)
