"""A uniform random shuffle into exactly sized shards, using only native Spark expressions.

Rows are hashed into blocks. A communication matrix specifies how many rows each block sends to each shard. It is
sampled from the multivariate hypergeometric distribution induced by a uniform permutation (Gustedt, "Efficient
Sampling of Random Permutations", 2008). Blocks are permuted, split according to the matrix and exchanged, then each
shard is permuted. The first permutation needs only the random draws, so full rows are shuffled just once.
There is no global sort, and large shards are spread across many tasks.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from carimbo.llm.draws import with_unique_random_draws
from carimbo.llm.literals import array_literal, count_below
from carimbo.sources.scratch import materialize

BLOCK_ROWS = 2_000
# Caps the size of the matrix, which is sampled on the driver, and of the part offsets table. Both are broadcast.
# Past this limit, blocks and parts grow in size rather than in number.
MAX_MATRIX_CELLS = 1 << 20
MIN_BLOCKS_ALLOWED = 1 << 10


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    key: str = "doc_id",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one row. All randomness derives from hashes of the seed and key, so the result is
    deterministic across task retries and input partitionings. Other columns pass through unchanged, including nulls
    and long texts, but existing ``shard`` and ``slot`` columns are replaced. Rows with duplicate or null keys get
    distinct positions, in unspecified order. Empty input returns no rows. With fewer rows than shards, the trailing
    shards are empty.
    """
    if num_shards < 1:
        raise ValueError(f"at least one shard is needed, not {num_shards}")
    with_draws = with_unique_random_draws(
        df.select(col(key).alias("key"), struct("*").alias("row")), seed
    )
    draws = materialize(with_draws.select("draw"))
    num_blocks, num_parts = choose_block_and_part_counts(
        draws.count(), num_shards, block_rows
    )
    block = pmod("draw", lit(num_blocks))
    boundaries = broadcast(
        materialize(
            _split_blocks_by_shard(
                draws.withColumn("block", block), num_blocks, num_shards, seed
            )
        )
    )

    # Permute each shard in parts: rows are hashed to parts, and each part is offset by the preceding parts' row count.
    def assign_shard_and_part(input_df: DataFrame) -> DataFrame:
        shard = col("targets")[count_below(col("last_draws"), col("draw"), num_shards)]
        sharded = (
            input_df.withColumn("block", block)
            .join(boundaries, "block")
            .select(*input_df.columns, shard.alias("shard"))
        )
        return sharded.withColumn("draw", xxhash64("draw")).withColumn(
            "part", pmod("draw", lit(num_parts))
        )

    first_slot = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - col(
        "count"
    )
    offsets = (
        assign_shard_and_part(draws)
        .groupBy("shard", "part")
        .count()
        .select("shard", "part", first_slot.alias("first_slot"))
    )
    # Every part has an offset, so a left join is safe. An inner join adds a null check that repeats the shard lookup.
    with_offsets = assign_shard_and_part(with_draws).join(
        broadcast(offsets), ["shard", "part"], "left"
    )
    with_slots = with_offsets.select(
        "row",
        "shard",
        (col("first_slot") + _position_in_group("shard", "part")).alias("slot"),
    )
    passthrough = (
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    )
    return with_slots.select(*passthrough, "shard", "slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write Parquet to a new directory, partitioned as ``shard=<n>/part=<m>`` with consecutive slots in each file."""
    with_parts = sharded.withColumn("part", expr(f"slot div {int(rows_per_file)}"))
    sorted_df = with_parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def choose_block_and_part_counts(
    num_rows: int, num_shards: int, block_rows: int = BLOCK_ROWS
) -> tuple[int, int]:
    """Return the number of input blocks and the number of parts per shard.

    With many shards, the matrix size limit allows few blocks. This is harmless because blocks only sort the random
    draws. Parts hold full rows, so the part count must not shrink with the block count.
    """
    target_blocks = num_rows // block_rows + 1
    max_per_shard = max(MAX_MATRIX_CELLS // num_shards, 1)
    return min(target_blocks, max(max_per_shard, MIN_BLOCKS_ALLOWED)), min(
        math.ceil(target_blocks / num_shards), max_per_shard
    )


def sample_communication_matrix(
    block_sizes: list[int], num_shards: int, seed: int
) -> np.ndarray:
    """Sample the number of rows each block sends to each shard under a uniform random permutation."""
    rng = np.random.default_rng(seed % 2**64)
    base_size, remainder = divmod(sum(block_sizes), num_shards)
    remaining_capacity = base_size + (np.arange(num_shards) < remainder)
    matrix = np.zeros((len(block_sizes), num_shards), np.int64)
    for block, block_size in enumerate(block_sizes):
        matrix[block] = _draw_without_replacement(remaining_capacity, block_size, rng)
        remaining_capacity = remaining_capacity - matrix[block]
    return matrix


def _draw_without_replacement(
    population_counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample from a population of any size. NumPy's limit is a billion items.

    Items are added or removed with equal probability until the sample has the requested size. All items are treated
    symmetrically, so every subset of that size is equally likely.
    """
    sample_counts = np.zeros_like(population_counts)
    while deficit := sample_size - int(sample_counts.sum()):
        candidates = population_counts - sample_counts if deficit > 0 else sample_counts
        sample_counts = sample_counts + np.sign(deficit) * rng.binomial(
            candidates, abs(deficit) / candidates.sum()
        )
    return sample_counts


def _split_blocks_by_shard(
    draws: DataFrame, num_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Sort each block by its random draws and split it into at most one run per shard, according to the matrix.

    Returns one row per block, with the runs' ascending upper bounds (``last_draws``) and their shards (``targets``).
    """
    block_sizes = dict(draws.groupBy("block").count().collect())
    matrix = sample_communication_matrix(
        [block_sizes.get(block, 0) for block in range(num_blocks)], num_shards, seed
    )
    run_boundaries = broadcast(_build_run_boundaries(draws.sparkSession, matrix))
    return (
        draws.withColumn("rank", _position_in_group("block"))
        .join(run_boundaries, ["block", "rank"])
        .groupBy("block")
        .agg(sort_array(collect_list(struct("draw", "shard"))).alias("runs"))
        .selectExpr("block", "runs.draw AS last_draws", "runs.shard AS targets")
    )


def _build_run_boundaries(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Convert the matrix to a DataFrame with the ``rank`` of the last row each ``block`` sends to each ``shard``."""
    blocks, shards = np.nonzero(matrix)
    cells = np.stack(
        [blocks, shards, matrix.cumsum(axis=1)[blocks, shards] - 1], axis=1
    ).tolist()
    cells_df = spark.range(1, numPartitions=1).select(
        explode(array_literal(cells, "array<array<long>>")).alias("cell")
    )
    return cells_df.selectExpr(
        "cell[0] AS block", "int(cell[1]) AS shard", "cell[2] AS rank"
    )


def _position_in_group(*partition_columns: str) -> Column:
    return (
        row_number()
        .over(Window.partitionBy(*partition_columns).orderBy("draw"))
        .cast("long")
        - 1
    )
