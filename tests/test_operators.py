"""Test generic operators against plain Python results, using skewed input and large-input query plans."""

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from carimbo.operators import graph
from carimbo.operators.dedupe import distinct_rows, latest_per_key
from carimbo.operators.graph import connected_components, find_roots
from carimbo.operators.joins import as_of_join, lookup_join, salted_join
from carimbo.operators.ordering import (
    assign_batches,
    exact_median,
    with_row_numbers,
    with_running_totals,
    with_previous_value,
)
from carimbo.operators.similarity import find_nearest_sets
from carimbo.sources.scratch import materialize
from tests.support.builders import create_dataframe
from tests.support.compare import assert_rows, collect_rows
from tests.support.plain import group_rows_by

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def skewed(chance):
    """Return (group, id, value) rows, with about a third on one hot key and many on the null key."""
    groups = ["hot"] * 6 + [None] * 3 + list("abcdefghi")
    return [
        (chance.choice(groups), row_id, chance.randrange(60))
        for row_id in chance.sample(range(900), 600)
    ]


def create_skewed_df(spark, rows):
    return create_dataframe(spark, "g string, id bigint, v bigint", rows).repartition(
        8, "id"
    )


def group_rows_sorted_by_id(rows):
    return group_rows_by(sorted(rows, key=lambda row: row[1]), lambda row: row[0])


def get_max_partition_size(df):
    return max(
        Counter(
            row["task"]
            for row in collect_rows(df.withColumn("task", spark_partition_id()))
        ).values()
    )


def test_distinct_rows_distinguishes_nulls_and_column_boundaries(spark):
    rows = [
        (1, None, "a"),
        (1, "a", None),
        (1, "a", ""),
        (1, "", "a"),
        (1, None, None),
        (1, "ab", "c"),
        (1, "a", "bc"),
    ]
    assert distinct_rows(
        create_dataframe(spark, "k int, x string, y string", rows * 2), "k"
    ).count() == len(rows)


def test_latest_per_key_keeps_entire_latest_row(spark):
    rows = [(1, 1, "old"), (1, 2, None), (1, None, "undated"), (None, 1, "x")]
    latest_df = latest_per_key(
        create_dataframe(spark, "k int, at int, text string", rows),
        ["k"],
        ["at"],
        count_as="n",
    )
    assert_rows(latest_df, [(1, 2, None, 3), (None, 1, "x", 1)])


def test_running_totals(spark, skewed):
    expected = [
        (*row, total)
        for rows in group_rows_sorted_by_id(skewed).values()
        for row, total in zip(rows, itertools.accumulate(row[2] for row in rows))
    ]
    totals_df = with_running_totals(
        create_skewed_df(spark, skewed), ["id"], {"total": col("v")}, groups=["g"]
    )
    assert_rows(totals_df, expected)


def test_duplicate_rows_are_numbered_in_parallel(spark):
    numbered_df = with_row_numbers(
        spark.range(0, 800, 1, 8).select(lit("same").alias("text")), ["text"], "n"
    )
    assert_rows(numbered_df, [("same", row_number) for row_number in range(1, 801)])
    assert get_max_partition_size(numbered_df) <= 400


def test_assign_batches_follows_sort_order(spark, skewed):
    batched_df = assign_batches(
        create_skewed_df(spark, skewed), [desc("id")], 70, "batch", "slot"
    )
    sorted_rows = sorted(skewed, key=lambda row: -row[1])
    assert_rows(
        batched_df,
        [
            (*row, index // 70 + 1, index % 70 + 1)
            for index, row in enumerate(sorted_rows)
        ],
    )


def test_assign_batches_rejects_zero_batch_size(spark):
    with pytest.raises(ValueError, match="at least one row"):
        assign_batches(spark.range(1), ["id"], 0, "batch", "slot")


def test_previous_value_crosses_partition_boundaries(spark, skewed):
    expected = [
        (*row, previous_id)
        for rows in group_rows_sorted_by_id(skewed).values()
        for row, previous_id in zip(rows, [None, *(row[1] for row in rows)])
    ]
    assert_rows(
        with_previous_value(create_skewed_df(spark, skewed), ["g"], "id", "before"),
        expected,
    )


def test_exact_median(spark, skewed):
    expected = [
        (group, sorted(row[2] for row in rows)[(len(rows) - 1) // 2], len(rows))
        for group, rows in group_rows_sorted_by_id(skewed).items()
    ]
    assert_rows(
        exact_median(create_skewed_df(spark, skewed), ["g"], "v", "median", "size"),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_standard_join(spark, skewed, how):
    facts_df = create_skewed_df(spark, skewed)
    lookup_df = create_dataframe(
        spark,
        "g string, note int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("absent", 5)],
    )
    assert_rows(
        salted_join(facts_df, lookup_df, ["g"], how, rows_per_task=20),
        collect_rows(facts_df.join(lookup_df, "g", how)),
    )
    assert_rows(
        lookup_join(facts_df, lookup_df, ["g"], how),
        collect_rows(facts_df.join(lookup_df, "g", how)),
    )


@pytest.mark.parametrize("partitions", [1, 16])
def test_salted_join_distributes_identical_rows_across_partitions(spark, partitions):
    facts_df = spark.range(0, 3200, 1, partitions).selectExpr("id div 3200 AS k")
    lookup_df = spark.range(3).selectExpr("id AS k", "id AS note")
    assert get_max_partition_size(facts_df.join(lookup_df, "k")) == 3200
    assert (
        get_max_partition_size(
            salted_join(facts_df, lookup_df, ["k"], rows_per_task=100)
        )
        <= 1000
    )


def test_salted_join_parallelizes_small_inputs_with_high_fanout(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": True,
            "spark.sql.autoBroadcastJoinThreshold": "10m",
        }
    )
    left_df, right_df = (
        spark.range(0, 300, 1, 1).selectExpr("id div 300 AS k", f"id AS {name}")
        for name in "ab"
    )
    assert (
        get_max_partition_size(
            salted_join(left_df, right_df, ["k"], rows_per_task=1_000)
        )
        < 300 * 300 / 4
    )


def test_lookup_join_splits_hot_key_with_aggregated_lookup(spark, configure):
    size_configs = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    configure(
        {f"spark.sql.adaptive.{name}": size for name, size in size_configs.items()}
    )
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": False})
    facts_df = spark.range(0, 20_000, 1, 8).selectExpr("id div 20000 AS k", "id")
    assert (
        get_max_partition_size(facts_df.join(facts_df.groupBy("k").count(), "k"))
        == 20_000
    )
    assert (
        get_max_partition_size(
            lookup_join(facts_df, facts_df.groupBy("k").count(), ["k"])
        )
        < 10_000
    )


def test_as_of_join(spark, chance):
    def random_timestamp():
        return datetime(2026, 1, 1) + timedelta(hours=6 * chance.randrange(40))

    versions = sorted({(chance.randrange(4), random_timestamp()) for _ in range(30)})
    events = [
        (
            event_id,
            chance.choice([0, 0, 1, 2, 9, None]),
            random_timestamp() if event_id % 9 else None,
        )
        for event_id in range(300)
    ]
    expected = [
        (
            event_id,
            key,
            ts,
            max(
                (
                    valid_from
                    for version_key, valid_from in versions
                    if version_key == key and ts and valid_from <= ts
                ),
                default=None,
            ),
        )
        for event_id, key, ts in events
    ]
    events_df = create_dataframe(spark, "n int, k int, at timestamp_ntz", events)
    versions_df = create_dataframe(spark, "k int, since timestamp_ntz", versions)
    assert_rows(as_of_join(events_df, versions_df, "k", "at", "since"), expected)


def test_find_roots_handles_long_chains_hubs_and_cycles(spark):
    chain = [(node, node - 1, 0, node) for node in range(1, 65)]
    hub = [(node, 64, 0, 65) for node in range(100, 160)]
    cycles = [
        (200, 200, None, None),
        (201, 202, None, None),
        (202, 203, None, None),
        (203, 201, None, None),
    ]
    expected = chain + hub + cycles + [(204, 201, None, None)]
    assert_rows(
        find_roots(
            create_dataframe(
                spark, "node int, parent int", [row[:2] for row in expected]
            )
        ),
        expected,
    )


def test_aqe_splits_skewed_parent_key(spark, configure):
    size_configs = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    configure(
        {f"spark.sql.adaptive.{name}": size for name, size in size_configs.items()}
    )
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": False})
    columns = (
        "id AS node",
        "0L AS parent",
        "0L AS reached",
        "1L AS depth",
        "false AS ended",
    )
    result_df = graph._jump_pointers(
        materialize(spark.range(1, 20_000, 1, 8).selectExpr(*columns))
    )
    assert get_max_partition_size(result_df) < 10_000


def test_connected_components_on_unordered_path_star_and_ring_edges(spark, chance):
    nodes = chance.sample(range(1000), 200)
    path = nodes[:90]
    star = nodes[90:170]
    ring = nodes[170:]
    edges = [
        *itertools.pairwise(path),
        *((node, max(star)) for node in star),
        *itertools.pairwise(ring + ring[:1]),
    ]
    edges += [(dst, src) for src, dst in edges[:20]] + [(5000, 5000), (None, 1)]
    components_df = connected_components(
        create_dataframe(spark, "node int, other int", chance.sample(edges, len(edges)))
    )
    assert_rows(
        components_df,
        [
            (node, min(component))
            for component in (path, star, ring)
            for node in component
        ],
    )


@pytest.mark.parametrize("rare_limit", [0, 6, 1000])
def test_find_nearest_sets_matches_brute_force(spark, chance, rare_limit):
    def generate_random_sets(count):
        vocabulary, weights = zip(*((f"word{rank}", 1 / rank) for rank in range(1, 41)))
        samples = (
            chance.choices(vocabulary, weights, k=chance.randrange(7))
            for _ in range(count)
        )
        return [
            (set_id, chance.choice([1, 1, 2, None]), sorted({*sample}))
            for set_id, sample in enumerate(samples)
        ]

    targets = generate_random_sets(120)
    candidates = generate_random_sets(150)
    expected = []
    for target_id, target_block, target_words in targets:
        scores = [
            (
                -len({*target_words} & {*candidate_words})
                / len({*target_words, *candidate_words}),
                candidate_id,
            )
            for candidate_id, candidate_block, candidate_words in candidates
            if target_block
            and target_block == candidate_block
            and {*target_words} & {*candidate_words}
        ]
        expected += [
            (target_id, match_id, -score, rank)
            for rank, (score, match_id) in enumerate(sorted(scores)[:3], start=1)
        ]
    input_dfs = (
        create_dataframe(spark, "id int, block int, words array<string>", rows)
        for rows in (targets, candidates)
    )
    assert_rows(find_nearest_sets(*input_dfs, 3, rare_limit), expected)
