import random
from itertools import combinations

import numpy as np
import pytest

from carimbo.llm import hyperminhash
from carimbo.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    reference_split_words,
)
from tests.support.compare import assert_rows


def brute_force_deduplicate(
    rows: list[tuple[int, str | None]], shingle_width: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = reference_split_words(text, lower=True)
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_width])
            for start in range(max(len(words) - shingle_width, 0) + 1)
        } - {()}
    shingle_sets = {
        doc_id: set(map(hash, shingles)) for doc_id, shingles in shingle_sets.items()
    }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        passes_size_filter = (
            100 * min(len(left), len(right))
            >= threshold_pct * max(len(left), len(right))
            > 0
        )
        if passes_size_filter and (100 + threshold_pct) * len(
            left & right
        ) >= threshold_pct * (len(left) + len(right)):
            min_label, max_label = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    ]


def _apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(rng.choice([2, 10**6]))}"
    return " ".join(words)


def _make_random_hash_sets(sizes: list[int], seed: int = 0) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    return [rng.integers(2**64, size=size, dtype=np.uint64) for size in sizes]


@pytest.mark.parametrize("union", [20, 400, 20_000])
def test_jaccard_estimates_are_unbiased_and_pairs_at_threshold_share_a_band(union):
    size = union * 9 // 10
    left, right = (
        hyperminhash.build_sketches(
            [
                np.sort(union_hashes[subset])
                for union_hashes in _make_random_hash_sets([union] * 200)
            ]
        )
        for subset in (slice(size), slice(-size, None))
    )
    assert hyperminhash.estimate_jaccard(
        left, right, size, size
    ).mean() == pytest.approx(0.8, abs=0.006)
    assert hyperminhash.may_reach_threshold(left, right, size, size, 0.8).all()
    band_width = hyperminhash.choose_band_width(0.8)
    assert (
        (
            hyperminhash.compute_band_keys(left, band_width)
            == hyperminhash.compute_band_keys(right, band_width)
        )
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize("size", [200, 5_000])
def test_disjoint_sets_collide_at_expected_rate(size):
    registers = hyperminhash.build_sketches(
        [np.sort(hashes) for hashes in _make_random_hash_sets([size] * 400)]
    )
    collisions = (
        (registers[:200, None] == registers[None, 200:]) & (registers[200:] > 0)
    ).sum(axis=2)
    assert collisions.mean() == pytest.approx(
        hyperminhash.expected_collisions(size, size), rel=0.15
    )


def test_empty_buckets_do_not_cause_band_collisions_for_short_texts():
    band_keys = hyperminhash.compute_band_keys(
        hyperminhash.build_sketches(
            [np.sort(hashes) for hashes in _make_random_hash_sets([1, 2, 5] * 30)]
        ),
        7,
    )
    assert len(np.unique(band_keys)) == band_keys.size


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"), [(3, 85, 3_000), (5, 80, 10**6)]
)
def test_groups_match_brute_force(spark, configure, width, percent, block_shingles):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(width)
    variants = [
        _apply_random_edits(prose(1, 150), rng.randint(1, 6), rng) for _ in range(150)
    ]
    edit_chain = [prose(2, 200)]
    for _ in range(25):
        edit_chain.append(_apply_random_edits(edit_chain[-1], 3, rng))
    boilerplate = [
        f"{prose(3, 100)} {prose(seed, 5 + seed % 25)}" for seed in range(100, 160)
    ]
    truncated = [
        " ".join(prose(4, 300).split()[:num_words]) for num_words in range(100, 300, 22)
    ]
    pairs = [
        _apply_random_edits(prose(seed), rng.randint(0, 3), rng)
        for seed in range(200, 240)
        for _ in range(2)
    ]
    long_texts = [
        prose(5, 30_000),
        _apply_random_edits(prose(5, 30_000), 200, rng),
        f"{prose(5, 15_000)} {prose(6, 15_000)}",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two\twords",
        *variants,
        *variants[:20] * 3,
        *edit_chain,
        *boilerplate,
        *truncated,
        *pairs,
        *long_texts,
    ]
    rows = list(zip(rng.sample(range(-500, 10**6), len(texts)), texts))
    docs_df = make_documents_df(spark, rows, "id", "clan", "kept")
    groups_df = near_duplicate_groups(
        docs_df, SimilarityConfig(width, percent / 100), block_shingles=block_shingles
    )
    assert_rows(groups_df, brute_force_deduplicate(rows, width, percent))


def test_threshold_is_inclusive_and_null_and_duplicate_keys_are_preserved(spark):
    texts = {
        num_shingles: " ".join(f"w{n}" for n in range(num_shingles + 2))
        for num_shingles in (14, 17, 20)
    }
    rows = [
        (1, texts[14]),
        (2, texts[17]),
        (3, texts[20]),
        (3, texts[20]),
        (None, texts[20]),
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(3, 0.85)
    )
    assert_rows(
        groups_df,
        [
            (1, 14, 1, True),
            (2, 17, 2, True),
            *[(3, 20, 2, False)] * 2,
            (None, 20, None, True),
        ],
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    retained_rows = [
        (1, prose(1)),
        (4, prose(2)),
        (5, None),
        (6, None),
        (None, prose(1)),
    ]
    duplicate_rows = [
        (1, prose(1)),
        (2, prose(1).upper().replace("ÇÃ", "çã")),
        (3, prose(1) + " more"),
    ]
    docs_df = make_documents_df(
        spark, retained_rows + duplicate_rows, "id", "row", "component"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df, [(*row, *["theirs"] * 3) for row in retained_rows])


def test_skips_aggregation_when_keys_are_unique(spark):
    docs_df = make_documents_df(
        spark, [(1, prose(1)), (2, prose(1)), (3, prose(2))]
    ).withColumnRenamed("doc_id", "kept")
    deduplicated_df = drop_near_duplicates(docs_df, key="kept")
    assert_rows(deduplicated_df, [(1, prose(1)), (3, prose(2))])
    assert (
        "Aggregate"
        not in deduplicated_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
