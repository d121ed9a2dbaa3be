import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carimbo.llm.lattice import UnigramModel
from carimbo.llm.subword_sampling import (
    Decoder,
    GumbelSearch,
    decode_ids,
    sample_segmentations,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOY_PIECES,
    make_documents_df,
    prose,
    enumerate_segmentations,
)
from tests.support.compare import assert_rows, collect_rows

TOY_TEXT = "aba ab"
NUM_DRAWS = 8_000


@pytest.fixture(scope="module")
def exact(toy_vocabulary) -> dict[tuple[int, ...], float]:
    """Return the exact probability of each segmentation of ``TOY_TEXT``, keyed by its token IDs."""
    weights = {
        tuple(map(toy_vocabulary.processor.piece_to_id, pieces)): math.exp(
            sum(map(TOY_PIECES.get, pieces))
        )
        for pieces in enumerate_segmentations(
            f" {TOY_TEXT}".replace(" ", "▁"), TOY_PIECES
        )
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


@pytest.fixture(scope="module")
def draws(toy_vocabulary):
    return _search(toy_vocabulary, [TOY_TEXT] * NUM_DRAWS, 3)


@pytest.fixture(scope="module")
def decoder(vocabulary):
    return Decoder(vocabulary)


def _search(vocabulary, texts, num_samples):
    seeds = np.random.default_rng(0).integers(2**64, size=len(texts), dtype=np.uint64)
    search = GumbelSearch(
        pa.array(texts),
        seeds,
        UnigramModel(vocabulary, vocabulary.log_probabilities),
        num_samples,
    )
    return [search.top(row) for row in range(len(texts))]


def test_draws_follow_sampling_without_replacement(exact, draws):
    ordering_probs = {(): 1.0}
    for rank in range(3):
        ordering_probs = {
            (*ordering, ids): prob * exact[ids] / (1 - sum(map(exact.get, ordering)))
            for ordering, prob in ordering_probs.items()
            for ids in exact
            if ids not in ordering
        }
        observed = Counter(tuple(samples[rank].ids) for samples in draws)
        for ids in exact:
            expected = NUM_DRAWS * sum(
                prob for ordering, prob in ordering_probs.items() if ordering[-1] == ids
            )
            assert abs(observed[ids] - expected) < 4.5 * math.sqrt(expected) + 2


def test_inclusion_weights_give_unbiased_means(exact, draws):
    estimates = [
        sum(math.exp(s.log_probability - s.log_inclusion) * len(s.ids) for s in samples)
        for samples in draws
    ]
    assert np.mean(estimates) == pytest.approx(
        sum(prob * len(ids) for ids, prob in exact.items()), rel=0.02
    )


def test_sample_size_above_population_returns_each_segmentation_once(
    toy_vocabulary, exact
):
    for samples in _search(toy_vocabulary, [TOY_TEXT] * 20, len(exact) + 5):
        assert len(samples) == len(exact)
        assert {
            tuple(s.ids): math.exp(s.log_probability) for s in samples
        } == pytest.approx(exact, rel=1e-5)
        assert [s.perturbed_score for s in samples] == sorted(
            (s.perturbed_score for s in samples), reverse=True
        )
        assert all(s.log_inclusion == 0 for s in samples)


def test_consecutive_unknown_characters_map_to_one_id_without_byte_fallback(
    toy_vocabulary,
):
    assert _search(toy_vocabulary, ["b漢字b"], 1)[0][
        0
    ].ids.tolist() == toy_vocabulary.processor.encode("b漢字b")


def test_samples_round_trip_and_are_deterministic_per_key(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, prose(1, 40_000), prose(2), prose(2)]
    docs_df = make_documents_df(spark, enumerate(texts), "seed", "ids", "key")
    samples = collect_rows(sample_segmentations(docs_df, vocabulary, samples=3))
    assert all(row["lossless"] and row["log_inclusion"] <= 0 for row in samples)
    assert all(
        vocabulary.processor.decode(row["ids"]) == (texts[row["doc_id"]] or "")
        for row in samples
    )
    distinct_by_doc = [
        {tuple(row["ids"]) for row in samples if row["doc_id"] == doc_id}
        for doc_id in range(len(texts))
    ]
    assert distinct_by_doc[0] == distinct_by_doc[1] == {()}
    assert [len(segmentations) for segmentations in distinct_by_doc[-4:]] == [
        3
    ] * 4 and not distinct_by_doc[-1] & distinct_by_doc[-2]
    assert len(samples) == sum(map(len, distinct_by_doc))
    assert_rows(
        sample_segmentations(docs_df.repartition(3), vocabulary, samples=3), samples
    )


def test_handles_duplicate_rows_null_keys_and_literal_whitespace_marker(
    spark, vocabulary
):
    samples = sample_segmentations(
        make_documents_df(spark, [(None, "a▁mark")] * 2), vocabulary, samples=1
    ).collect()
    assert len(samples) == 2 and samples[0] == samples[1] and not samples[0].lossless


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 300) | st.sampled_from([35, 28705]) | st.integers(0, 31_999),
            max_size=6,
        )
    )
)
def test_decoding_matches_sentencepiece_on_any_ids(vocabulary, decoder, id_lists):
    decoded = decoder.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [vocabulary.processor.decode(ids) for ids in id_lists]


def test_null_and_out_of_range_ids_decode_to_null(spark, vocabulary):
    id_lists = [
        vocabulary.processor.encode("olá\n"),
        [],
        None,
        [264, None],
        [32_000],
        [-1],
    ]
    ids_df = spark.createDataFrame(
        [(*row, "theirs") for row in enumerate(id_lists)],
        "n int, ids array<long>, text string",
    )
    assert_rows(
        decode_ids(ids_df, vocabulary).drop("ids"),
        enumerate(["olá\n", "", None, None, None, None]),
    )


def test_empty_table(spark, vocabulary):
    assert (
        decode_ids(
            sample_segmentations(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
