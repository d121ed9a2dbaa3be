import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from carimbo.llm.language_model import score_documents
from carimbo.llm.lattice import Lattice, UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOY_PIECES,
    make_documents_df,
    prose,
    enumerate_segmentations,
    reference_split_words,
)
from tests.support.compare import assert_rows


def _compute_segmentation_weights(word: str) -> dict[tuple[str, ...], float]:
    return {
        pieces: math.exp(sum(map(TOY_PIECES.get, pieces)))
        for pieces in enumerate_segmentations(word, TOY_PIECES)
    }


def test_lattice_matches_brute_force_enumeration(toy_vocabulary):
    words = ["▁abab", "a", "▁aébaé", "▁b", "bababa"]
    word_counts = [1, 2, 3, 4, 5]
    spans = pa.array([word.replace("▁", " ") for word in words])
    lattice = Lattice(
        spans, UnigramModel(toy_vocabulary, toy_vocabulary.log_probabilities)
    )
    assert np.exp(lattice.log_marginals) == pytest.approx(
        [sum(_compute_segmentation_weights(word).values()) for word in words], rel=1e-5
    )
    expected_counts = np.zeros(len(toy_vocabulary))
    for weights, occurrences in zip(
        map(_compute_segmentation_weights, words), word_counts
    ):
        for pieces, weight in weights.items():
            ids = toy_vocabulary.processor.piece_to_id(list(pieces))
            np.add.at(
                expected_counts, ids, occurrences * weight / sum(weights.values())
            )
    assert lattice.expected_counts(np.array(word_counts)) == pytest.approx(
        expected_counts, rel=1e-5
    )


def test_document_score_marginalizes_over_segmentations(spark, toy_vocabulary):
    scores_df = score_documents(
        make_documents_df(spark, [(1, "ABa\tab"), (2, None)]),
        toy_vocabulary,
        lit(True),
        passes=0,
    )
    eos_prob = (2 + 1) / (4 + 2)
    expected = [
        sum(_compute_segmentation_weights("▁aba▁ab").values())
        * (1 - eos_prob) ** 2
        * eos_prob,
        eos_prob,
    ]
    assert [
        10**row.score for row in scores_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("common_words", [0, 20, 10**5])
def test_baseline_is_exact_for_any_broadcast_size(spark, vocabulary, common_words):
    distinct_rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(0, 20_000), *map(prose, range(20))]),
        (None, "no key"),
        (4, "one more"),
    ]
    rows = distinct_rows + distinct_rows[-5:]
    tokenized_docs = [
        (doc_id, [*reference_split_words(text, lower=True), " end"])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if (doc_id or 0) % 3
        for token in tokens
    )

    def baseline_log_prob(token: str) -> float:
        return math.log10(
            (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
        )

    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(map(baseline_log_prob, tokens)),
        )
        for doc_id, tokens in tokenized_docs
    ]
    docs_df = make_documents_df(spark, rows, "word", "score", "key", "draw")
    scores_df = score_documents(
        docs_df, vocabulary, col("doc_id") % 3 > 0, passes=0, common_words=common_words
    )
    assert_rows(scores_df.filter("score < 0 AND score > -1e9").drop("score"), expected)


def test_training_improves_held_out_score_without_leakage(spark, vocabulary):
    training_rows = list(enumerate(map(prose, range(60)), 2))

    def score_held_out(held_out: list[str], passes: int) -> list[float]:
        docs_df = make_documents_df(
            spark, [*enumerate(held_out), *training_rows]
        ).coalesce(2)
        scores_df = score_documents(docs_df, vocabulary, col("doc_id") > 1, passes)
        return [
            row.score
            for row in scores_df.filter("doc_id < 2").orderBy("doc_id").collect()
        ]

    fluent_score, reversed_score = score_held_out([prose(99), prose(99)[::-1]], 2)
    assert (
        fluent_score > 0.6 * score_held_out([prose(99)], 0)[0]
        and fluent_score > 0.6 * reversed_score
    )
    assert score_held_out([prose(99)], 2) == pytest.approx([fluent_score])


def test_empty_training_set_and_empty_table(spark, vocabulary):
    scores_df = score_documents(
        make_documents_df(spark, [(1, "a b")]), vocabulary, lit(False)
    )
    assert_rows(scores_df.drop("score"), [(1, 3, 0, 0, 0.0)])
    assert (
        score_documents(make_documents_df(spark, []), vocabulary, lit(True)).collect()
        == []
    )
