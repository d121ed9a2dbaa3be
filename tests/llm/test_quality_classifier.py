import math

import numpy as np
import pyarrow as pa
import pytest

from carimbo.llm.arrays import reduce_per_row
from carimbo.llm.quality_classifier import (
    FtrlParams,
    extract_hashed_ngrams,
    train_quality_classifier,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, junk, prose
from tests.support.compare import assert_rows

LABELS_SCHEMA = "doc_id long, quality int"


def _make_text(doc_id: int) -> str:
    return prose(doc_id) if doc_id % 5 else junk(doc_id)


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(doc_id, _make_text(doc_id)) for doc_id in range(2_200)] + [
        (None, "no key"),
        (1, _make_text(1)),
        (-1, None),
    ]
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(2_100)] + [
        (None, 1),
        (2_150, None),
        (1, 1),
        (-1, 0),
        (-7, 1),
    ]
    return train_quality_classifier(
        make_documents_df(spark, rows, "quality", "label"),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_ftrl_updates_match_published_recurrence():
    ftrl = FtrlParams(0.3, 1.0, 0.05, 0.2)
    state = np.zeros((2, 4))
    rng = np.random.default_rng(0)
    grad_sums, grad_squares = [0.0] * 4, [0.0] * 4

    def compute_weight(i: int) -> float:
        soft_thresholded = math.copysign(max(abs(grad_sums[i]) - 0.05, 0), grad_sums[i])
        return -soft_thresholded / ((1.0 + math.sqrt(grad_squares[i])) / 0.3 + 0.2)

    for _ in range(50):
        features, values, label = (
            rng.permutation(4)[:2],
            rng.random(2),
            int(rng.integers(2)),
        )
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(
                        compute_weight(i) * value for i, value in zip(features, values)
                    )
                )
            )
            - label
        )
        for i, gradient in zip(features, error * values):
            grad_sums[i] += gradient - (
                math.sqrt(grad_squares[i] + gradient**2) - math.sqrt(grad_squares[i])
            ) / 0.3 * compute_weight(i)
            grad_squares[i] += gradient**2
        ftrl.learn(state, features, values, label)
    assert ftrl.weights(state) == pytest.approx([compute_weight(i) for i in range(4)])


def test_feature_vectors_have_unit_norm_excluding_bias():
    _, values, offsets = extract_hashed_ngrams(
        pa.array(["", "word", prose(1, 5_000)]), 18
    )
    assert reduce_per_row(values**2, offsets) == pytest.approx([1, 2, 2])


def test_model_is_sparse_and_classifies_unseen_documents(spark, classifier):
    doc_ids = range(5_000, 5_200)
    unseen_df = make_documents_df(
        spark, ((doc_id, _make_text(doc_id)) for doc_id in doc_ids), "score"
    )
    assert_rows(
        classifier.filter(unseen_df, 0.3).drop("text"),
        [(doc_id, "theirs") for doc_id in doc_ids if doc_id % 5],
    )
    assert 0 < np.count_nonzero(classifier.weights) < 0.2 * len(classifier.weights)


def test_long_text_is_scored_without_truncation(spark, classifier):
    text_with_junk_suffix = (
        prose(1, 2_000) + " " + " ".join(map(junk, range(0, 2_000, 4)))
    )
    assert (
        classifier.score(make_documents_df(spark, [(1, text_with_junk_suffix)]))
        .first()
        .score
        < 0.3
    )


def test_scores_edge_case_and_duplicate_rows(spark, classifier):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    scores = [
        row.score
        for row in classifier.score(make_documents_df(spark, rows, "score")).collect()
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[-1] == scores[-2]


def test_untrained_classifier_scores_one_half(spark):
    untrained = train_quality_classifier(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA), epochs=1
    )
    assert (
        untrained.score(make_documents_df(spark, [(1, prose(1))])).first().score == 0.5
    )
    assert untrained.score(make_documents_df(spark, [])).collect() == []
