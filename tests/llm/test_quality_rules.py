import re
from collections import Counter

import numpy as np
import pytest

from carimbo.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    RULES,
    Rule,
    assess_quality,
    estimate_accuracy,
    filter_by_rules,
    fit_label_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    prose,
    reference_split_words,
)
from tests.support.compare import assert_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_signals(text: str | None) -> tuple:
    words = reference_split_words(text)
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_signals_match_python_reference(spark):
    boundary_texts = [
        f"{prose(1, 20)} {prose(2, num_words)} {prose(1, 20)}" for num_words in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a b",
        "c a b c",
        "a a a a",
        prose(3, 49),
        prose(3, 50),
        prose(4, 100_000),
    ]
    rows = [*enumerate([*texts, *map(junk, range(4))]), (3, "one"), (None, "no key")]
    assessed_df = assess_quality(
        make_documents_df(spark, rows, "n_words", "row").coalesce(2)
    )
    assert_rows(
        assessed_df.select(*BASE_COLUMNS),
        [(doc_id, *reference_base_signals(text)) for doc_id, text in rows],
    )
    assert assessed_df.filter(
        "base_failed AND kept OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_estimation_recovers_true_accuracies():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random((40_000, 1)) < 0.7
    votes = np.where(is_good == (rng.random((40_000, 5)) < true_accuracies), GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    class_priors, estimated_accuracies = estimate_accuracy(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert class_priors[1] == pytest.approx(0.7, abs=0.03)
    assert class_priors @ estimated_accuracies == pytest.approx(
        true_accuracies, abs=0.03
    )


def test_filter_drops_junk_but_keeps_text_failing_one_rule(spark):
    unterminated_text = prose(500).replace(".\n", "\n").rstrip(".")
    clean_texts = [unterminated_text, *map(prose, range(100))]
    docs_df = make_documents_df(
        spark,
        enumerate([*clean_texts, *map(junk, range(24)), None]),
        "kept",
        "row",
        "signals",
    )
    filtered_df = filter_by_rules(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df,
        [(doc_id, text, *["theirs"] * 3) for doc_id, text in enumerate(clean_texts)],
    )


def test_random_rule_is_downweighted(spark):
    texts = [*(prose(seed, 100 + seed) for seed in range(150)), *map(junk, range(40))]
    rules = (*RULES, Rule("coin", "word_chars % 2 = 0", "true"))
    assessed_df = assess_quality(make_documents_df(spark, enumerate(texts)), rules)
    accuracies = fit_label_model(assessed_df, rules).accuracies
    assert accuracies["coin"] < 0.62 and accuracies["plain_words"] > 0.9
    assert_rows(
        assessed_df.select("doc_id", "kept"),
        [(doc_id, doc_id < 150) for doc_id in range(len(texts))],
    )


def test_filter_keeps_all_rows_of_clean_corpus(spark):
    assert (
        filter_by_rules(
            make_documents_df(
                spark, ((seed, prose(seed, 50 + seed)) for seed in range(80))
            )
        ).count()
        == 80
    )


def test_heavily_duplicated_text_failing_one_rule_is_not_classified_as_bad(spark):
    texts = [
        *map(junk, range(12)),
        *map(prose, range(100)),
        *[prose(500).replace(".\n", "\n").rstrip(".")] * 100,
    ]
    assert_rows(
        filter_by_rules(make_documents_df(spark, enumerate(texts))),
        list(enumerate(texts))[12:],
    )


def test_empty_table(spark):
    assert (
        assess_quality(make_documents_df(spark, [])).collect()
        == filter_by_rules(make_documents_df(spark, [])).collect()
        == []
    )
