"""Quality filtering by weak supervision: rules vote or abstain, and their accuracies are estimated from the corpus.

Each document has a latent class, good or bad, and votes are conditionally independent given that class (Dawid and
Skene, 1979). Expectation maximization estimates each rule's per-class accuracy without labels. Documents are then
scored by their posterior probability of being good, so one rule's false positive does not reject a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit, struct, when

from carimbo.llm.text_signals import SIGNALS, text_signals
from carimbo.sources.scratch import materialize

BAD, GOOD, ABSTAIN = range(3)


class Rule(NamedTuple):
    """A labelling function defined by two SQL predicates on the text signals. Abstains if neither matches."""

    name: str
    bad: str
    good: str = "false"
    min_words: int = 20

    def vote(self) -> Column:
        has_min_words = col("n_words") >= self.min_words
        return (
            when(has_min_words & expr(self.bad), BAD)
            .when(has_min_words & expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule(
        "letter_words",
        "n_letter_words < 0.7 * n_words",
        "n_letter_words > 0.9 * n_words",
    ),
    Rule(
        "plain_words", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.8 * n_words"
    ),
    Rule("capitals", "n_upper_words > 0.5 * n_words", "n_upper_words < 0.1 * n_words"),
    Rule("echoes", "n_echo_words > 0.2 * n_words", "n_echo_words < 0.08 * n_words"),
    Rule("top_word", "n_top_word > 0.3 * n_words", "n_top_word < 0.15 * n_words"),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0"),
    Rule(
        "sentence_ends",
        "n_closed_lines < 0.2 * n_lines",
        "n_closed_lines > 0.7 * n_lines",
    ),
)

# Reject documents that are too short for reliable votes or consist mostly of repeated text.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Prior accuracy of a non-abstaining rule on bad and good documents, respectively.
# The prior is weighted as PRIOR_SHARE of the corpus, so that a clean corpus is not forced into two classes.
PRIOR_ACCURACY = (0.5, 0.98)
PRIOR_SHARE = 0.005
# The driver collects one count per vote pattern, so at most 3 ** MAX_RULES rows.
MAX_RULES = 13


@dataclass(frozen=True)
class LabelModel:
    """Fitted class priors (``shares``) and ``accuracy[class, rule]``, the probability that a vote is correct."""

    rules: Sequence[Rule]
    shares: np.ndarray
    accuracy: np.ndarray

    @property
    def accuracies(self) -> dict[str, float]:
        """Each rule's overall accuracy, weighted by the class priors."""
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (self.shares @ self.accuracy).tolist(),
            )
        )

    def quality(self) -> Column:
        """Return the posterior probability that a document is good, given its text signals."""
        log_odds = lit(float(np.log(self.shares[GOOD] / self.shares[BAD])))
        for rule, vote_log_odds in zip(
            self.rules, _compute_vote_log_odds(self.accuracy).tolist()
        ):
            log_odds += lit(vote_log_odds)[rule.vote()]
        return 1 / (1 + exp(-log_odds))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Fit a label model on all documents and score each full text, scanning the texts once.

    Returns one row per input row: the key, the text signals, ``base_failed``, the posterior ``quality`` and ``kept``,
    which is true if the base check passes and the quality is at least ``threshold``. Null or empty text has no words
    and fails the base check. Duplicate rows and null keys are preserved. Empty input returns no rows. Other columns
    are not read.
    """
    signals = materialize(_with_signals(docs, col(key), text))
    return _apply_label_model(
        signals, fit_label_model(signals, rules), threshold
    ).withColumnRenamed("row", key)


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns regardless of their names.

    Signals are computed twice, for fitting and for filtering, which is cheaper than shuffling the texts to join
    them with their scores.
    """
    model = fit_label_model(_with_signals(docs, lit(0), text), rules)
    return (
        _apply_label_model(_with_signals(docs, struct("*"), text), model, threshold)
        .filter("kept")
        .select("row.*")
    )


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from all rows.

    Rows with identical signals are deduplicated, so that frequently duplicated texts do not bias the estimate.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"between 1 and {MAX_RULES} rules are needed, not {len(rules)}"
        )
    votes = (rule.vote().alias(f"vote_{index}") for index, rule in enumerate(rules))
    *patterns, counts = map(
        np.asarray,
        signals.select(*SIGNALS).distinct().groupBy(*votes).count().toArrow().columns,
    )
    return LabelModel(rules, *estimate_accuracy(np.stack(patterns, axis=1), counts))


def estimate_accuracy(
    patterns: np.ndarray,
    counts: np.ndarray,
    max_iterations: int = 500,
    tolerance: float = 1e-9,
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation maximization on vote pattern counts. Return a label model's ``shares`` and ``accuracy``."""
    weights = counts / max(counts.sum(), 1)
    prior = np.array(PRIOR_ACCURACY)[:, None]
    class_priors = np.array([0.5, 0.5])
    accuracy = prior.repeat(patterns.shape[1], axis=1)
    for _ in range(max_iterations):
        vote_log_odds = _compute_vote_log_odds(accuracy)[
            np.arange(patterns.shape[1]), patterns
        ].sum(axis=1)
        p_good = class_priors[GOOD] / (
            class_priors[GOOD] + class_priors[BAD] * np.exp(-vote_log_odds)
        )
        posterior_mass = np.stack([1 - p_good, p_good]) * weights
        correct = np.stack(
            [posterior_mass[label] @ (patterns == label) for label in (BAD, GOOD)]
        )
        previous = accuracy
        accuracy = (correct + PRIOR_SHARE * prior) / (
            posterior_mass @ (patterns != ABSTAIN) + PRIOR_SHARE
        )
        class_priors = (posterior_mass.sum(axis=1) + PRIOR_SHARE) / (
            weights.sum() + 2 * PRIOR_SHARE
        )
        if np.abs(accuracy - previous).max() < tolerance:
            break
    return class_priors, accuracy


def _compute_vote_log_odds(accuracy: np.ndarray) -> np.ndarray:
    """Return each ``[rule, vote]`` contribution to the log odds that a document is good. Abstentions contribute 0."""
    bad_acc, good_acc = accuracy
    return np.log(
        np.stack(
            [(1 - good_acc) / bad_acc, good_acc / (1 - bad_acc), np.ones_like(bad_acc)],
            axis=1,
        )
    )


def _with_signals(docs: DataFrame, passthrough: Column, text: str) -> DataFrame:
    return docs.select(
        passthrough.alias("row"), text_signals(text).alias("signals")
    ).select("row", "signals.*")


def _apply_label_model(
    signals: DataFrame, model: LabelModel, threshold: float
) -> DataFrame:
    scored = signals.select(
        "row",
        *SIGNALS,
        expr(BASE_FAILURE_CONDITION).alias("base_failed"),
        model.quality().alias("quality"),
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )
