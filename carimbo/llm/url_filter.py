"""URL filtering with native Spark expressions: apply explicit rules, and fall back to a model if none matches.

The model is a logistic regression on hashed character n-grams of the host and of the path.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    inline,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from carimbo.llm.draws import bounded_sample
from carimbo.llm.literals import array_literal
from carimbo.session import unless_set

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)
MAX_EXAMPLES = 20_000
# Weights are rounded because they are a literal in every query plan, which Spark prints and retains several times.
WEIGHT_DECIMALS = 3
_SHORT_PLAN_SETTINGS = {"spark.sql.maxPlanStringLength": "20000"}

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket, followed by the bias term."""

    weights: Sequence[float]

    def probability(self, features: Column) -> Column:
        """Return the probability that a URL with these features should be blocked."""
        weights = array_literal(
            [round(weight, WEIGHT_DECIMALS) for weight in self.weights], "array<double>"
        )
        margin = aggregate(
            features,
            lit(0.0),
            lambda acc, feature: acc + weights[feature.bucket] * feature.value,
        )
        return 1 / (1 + exp(-margin))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule``, the model's ``block_score`` and the ``verdict``.

    A matching rule sets the verdict. Otherwise it is ``block`` if the score exceeds the threshold. Ties on rule
    length prefer the longer host, then ``block``. A null URL, or one without ``://``, has an empty host and path
    and is scored as usual. Requires no shuffle and preserves all rows, including duplicates. Empty input gives
    empty output. Existing columns with any of the five names are overwritten.
    """
    host, path = col("host"), col("path")
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    )
    rule_names = (when(rule.fits(host, path), rule.name) for rule in ranked_rules)
    rule_verdicts = (
        when(col("rule") == rule.name, rule.verdict) for rule in ranked_rules
    )
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns({"host": url_host(url_col), "path": url_path(url_col)})
        .withColumn("rule", coalesce(*rule_names, lit(None).cast("string")))
        .withColumn(
            "block_score",
            model.probability(url_features(host, path, len(model.weights) - 1)),
        )
        .withColumn("verdict", coalesce(*rule_verdicts, model_verdict))
    )


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_buckets: int = 1 << 15,
    num_steps: int = 25,
    l2: float = 1e-4,
    url_col: str = "url",
    label_col: str = "blocked",
) -> UrlModel:
    """Train a model on URLs with boolean labels, using gradient descent with Nesterov momentum.

    Samples at most ``max_examples`` distinct rows by URL hash and uses balanced class weights. Each step runs one
    aggregation that returns the gradient per bucket. Rows with a null URL or label are dropped. With no training
    examples, the model scores every URL 0.5. Other columns are not read.
    """
    df = (
        labelled_urls.select(
            col(url_col).alias("url"), col(label_col).cast("int").alias("label")
        )
        .dropna()
        .distinct()
    )
    features = url_features(url_host("url"), url_path("url"), num_buckets)
    # The sample fits in a single partition, which avoids a shuffle at every step.
    sampled = bounded_sample(df, "url", max_examples).coalesce(1)
    examples = sampled.select("label", features.alias("features")).persist()
    try:
        class_counts = dict(examples.groupBy("label").count().collect())
        weights = lookahead = [0.0] * (num_buckets + 1)
        for step in range(num_steps if class_counts else 0):
            grad = _compute_gradient(examples, UrlModel(lookahead), class_counts)
            # Feature vectors have a squared L2 norm of about 3, so learning rates up to 4/3 are stable for any data.
            updated = [
                weight - 4 / 3 * (grad.get(bucket, 0.0) + l2 * weight)
                for bucket, weight in enumerate(lookahead)
            ]
            weights, lookahead = updated, [
                new + step / (step + 3) * (new - old)
                for new, old in zip(updated, weights)
            ]
    finally:
        examples.unpersist()
    return UrlModel(weights)


def url_host(url: Column | str) -> Column:
    """Extract the host, from after the first ``://`` up to ``/``, ``?``, ``#`` or the end, lowercasing A-Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from after the host up to ``?``, ``#`` or the end."""
    return _extract_url_part(url, 2)


def url_features(host: Column, path: Column, num_buckets: int) -> Column:
    """Build an array of ``(bucket, value)`` features. Host and path each have unit L2 norm, and the bias is last."""
    bias = struct(lit(num_buckets).alias("bucket"), lit(1.0).alias("value"))
    return concat(
        _hash_ngrams(host, "host", num_buckets),
        _hash_ngrams(path, "path", num_buckets),
        array(bias),
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)


def _hash_ngrams(url_part: Column, field: str, num_buckets: int) -> Column:
    padded = concat(lit("^"), url_part, lit("$"))
    # A regex lookahead finds overlapping n-grams in linear time, whereas substring rescans from the start for each.
    ngrams = concat(
        *(
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))."), 1)
            for size in GRAM_SIZES
        )
    )

    def to_features(terms: Column) -> Column:
        value = (1 / sqrt(F.size(terms))).alias("value")
        return transform(
            terms,
            lambda ngram: struct(
                _hash_to_bucket(field, ngram, num_buckets).alias("bucket"), value
            ),
        )

    # Bind the n-grams to a lambda argument so that they are evaluated only once.
    return transform(array(ngrams), to_features)[0]


def _hash_to_bucket(field: str, ngram: Column, num_buckets: int) -> Column:
    return pmod(F.hash(lit(field), ngram), lit(num_buckets))


def _compute_gradient(
    examples: DataFrame, model: UrlModel, class_counts: dict[int, int]
) -> dict[int, float]:
    class_weights = [
        1 / (len(class_counts) * class_counts.get(label, 1)) for label in (0, 1)
    ]
    error = (model.probability(col("features")) - col("label")) * lit(class_weights)[
        col("label")
    ]
    terms = examples.select(error.alias("error"), "features").select(
        "error", inline("features")
    )
    with unless_set(examples.sparkSession, _SHORT_PLAN_SETTINGS):
        return dict(
            terms.groupBy("bucket").agg(F.sum(col("error") * col("value"))).collect()
        )
