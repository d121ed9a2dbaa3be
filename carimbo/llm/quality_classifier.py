"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularized-leader.

Uses FTRL-Proximal updates (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). Training runs on
shards of the examples in parallel, and their optimizer states are averaged after each epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from carimbo.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    reduce_per_row,
    split_by_offsets,
)
from carimbo.llm.draws import bounded_sample
from carimbo.llm.text_signals import flag_consecutive_repeats
from carimbo.llm.texts import (
    hash_strings,
    map_texts,
    split_words,
    iter_text_slices,
    sanitize_text,
    hash_windows,
)

MAX_EXAMPLES = 20_000
EXAMPLES_PER_SHARD = 1_000


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute weights from a two-row optimizer state: adjusted gradient sums and squared gradient sums."""
        grad_sums, sq_grad_sums = state
        soft_thresholded = np.sign(grad_sums) * np.maximum(
            np.abs(grad_sums) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update the optimizer state in place with one training example."""
        feature_state = state[:, features]
        weights = self.weights(feature_state)
        sq_grad_sums = feature_state[1]
        gradient = (_sigmoid(weights @ values) - label) * values
        new_sq_grad_sums = sq_grad_sums + gradient**2
        state[0, features] += (
            gradient
            - (np.sqrt(new_sq_grad_sums) - np.sqrt(sq_grad_sums)) / self.alpha * weights
        )
        state[1, features] = new_sq_grad_sums


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model with one weight for each of the ``2 ** bits`` hashed features, followed by the bias."""

    bits: int
    weights: np.ndarray

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``score`` column: the predicted probability that the full text has label 1.

        Preserves all rows and needs no shuffle. Null or empty text is scored using only the bias.
        """
        return docs.withColumn("score", self._probability(docs.sparkSession, text))

    def filter(
        self, docs: DataFrame, threshold: float, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        return docs.filter(self._probability(docs.sparkSession, text) >= threshold)

    def _probability(self, spark: SparkSession, text: str) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            features, values, offsets = extract_hashed_ngrams(
                texts, broadcast_model.value.bits
            )
            return pa.array(
                _sigmoid(
                    reduce_per_row(
                        broadcast_model.value.weights[features] * values, offsets
                    )
                )
            )

        return map_texts(text, predict_probabilities, "double")


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    epochs: int = 4,
    bits: int = 18,
    ftrl: FtrlParams = FtrlParams(),
    key: str = "doc_id",
    text: str = "text",
) -> QualityClassifier:
    """Train a classifier to predict the 0/1 ``labels`` using only the text of ``docs``.

    Samples at most ``max_examples`` labelled documents by key hash and broadcasts their keys. Rows with a null key
    or label are ignored, and multiple labels for one key are averaged. Null text is treated as empty. With no
    training examples, every text scores 0.5. Other columns are not read.
    """
    texts = docs.select(col(key).alias("key"), sanitize_text(text).alias("text"))
    valid_labels = labels.select(
        col(key).alias("key"), col(label).cast("double").alias("label")
    ).dropna()
    labelled = (
        valid_labels.groupBy("key")
        .agg(avg("label").alias("label"))
        .join(texts.select("key").distinct(), "key")
    )
    sampled_labels = bounded_sample(labelled, "key", max_examples)
    num_shards = sampled_labels.count() // EXAMPLES_PER_SHARD + 1
    examples = (
        texts.join(broadcast(sampled_labels), "key")
        .repartition(num_shards, "key")
        .persist()
    )
    state = np.zeros((2, (1 << bits) + 1))
    try:
        for epoch in range(epochs):
            in_random_order = examples.sortWithinPartitions(xxhash64(lit(epoch), "key"))
            state = _run_epoch(
                in_random_order.select("text", "label"), state, bits, ftrl
            )
    finally:
        examples.unpersist()
    return QualityClassifier(bits, ftrl.weights(state))


def extract_hashed_ngrams(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert texts to sparse vectors in CSR format: feature indices, values and row offsets.

    Features are word unigrams, word bigrams and word-shape bigrams; the shapes generalize to unseen words and
    languages. Each value is the square root of the n-gram's relative frequency, so the n-gram vector has unit
    L2 norm regardless of text length. Feature ``2 ** bits`` is the constant bias term.
    """
    words = split_words(texts)
    word_hashes = hash_strings(words.distinct)[words.codes]
    shapes = _get_word_shapes(words.distinct).dictionary_encode()
    shape_hashes = hash_strings(shapes.dictionary)[np.asarray(shapes.indices)][
        words.codes
    ] + flag_consecutive_repeats(words)
    row_indices = np.arange(len(texts))
    bias_index = 1 << bits
    row_feature_pairs = [(row_indices << 32) | bias_index]
    for hashes, ngram_size in ((word_hashes, 1), (word_hashes, 2), (shape_hashes, 2)):
        ngrams, offsets = hash_windows(hashes, words.offsets, ngram_size)
        row_feature_pairs.append(
            (offsets_to_row_indices(offsets) << 32)
            | (ngrams >> np.uint64(64 - bits)).view(np.int64)
        )
    unique_pairs, counts = np.unique(
        np.concatenate(row_feature_pairs), return_counts=True
    )
    features = unique_pairs & 0xFFFFFFFF
    offsets = np.searchsorted(unique_pairs, np.arange(len(texts) + 1) << 32)
    totals = np.repeat(
        np.maximum(reduce_per_row(counts, offsets) - 1, 1), np.diff(offsets)
    )
    return (
        features,
        np.where(features == bias_index, 1.0, np.sqrt(counts / totals)),
        offsets,
    )


def _get_word_shapes(words: pa.Array) -> pa.Array:
    """Collapse runs of uppercase letters, other letters or digits to ``A``, ``a`` or ``0``, e.g. ``Aa,`` or ``0.0%``."""
    byte_classes = np.arange(256, dtype=np.uint8)
    for first, last in ("AZ", "az", "09"):
        byte_classes[ord(first) : ord(last) + 1] = ord(first)
    byte_classes[0x80:] = ord("a")
    # The lookup table only distinguishes ASCII bytes, so detect non-ASCII uppercase by testing the whole word.
    data, offsets = get_bytes_and_offsets(words)
    shapes = byte_classes[data]
    shapes[
        np.repeat(np.asarray(pc.utf8_is_upper(words)), np.diff(offsets))
        & (data >= 0x80)
    ] = ord("A")
    is_run_start = np.ones(len(shapes), bool)
    is_run_start[1:] = shapes[1:] != shapes[:-1]
    is_run_start[offsets[:-1]] = True
    return to_binary_array(
        shapes[is_run_start], lengths_to_offsets(reduce_per_row(is_run_start, offsets))
    )


def _run_epoch(
    examples: DataFrame, state: np.ndarray, bits: int, ftrl: FtrlParams
) -> np.ndarray:
    """Train each partition from the same state, then average each feature over the partitions that updated it.

    The collected result is bounded: the example limit caps the partition count, and each partition returns at most
    12 bytes per feature.
    """
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                features, values, offsets = extract_hashed_ngrams(
                    batch["text"][row_slice], bits
                )
                labels = batch["label"][row_slice].to_pylist()
                for example in zip(
                    split_by_offsets(features, offsets),
                    split_by_offsets(values, offsets),
                    labels,
                ):
                    ftrl.learn(local_state, *example)
        delta = (local_state - broadcast_state.value).astype(np.float32)
        updated = np.flatnonzero(delta.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            {
                "feature": updated,
                "sums": delta[0, updated],
                "squares": delta[1, updated],
            }
        )

    updates = examples.mapInArrow(
        train_partition, "feature int, sums float, squares float"
    ).toArrow()
    delta_sums, partition_counts = np.zeros_like(state), np.zeros(state.shape[1])
    for batch in updates.to_batches():
        features, *delta = map(np.asarray, batch.columns)
        delta_sums += [
            np.bincount(features, row, len(partition_counts)) for row in delta
        ]
        partition_counts += np.bincount(features, minlength=len(partition_counts))
    return state + delta_sums / np.maximum(partition_counts, 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))
