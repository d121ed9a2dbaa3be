"""Language model scoring: a text's probability marginalized over all of its subword segmentations.

A text is tokenized into ASCII-lowercased words followed by one end token. Pieces never cross word boundaries, so a
text's marginal is the product of its words' marginals, and each distinct word's lattice is evaluated only once.
A smoothed word unigram model trained on the same texts provides a baseline score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log10,
    log2,
    octet_length,
)

from carimbo.llm.arrays import offsets_to_row_indices
from carimbo.llm.draws import with_unique_random_draws
from carimbo.llm.lattice import Lattice, UnigramModel
from carimbo.llm.texts import map_texts, split_words, iter_text_slices, sanitize_text
from carimbo.llm.vocabulary import Vocabulary
from carimbo.sources.scratch import materialize

SMOOTHING = 0.1
# Broadcast at most this many of the most frequent words, each up to MAX_COMMON_WORD_BYTES long (under 25 MB in total).
# All other words are joined, so these limits affect the query plan but never the scores.
MAX_COMMON_WORDS = 1 << 18
MAX_COMMON_WORD_BYTES = 64

_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class TrainingStats:
    """Text and token counts of the training set. Token counts include end tokens."""

    texts: int
    tokens: int
    distinct_tokens: int

    def baseline(self, count: Column) -> Column:
        """Return the baseline log10 probability of a token seen ``count`` times in training."""
        return log10(
            (count + SMOOTHING) / (self.tokens + SMOOTHING * (self.distinct_tokens + 1))
        )

    @property
    def end_probability(self) -> float:
        return (self.texts + 1) / (self.tokens + 2)


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    passes: int = 3,
    key: str = "doc_id",
    text: str = "text",
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Train on all rows where ``is_training`` is true, then score the full text of every document.

    Returns the key, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the log10
    probabilities ``base_score`` and ``score``. Piece scores are initialized from the vocabulary and re-estimated in
    ``passes`` iterations of expectation maximization; 0 leaves them unchanged. The set of pieces is fixed.

    A null or empty text consists of only the end token. A null ``is_training`` is treated as false, and with no
    training rows the vocabulary's scores are used as is. Rows with duplicate or null keys, including identical rows,
    each count in training and each produce an output row. Empty input returns no rows. Other columns are not read.
    """
    texts = docs.select(
        col(key).alias("key"),
        sanitize_text(text).alias("text"),
        coalesce(is_training, lit(False)).alias("trains"),
    )
    word_counts = materialize(_count_words(texts))
    stats = _compute_training_stats(word_counts, texts.filter("trains").count())
    model = fit_piece_scores(word_counts, vocabulary, passes)
    word_scores = word_counts.select(
        "word",
        "occurrences",
        (col("trained") > 0).cast("double").alias("n_known"),
        stats.baseline(col("trained")).alias("base_score"),
        (
            _log10_marginal(word_counts, model) + math.log10(1 - stats.end_probability)
        ).alias("score"),
    )
    return _sum_scores_by_text(texts, materialize(word_scores), common_words).select(
        col("key").alias(key),
        (col("n_words") + 1).alias("n_tokens"),
        (F.round("n_known").cast("long") + int(stats.texts > 0)).alias("n_known"),
        lit(stats.tokens).cast("long").alias("train_tokens"),
        (col("base_score") + stats.baseline(lit(stats.texts))).alias("base_score"),
        (col("score") + math.log10(stats.end_probability)).alias("score"),
    )


def fit_piece_scores(
    word_counts: DataFrame, vocabulary: Vocabulary, passes: int
) -> UnigramModel:
    """Re-estimate piece probabilities from ``(word, trained)`` counts. Only one sum per piece is collected."""
    spark = word_counts.sparkSession
    training_words = word_counts.filter("trained > 0").select("word", "trained")
    model = UnigramModel(vocabulary, vocabulary.log_probabilities)
    for _ in range(passes):
        broadcast_model = spark.sparkContext.broadcast(model)

        def compute_expected_counts(
            batches: Iterator[pa.RecordBatch], broadcast_model=broadcast_model
        ) -> Iterator[pa.RecordBatch]:
            piece_counts = np.zeros(len(broadcast_model.value.scores))
            for batch in batches:
                for rows in iter_text_slices(batch["word"]):
                    spans = broadcast_model.value.vocabulary.spans(batch["word"][rows])
                    occurrences = np.bincount(
                        spans.codes,
                        np.repeat(np.asarray(batch["trained"][rows]), spans.counts),
                    )
                    piece_counts += Lattice(
                        spans.distinct, broadcast_model.value
                    ).expected_counts(occurrences)
            yield pa.record_batch(
                {
                    "piece": np.flatnonzero(piece_counts),
                    "uses": piece_counts[piece_counts != 0],
                }
            )

        totals_df = (
            training_words.mapInArrow(
                compute_expected_counts, "piece long, uses double"
            )
            .groupBy("piece")
            .agg(F.sum("uses").alias("uses"))
        )
        totals = totals_df.toArrow()
        if not totals.num_rows:
            break
        counts = (
            np.bincount(
                np.asarray(totals["piece"]), np.asarray(totals["uses"]), len(vocabulary)
            )
            + SMOOTHING
        )
        model = UnigramModel(vocabulary, np.log(counts / counts.sum()))
    return model


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each distinct ``word`` across all texts (``occurrences``) and across training texts (``trained``)."""

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                words = split_words(batch["text"][rows], lower=True)
                in_training = np.repeat(np.asarray(batch["trains"][rows]), words.counts)
                training_counts = np.bincount(
                    words.codes[in_training], minlength=len(words.distinct)
                )
                yield pa.record_batch(
                    {
                        "word": words.distinct,
                        "seen": np.bincount(words.codes),
                        "trained": training_counts,
                    }
                )

    counts = texts.select("text", "trains").mapInArrow(
        count_batch_words, "word string, seen long, trained long"
    )
    return counts.groupBy("word").agg(
        F.sum("seen").alias("occurrences"), F.sum("trained").alias("trained")
    )


def _compute_training_stats(word_counts: DataFrame, n_texts: int) -> TrainingStats:
    n_words, n_distinct_words = word_counts.agg(
        F.sum("trained"), count_if(col("trained") > 0)
    ).first()
    return TrainingStats(
        n_texts, (n_words or 0) + n_texts, n_distinct_words + (n_texts > 0)
    )


def _log10_marginal(word_counts: DataFrame, model: UnigramModel) -> Column:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def compute_marginals(words: pa.Array) -> pa.Array:
        spans = broadcast_model.value.vocabulary.spans(words)
        return pa.array(
            spans.total(Lattice(spans.distinct, broadcast_model.value).log_marginals)
            / math.log(10)
        )

    return map_texts("word", compute_marginals, "double")


def _sum_scores_by_text(
    texts: DataFrame, word_scores: DataFrame, common_words: int
) -> DataFrame:
    """Sum the word scores of each text.

    Common words would skew the join, so they are summed map-side into one row per text. Each remaining word gets
    its own row, which is scored by the join. The rows are then regrouped by a random draw unique to each text.
    """
    common_scores = (
        _select_most_common_words(word_scores, common_words)
        .select("word", *_SUM_COLUMNS)
        .toArrow()
    )
    broadcast_scores = texts.sparkSession.sparkContext.broadcast(
        common_scores.combine_chunks()
    )

    def score_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                yield from _sum_common_words(
                    batch[rows], broadcast_scores.value
                ).to_batches()

    sum_fields = ", ".join(f"own_{name} double" for name in _SUM_COLUMNS)
    schema = f"key {texts.schema['key'].dataType.simpleString()}, draw long, word string, n_words long, {sum_fields}"
    partial_scores = with_unique_random_draws(
        texts.select("key", "text"), seed=0
    ).mapInArrow(score_common_words, schema)
    sum_exprs = (
        F.sum(coalesce(f"own_{name}", name)).alias(name) for name in _SUM_COLUMNS
    )
    joined = partial_scores.join(word_scores.drop("occurrences"), "word", "left")
    return joined.groupBy("key", "draw").agg(
        F.max("n_words").alias("n_words"), *sum_exprs
    )


def _select_most_common_words(words: DataFrame, max_words: int) -> DataFrame:
    """Select up to ``max_words`` of the most frequent short words. A histogram cutoff avoids a single-task sort."""
    short_words = words.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES)
    frequency_bin = floor(16 * log2("occurrences"))
    histogram = sorted(
        short_words.groupBy(frequency_bin).count().collect(), reverse=True
    )
    selected_bins = [
        bin_id
        for (bin_id, _), running_total in zip(
            histogram, accumulate(size for _, size in histogram)
        )
        if running_total <= max_words
    ]
    return short_words.filter(frequency_bin.isin(selected_bins))


def _sum_common_words(batch: pa.RecordBatch, common_scores: pa.Table) -> pa.Table:
    words = split_words(batch["text"], lower=True)
    common_indices = pc.index_in(words.distinct, common_scores["word"])
    row_keys = pa.table(batch.select(["key", "draw"]))
    # Words never contain spaces, so these placeholder join keys match nothing. Salting with the draw avoids skew.
    placeholder_keys = pc.binary_join_element_wise(
        "", batch["draw"].cast(pa.string()), " "
    )
    partial_sums = row_keys.append_column("word", placeholder_keys).append_column(
        "n_words", pa.array(words.counts)
    )
    for name in _SUM_COLUMNS:
        partial_sums = partial_sums.append_column(
            f"own_{name}",
            pa.array(
                words.total(common_scores[name].take(common_indices).fill_null(0.0))
            ),
        )
    rare_words = words.only(common_indices.is_null())
    rare_word_rows = row_keys.take(
        offsets_to_row_indices(rare_words.offsets)
    ).append_column("word", rare_words.distinct.take(rare_words.codes))
    return pa.concat_tables([partial_sums, rare_word_rows], promote_options="default")
