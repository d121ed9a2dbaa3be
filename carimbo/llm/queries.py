"""Queries that apply the corpus operators to full snapshot tables using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from carimbo.llm.corpus import is_held_out, read_corpus
from carimbo.llm.language_model import score_documents
from carimbo.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from carimbo.llm.packing import pack_documents
from carimbo.llm.quality_classifier import QualityClassifier, train_quality_classifier
from carimbo.llm.quality_rules import assess_quality
from carimbo.llm.sharding import shuffle_into_shards
from carimbo.llm.subword_sampling import sample_segmentations
from carimbo.llm.token_counts import with_token_counts
from carimbo.llm.token_ids import TextEncoder
from carimbo.llm.vocabulary import Vocabulary, tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
CONTEXT_TOKENS = 4096
QUALITY_THRESHOLD = 0.3
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
SHARDS = 8


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into context-length sequences, returning each piece with its token ids and their checksum."""
    pieces = pack_documents(
        docs, TextEncoder.load(tokenizer_path(WORD_TOKENIZER)), END_ID, CONTEXT_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def train_snapshot_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on a snapshot's labelled documents, excluding the held-out set."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out(QUALITY_FOLDS))
    return train_quality_classifier(read_corpus(spark, data_dir), labels)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_for_training(read_corpus(spark, data_dir)).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's classifier score and prediction, flagging held-out documents for evaluation."""
    scored = train_snapshot_classifier(spark, data_dir).score(
        read_corpus(spark, data_dir)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking pairs with at least 85% three-word shingle similarity."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), SimilarityConfig(width=3, threshold=0.85)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the subword model and the word-level baseline."""
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    scores = score_documents(
        read_corpus(spark, data_dir), _load_piece_vocabulary(), is_training=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct segmentations of each document for subword regularization, with a round-trip decoding check."""
    return sample_segmentations(read_corpus(spark, data_dir), _load_piece_vocabulary())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    return with_token_counts(
        read_corpus(spark, data_dir), _load_piece_vocabulary()
    ).selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text signals and whether it passes the weighted vote of the quality rules."""
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(read_corpus(spark, data_dir)).select(
        "doc_id", *signal_columns, "base_failed", "kept", "quality"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into eight shards and return each one's position and post-shuffle text size and checksum.

    Shards are balanced by row count. Adding a shard reshuffles all rows, so ``grown_shard`` is always null.
    """
    return shuffle_into_shards(
        read_corpus(spark, data_dir).select("doc_id", "text"), SHARDS
    ).selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) + 1 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def _load_piece_vocabulary() -> Vocabulary:
    return Vocabulary.load(tokenizer_path(PIECE_MODEL))
