"""Build packed training sequences from raw documents: two quality filters, near-deduplication and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the snapshot containing the labelled documents. All
stages except the last filter rows and preserve the schema. The first stage drops null and empty texts, the third
drops duplicate rows, and all four accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from carimbo.llm.corpus import read_corpus
from carimbo.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from carimbo.llm.quality_rules import filter_by_rules
from carimbo.llm.queries import (
    QUALITY_THRESHOLD,
    pack_for_training,
    train_snapshot_classifier,
)
from carimbo.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by a vote of the quality rules, each weighted by its accuracy on these documents."""
    return filter_by_rules(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier, trained on the snapshot because the rules leave few negative examples."""
    return train_snapshot_classifier(spark, sf_dir).filter(docs, QUALITY_THRESHOLD)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, using five-word shingles and 80% similarity."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a training sequence."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_deduplication", near_deduplication),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a snapshot's documents, materializing each result in the shared checkpoint folder."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
