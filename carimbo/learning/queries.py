"""Queries that train and apply the models on a snapshot directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from carimbo.learning import approval, chapters, segments, volume
from carimbo.sources.snapshot import read_table


def ncm_chapter_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product name's NCM chapter, to suggest missing codes and flag suspect ones."""
    return chapters.predict_chapters(read_table(spark, data_dir, "fiscal_lines"))


def answer_approval_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 1, 28)
) -> DataFrame:
    """Return the approval probability and actual outcome for each rating from ``cutoff`` on."""
    return approval.predict_approval(read_table(spark, data_dir, "feedback"), cutoff)


def issuer_tax_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issuer's tax profile and segment."""
    return segments.segment_issuers(read_table(spark, data_dir, "fiscal_lines"))


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, last_known: date = date(2025, 11, 16)
) -> DataFrame:
    """Return forecast and actual daily document counts per state for the two weeks after ``last_known``."""
    return volume.forecast_volumes(
        read_table(spark, data_dir, "fiscal_lines"), last_known
    )
