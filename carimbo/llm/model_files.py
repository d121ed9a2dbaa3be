"""Save and load model weights as small Parquet tables, so a model can be trained once and applied to many corpora."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from carimbo.llm.quality_classifier import QualityClassifier
from carimbo.llm.url_filter import UrlModel

# Each model type uses a different weight column name, so that neither can be loaded as the other.
_QUALITY_WEIGHT = "quality_weight"
_URL_WEIGHT = "url_weight"


def save_classifier(
    spark: SparkSession, classifier: QualityClassifier, path: str
) -> None:
    """Write a quality classifier to a new directory."""
    _save_weights(spark, classifier.weights, _QUALITY_WEIGHT, path)


def load_classifier(spark: SparkSession, path: str) -> QualityClassifier:
    weights = _load_weights(spark, _QUALITY_WEIGHT, path)
    return QualityClassifier(bits=(len(weights) - 1).bit_length() - 1, weights=weights)


def save_url_model(spark: SparkSession, model: UrlModel, path: str) -> None:
    """Write a URL model to a new directory."""
    _save_weights(spark, model.weights, _URL_WEIGHT, path)


def load_url_model(spark: SparkSession, path: str) -> UrlModel:
    return UrlModel(_load_weights(spark, _URL_WEIGHT, path).tolist())


def _save_weights(
    spark: SparkSession, weights: Sequence[float] | np.ndarray, column: str, path: str
) -> None:
    table = pa.table(
        {"feature": np.arange(len(weights)), column: pa.array(weights, pa.float64())}
    )
    spark.createDataFrame(table).write.parquet(path)


def _load_weights(spark: SparkSession, column: str, path: str) -> np.ndarray:
    """Collect the weights to the driver: one per hash bucket plus the bias, regardless of corpus size."""
    return (
        spark.read.parquet(path)
        .select("feature", column)
        .toArrow()
        .sort_by("feature")[column]
        .to_numpy()
    )
