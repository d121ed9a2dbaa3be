"""Cluster issuers by tax profile, so that auditors can compare each issuer with its peers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
)

from carimbo.documents.layout import CONSUMER_MODEL, TRANSPORT_MODELS
from carimbo.functions.text import is_known
from carimbo.sources.scratch import materialize


def build_issuer_profiles(lines: DataFrame) -> DataFrame:
    """Compute the share of each issuer's rows that meets each of five conditions, including duplicates."""
    conditions = {
        "consumer_share": col("ide_mod") == CONSUMER_MODEL,
        "transport_share": col("ide_mod").isin(*TRANSPORT_MODELS),
        "small_business_share": is_known("produto_icms_csosn"),
        "ipi_share": col("produto_ipi_vipi") > 0,
        "difal_share": col("produto_difal_vicmsufdest") > 0,
    }
    shares = (
        (count_if(condition) / count("*")).alias(name)
        for name, condition in conditions.items()
    )
    return lines.filter(is_known("emisor_cnpj")).groupBy("emisor_cnpj").agg(*shares)


def segment_issuers(
    lines: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each issuer profile a k-means ``segment``. All features are in [0, 1], so no scaling is needed."""
    profiles = materialize(build_issuer_profiles(lines))
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    feature_cols = profiles.drop("emisor_cnpj").columns
    features = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        profiles
    )
    centers = (
        KMeans(k=num_segments, seed=seed, maxIter=100).fit(features).clusterCenters()
    )
    distances = array(
        *(
            sum(
                (col(name) - float(coord)) ** 2
                for name, coord in zip(feature_cols, center)
            )
            for center in centers
        )
    )
    nearest = array_position("distances", array_min("distances")) - 1
    return profiles.withColumn("distances", distances).select(
        *profiles.columns, nearest.cast("int").alias("segment")
    )
