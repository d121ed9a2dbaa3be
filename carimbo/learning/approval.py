"""Predict whether an answer will be approved, so that weak answers can be refined first.

The model uses hierarchical smoothing: each wording's approval rate shrinks towards its error's rate, which shrinks
towards the global rate. Fewer ratings mean stronger shrinkage. The odds are then scaled by the user's leniency.
Training is a single aggregation, with no limit on the cardinality of errors, wordings or users.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower, trim, xxhash64

from carimbo.answers.feedback import is_approval
from carimbo.functions.dates import timestamp_literal
from carimbo.operators.joins import lookup_join
from carimbo.sources.scratch import materialize

# Pseudo-count per feature: the number of ratings at which the observed rate and the prior have equal weight.
_PRIOR_WEIGHTS = {"error": 4, "wording": 4, "person": 15}


def predict_approval(feedback: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the approval ``probability`` of each complete rating from ``cutoff`` on, training on earlier ones."""
    ratings = materialize(_prepare_ratings(feedback))
    is_training = col("data_feedback") < timestamp_literal(cutoff)
    count_exprs = count("*").alias("ratings"), count_if("approved").alias("approvals")
    training_totals = ratings.filter(is_training).agg(*count_exprs).first()
    global_rate = lit((training_totals.approvals + 1) / (training_totals.ratings + 2))

    features = ratings.unpivot(
        ["id_feedback", "approved", "data_feedback"],
        list(_PRIOR_WEIGHTS),
        "trait",
        "value",
    )
    feature_counts = (
        features.filter(is_training).groupBy("trait", "value").agg(*count_exprs)
    )
    scoring_input = (
        lookup_join(
            features.filter(~is_training), feature_counts, ["trait", "value"], "left"
        )
        .groupBy("id_feedback", "approved")
        .pivot("trait", list(_PRIOR_WEIGHTS))
        .agg(F.sum("ratings").alias("ratings"), F.sum("approvals").alias("approvals"))
        .fillna(0)
    )
    leniency = _odds(_smoothed_rate("person", global_rate)) / _odds(global_rate)
    odds = (
        _odds(_smoothed_rate("wording", _smoothed_rate("error", global_rate)))
        * leniency
    )
    return scoring_input.select(
        "id_feedback", "approved", (odds / (1 + odds)).alias("probability")
    )


def _prepare_ratings(feedback: DataFrame) -> DataFrame:
    complete_ratings = feedback.dropna(
        subset=["flag_causa_raiz_util", "flag_correcao_util", "data_feedback"]
    )
    return complete_ratings.select(
        "id_feedback",
        "data_feedback",
        is_approval().alias("approved"),
        xxhash64("id_error").alias("error"),
        xxhash64("causa_raiz_gerada", "correcao_gerada").alias("wording"),
        xxhash64(lower(trim("usuario"))).alias("person"),
    ).distinct()


def _smoothed_rate(feature: str, prior: Column) -> Column:
    weight = _PRIOR_WEIGHTS[feature]
    return (col(f"{feature}_approvals") + weight * prior) / (
        col(f"{feature}_ratings") + weight
    )


def _odds(rate: Column) -> Column:
    return rate / (1 - rate)
