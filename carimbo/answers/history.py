"""Derive current answers, answer versions and approval rates from the answer history.

Each function first reduces the history to one row per error and run. Window partitions are therefore bounded
by the number of runs, regardless of how often the error was loaded or rated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    expr,
    lag,
    lead,
    lit,
    lower,
    nullif,
    struct,
    trim,
    when,
)

from carimbo.answers.feedback import (
    is_approval,
    is_cause_rejected,
    is_correction_rejected,
)
from carimbo.functions.text import fill_missing
from carimbo.operators.dedupe import latest_per_key
from carimbo.operators.joins import as_of_join

# Tie-breakers: if a run has several answers for an error, keep the maximum by these columns.
_ANSWER_COLUMNS = ["hash_resposta", "origem", "confianca", "causa_raiz", "correcao"]


def get_current_answers(history: DataFrame) -> DataFrame:
    """Return each error's latest answer, even a failed one, with its run count and first run time."""
    return (
        history.groupBy("id_error")
        .agg(
            F.max(struct("data_execucao", *_ANSWER_COLUMNS)).alias("latest"),
            countDistinct("data_execucao").alias("run_count"),
            F.min("data_execucao").alias("first_run"),
        )
        .select(
            "id_error",
            "latest.data_execucao",
            "latest.causa_raiz",
            "latest.correcao",
            "latest.origem",
            "latest.confianca",
            "latest.hash_resposta",
            "run_count",
            "first_run",
        )
    )


def build_answer_versions(history: DataFrame) -> DataFrame:
    """Collapse each error's consecutive runs with the same answer into SCD Type 2 rows with validity periods."""
    runs = history.groupBy("id_error", "data_execucao").agg(
        F.max("hash_resposta").alias("hash_resposta")
    )
    run_window = Window.partitionBy("id_error").orderBy("data_execucao")
    # Wrap the hash in a struct to distinguish a null hash from a missing previous run.
    hash_struct = struct("hash_resposta")
    return (
        runs.withColumn(
            "changed", ~hash_struct.eqNullSafe(lag(hash_struct).over(run_window))
        )
        .withColumn("version_no", count_if("changed").over(run_window).cast("int"))
        .groupBy("id_error", "version_no", "hash_resposta")
        .agg(F.min("data_execucao").alias("valid_from"), count("*").alias("run_count"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy("id_error").orderBy("version_no")
            ),
        )
        .select(
            "id_error",
            "version_no",
            "hash_resposta",
            "valid_from",
            "valid_to",
            "run_count",
        )
    )


def join_feedback_to_answers(feedback: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join deduplicated feedback to answers. ``same_text`` flags answers that match the rated text."""
    runs = history.select("id_error", "data_execucao", *_ANSWER_COLUMNS)
    answers = latest_per_key(runs, ["id_error", "data_execucao"], _ANSWER_COLUMNS)
    distinct_feedback = feedback.drop(
        "inconsistencia", "sugestao_causa_raiz", "sugestao_correcao"
    ).distinct()
    same_text = expr(
        "causa_raiz_gerada <=> causa_raiz AND correcao_gerada <=> correcao"
    )
    return as_of_join(
        distinct_feedback, answers, "id_error", "data_feedback", "data_execucao"
    ).withColumn("same_text", when(col("data_execucao").isNotNull(), same_text))


def compute_approval_rates(feedback: DataFrame, history: DataFrame) -> DataFrame:
    """Compute approval rates by origin and confidence, counting only feedback on the exact answer text."""
    reviewer = nullif(lower(trim("usuario")), lit(""))
    return (
        join_feedback_to_answers(feedback, history)
        .filter("same_text")
        .groupBy(fill_missing("origem"), fill_missing("confianca"))
        .agg(
            count("*").alias("ratings"),
            count_if(is_approval()).alias("approved"),
            count_if(is_cause_rejected()).alias("cause_rejected"),
            count_if(is_correction_rejected()).alias("correction_rejected"),
            countDistinct(reviewer).alias("reviewers"),
        )
        .withColumn("approval_rate", col("approved") / col("ratings"))
    )
