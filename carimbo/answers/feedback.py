"""Aggregate analyst feedback to find approved answers and rejections that still need refinement.

Rows are not deduplicated before counting. A null flag is neither an approval nor a rejection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    lit,
)

from carimbo.operators.joins import lookup_join
from carimbo.operators.ordering import with_row_numbers

MIN_APPROVALS = 10


def is_approval() -> Column:
    """Return whether both the cause and the correction were marked as useful."""
    return expr("flag_causa_raiz_util IS TRUE AND flag_correcao_util IS TRUE")


def is_cause_rejected() -> Column:
    return expr("flag_causa_raiz_util IS FALSE")


def is_correction_rejected() -> Column:
    return expr("flag_correcao_util IS FALSE")


def has_cause_suggestion() -> Column:
    return is_cause_rejected() & _has_text("sugestao_causa_raiz")


def has_correction_suggestion() -> Column:
    return is_correction_rejected() & _has_text("sugestao_correcao")


def has_suggestion() -> Column:
    """Return whether the feedback rejects the cause or correction and suggests a replacement."""
    return has_cause_suggestion() | has_correction_suggestion()


def queue_sort_order() -> list[Column]:
    """Return the sort order of the refinement queue: newest feedback first."""
    return [desc_nulls_last("data_feedback"), asc("id_feedback")]


def get_approved_errors(
    feedback: DataFrame, min_approvals: int = MIN_APPROVALS
) -> DataFrame:
    """Return errors with enough approvals, across all answer texts, to need no further refinement."""
    return (
        feedback.filter(is_approval() & col("id_error").isNotNull())
        .groupBy("id_error")
        .agg(count("*").alias("total_feedbacks_positivos"))
        .filter(col("total_feedbacks_positivos") >= min_approvals)
    )


def get_approved_answers(
    feedback: DataFrame, min_approvals: int = MIN_APPROVALS
) -> DataFrame:
    """Return the exact answer texts that meet the approval threshold. An error may have several."""
    return (
        _aggregate_by_answer_text(feedback)
        .filter(col("feedbacks_positivos") >= min_approvals)
        .drop("suggestions")
    )


def get_open_feedback(
    feedback: DataFrame, min_approvals: int = MIN_APPROVALS
) -> DataFrame:
    """Return feedback rows that have a suggestion, excluding those for approved errors."""
    with_suggestions = feedback.filter(has_suggestion())
    return lookup_join(
        with_suggestions,
        get_approved_errors(feedback, min_approvals),
        ["id_error"],
        "left_anti",
    )


def build_refinement_queue(
    feedback: DataFrame, min_approvals: int = MIN_APPROVALS
) -> DataFrame:
    """Return open feedback rows with their queue position in ``queue_no``."""
    queue = with_row_numbers(
        get_open_feedback(feedback, min_approvals), queue_sort_order(), "queue_no"
    )
    return queue.select("queue_no", *feedback.columns)


def summarize_backlog(
    feedback: DataFrame, min_approvals: int = MIN_APPROVALS
) -> DataFrame:
    """Return a single row of open feedback counts. Aggregating per error first avoids a join."""
    conditions = {
        "open_rows": has_suggestion(),
        "cause_suggestions": has_cause_suggestion(),
        "correction_suggestions": has_correction_suggestion(),
    }
    counts_by_error = feedback.groupBy("id_error").agg(
        count_if(is_approval()).alias("approvals"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    is_open = (col("open_rows") > 0) & (
        col("id_error").isNull() | (col("approvals") < min_approvals)
    )
    return counts_by_error.filter(is_open).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in conditions),
        count("id_error").alias("distinct_errors"),
    )


def find_stalled_errors(
    feedback: DataFrame, min_approvals: int = MIN_APPROVALS
) -> DataFrame:
    """Return errors whose total approvals stop refinement although no single answer text meets the threshold."""
    return (
        _aggregate_by_answer_text(feedback.filter(col("id_error").isNotNull()))
        .groupBy("id_error")
        .agg(
            F.sum("feedbacks_positivos").alias("positives"),
            count_if(col("feedbacks_positivos") > 0).alias("approved_answers"),
            F.max("feedbacks_positivos").alias("best_positives"),
            F.sum("suggestions").alias("ignored_suggestions"),
        )
        .filter(
            (col("positives") >= min_approvals)
            & (col("best_positives") < min_approvals)
        )
    )


def _aggregate_by_answer_text(feedback: DataFrame) -> DataFrame:
    return feedback.groupBy(
        "id_error",
        col("inconsistencia").alias("description"),
        col("causa_raiz_gerada").alias("causa_raiz"),
        col("correcao_gerada").alias("correcao"),
    ).agg(
        count("*").alias("total_feedbacks"),
        count_if(is_approval()).alias("feedbacks_positivos"),
        count_if(has_suggestion()).alias("suggestions"),
    )


def _has_text(col_name: str) -> Column:
    return col(col_name).isNotNull() & (col(col_name) != "")
