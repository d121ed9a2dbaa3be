"""Plan the remaining model calls for a retried run, to avoid paying twice for an answered prompt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from carimbo.answers.replies import call_failed, parse_generated_answers
from carimbo.answers.vocabulary import Origin, ReplyKind
from carimbo.operators.joins import lookup_join

REUSE, RETRY, SEND = "reuse", "retry", "send"


def plan_calls(
    prompts: DataFrame, stored_replies: DataFrame, kind: ReplyKind
) -> DataFrame:
    """Return one row per ``subject_id`` (catalog row or feedback ID) with its prompt and planned action.

    ``attempts`` counts the stored replies, and ``reply_id`` is the highest usable one, even if a later call failed.
    ``action`` is reuse if a usable reply exists, retry if all attempts failed, and send if there were none.
    """
    if kind == ReplyKind.ANSWER:
        subjects = prompts.selectExpr(
            "row_no AS subject_id", "id_error AS topic", "id_error", "prompt"
        )
        replies = parse_generated_answers(stored_replies).select(
            "id_error", "reply_id", col("origem") != Origin.FAILED
        )
    else:
        feedback_prompts = prompts.selectExpr(
            "id_feedback AS subject_id", "id_feedback AS topic", "id_error", "prompt"
        )
        subjects = feedback_prompts.dropDuplicates(["subject_id"])
        replies = stored_replies.filter(col("kind") == kind).select(
            "id_feedback", "reply_id", ~call_failed()
        )
    reply_stats = (
        replies.toDF("topic", "reply_id", "usable")
        .groupBy("topic")
        .agg(
            count("*").alias("attempts"),
            F.max(when(col("usable"), col("reply_id"))).alias("reply_id"),
        )
    )
    action = (
        when(col("reply_id").isNotNull(), REUSE)
        .when(col("attempts") > 0, RETRY)
        .otherwise(SEND)
    )
    return (
        lookup_join(subjects, reply_stats, ["topic"], "left")
        .fillna(0, ["attempts"])
        .withColumns({"kind": lit(kind.value), "action": action})
        .select(
            "kind", "subject_id", "id_error", "attempts", "reply_id", "action", "prompt"
        )
    )


def get_pending_calls(plan: DataFrame) -> DataFrame:
    """Return the prompts in a plan that need to be sent or retried."""
    return plan.filter(col("action") != REUSE).select(
        "kind", "subject_id", "id_error", "prompt"
    )


def get_reused_replies(plan: DataFrame, stored_replies: DataFrame) -> DataFrame:
    """Return the stored replies that a plan reuses."""
    return stored_replies.join(
        plan.select("reply_id").distinct(), "reply_id", "left_semi"
    )
