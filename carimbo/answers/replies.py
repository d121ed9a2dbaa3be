"""Parse the language model's free-text replies."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from carimbo.answers import vocabulary as words
from carimbo.answers.feedback import is_cause_rejected, is_correction_rejected
from carimbo.answers.vocabulary import Confidence, Origin, ReplyKind
from carimbo.functions.dates import timestamp_literal
from carimbo.functions.text import first_word, extract_section
from carimbo.operators.dedupe import latest_per_key
from carimbo.operators.joins import lookup_join


def call_failed() -> Column:
    """Return whether a recorded model call has a null reply or an error."""
    return col("reply_text").isNull() | col("error_text").isNotNull()


def parse_generated_answers(replies: DataFrame) -> DataFrame:
    """Parse each answer reply into cause, correction and confidence.

    A reply with a confidence marker but no value is treated as truncated and marked as failed.
    """
    text = col("reply_text")
    parsed_confidence = first_word(extract_section(text, words.CONFIDENCE_MARKER))
    confidence = when(
        text.contains(words.CONFIDENCE_MARKER), parsed_confidence
    ).otherwise(Confidence.LOW)
    failed = call_failed() | (confidence == "")
    cause = extract_section(text, words.CAUSE_MARKER, until=words.CORRECTION_MARKER)
    correction = extract_section(
        text, words.CORRECTION_MARKER, until=words.CONFIDENCE_MARKER
    )
    return replies.filter(col("kind") == ReplyKind.ANSWER).select(
        "reply_id",
        "id_error",
        when(failed, words.GENERATION_FAILED).otherwise(cause).alias("causa_raiz"),
        when(failed, words.GENERATION_FAILED).otherwise(correction).alias("correcao"),
        when(failed, Confidence.FAILED).otherwise(confidence).alias("confianca"),
        when(failed, Origin.FAILED).otherwise(Origin.INFERRED).alias("origem"),
    )


def refined_answers(
    feedback: DataFrame, replies: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one answer per feedback row, replacing rejected fields with text from its latest refinement reply."""
    text = col("reply_text")
    refinements = replies.filter(col("kind") == ReplyKind.REFINE).select(
        "id_feedback",
        "reply_id",
        (~call_failed()).alias("answered"),
        extract_section(
            text, words.REFINED_CAUSE_MARKER, until=words.REFINED_CORRECTION_MARKER
        ).alias("cause"),
        extract_section(text, words.REFINED_CORRECTION_MARKER).alias("correction"),
    )
    latest_refinements = latest_per_key(refinements, ["id_feedback"], ["reply_id"])
    return lookup_join(feedback, latest_refinements, ["id_feedback"], "left").select(
        "id_feedback",
        "data_feedback",
        "id_error",
        col("inconsistencia").alias("description"),
        _apply_refinement(is_cause_rejected(), "cause", "causa_raiz_gerada").alias(
            "causa_raiz"
        ),
        _apply_refinement(
            is_correction_rejected(), "correction", "correcao_gerada"
        ).alias("correcao"),
        when(col("answered"), Origin.REFINED)
        .otherwise(words.REFINEMENT_FAILED)
        .alias("origem"),
        col("usuario").alias("usuario_feedback"),
        timestamp_literal(run_time).alias("data_refinamento"),
    )


def _apply_refinement(is_rejected: Column, new_col: str, old_col: str) -> Column:
    return when(
        col("answered") & is_rejected & (col(new_col) != ""), col(new_col)
    ).otherwise(col(old_col))
