"""Resolve one answer for each catalog error by source priority."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    countDistinct,
    explode,
    lit,
    md5,
    struct,
    try_divide,
    when,
)

from carimbo.answers.feedback import get_approved_answers
from carimbo.answers.replies import parse_generated_answers
from carimbo.answers.vocabulary import GENERATION_FAILED, Confidence, Origin
from carimbo.functions.dates import timestamp_literal
from carimbo.functions.text import format_value
from carimbo.operators.dedupe import latest_per_key
from carimbo.operators.joins import lookup_join
from carimbo.sources.scratch import materialize


@dataclass(frozen=True)
class AnswerSources:
    """The error catalog and the stored answers available before calling the model."""

    catalog: DataFrame
    knowledge_base: DataFrame
    feedback: DataFrame
    refined: DataFrame

    def unresolved(self) -> DataFrame:
        """Return catalog rows that have no stored answer and need a model call."""
        return self._matched.filter(col("offer").isNull()).drop("offer")

    def resolve(self, replies: DataFrame, run_time: datetime) -> DataFrame:
        """Resolve each catalog row's answer in priority order: consolidated, refined, hand-written, generated."""
        generated = _build_candidates(
            parse_generated_answers(replies),
            4,
            "reply_id",
            col("origem"),
            col("confianca"),
        )
        resolved = self._matched.filter(col("offer").isNotNull()).union(
            _join_best_candidate(self.unresolved(), generated)
        )
        is_unanswered = col("offer").isNull()
        cause = when(is_unanswered, GENERATION_FAILED).otherwise(
            col("offer.causa_raiz")
        )
        correction = when(is_unanswered, GENERATION_FAILED).otherwise(
            col("offer.correcao")
        )
        return resolved.select(
            "row_no",
            "id_error",
            "description",
            "id_regra",
            cause.alias("causa_raiz"),
            correction.alias("correcao"),
            lit(run_time.date()).alias("data_geracao"),
            timestamp_literal(run_time).alias("data_execucao"),
            lit(format_run_version(run_time)).alias("versao"),
            coalesce("offer.origem", lit(Origin.FAILED)).alias("origem"),
            coalesce("offer.confianca", lit(Confidence.FAILED)).alias("confianca"),
            answer_hash(cause, correction).alias("hash_resposta"),
        )

    @cached_property
    def has_examples(self) -> bool:
        """Whether the knowledge base has any rows."""
        return not self.knowledge_base.isEmpty()

    @cached_property
    def _matched(self) -> DataFrame:
        """The catalog joined to its best stored answers, materialized once for both the prompts and the result.

        Empty if the knowledge base is empty, because every prompt needs its examples.
        """
        approved = get_approved_answers(self.feedback)
        very_high = lit(Confidence.VERY_HIGH)
        high = lit(Confidence.HIGH)
        candidates = (
            _build_candidates(
                approved, 1, "feedbacks_positivos", lit(Origin.CONSOLIDATED), very_high
            )
            .union(
                _build_candidates(self.refined, 2, "row_no", lit(Origin.REFINED), high)
            )
            .union(
                _build_candidates(
                    self.knowledge_base, 3, "row_no", lit(Origin.MAPPED), high
                )
            )
        )
        errors = self.catalog if self.has_examples else self.catalog.limit(0)
        return materialize(_join_best_candidate(errors, candidates))


def format_run_version(run_time: datetime) -> str:
    """Format a run timestamp as the ``versao`` value for its answers."""
    return f"v{run_time:%Y%m%d_%H%M%S}"


def answer_hash(cause: Column, correction: Column) -> Column:
    """Hash an answer's cause and correction for change detection."""
    return md5(concat_ws("|", format_value(cause), format_value(correction)))


def deduplicate_answers(df: DataFrame) -> DataFrame:
    """Keep the last row in file order for each error, with its row count before deduplication in ``candidates``."""
    return latest_per_key(
        df.filter(col("id_error").isNotNull()), ["id_error"], ["row_no"], "candidates"
    )


def find_changed_answers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return catalog rows whose answer origin or text changed between two runs, with the new text."""
    old = before.selectExpr(
        "row_no", "origem AS origem_before", "hash_resposta AS hash_before"
    )
    new = after.withColumnsRenamed(
        {"origem": "origem_after", "hash_resposta": "hash_after"}
    )
    diff_columns = ["origem_before", "origem_after", "hash_before", "hash_after"]
    return (
        old.join(new, "row_no")
        .filter("origem_before <> origem_after OR hash_before <> hash_after")
        .select("row_no", "id_error", *diff_columns, "causa_raiz", "correcao")
    )


def summarize_by_origin(answers: DataFrame) -> DataFrame:
    """Count answers and distinct errors per origin, including origins with no answers."""
    origins = answers.sparkSession.range(0, 1, 1, 1).select(
        explode(lit([origin.value for origin in Origin])).alias("origem"),
        lit(0).alias("answers"),
    )
    counts = (
        answers.select("origem", "id_error", lit(1).alias("answers"))
        .unionByName(origins, allowMissingColumns=True)
        .groupBy("origem")
        .agg(
            F.sum("answers").alias("answer_count"),
            countDistinct("id_error").alias("error_count"),
        )
    )
    # There is only one row per origin, so it is safe to use collect_list while computing the total.
    collected = counts.agg(
        collect_list(struct("*")).alias("rows"), F.sum("answer_count").alias("total")
    )
    return collected.selectExpr("inline(rows)", "total").select(
        *counts.columns,
        coalesce(try_divide("answer_count", "total"), lit(0.0)).alias("share"),
    )


def _join_best_candidate(errors: DataFrame, candidates: DataFrame) -> DataFrame:
    return lookup_join(
        errors,
        candidates.groupBy("id_error").agg(F.min("offer").alias("offer")),
        ["id_error"],
        "left",
    )


def _build_candidates(
    answers: DataFrame,
    priority: int,
    weight_col: str,
    origin: Column,
    confidence: Column,
) -> DataFrame:
    """Build candidate structs that sort by priority, descending weight, then text, so the minimum is the best."""
    candidate = struct(
        lit(priority).alias("priority"),
        (-col(weight_col)).alias("weight"),
        "causa_raiz",
        "correcao",
        origin.alias("origem"),
        confidence.alias("confianca"),
    )
    return answers.filter(col("id_error").isNotNull()).select(
        "id_error", candidate.alias("offer")
    )
