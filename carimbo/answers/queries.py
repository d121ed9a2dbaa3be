"""Queries over a snapshot of the answer pipeline's tables. All writes go to scratch storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, lit, nullif, to_date

from carimbo.answers import (
    feedback,
    files,
    history,
    pending_calls,
    prompts,
    replies,
    resolution,
    retrieval,
)
from carimbo.answers.history_table import HistoryTable
from carimbo.answers.vocabulary import ReplyKind
from carimbo.operators.joins import union_by_name
from carimbo.sources.scratch import materialize, new_scratch_path
from carimbo.sources.snapshot import DEFAULT_LOAD_DATE, DEFAULT_RUN_TIME, read_table


def consolidated_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return errors with at least ten approvals, which need no further refinement."""
    return feedback.get_approved_errors(read_table(spark, data_dir, "feedback"))


def consolidated_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact answer texts with at least ten approvals."""
    return feedback.get_approved_answers(read_table(spark, data_dir, "feedback"))


def open_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refinement queue of rejections with a suggestion, newest first."""
    return feedback.build_refinement_queue(read_table(spark, data_dir, "feedback"))


def open_feedback_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts for the refinement backlog."""
    return feedback.summarize_backlog(read_table(spark, data_dir, "feedback"))


def stalled_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return errors that are no longer refined although none of their answers meets the approval threshold."""
    return feedback.find_stalled_errors(read_table(spark, data_dir, "feedback"))


def newest_refined_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one answer per error from the latest refined file."""
    latest_refined = files.filter_latest_refined_file(
        read_table(spark, data_dir, "refined_answers")
    )
    return resolution.deduplicate_answers(
        latest_refined.select(
            "id_error",
            "file_name",
            "row_no",
            "causa_raiz",
            "correcao",
            "origem",
            "usuario_feedback",
        )
    )


def mapped_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one knowledge base answer per error after a CSV round trip. Empty strings become null."""
    path = new_scratch_path(spark)
    files.write_knowledge_base(read_table(spark, data_dir, "knowledge_base"), path)
    text_columns = {
        name: nullif(name, lit(""))
        for name in ("description", "causa_raiz", "correcao")
    }
    return resolution.deduplicate_answers(
        files.read_knowledge_base(spark, path)
    ).withColumns(text_columns)


def generation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt table for errors with no stored answer."""
    sources = files.read_snapshot_sources(spark, data_dir)
    return prompts.store(
        prompts.build_generation_prompts(sources), new_scratch_path(spark)
    )


def refinement_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt table for open feedback."""
    open_feedback_df = feedback.get_open_feedback(
        read_table(spark, data_dir, "feedback")
    )
    knowledge_base = read_table(spark, data_dir, "knowledge_base")
    return prompts.store(
        prompts.build_refinement_prompts(open_feedback_df, knowledge_base),
        new_scratch_path(spark),
    )


def pending_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned action (reuse, retry or send) for each prompt in a retried run.

    The pending prompts and the reused replies are written to separate tables.
    """
    sources = files.read_snapshot_sources(spark, data_dir)
    stored_replies = read_table(spark, data_dir, "model_replies")
    prompts_by_kind = {
        ReplyKind.ANSWER: prompts.build_generation_prompts(sources),
        ReplyKind.REFINE: prompts.build_refinement_prompts(
            feedback.get_open_feedback(sources.feedback), sources.knowledge_base
        ),
    }
    plan = union_by_name(
        pending_calls.plan_calls(df, stored_replies, kind)
        for kind, df in prompts_by_kind.items()
    )
    prompts.store(pending_calls.get_pending_calls(plan), new_scratch_path(spark))
    planned_actions = materialize(plan.drop("prompt"))
    pending_calls.get_reused_replies(planned_actions, stored_replies).write.parquet(
        new_scratch_path(spark)
    )
    return planned_actions


def parse_generation_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the model's answers into root cause, correction and confidence."""
    return replies.parse_generated_answers(read_table(spark, data_dir, "model_replies"))


def answers_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of a run's answers by origin."""
    sources = files.read_snapshot_sources(spark, data_dir)
    stored_replies = read_table(spark, data_dir, "model_replies")
    return resolution.summarize_by_origin(
        sources.resolve(stored_replies, DEFAULT_RUN_TIME)
    )


def similar_known_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most similar solved errors for each error without a hand-written answer."""
    catalog = read_table(spark, data_dir, "error_catalog")
    return retrieval.find_similar_errors(
        catalog, read_table(spark, data_dir, "knowledge_base")
    )


def current_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest answer for each error."""
    return history.get_current_answers(read_table(spark, data_dir, "answer_history"))


def answer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each error's answer with its validity period."""
    return history.build_answer_versions(read_table(spark, data_dir, "answer_history"))


def feedback_answer_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feedback row to the answer that was current when it was submitted."""
    feedback_df = read_table(spark, data_dir, "feedback")
    return history.join_feedback_to_answers(
        feedback_df, read_table(spark, data_dir, "answer_history")
    ).select(
        "id_feedback",
        "id_error",
        "data_feedback",
        "data_execucao",
        "origem",
        "confianca",
        "hash_resposta",
        "same_text",
    )


def approval_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approval rates by origin and confidence, to show whether refinement improves answers."""
    feedback_df = read_table(spark, data_dir, "feedback")
    return history.compute_approval_rates(
        feedback_df, read_table(spark, data_dir, "answer_history")
    )


def backfill_answer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the history from all answer files and return counts per run date."""
    table = _copy_of_history(spark, data_dir)
    run_date = to_date("data_execucao").alias("run_date")
    added_counts = (
        table.backfill(read_table(spark, data_dir, "answer_files"))
        .groupBy(run_date)
        .count()
    )
    totals = (
        table.read()
        .groupBy(run_date)
        .agg(count("*").alias("rows"), countDistinct("id_error").alias("errors"))
    )
    return (
        totals.join(added_counts, "run_date", "left")
        .fillna(0, ["count"])
        .selectExpr(
            "run_date",
            "rows - count AS rows_before",
            "count AS rows_added",
            "errors AS error_count",
        )
    )


def history_column_addition(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return history counts per run date after loading one day's answers with a new ``file_name`` column."""
    table = _copy_of_history(spark, data_dir)
    answer_files = read_table(spark, data_dir, "answer_files")
    table.load(
        answer_files.filter(col("file_name") == files.answer_file_name(day)).drop(
            "row_no"
        )
    )
    return (
        table.read()
        .unionByName(
            answer_files.select("file_name").limit(0), allowMissingColumns=True
        )
        .groupBy(to_date("data_execucao").alias("run_date"))
        .agg(
            count("*").alias("row_count"),
            count("file_name").alias("rows_with_file"),
            F.max("file_name").alias("file_name"),
            countDistinct("id_error").alias("error_count"),
        )
    )


def _copy_of_history(spark: SparkSession, data_dir: str) -> HistoryTable:
    table = HistoryTable(spark, new_scratch_path(spark))
    table.append(read_table(spark, data_dir, "answer_history"))
    return table
