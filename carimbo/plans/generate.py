"""Generate a root cause and a correction for every catalogued error, and write the daily answer file."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from carimbo.answers import prompts
from carimbo.answers.files import (
    AnswerFolder,
    read_catalog,
    read_feedback,
    read_knowledge_base,
)
from carimbo.answers.resolution import AnswerSources
from carimbo.answers.text_model import TextModel
from carimbo.answers.vocabulary import Origin, ReplyKind
from carimbo.sources.parquet_table import create_empty_df
from carimbo.sources.scratch import materialize
from carimbo.sources.snapshot import SCHEMAS

log = logging.getLogger(__name__)


def generate_answers(
    spark: SparkSession,
    catalog_path: str,
    knowledge_base_path: str,
    feedback_path: str,
    output_dir: str,
    run_time: datetime,
    model: TextModel,
) -> DataFrame:
    """Generate catalog answers, overwrite the daily file in ``output_dir`` and return its rows with ``row_no``.

    The model is called only for errors not resolved by the feedback, the latest refined file in ``output_dir`` or
    the knowledge base. Nothing is written if the catalog or the knowledge base is missing or empty.
    """
    folder = AnswerFolder(spark, output_dir)
    sources = AnswerSources(
        catalog=read_catalog(spark, catalog_path),
        knowledge_base=read_knowledge_base(spark, knowledge_base_path),
        feedback=read_feedback(spark, feedback_path),
        refined=folder.read_newest_refined(),
    )
    if sources.catalog.isEmpty() or not sources.has_examples:
        log.error(
            "no answers are written: %s or %s is missing or empty",
            catalog_path,
            knowledge_base_path,
        )
        return create_empty_df(spark, f"row_no bigint, {SCHEMAS['answer_history']}")

    # Replies are joined back on the error ID, so skip the model call for rows where it is null.
    prompts_df = prompts.build_generation_prompts(sources).filter(
        col("id_error").isNotNull()
    )
    stored_prompts_df = folder.store_prompts(
        prompts_df, ReplyKind.ANSWER, run_time.date()
    )
    replies_df = model.replies(
        stored_prompts_df,
        ReplyKind.ANSWER,
        folder.replies_folder(ReplyKind.ANSWER, run_time.date()),
    )
    answers_df = materialize(sources.resolve(replies_df, run_time))
    folder.write_answers(answers_df, run_time.date())
    if log.isEnabledFor(logging.INFO):
        counts_df = answers_df.agg(
            *(count_if(col("origem") == origin).alias(origin) for origin in Origin)
        )
        log.info("answers by origin: %s", counts_df.first().asDict())
    return answers_df
