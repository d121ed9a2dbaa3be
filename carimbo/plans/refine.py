"""Rewrite rejected answers using the analysts' suggestions, and write the daily refined file."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, countDistinct

from carimbo.answers import prompts
from carimbo.answers.feedback import get_open_feedback
from carimbo.answers.files import AnswerFolder, read_feedback, read_knowledge_base
from carimbo.answers.replies import refined_answers
from carimbo.answers.text_model import TextModel
from carimbo.answers.vocabulary import ReplyKind
from carimbo.sources.scratch import materialize

log = logging.getLogger(__name__)


def refine_answers(
    spark: SparkSession,
    feedback_path: str,
    knowledge_base_path: str,
    output_dir: str,
    run_time: datetime,
    model: TextModel,
) -> DataFrame:
    """Refine answers with open feedback, overwrite the daily refined file in ``output_dir`` and return its rows.

    The knowledge base only supplies prompt examples and may be missing. If there is no open feedback, nothing is
    written, so the previous refined file remains the latest.
    """
    folder = AnswerFolder(spark, output_dir)
    feedback_df = materialize(get_open_feedback(read_feedback(spark, feedback_path)))
    feedback_count, error_count = feedback_df.agg(
        count("*"), countDistinct("id_error")
    ).first()
    prompts_df = prompts.build_refinement_prompts(
        feedback_df, read_knowledge_base(spark, knowledge_base_path)
    )
    replies_dir = (
        folder.replies_folder(ReplyKind.REFINE, run_time.date())
        if feedback_count
        else None
    )
    if feedback_count:
        prompts_df = folder.store_prompts(prompts_df, ReplyKind.REFINE, run_time.date())
    replies_df = model.replies(prompts_df, ReplyKind.REFINE, replies_dir)
    refined_df = materialize(refined_answers(feedback_df, replies_df, run_time))
    if feedback_count:
        folder.write_refined(refined_df, run_time.date())
    log.info("refined %d ratings of %d errors", feedback_count, error_count)
    return refined_df.drop("data_feedback")
