"""Load one day's answer file into the history table."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from carimbo.answers.files import AnswerFolder
from carimbo.answers.history_table import HistoryTable

log = logging.getLogger(__name__)


class IngestSummary(NamedTuple):
    """The number of rows loaded and the table's total row count after the load."""

    loaded: int
    total: int


def ingest_answer_history(
    spark: SparkSession,
    answers_dir: str,
    table_path: str,
    run_date: date,
    label: str | None = None,
) -> IngestSummary:
    """Append the daily file's valid rows, creating the table if needed. Does nothing if the file is missing.

    ``label`` is an idempotency key: loading a file twice duplicates its rows unless both loads use the same label.
    """
    history = HistoryTable(spark, table_path)
    initial_count = history.count()
    answers_df = AnswerFolder(spark, answers_dir).read_answers(run_date)
    if answers_df.isEmpty():
        log.warning("%s has no answers for %s", answers_dir, run_date)
        return IngestSummary(0, initial_count)
    history.load(answers_df, label)
    total_count = history.count()
    log.info(
        "loaded %d rows, and the history now has %d",
        total_count - initial_count,
        total_count,
    )
    return IngestSummary(total_count - initial_count, total_count)
