"""Run each job end to end against a snapshot folder, in a scratch workspace."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carimbo.answers.history_table import HistoryTable
from carimbo.answers.resolution import find_changed_answers
from carimbo.functions.dates import processing_folder_name
from carimbo.lines.summaries import summarize_by_issue_date
from carimbo.lines.table import get_lines_table
from carimbo.plans.extract import extract_documents
from carimbo.plans.generate import generate_answers
from carimbo.plans.ingest import ingest_answer_history
from carimbo.plans.nightly import NightlyRun
from carimbo.plans.refine import refine_answers
from carimbo.plans.register import register_lines_table
from carimbo.plans.rehearsal import JobSandbox
from carimbo.sources.scratch import materialize, new_scratch_path
from carimbo.sources.snapshot import DEFAULT_LOAD_DATE, DEFAULT_RUN_TIME, read_table
from carimbo.sources.xml_files import read_xml_table


def extract_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an extraction and return the status of each listed key."""
    sandbox = JobSandbox(spark, data_dir)
    sandbox.restore_keys()
    paths = sandbox.paths
    return extract_documents(
        spark, paths.key_list, paths.state, paths.downloads, sandbox.fetch()
    )


def register_lines_table_job(
    spark: SparkSession, data_dir: str, environment: Environment = Environment.PROD
) -> DataFrame:
    """Register the stored line items as an external table and return a summary of each partition."""
    with JobSandbox(spark, data_dir) as sandbox:
        paths = sandbox.paths
        sandbox.restore_lines(environment)
        table_name = register_lines_table(
            spark, paths.root, environment, paths.database
        )
        return materialize(summarize_by_issue_date(spark.table(table_name)))


def generate_answers_job(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Generate the day's answer for every catalog row."""
    sandbox = JobSandbox(spark, data_dir)
    sandbox.restore_answer_sources()
    return _generate(spark, sandbox, run_time)


def ingest_answer_history_job(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Load one day's answer file and return the full history table."""
    sandbox = JobSandbox(spark, data_dir)
    sandbox.restore_history()
    sandbox.restore_answer_file(day)
    ingest_answer_history(spark, sandbox.paths.answers, sandbox.paths.history, day)
    return HistoryTable(spark, sandbox.paths.history).read()


def refine_answers_job(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the refined answer for every open feedback record."""
    sandbox = JobSandbox(spark, data_dir)
    sandbox.restore_knowledge_base()
    return _refine(spark, sandbox, run_time)


def next_run_answers(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the answers that tomorrow's run will change once it reads today's refined file."""
    sandbox = JobSandbox(spark, data_dir)
    sandbox.restore_answer_sources()
    current_answers_df = _generate(spark, sandbox, run_time)
    _refine(spark, sandbox, run_time)
    return find_changed_answers(
        current_answers_df, _generate(spark, sandbox, run_time + timedelta(days=1))
    )


def _generate(
    spark: SparkSession, sandbox: JobSandbox, run_time: datetime
) -> DataFrame:
    paths = sandbox.paths
    source_paths = paths.catalog, paths.knowledge_base, paths.feedback
    return generate_answers(
        spark, *source_paths, paths.answers, run_time, sandbox.model()
    )


def _refine(spark: SparkSession, sandbox: JobSandbox, run_time: datetime) -> DataFrame:
    paths = sandbox.paths
    return refine_answers(
        spark,
        paths.feedback,
        paths.knowledge_base,
        paths.answers,
        run_time,
        sandbox.model(),
    )
