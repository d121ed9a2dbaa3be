"""The nightly pipeline: extract, flatten, register, generate, ingest and refine.

Jobs exchange data through files and tables. Scheduling is left to an external scheduler.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carimbo.answers.resolution import format_run_version
from carimbo.answers.text_model import TextModel
from carimbo.documents.error_log import ErrorLog
from carimbo.downloads.key_files import KeyState
from carimbo.plans.environment import Environment
from carimbo.plans.extract import Fetch, extract_documents, read_extracted_files
from carimbo.plans.flatten import Outcome, rebuild_lines
from carimbo.plans.generate import generate_answers
from carimbo.plans.ingest import ingest_answer_history
from carimbo.plans.refine import refine_answers
from carimbo.plans.register import register_lines_table
from carimbo.plans.workspace import Workspace
from carimbo.sources.filesystem import FileSystem
from carimbo.sources.scratch import temporary_scratch

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 300


@dataclass(frozen=True)
class NightlyRun:
    """One pipeline run. ``files`` holds the environment's XML files, in addition to those production extracts."""

    spark: SparkSession
    workspace: Workspace
    environment: Environment
    run_time: datetime
    files: DataFrame
    fetch: Fetch
    model: TextModel
    retry_delay: float = RETRY_DELAY_SECONDS

    def run(self) -> DataFrame:
        """Run the stages in order and return ``stage_no``, ``stage`` and ``row_count`` for each.

        A failed stage is retried once, and a second failure aborts the run. Each completed stage writes a
        checkpoint file, so restarting the same run resumes from the first incomplete stage.
        """
        checkpoint_dir = self._receipts
        fs = FileSystem(self.spark, self._receipts)
        stages = (
            self.extract,
            self.flatten,
            self.register,
            self.generate,
            self.ingest,
            self.refine,
        )
        for stage_no, stage in enumerate(stages, start=1):
            checkpoint_path = f"{checkpoint_dir}/{stage.__name__}.csv"
            if not fs.exists(checkpoint_path):
                fs.write_text(
                    checkpoint_path,
                    f"{stage_no},{stage.__name__},{self._with_one_retry(stage)}\n",
                )
        schema = "stage_no int, stage string, row_count bigint"
        return self.spark.read.csv(
            checkpoint_dir, schema, pathGlobFilter="*.csv"
        ).orderBy("stage_no")

    def flatten_outcome(self) -> Outcome:
        """Return a completed run's flatten outcome. Empty output is a failure but does not block later stages."""
        markers = FileSystem(self.spark, self._receipts).entries(
            f"{self._receipts}/outcomes"
        )
        return Outcome(markers[-1].name.partition("-")[2])

    def extract(self) -> int:
        """Extract pending documents and return the number of keys in the updated state."""
        paths = self.workspace
        extract_documents(
            self.spark, paths.key_list, paths.state, paths.downloads, self.fetch
        )
        return KeyState(self.spark, paths.state).keys().count()

    def flatten(self) -> int:
        """Overwrite the line item folder with the flattened XML files and return the number of rows written."""
        extracted_df = read_extracted_files(
            self.spark, self.workspace.downloads
        ).filter(self.environment.owns_file())
        error_log = ErrorLog(
            self.spark, self.workspace.errors, self.environment, self.run_time.date()
        )
        output_dir = self.environment.lines_folder(self.workspace.root)
        summary = rebuild_lines(
            self.files.unionByName(extracted_df), output_dir, error_log, may_empty=True
        )
        marker_path = f"{self._receipts}/outcomes/{time.time_ns()}-{summary.outcome}"
        FileSystem(self.spark, marker_path).make_folder(marker_path)
        return summary.lines

    def register(self) -> int:
        """Register the line item table and return its row count, queried by table name."""
        table_name = register_lines_table(
            self.spark, self.workspace.root, self.environment, self.workspace.database
        )
        return self.spark.table(table_name).count()

    def generate(self) -> int:
        """Generate answers and return the number written."""
        paths = self.workspace
        source_paths = paths.catalog, paths.knowledge_base, paths.feedback
        return generate_answers(
            self.spark, *source_paths, paths.answers, self.run_time, self.model
        ).count()

    def ingest(self) -> int:
        """Load answers into the history table and return its total row count. The label makes retries idempotent."""
        paths = self.workspace
        run_date = self.run_time.date()
        label = format_run_version(self.run_time)
        return ingest_answer_history(
            self.spark, paths.answers, paths.history, run_date, label
        ).total

    def refine(self) -> int:
        """Refine rejected answers and return the number of rows written."""
        paths = self.workspace
        source_paths = paths.feedback, paths.knowledge_base
        return refine_answers(
            self.spark, *source_paths, paths.answers, self.run_time, self.model
        ).count()

    @property
    def _receipts(self) -> str:
        return f"{self.workspace.root}/runs/{self.environment}/{format_run_version(self.run_time)}"

    def _with_one_retry(self, stage: Callable[[], int]) -> int:
        with temporary_scratch(self.spark):
            try:
                return stage()
            except Exception:
                log.exception(
                    "%s failed and is tried again in %g seconds",
                    stage.__name__,
                    self.retry_delay,
                )
            time.sleep(self.retry_delay)
            return stage()
