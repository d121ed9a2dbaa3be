"""A sandbox for running jobs against a snapshot, isolated from any deployment.

The snapshot's tables are written out, row for row, as the jobs' input files, and its recorded responses
and model replies replace the external services.
"""

import uuid
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carimbo.answers import files
from carimbo.answers.history_table import HistoryTable
from carimbo.answers.text_model import RecordedModel
from carimbo.downloads.key_files import KEY_HEADER, KeyState
from carimbo.downloads.keys import get_processed_keys
from carimbo.lines.table import get_lines_table
from carimbo.plans.environment import Environment
from carimbo.plans.extract import Fetch, make_replay_fetcher
from carimbo.plans.workspace import Workspace
from carimbo.sources.csv_files import write_csv
from carimbo.sources.scratch import new_scratch_path
from carimbo.sources.snapshot import read_table, table_path


class JobSandbox:
    """A scratch workspace whose ``restore`` methods each populate the inputs of one job.

    Use it as a context manager for jobs that register a table, so the sandbox database is dropped on exit.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self.paths = Workspace.under(
            new_scratch_path(spark),
            feedback=table_path(data_dir, "feedback"),
            database=f"rehearsal_{uuid.uuid4().hex}",
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._spark.sql(f"DROP DATABASE IF EXISTS {self.paths.database} CASCADE")

    def fetch(self) -> Fetch:
        return make_replay_fetcher(self._table("download_batches"))

    def model(self) -> RecordedModel:
        return RecordedModel(self._table("model_replies"))

    def restore_keys(self) -> None:
        key_list_df = self._table("key_list").withColumnRenamed("raw_key", KEY_HEADER)
        write_csv(key_list_df, self.paths.key_list)
        KeyState(self._spark, self.paths.state).replace(
            get_processed_keys(self._table("processed_keys"))
        )

    def restore_lines(self, environment: Environment) -> None:
        get_lines_table(self._spark, environment.lines_folder(self.paths.root)).append(
            self._table("fiscal_lines")
        )

    def restore_knowledge_base(self) -> None:
        files.write_knowledge_base(
            self._table("knowledge_base"), self.paths.knowledge_base
        )

    def restore_answer_sources(self) -> None:
        """Restore the catalog, the knowledge base and the latest refined file, which is the only one in use."""
        self.restore_knowledge_base()
        write_csv(self._table("error_catalog"), self.paths.catalog)
        latest_df = files.filter_latest_refined_file(self._table("refined_answers"))
        write_csv(
            latest_df.drop("file_name", "file_created"),
            f"{self.paths.answers}/{files.REFINED_FILE_PREFIX}0.csv",
        )

    def restore_answer_file(self, run_date: date) -> None:
        file_name = files.answer_file_name(run_date)
        answers_df = self._table("answer_files").filter(col("file_name") == file_name)
        write_csv(
            answers_df.drop("row_no", "file_name"), f"{self.paths.answers}/{file_name}"
        )

    def restore_history(self) -> None:
        HistoryTable(self._spark, self.paths.history).append(
            self._table("answer_history")
        )

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)
