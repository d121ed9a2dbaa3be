"""File I/O for the answer pipeline: error catalog, knowledge base, feedback, daily answers and refined answers."""

from datetime import date
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, spark_partition_id, struct

from carimbo.answers import prompts
from carimbo.answers.feedback import queue_sort_order
from carimbo.answers.resolution import AnswerSources
from carimbo.answers.vocabulary import ReplyKind
from carimbo.operators.joins import union_by_name
from carimbo.sources.csv_files import (
    position_in_files,
    read_by_header,
    read_csv,
    write_csv,
)
from carimbo.sources.filesystem import FileSystem
from carimbo.sources.parquet_table import create_empty_df
from carimbo.sources.snapshot import SCHEMAS, read_table

# File name prefixes for refined files and answer files.
REFINED_FILE_PREFIX = "base_refinada_"
_ANSWER_FILE_PREFIX = "CSV_output_"

_REFINED_COLUMNS = [
    "description",
    "causa_raiz",
    "correcao",
    "origem",
    "usuario_feedback",
    "data_refinamento",
]
_REFINED_SCHEMA = "row_no bigint, id_error bigint, " + ", ".join(
    f"{name} string" for name in _REFINED_COLUMNS
)

# Read dates and timestamps as strings so the history load can quarantine the raw values.
_ANSWER_SCHEMA = (
    "id_error bigint, description string, id_regra bigint, causa_raiz string, correcao string, "
    "data_geracao string, data_execucao string, versao string, origem string, confianca string, "
    "hash_resposta string"
)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the comma-separated catalog of errors to explain."""
    return read_csv(spark, path, SCHEMAS["error_catalog"])


def read_knowledge_base(spark: SparkSession, path: str) -> DataFrame:
    """Read the semicolon-separated file of hand-written answers."""
    return read_csv(spark, path, SCHEMAS["knowledge_base"], separator=";")


def write_knowledge_base(df: DataFrame, path: str) -> None:
    write_csv(df, path, separator=";")


def read_feedback(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet feedback table, or return an empty DataFrame if no feedback has been written yet."""
    if not FileSystem(spark, path).exists(path):
        return create_empty_df(spark, SCHEMAS["feedback"])
    return spark.read.schema(SCHEMAS["feedback"]).parquet(path)


def answer_file_name(day: date) -> str:
    return f"{_ANSWER_FILE_PREFIX}{day:%Y-%m-%d}.csv"


def refined_file_name(day: date) -> str:
    return f"{REFINED_FILE_PREFIX}{day:%Y%m%d}.csv"


def filter_latest_refined_file(df: DataFrame) -> DataFrame:
    """Keep only the rows of the latest refined file. Requires ``file_name`` and ``file_created`` columns."""
    file_name = col("file_name")
    refined = df.filter(
        file_name.contains(REFINED_FILE_PREFIX) & file_name.endswith(".csv")
    )
    latest_file_name = refined.select(
        max_by(file_name, struct("file_created", "file_name"))
    ).scalar()
    return refined.filter(file_name == latest_file_name)


def read_snapshot_sources(spark: SparkSession, data_dir: str) -> AnswerSources:
    """Read the answer sources from a snapshot."""
    return AnswerSources(
        catalog=read_table(spark, data_dir, "error_catalog"),
        knowledge_base=read_table(spark, data_dir, "knowledge_base"),
        feedback=read_table(spark, data_dir, "feedback"),
        refined=filter_latest_refined_file(
            read_table(spark, data_dir, "refined_answers")
        ),
    )


class AnswerFolder:
    """Output folder with one answer file and one refined file per day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path

    def write_answers(self, answers: DataFrame, day: date) -> None:
        """Overwrite the day's answer file, with rows in catalog order."""
        write_csv(
            answers.orderBy("row_no").drop("row_no"),
            f"{self.path}/{answer_file_name(day)}",
        )

    def read_answers(self, day: date) -> DataFrame:
        """Read the day's answer file, keeping any columns that are not in the schema."""
        return read_csv(
            self._spark,
            f"{self.path}/{answer_file_name(day)}",
            _ANSWER_SCHEMA,
            keep_extra=True,
        )

    def read_all_answers(self) -> DataFrame:
        """Read all daily answer files, adding a ``row_no`` that orders rows by day and line."""
        names = sorted(FileSystem(self._spark, self.path).names(self.path))
        paths = (
            f"{self.path}/{name}"
            for name in names
            if fnmatchcase(name, f"{_ANSWER_FILE_PREFIX}????-??-??.csv")
        )
        scans = read_by_header(self._spark, paths, _ANSWER_SCHEMA)
        dfs = [scan.withColumn("row_no", position_in_files()) for scan in scans]
        return (
            union_by_name(dfs)
            if dfs
            else create_empty_df(self._spark, f"row_no bigint, {_ANSWER_SCHEMA}")
        )

    def write_refined(self, refined: DataFrame, day: date) -> None:
        """Overwrite the day's refined file, with the newest feedback first."""
        # Break ties by input partition ID so heavily duplicated feedback rows can be split across tasks.
        sorted_df = refined.orderBy(*queue_sort_order(), spark_partition_id()).select(
            "id_error", *_REFINED_COLUMNS
        )
        write_csv(sorted_df, f"{self.path}/{refined_file_name(day)}")

    def store_prompts(self, df: DataFrame, kind: ReplyKind, day: date) -> DataFrame:
        """Write the day's model prompts and read them back."""
        return prompts.store(df, f"{self.path}/prompts/{kind}_{day:%Y-%m-%d}")

    def replies_folder(self, kind: ReplyKind, day: date) -> str:
        """Return the path where the day's model replies are stored for reuse on retry."""
        return f"{self.path}/replies/{kind}_{day:%Y-%m-%d}"

    def read_newest_refined(self) -> DataFrame:
        """Read the last modified refined file, ignoring the date in its name. Return no rows if none exists."""
        fs = FileSystem(self._spark, self.path)
        candidates = [
            (part.modified_ms, name)
            for name in fs.names(self.path)
            if REFINED_FILE_PREFIX in name and name.endswith(".csv")
            for part in fs.entries(f"{self.path}/{name}")
        ]
        if not candidates:
            return create_empty_df(self._spark, _REFINED_SCHEMA)
        return read_csv(
            self._spark, f"{self.path}/{max(candidates)[1]}", _REFINED_SCHEMA
        )
