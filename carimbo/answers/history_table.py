"""Answer history storage: one row per error and run, partitioned by run date."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_date, to_json, when
from pyspark.sql.types import StructField, StructType

from carimbo.functions.dates import parse_iso_date, parse_iso_timestamp
from carimbo.operators.dedupe import latest_per_key
from carimbo.sources.filesystem import FileSystem
from carimbo.sources.parquet_table import ParquetTable
from carimbo.sources.publishing import OutputFolder
from carimbo.sources.scratch import materialize
from carimbo.sources.snapshot import SCHEMAS

_PARTITION_COLUMN = "run_date"


def parse_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Keep answer rows that have both required fields, and parse their generation date and run timestamp."""
    parsed_columns = {
        "data_geracao": parse_iso_date(col("data_geracao")),
        "data_execucao": _run_time(),
    }
    return raw_df.filter(_has_required_fields()).withColumns(parsed_columns)


def quarantine_invalid_rows(
    raw_df: DataFrame, path: str, label: str | None = None, only_new: bool = False
) -> None:
    """Append raw invalid rows to ``path`` with a ``missing_field`` column, as JSON so the schema can vary.

    With ``only_new``, rows already quarantined are subtracted first, respecting duplicate counts.
    """
    folder = OutputFolder(raw_df.sparkSession, path)
    missing_field = when(col("id_error").isNull(), "id_error").otherwise(
        "data_execucao"
    )
    lines = raw_df.filter(~_has_required_fields()).select(
        to_json(struct("*", missing_field.alias("missing_field")))
    )
    if only_new and not folder.is_empty():
        lines = lines.exceptAll(raw_df.sparkSession.read.text(folder.path))
    folder.publish(lines.write.text, label=label)


class HistoryTable:
    """Parquet table of answer history. Invalid rows are written to the sibling ``quarantine`` folder.

    Each schema version is recorded under ``_schemas``, so the schema is available without opening data files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = OutputFolder(spark, path)
        self._files = FileSystem(spark, path)
        self._schemas = f"{self._folder.path}/_schemas"
        self.quarantine = f"{self._folder.path}_quarantine"

    def read(self) -> DataFrame:
        """Read all rows with the latest merged schema. A column is null in rows written before it was added."""
        return (
            ParquetTable(self._spark, self._folder.path, self._schema())
            .read()
            .drop(_PARTITION_COLUMN)
        )

    def count(self) -> int:
        return self.read().count()

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append typed rows atomically. New columns are allowed, but existing columns cannot change type."""
        schema = _merge_schemas(self._schema(), df.schema)
        if not self._files.exists(
            schema_path := f"{self._schemas}/{len(schema):06}.json"
        ):
            self._files.write_text(schema_path, schema.json())
        batch = df.withColumn(_PARTITION_COLUMN, to_date("data_execucao"))
        table = ParquetTable(
            self._spark,
            self._folder.path,
            batch.schema,
            [_PARTITION_COLUMN],
            ["id_error", "id_regra"],
        )
        table.append(batch, label)

    def load(self, raw_df: DataFrame, label: str | None = None) -> None:
        """Append an answer file's rows without deduplicating, and quarantine those missing a required field."""
        self.append(parse_valid_rows(raw_df), label)
        quarantine_invalid_rows(raw_df, self.quarantine, label)

    def backfill(self, raw_df: DataFrame) -> DataFrame:
        """Append rows from multiple answer files that are missing from the history, and return the added rows.

        Rows are deduplicated by error and run version, keeping the last one.
        """
        key = struct("id_error", "versao").alias("entry")
        latest = latest_per_key(
            parse_valid_rows(raw_df).select("*", key), ["entry"], ["row_no"]
        )
        missing = latest.join(self.read().select(key).distinct(), "entry", "left_anti")
        added = materialize(missing.drop("entry", "row_no", "file_name"))
        self.append(added)
        quarantine_invalid_rows(raw_df.drop("row_no"), self.quarantine, only_new=True)
        return added

    def _schema(self) -> StructType:
        if schema_files := [
            name for name in self._files.names(self._schemas) if name.endswith(".json")
        ]:
            return StructType.fromJson(
                json.loads(
                    self._files.read_text(f"{self._schemas}/{max(schema_files)}")
                )
            )
        if self._folder.is_empty():
            return StructType.fromDDL(SCHEMAS["answer_history"])
        return (
            self._spark.read.option("mergeSchema", True)
            .parquet(self._folder.path)
            .drop(_PARTITION_COLUMN)
            .schema
        )


def _run_time() -> Column:
    return parse_iso_timestamp(col("data_execucao"))


def _has_required_fields() -> Column:
    return col("id_error").isNotNull() & _run_time().isNotNull()


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    stored_types = {field.name.lower(): field.dataType for field in stored}
    for field in incoming:
        if stored_types.get(field.name.lower(), field.dataType) != field.dataType:
            stored_type = stored_types[field.name.lower()].simpleString()
            raise TypeError(
                f"{field.name} is stored as {stored_type}, not {field.dataType.simpleString()}"
            )
    added = (
        StructField(field.name, field.dataType)
        for field in incoming
        if field.name.lower() not in stored_types
    )
    return StructType([*stored, *added])
