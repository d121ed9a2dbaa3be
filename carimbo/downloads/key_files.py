"""CSV storage for access keys: the input key list and the processed-key state."""

import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carimbo.functions.keys import clean_state_key
from carimbo.sources.csv_files import append_csv, read_csv, write_csv
from carimbo.sources.parquet_table import create_empty_df
from carimbo.sources.publishing import OutputFolder
from carimbo.sources.scratch import materialize

KEY_HEADER = "CHAVE ACESSO"

# Matches part files written by Spark.
_PART_FILE_GLOB = "part-*-c[0-9]*.csv"


def read_key_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the key list as ``row_no`` and ``raw_key``. Keys are read as strings to preserve every digit."""
    schema = f"row_no bigint, `{KEY_HEADER}` string"
    return read_csv(spark, path, schema, required=[KEY_HEADER], multi_line=False).toDF(
        "row_no", "raw_key"
    )


def write_key_list(keys_df: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as a key list that can be used as download input."""
    write_csv(keys_df.toDF(KEY_HEADER), path, quote_all=True)


class KeyState:
    """Processed keys, stored in a directory of CSV files.

    New keys are appended as new files, so a run's cost scales with the keys it adds and an interruption cannot
    corrupt existing keys. These files are small and store keys verbatim. External files placed in the directory
    are read as one key per line, with surrounding quotes stripped.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Return the current rows as ``raw_key``, excluding later appends. A missing directory yields no rows."""
        schema = f"`{KEY_HEADER}` string"
        file_names = OutputFolder(self._spark, self.path).names()
        parts = fnmatch.filter(file_names, _PART_FILE_GLOB)
        df = (
            read_csv(self._spark, self.path, schema, parts=parts)
            if parts
            else create_empty_df(self._spark, schema)
        )
        for file_name in sorted({*file_names} - {*parts}):
            external_df = read_csv(
                self._spark, f"{self.path}/{file_name}", schema, multi_line=False
            )
            df = df.union(external_df.select(clean_state_key(KEY_HEADER)))
        return df.toDF("raw_key")

    def keys(self) -> DataFrame:
        """Return the distinct keys as ``chave_acesso``."""
        return _distinct_keys(self.read())

    def add(self, keys_df: DataFrame, label: str | None = None) -> None:
        """Append a single column of keys to the state verbatim, skipping keys that are already present."""
        incoming_df = materialize(_distinct_keys(keys_df))
        existing_df = (
            self.read()
            .toDF("chave_acesso")
            .join(incoming_df, "chave_acesso", "left_semi")
        )
        new_df = incoming_df.join(existing_df.distinct(), "chave_acesso", "left_anti")
        append_csv(new_df.toDF(KEY_HEADER), self.path, quote_all=True, label=label)

    def replace(self, keys_df: DataFrame) -> None:
        """Overwrite the state with a single column of keys."""
        write_key_list(keys_df, self.path)


def _distinct_keys(keys_df: DataFrame) -> DataFrame:
    return keys_df.toDF("chave_acesso").filter(col("chave_acesso") != "").distinct()
