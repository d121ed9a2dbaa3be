"""Read and write CSV files with headers so that string values round-trip unchanged.

An input path may be a single file or a folder of part files. Output is always a folder, written in parallel.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct
from pyspark.sql.types import StructField, StructType

from carimbo.operators.ordering import with_row_numbers
from carimbo.sources.filesystem import FileSystem
from carimbo.sources.parquet_table import create_empty_df
from carimbo.sources.publishing import OutputFolder, Writer

ROW_NO = "row_no"

# Quotes are escaped by doubling, as in spreadsheets, so a backslash is a literal character.
_DIALECT_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}

# With a Unicode noncharacter as nullValue, an empty field reads as null and a quoted empty field as ''.
_READ_OPTIONS = {**_DIALECT_OPTIONS, "nullValue": "\uffff"}

_WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Multiline CSV files are not splittable and are read by a single task, so cap their size.
    "maxRecordsPerFile": 500_000,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    *,
    separator: str = ",",
    required: Sequence[str] = (),
    keep_extra: bool = False,
    multi_line: bool = True,
    parts: Sequence[str] = (),
) -> DataFrame:
    """Read columns by header name and cast them to the types in ``schema_ddl``; types are never inferred.

    A missing file yields no rows and a missing column yields nulls, but both raise if a ``required`` column is
    absent. A value that cannot be cast fails the query. If the schema includes ``row_no`` and the file does not,
    rows are numbered in file order. With ``keep_extra``, columns not in the schema are appended as strings. If
    ``parts`` is given, only those files are read from the folder.
    """
    schema = StructType.fromDDL(schema_ddl)
    if not _find_first_file(spark, path):
        if required:
            raise FileNotFoundError(f"{path} is missing or empty")
        return create_empty_df(spark, schema)
    paths = [f"{path}/{name}" for name in parts] or path
    raw_df = spark.read.options(
        **_READ_OPTIONS, sep=separator, multiLine=multi_line
    ).csv(paths)
    if missing_cols := [name for name in required if name not in raw_df.columns]:
        raise ValueError(f"{path} lacks the column {', '.join(missing_cols)}")
    return _select_fields_by_name(raw_df, schema, keep_extra)


def read_by_header(
    spark: SparkSession, paths: Iterable[str], schema_ddl: str
) -> list[DataFrame]:
    """Read multiple paths like ``read_csv`` with ``keep_extra``, using one scan per distinct header.

    Spark matches columns by position within a scan, so files with different headers need separate scans.
    """
    paths_by_header = defaultdict(list)
    for path in paths:
        if first_file := _find_first_file(spark, path):
            header = FileSystem(spark, first_file).first_line(first_file)
            # An unclosed quote means the header continues on the next line, where it may differ.
            paths_by_header[
                path if header.count(b'"') % 2 or not header.strip() else header
            ].append(path)
    raw_dfs = (
        spark.read.options(**_READ_OPTIONS, multiLine=True).csv(group)
        for group in paths_by_header.values()
    )
    return [
        _select_fields_by_name(raw_df, StructType.fromDDL(schema_ddl), keep_extra=True)
        for raw_df in raw_dfs
    ]


def position_in_files() -> Column:
    """Return a sort key that orders rows by file, then by position in the file. Apply it directly after the read."""
    line_id = monotonically_increasing_id().alias("line")
    return struct("_metadata.file_path", "_metadata.file_block_start", line_id)


def write_csv(
    df: DataFrame, path: str, *, separator: str = ",", quote_all: bool = False
) -> None:
    """Overwrite a CSV folder with ``df``, preserving row order across part files."""
    OutputFolder(df.sparkSession, path).replace_all(
        _make_writer(df, separator, quote_all)
    )


def append_csv(
    df: DataFrame, path: str, *, quote_all: bool = False, label: str | None = None
) -> None:
    """Append rows to a CSV folder. Each task writes its own file, so concurrent writers cannot overwrite rows."""
    OutputFolder(df.sparkSession, path).publish(
        _make_writer(df, ",", quote_all), label=label
    )


def _make_writer(df: DataFrame, separator: str, quote_all: bool) -> Writer:
    return df.write.options(**_WRITE_OPTIONS, sep=separator, quoteAll=quote_all).csv


def _find_first_file(spark: SparkSession, path: str) -> str | None:
    """Return the first non-empty file at ``path`` (the path itself or a part file), or None if there is none."""
    fs = FileSystem(spark, path)
    if is_folder := fs.is_folder(path):
        OutputFolder(spark, path).finish_pending()
    return next(
        (
            f"{path}/{entry.name}" if is_folder else path
            for entry in fs.entries(path)
            if entry.size
        ),
        None,
    )


def _select_fields_by_name(
    df: DataFrame, schema: StructType, keep_extra: bool
) -> DataFrame:
    extra_cols = [
        name for name in df.columns if keep_extra and name not in schema.names
    ]
    if ROW_NO in schema.names and ROW_NO not in df.columns:
        df = with_row_numbers(
            df.withColumn("_position", position_in_files()), ["_position"], ROW_NO
        )
    cast_exprs = (
        _build_cast_sql(
            field, f"`{field.name}`" if field.name in df.columns else "string(NULL)"
        )
        for field in schema
    )
    return df.selectExpr(*cast_exprs, *(f"`{name}`" for name in extra_cols))


def _build_cast_sql(field: StructField, expr: str) -> str:
    """Build SQL that casts the string expression ``expr`` to the field's type and aliases it to the field's name."""
    sql_type = field.dataType.simpleString()
    if sql_type == "string":
        return f"{expr} AS `{field.name}`"
    # Spreadsheets and pandas write integers as "12.0" in columns with missing values.
    normalized_expr = rf"regexp_replace({expr}, r'\.0+\z', '')"
    error_expr = f"IF(trim({expr}) <> '', raise_error('{field.name} must be {sql_type}, not ' || {expr}), NULL)"
    return f"coalesce(try_cast({normalized_expr} AS {sql_type}), {error_expr}) AS `{field.name}`"
