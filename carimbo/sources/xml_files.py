"""Read landed XML files into DataFrames with ``file_path``, ``landed_at`` and ``xml_text`` columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, try_validate_utf8

from carimbo.functions.files import is_xml_name
from carimbo.sources.file_tree import LISTING_SCHEMA, list_files, with_content
from carimbo.sources.parquet_table import ParquetTable
from carimbo.sources.snapshot import read_table


def decode_utf8(column: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return try_validate_utf8(col(column).cast("string"))


def read_xml_folder(
    spark: SparkSession, landing_dir: str, subfolder: str = ""
) -> DataFrame:
    """Recursively read the XML files under ``landing_dir`` or a subfolder. Paths are relative to ``landing_dir``."""
    return _read_xml_files(_list_xml_files(spark, landing_dir, subfolder), landing_dir)


def watch_xml_folder(
    spark: SparkSession,
    landing_dir: str,
    file_log_dir: str,
    subfolder: str = "",
    files_per_batch: int = 40_000,
) -> DataFrame:
    """Record new XML files in the table at ``file_log_dir`` and return a stream of all recorded files.

    New files are detected by path, regardless of modification time. Call this again to discover later files.
    """
    file_log = ParquetTable(spark, file_log_dir, LISTING_SCHEMA)
    new_files = _list_xml_files(spark, landing_dir, subfolder).join(
        file_log.read(), "file_path", "left_anti"
    )
    if file_log.folder.is_empty() or not new_files.isEmpty():
        file_log.folder.publish(
            new_files.hint("rebalance")
            .write.option("maxRecordsPerFile", files_per_batch)
            .parquet
        )
    return _read_xml_files(
        spark.readStream.schema(LISTING_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(file_log_dir),
        landing_dir,
    )


def read_xml_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a snapshot's landed XML files.

    XML compresses well, so a table with few input splits can still be expensive to parse. It is repartitioned only
    if at least half the cores would otherwise be idle; larger tables are parsed without a shuffle.
    """
    files = read_table(spark, data_dir, "xml_files")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        files.repartition(parallelism, "file_path")
        if 2 * files.rdd.getNumPartitions() <= parallelism
        else files
    )


def _list_xml_files(spark: SparkSession, landing_dir: str, subfolder: str) -> DataFrame:
    return list_files(spark, landing_dir, subfolder).filter(is_xml_name("file_path"))


def _read_xml_files(files: DataFrame, landing_dir: str) -> DataFrame:
    xml_text = decode_utf8("content").alias("xml_text")
    return with_content(files, landing_dir).select(
        "file_path", col("modified_at").alias("landed_at"), xml_text
    )
