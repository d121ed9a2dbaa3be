"""Queries over the landed XML files in a snapshot directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from carimbo.documents.parsing import parse_documents, get_rejections
from carimbo.sources.scratch import new_scratch_path
from carimbo.sources.snapshot import DEFAULT_RUN_TIME, read_table
from carimbo.sources.xml_files import read_xml_table


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the snapshot's XML files, skipping all text columns except the issue date."""
    return parse_documents(read_xml_table(spark, data_dir), texts=[])
