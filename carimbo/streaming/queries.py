"""Queries that replay snapshot tables through each streaming job in micro-batches and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from carimbo.downloads.key_files import KeyState
from carimbo.sources.scratch import new_scratch_path
from carimbo.sources.snapshot import read_table
from carimbo.sources.xml_files import read_xml_table
from carimbo.streaming import answers, downloads
