"""Register an environment's line item folder as an external table."""

from pyspark.sql import SparkSession

from carimbo.lines.table import register_external_table
from carimbo.plans.environment import Environment
from carimbo.sources.filesystem import FileSystem

DEFAULT_DATABASE = "raw"


def register_lines_table(
    spark: SparkSession,
    output_dir: str,
    environment: Environment,
    database: str = DEFAULT_DATABASE,
) -> str:
    """Register the line item folder under ``output_dir``, with all its partitions, and return the table name."""
    db_location = FileSystem(spark, output_dir).qualified(f"{output_dir}/{database}.db")
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :home",
        {"name": database, "home": db_location},
    )
    table_name = environment.table_name(database)
    register_external_table(spark, table_name, environment.lines_folder(output_dir))
    return table_name
