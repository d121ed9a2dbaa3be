"""Storage and catalog registration for the line item table."""

from pyspark.sql import SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from carimbo.documents.layout import LINE_SCHEMA, PARTITION_COLUMN
from carimbo.sources.filesystem import FileSystem
from carimbo.sources.parquet_table import ParquetTable

_LINEAGE_FIELDS = [
    StructField("file_path", StringType()),
    StructField("line_no", IntegerType()),
]

_REFERENCED_KEY_DESCRIPTION = "For a return or complement, the access key of the original document that it refers to"


def get_lines_table(
    spark: SparkSession, path: str, with_origin: bool = False
) -> ParquetTable:
    """Return the line item table at ``path``, partitioned by issue date.

    ``with_origin`` adds the lineage columns ``file_path`` and ``line_no`` to the schema. The table can still be
    read without them because Parquet resolves columns by name.
    """
    schema = (
        StructType([*_LINEAGE_FIELDS, *LINE_SCHEMA]) if with_origin else LINE_SCHEMA
    )
    return ParquetTable(spark, path, schema, partition_by=[PARTITION_COLUMN])


def register_external_table(spark: SparkSession, name: str, path: str) -> None:
    """Create an external table over a line item folder if it does not exist, and sync its partitions.

    The data files are not moved, and dropping the table does not delete them.
    """
    folder = get_lines_table(spark, path).folder
    folder.finish_pending()
    FileSystem(spark, path).make_folder(path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({LINE_SCHEMA.toDDL()}) "
        f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION :path",
        args={"name": name, "path": folder.path},
    )
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) ALTER COLUMN ide_nfref COMMENT '{_REFERENCED_KEY_DESCRIPTION}'",
        args={"name": name},
    )
    spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", args={"name": name})
