"""Read a snapshot's corpus tables and split documents into training and holdout sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from carimbo.sources.snapshot import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from a snapshot using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def is_held_out(num_folds: int, key_col: str = "doc_id") -> Column:
    """Flag one in ``num_folds`` documents, based on the CRC32 of the key as a string. Null keys belong to no fold."""
    return crc32(col(key_col).cast("string")) % num_folds == 0
