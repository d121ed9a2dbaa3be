"""Distributed recursive file listing and reading, run on the executors.

Spark's built-in file sources hold the entire listing in one process, and silently skip empty files and names that
start with an underscore or a dot. When file names come from external systems, this loses documents. These
functions use Arrow file systems instead: local and mounted disks, HDFS, S3, Google Cloud Storage and Azure.
"""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from carimbo.sources.filesystem import FileSystem
from carimbo.sources.parquet_table import create_empty_df
from carimbo.sources.scratch import materialize

LISTING_SCHEMA = "file_path string, modified_at timestamp_ntz, size_bytes bigint"

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)

_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 32 * 2**20
# Small-file reads on object stores are latency-bound, so each task runs several concurrently.
_READS_PER_TASK = 8


def list_files(spark: SparkSession, root: str, subfolder: str = "") -> DataFrame:
    """Recursively list the files under ``root`` or a subfolder, with paths relative to ``root`` and UTC timestamps.

    Folders at the same depth are listed in parallel, each by a single task. A missing folder yields no rows.
    """
    list_entries = partial(_list_entries, _resolve_uri(spark, root))
    files = create_empty_df(spark, LISTING_SCHEMA)
    folders = spark.sql("SELECT :start AS file_path", {"start": subfolder})
    while num_folders := folders.count():
        folder_paths = folders.select("file_path").repartition(
            min(num_folders, spark.sparkContext.defaultParallelism)
        )
        entries = materialize(
            folder_paths.mapInArrow(
                list_entries, f"{LISTING_SCHEMA}, is_folder boolean"
            )
        )
        files = files.union(entries.filter("NOT is_folder").drop("is_folder"))
        folders = entries.filter("is_folder")
    return files


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Add a binary ``content`` column to a batch or streaming file listing. Only the listing is shuffled."""
    spark = files.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    schema = StructType([*files.schema, StructField("content", BinaryType())])
    return files.repartition(num_tasks, "file_path").mapInArrow(
        partial(_read_files, _resolve_uri(spark, root)), schema
    )


def _resolve_uri(spark: SparkSession, root: str) -> str:
    return quote(FileSystem(spark, root).qualified(root), safe=":/@")


def _list_entries(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for folder in batch["file_path"].to_pylist():
            entries = filesystem.get_file_info(
                fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
            )
            for start in range(0, len(entries), _ENTRIES_PER_BATCH):
                yield _entries_to_batch(
                    folder, entries[start : start + _ENTRIES_PER_BATCH]
                )


def _entries_to_batch(folder: str, entries: list[fs.FileInfo]) -> pa.RecordBatch:
    rows = [
        {
            "file_path": f"{folder}/{entry.base_name}".lstrip("/"),
            "modified_at": (entry.mtime_ns or 0) // 1000,
            "size_bytes": entry.size,
            "is_folder": not entry.is_file,
        }
        for entry in entries
        if entry.type in (fs.FileType.File, fs.FileType.Directory)
    ]
    return pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)

    def read_bytes(path: str) -> bytes:
        with filesystem.open_input_stream(f"{root}/{path}", compression=None) as stream:
            return stream.read()

    with ThreadPoolExecutor(_READS_PER_TASK) as pool:
        for batch in batches:
            for chunk in _split_batch_by_size(batch):
                contents = pa.array(
                    pool.map(read_bytes, chunk["file_path"].to_pylist()), pa.binary()
                )
                yield chunk.append_column("content", contents)


def _split_batch_by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start = chunk_bytes = 0
    for end, size in enumerate(batch["size_bytes"].to_pylist(), start=1):
        chunk_bytes += size
        if chunk_bytes >= _BYTES_PER_BATCH or end == batch.num_rows:
            yield batch[start:end]
            start, chunk_bytes = end, 0
