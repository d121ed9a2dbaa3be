"""Test file reads, writes and recovery from interrupted writes. All test data is synthetic."""

import hashlib
import io
import itertools
import os
import zipfile
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from carimbo.sources import layered_table
from carimbo.sources.csv_files import read_csv, write_csv
from carimbo.sources.file_tree import list_files
from carimbo.sources.filesystem import FileSystem
from carimbo.sources.layered_table import LayeredTable, latest, sum_by_key
from carimbo.sources.parquet_table import ParquetTable
from carimbo.sources.scratch import materialize, new_scratch_path, temporary_scratch
from carimbo.sources.xml_files import read_xml_folder
from tests.support.awkward import EDGE_CASE_TEXTS
from tests.support.builders import create_dataframe, write_file
from tests.support.compare import assert_rows
from tests.support.failures import SimulatedJobFailure, stop_at

SCHEMA = "k int, version int, day string"


def create_daily_table(spark, path, *rows):
    table = ParquetTable(spark, str(path), SCHEMA, partition_by=["day"])
    table.append(create_dataframe(spark, SCHEMA, list(rows)))
    return table


def read_sorted_rows(table):
    return sorted(tuple(row) for row in table.read().collect())


@pytest.mark.parametrize("separator", [",", ";"])
def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, separator):
    texts = [
        *EDGE_CASE_TEXTS,
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\n\n",
        "\t",
        "\ufeffx",
        "x" * 100_000,
    ]
    schema = "first string, n int, last string"
    rows = [(text, n, text) for n, text in enumerate(texts)]
    write_csv(create_dataframe(spark, schema, rows), str(tmp_path), separator=separator)
    assert_rows(read_csv(spark, str(tmp_path), schema, separator=separator), rows)


def test_read_csv_resolves_columns_by_name(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", "\ufeffextra,b,a\r\nx,007,1.0\r\ny,,\r\n")
    result_df = read_csv(spark, path, "a int, b string, c string", keep_extra=True)
    assert_rows(result_df, [(1, "007", None, "x"), (None, None, None, "y")])


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    with pytest.raises(PySparkException, match="a must be int, not 1.5"):
        read_csv(
            spark, write_file(tmp_path / "a.csv", "a\n1\n1.5\n"), "a int"
        ).collect()


def test_missing_or_empty_csv_has_no_rows(spark, tmp_path):
    for path in (
        f"{tmp_path}/absent.csv",
        write_file(tmp_path / "a.csv", ""),
        write_file(tmp_path / "b.csv", "a\n"),
    ):
        assert_rows(read_csv(spark, path, "row_no bigint, a int"), [])


def test_rows_are_numbered_in_file_order_across_files_and_splits(
    spark, tmp_path, configure, like_a_cluster
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 1}
    )
    write_file(tmp_path / "part-0.csv", "a\n1\n2\n")
    write_file(
        tmp_path / "part-1.csv", "a\n" + "".join(f"{n}\n" for n in range(3, 400))
    )
    result_df = read_csv(
        spark, str(tmp_path), "row_no bigint, a bigint", multi_line=False
    )
    assert_rows(result_df, [(n, n) for n in range(1, 400)])


def test_replace_is_atomic_when_interrupted_at_any_step(spark, tmp_path):
    old_rows = [(1, 1, "a"), (2, 1, "b")]
    new_rows = [(1, 2, "b"), (3, 2, "c")]
    snapshots = []
    for step in itertools.count(1):
        table = create_daily_table(spark, tmp_path / str(step), *old_rows)
        try:
            with stop_at(FileSystem, "rename", step):
                table.replace(create_dataframe(spark, SCHEMA, new_rows))
            break
        except SimulatedJobFailure:
            snapshots.append(read_sorted_rows(table))
    assert snapshots == [old_rows] + [new_rows] * (step - 2)
    assert step > 5


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = create_daily_table(spark, tmp_path, (1, 1, "a"))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("k", raise_error("made-up failure").cast("int"))
        )
    assert read_sorted_rows(table) == [(1, 1, "a")]


def test_labeled_append_is_idempotent_after_failure(spark, tmp_path):
    table = create_daily_table(spark, tmp_path, (1, 1, "a"))
    new_df = create_dataframe(spark, SCHEMA, [(2, 1, "a"), (3, 1, "b")])
    with pytest.raises(SimulatedJobFailure), stop_at(FileSystem, "rename", 3):
        table.append(new_df, "once")
    table.append(new_df, "once")
    assert read_sorted_rows(table) == [(1, 1, "a"), (2, 1, "a"), (3, 1, "b")]


def test_merge_rewrites_only_matching_files_without_deleting_them(spark, tmp_path):
    table_dir = tmp_path / "with space"
    table = create_daily_table(
        spark, table_dir, (1, 1, "a: 100%"), (2, 5, "a: 100%"), (3, 1, "b")
    )
    unaffected_files = {
        path.name: path
        for path in table_dir.rglob("*.parquet")
        if path.parent.name == "day=b"
    }
    initial_file_count = len(list(table_dir.rglob("*.parquet")))
    updates_df = create_dataframe(spark, SCHEMA, [(1, 2, "c"), (2, 4, "c")])
    table.merge(
        updates_df.select("k"),
        lambda existing_df: latest(["k"], ["version"])(existing_df.union(updates_df)),
    )
    assert read_sorted_rows(table) == [(1, 2, "c"), (2, 5, "a: 100%"), (3, 1, "b")]
    assert all(path.exists() for path in unaffected_files.values())
    assert len(list(table_dir.rglob("*.parquet"))) == initial_file_count + 2
    assert spark.read.parquet(str(table_dir)).count() == 3


def test_catalog_table_keeps_all_partitions_when_replace_is_interrupted(
    spark, tmp_path
):
    for step in itertools.count(1):
        table = create_daily_table(
            spark, tmp_path / str(step), (1, 1, "a"), (2, 1, "b")
        )
        spark.sql(
            f"CREATE TABLE stopped_{step} ({SCHEMA}) USING parquet PARTITIONED BY (day) LOCATION '{table.path}'"
        )
        spark.sql(f"REPAIR TABLE stopped_{step}")
        try:
            with stop_at(FileSystem, "rename", step):
                table.replace(
                    create_dataframe(spark, SCHEMA, [(1, 2, "a"), (2, 2, "b")])
                )
            break
        except SimulatedJobFailure:
            assert {row.k for row in spark.table(f"stopped_{step}").collect()} == {1, 2}
    assert_rows(spark.table(f"stopped_{step}"), [(1, 2, "a"), (2, 2, "b")])
    assert step > 5


def test_sum_by_key_groups_null_keys(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), "k int, n bigint", sum_by_key(["k"]))
    for _ in range(2):
        table.add(create_dataframe(spark, "k int, n bigint", [(None, 1), (None, 2)]))
    assert_rows(table.read(), [(None, 6)])


def test_small_upsert_does_not_rewrite_large_table(spark, tmp_path):
    def count_stored_rows():
        return sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )

    table = LayeredTable(
        spark, str(tmp_path), "k bigint, version int", latest(["k"], ["version"])
    )
    table.add(spark.range(200_000).selectExpr("id AS k", "1 AS version"))
    table.add(spark.range(0, 200_000, 2_000).selectExpr("id AS k", "2 AS version"))
    assert count_stored_rows() == 200_100
    assert_rows(table.read().groupBy("version").count(), [(1, 199_900), (2, 100)])
    assert_rows(
        table.look_up(create_dataframe(spark, "k bigint", [(0,), (1,), (-1,)])),
        [(0, 2), (1, 1)],
    )


def test_layers_are_compacted_by_generation_despite_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layered_table, "LAYERS_PER_FOLD", 2)
    table = LayeredTable(spark, str(tmp_path), "k int, n bigint", sum_by_key(["k"]))
    increment_df = create_dataframe(spark, "k int, n bigint", [(1, 1)])
    table.add(increment_df, "0")
    with pytest.raises(SimulatedJobFailure), stop_at(FileSystem, "rename", 6):
        table.add(increment_df, "1")
    for label in "1234":
        table.add(increment_df, label)
    assert_rows(table.entries().select("n"), [(4,), (1,)])


def test_read_xml_folder_includes_empty_hidden_and_special_character_files(
    spark, tmp_path
):
    contents_by_path = {
        "ok.xml": "<a/>",
        "empty.xml": "",
        "_u.xml": "<b/>",
        "_sub/v.xml": "<c/>",
        ".ação [1]/%20#*.xml": "<d/>",
    }
    for path, content in contents_by_path.items():
        write_file(tmp_path / "_landing 100%" / path, content)
    assert_rows(
        read_xml_folder(spark, f"{tmp_path}/_landing 100%").drop("landed_at"),
        contents_by_path.items(),
    )


def test_read_xml_folder_recurses_and_ignores_extension_case(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    for path, content in {
        "202512/a b/1.XML": "<a>é</a>",
        "202601/2.xml": b"\xe9",
        "202601/3.xml.tmp": "<a/>",
    }.items():
        os.utime(write_file(landing_dir / path, content), (0, 86_400))
    december_row = ("202512/a b/1.XML", datetime(1970, 1, 2), "<a>é</a>")
    january_row = ("202601/2.xml", datetime(1970, 1, 2), None)
    assert_rows(read_xml_folder(spark, str(landing_dir)), [december_row, january_row])
    assert_rows(read_xml_folder(spark, str(landing_dir), "202601"), [january_row])
    assert_rows(read_xml_folder(spark, str(landing_dir), "202602"), [])


def test_list_files_returns_all_files_across_multiple_batches(spark, tmp_path):
    file_names = [f"{i}.xml" for i in range(20_001)]
    for name in file_names:
        (tmp_path / name).touch()
    assert_rows(
        list_files(spark, str(tmp_path)).select("file_path", "size_bytes"),
        [(name, 0) for name in file_names],
    )


def test_temporary_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    def materialize_and_get_first_file(df):
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    retained_file = materialize_and_get_first_file(spark.range(1))
    with temporary_scratch(spark):
        temp_file = materialize_and_get_first_file(spark.range(1))
        assert temp_file.exists() and temp_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert retained_file.exists() and not temp_file.exists()


def test_new_scratch_path_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=stub_context, conf={}))
