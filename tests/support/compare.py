"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from carimbo.sources.snapshot import SCHEMAS, table_path


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(snapshot: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(snapshot, table_name)).to_pylist()


def run_duckdb_query(snapshot: str, sql: str) -> list[dict]:
    """Run DuckDB SQL with the snapshot's tables as views."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{table_path(snapshot, table_name)}'"
            )
        relation = connection.sql(sql)
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def assert_rows(df: DataFrame, expected: Iterable[Mapping | tuple]) -> None:
    """Assert that ``df`` matches the expected rows, given as tuples in column order or mappings with at least its columns."""
    columns = df.columns
    expected_rows = [
        row if isinstance(row, tuple) else tuple(row[name] for name in columns)
        for row in expected
    ]
    actual_rows = [tuple(row.values()) for row in collect_rows(df)]
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        mismatches = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row, strict=True)
            if not _values_match(*pair)
        }
        assert not mismatches, f"[found, expected] {mismatches} in {actual_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares floats last and at reduced precision, to tolerate rounding errors in sums."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [f"{value:.7g}" for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected and type(actual) is type(expected)
