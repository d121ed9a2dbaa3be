"""Tests for compaction's deduplication and physical plan. All rows, including edge cases, are synthetic."""

import re

import pytest

from carimbo.lines import maintenance
from carimbo.lines.table import get_lines_table
from tests.support.builders import create_dataframe, build_line_item_row
from tests.support.compare import assert_rows

DAY, NEXT_DAY = "2025-11-01", "2025-11-02"


@pytest.fixture
def stored(spark, tmp_path):
    """Return a factory that builds a table with one append per batch of rows."""

    def append_batches(*batches):
        table = get_lines_table(spark, f"{tmp_path}/lines")
        for rows in batches:
            table.append(create_dataframe(spark, "fiscal_lines", rows))
        return table

    return append_batches


@pytest.fixture
def rewrite_steps(monkeypatch, capsys):
    """Return a function that compacts a table and lists its shuffles, aggregates, sorts and unions in data flow order."""

    def compact(table):
        write_files = table.write_files

        def explain_and_write(df, path, rebalance):
            assert not rebalance
            # A partitioned write sorts by the partition column, unless the rows are already sorted by it.
            df.sortWithinPartitions("data_emissao").explain("formatted")
            write_files(df, path, rebalance)

        monkeypatch.setattr(table, "write_files", explain_and_write)
        maintenance.compact(table)
        return re.findall(
            r"^\(\d+\) (Exchange|\w+Aggregate|Sort|Union)\b",
            capsys.readouterr().out,
            re.MULTILINE,
        )

    return compact


def build_sales_rows(count, issue_date=DAY):
    return [
        build_line_item_row(
            produto_sku=str(index), produto_valor_total=1.0, data_emissao=issue_date
        )
        for index in range(count)
    ]


def test_partition_with_few_duplicates_is_shuffled_and_sorted_once(
    stored, rewrite_steps
):
    table = stored(build_sales_rows(50), build_sales_rows(2))
    assert rewrite_steps(table) == ["Exchange", "Sort"]
    assert_rows(table.read(), build_sales_rows(50))


@pytest.mark.parametrize(
    "repeats",
    [build_sales_rows(200), build_sales_rows(1) * 15],
    ids=["of every row", "of one row"],
)
def test_partition_with_many_duplicates_is_deduplicated_before_write(
    stored, rewrite_steps, monkeypatch, repeats
):
    monkeypatch.setattr(maintenance, "_COMPACTED_FILE_ROWS", 50)
    table = stored(
        build_sales_rows(200) + build_sales_rows(50, NEXT_DAY),
        repeats + build_sales_rows(2, NEXT_DAY),
    )
    assert rewrite_steps(table) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Union",
        "Exchange",
        "Sort",
    ]
    assert_rows(table.read(), build_sales_rows(200) + build_sales_rows(50, NEXT_DAY))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "others", [0, 200], ids=["many repeats in one file", "few repeats in several files"]
)
def test_only_exact_duplicates_are_dropped(stored, monkeypatch, others):
    monkeypatch.setattr(maintenance, "_COMPACTED_FILE_ROWS", 50)
    edge_case_rows = [
        dict.fromkeys(build_line_item_row()) | {"data_emissao": DAY},
        *(
            build_line_item_row(chave_acesso=access_key)
            for access_key in (None, "", "a", "A", "a ")
        ),
        build_line_item_row(
            chave_acesso="a", produto_pis_pisqtde="differs in the last column"
        ),
        build_line_item_row(emisor_ie=None, emisor_razao_social="x"),
        build_line_item_row(emisor_ie="x", emisor_razao_social=None),
        *(
            build_line_item_row(total_vnf=amount)
            for amount in (None, float("nan"), float("inf"), 0.0)
        ),
    ]
    distinct_rows = edge_case_rows + build_sales_rows(others)
    table = stored(
        distinct_rows,
        [
            *edge_case_rows,
            build_line_item_row(total_vnf=-0.0),
            build_line_item_row(total_vnf=-float("nan")),
        ],
    )
    assert_rows(
        maintenance.compact(table),
        [
            (
                DAY,
                len(distinct_rows) + len(edge_case_rows) + 2,
                len(distinct_rows),
                float(others),
            )
        ],
    )
    expected_df = create_dataframe(table.spark, "fiscal_lines", distinct_rows)
    assert expected_df.exceptAll(table.read()).isEmpty()
    files = sorted(table.read().inputFiles())
    assert 1 < len(files) <= 5 if others else len(files) == 1
    assert_rows(
        maintenance.compact(table),
        [(DAY, len(distinct_rows), len(distinct_rows), float(others))],
    )
    assert sorted(table.read().inputFiles()) == files


def test_null_date_partition_is_not_compacted(stored):
    table = stored(
        build_sales_rows(1, None) + build_sales_rows(20, "data_invalida"),
        build_sales_rows(1, None) + build_sales_rows(1, "data_invalida"),
    )
    assert_rows(maintenance.compact(table), [("data_invalida", 21, 20, 20.0)])
    assert_rows(
        table.read(),
        build_sales_rows(1, None) * 2 + build_sales_rows(20, "data_invalida"),
    )


def test_compacting_empty_table_is_noop(stored):
    table = stored([])
    assert_rows(maintenance.compact(table), [])
    assert_rows(table.read(), [])
