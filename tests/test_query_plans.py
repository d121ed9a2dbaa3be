"""Check physical plans for performance problems that would not be noticeable on small datasets."""

import re

import pytest

from carimbo.answers import queries as answers
from carimbo.downloads import queries as downloads
from carimbo.lines import queries as lines
from carimbo.lines.table import get_lines_table
from carimbo.plans import queries as jobs
from carimbo.sources.scratch import materialize
from tests.support.builders import create_dataframe, build_line_item_row


@pytest.fixture
def plan(spark, data_root, configure, capsys):
    """Return a function that captures a query's physical plan with many input splits and auto-broadcast disabled."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 4096,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )

    def explain(query):
        query(spark, f"{data_root}/sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def parse_scanned_columns(plan_text):
    return {
        name
        for schema in re.findall("ReadSchema: (.*)", plan_text)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (downloads.key_reconciliation, {"raw_key", "file_path", "chave_acesso"}),
        (lines.audit_sample, {"chave_acesso", "emisor_cnpj", "data_emissao"}),
        (
            answers.consolidated_errors,
            {"id_error", "flag_causa_raiz_util", "flag_correcao_util"},
        ),
    ],
)
def test_scans_prune_unused_columns(plan, query, columns):
    assert parse_scanned_columns(plan(query)) == columns


@pytest.mark.parametrize(
    "query",
    [lines.monthly_tax_rollup, lines.totals_reconciliation, lines.tax_amount_audit],
)
def test_deduplication_shuffles_few_columns(plan, query):
    column_counts = re.findall(r"\) Exchange\nInput \[(\d+)\]", plan(query))
    assert column_counts and max(map(int, column_counts)) < 20


def test_top_n_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan(lines.top_taxed_products))


def test_download_throughput_scans_and_shuffles_once(plan):
    operators = parse_plan_operators(plan(downloads.download_throughput))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)


def test_as_of_join_scans_feedback_at_most_twice(plan):
    assert (
        len(re.findall(r"Location: .*feedback", plan(answers.feedback_answer_asof)))
        <= 2
    )


@pytest.mark.parametrize(
    "query",
    [
        answers.feedback_answer_asof,
        answers.answers_by_origin,
        answers.similar_known_errors,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins(plan, query):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        parse_plan_operators(plan(query))
    )


def test_generate_answers_job_triggers_few_spark_jobs(spark, data_root):
    sc = spark.sparkContext
    sc.setJobGroup("answers", "counted by a test")
    try:
        jobs.generate_answers_job(spark, f"{data_root}/sf0.001").collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("answers")) <= 26


def test_write_splits_only_large_date_partition_into_multiple_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    rows = [
        build_line_item_row(
            produto_sku=str(i), data_emissao="busy" if i % 100 else "quiet"
        )
        for i in range(8000)
    ]
    get_lines_table(spark, str(tmp_path)).append(
        materialize(create_dataframe(spark, "fiscal_lines", rows).repartition(8))
    )
    busy_file_count, quiet_file_count = (
        len(list(tmp_path.glob(f"data_emissao={day}/*.parquet")))
        for day in ("busy", "quiet")
    )
    assert busy_file_count > 1 and quiet_file_count == 1
