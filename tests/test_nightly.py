"""End-to-end tests for the nightly pipeline and the CLI, using a small synthetic data directory."""

import pytest

from carimbo import cli
from carimbo.plans import nightly
from carimbo.plans.extract import make_replay_fetcher
from tests.support.builders import (
    add_parquet_file,
    build_zip_archive,
    build_event_xml,
    key,
    build_feedback_row,
    build_response_row,
    build_sales_invoice_xml,
    write_file,
)
from tests.support.compare import assert_rows

PROD = ("--environment", "PROD")


@pytest.fixture
def root(tmp_path):
    zip_bytes = build_zip_archive(
        (f"{key(1)}.xml", build_sales_invoice_xml(1, "2026-01-30", 1.0, 2.0))
    )
    write_file(tmp_path / "keys" / "wanted.csv", f"CHAVE ACESSO\n{key(1)}\n")
    write_file(
        tmp_path / "landing" / "202601" / f"{key(2)}.xml",
        build_sales_invoice_xml(2, "2026-01-31", 3.0),
    )
    write_file(tmp_path / "landing" / "by_hand.zip", zip_bytes)
    write_file(
        tmp_path / "knowledge" / "error_catalog.csv",
        "id_error,description,id_regra\n1,a,1\n2,b,1\n",
    )
    write_file(
        tmp_path / "knowledge" / "knowledge_base.csv",
        "id_error;causa_raiz;correcao\n1;why;how\n",
    )
    add_parquet_file(
        tmp_path / "feedback",
        "feedback",
        [build_feedback_row(1, 1, False, True, sugestao_causa_raiz="no")],
    )
    add_parquet_file(
        tmp_path / "responses",
        "download_batches",
        [build_response_row(1, [key(1)], zip_bytes)],
    )
    add_parquet_file(tmp_path / "replies", "model_replies", [])
    return tmp_path


@pytest.fixture
def run(spark, root, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    common_args = [
        "--root",
        str(root),
        "--run-time",
        "2026-02-01T02:00:00",
        "--database",
        f"cli_{root.name}",
    ]
    return lambda command, *options: cli.main([command, *common_args, *options])


def total(spark, path):
    return (
        spark.read.parquet(str(path)).selectExpr("sum(produto_valor_total)").first()[0]
    )


def test_document_commands(spark, root, run):
    write_file(
        root / "landing" / "input_test" / "a.xml",
        build_sales_invoice_xml(9, "2026-01-31", 50.0),
    )
    run("flatten", *PROD)
    assert total(spark, root / "xml") == 3
    run("extract", "--responses", f"{root}/responses")
    for command in ("append", "upsert", "compact", "register"):
        run(command, *PROD)
        assert total(spark, root / "xml") == 6
    assert spark.table(f"cli_{root.name}.arquivos_xml").count() == 3
    run("refetch")
    assert spark.read.csv(f"{root}/keys/processed", header=True).count() == 1
    write_file(root / "events" / "_a.xml", build_event_xml(key(2)))
    run("remove-cancelled", *PROD)
    assert [
        spark.read.parquet(f"{root}/{folder}").count()
        for folder in ("xml", "xml_voided")
    ] == [2, 1]
    run("watch", *PROD)
    assert total(spark, root / "streamed/xml/lines") == 3
    run("flatten")
    run("flatten-month")
    run("flatten-archives", *PROD)
    assert [
        total(spark, root / folder)
        for folder in ("monthly/folder=202601", "xml", "xml1")
    ] == [3, 3, 50]


def test_publish_isolates_environments_and_creates_table_only_on_success(
    spark, root, run
):
    database = f"cli_{root.name}"
    test_input_dir = root / "landing" / "input_test"
    run("publish", *PROD)
    for _ in range(2):
        with pytest.raises(SystemExit, match="1"):
            run("publish")
        write_file(test_input_dir / "empty.xml", "")
    assert not spark.catalog.tableExists(f"{database}.test_arquivos_xml")
    write_file(
        test_input_dir / "_new" / "_a.XML",
        build_sales_invoice_xml(9, "2026-01-31", 50.0, 60.0),
    )
    run("publish")
    assert [
        spark.table(f"{database}.{name}").count()
        for name in ("arquivos_xml", "test_arquivos_xml")
    ] == [1, 2]
    error_log_df = spark.read.csv(
        f"{root}/errors/xml_errors_DEV_20260201.csv", header=True
    )
    assert_rows(
        error_log_df.select("file_path", "reason"),
        [("input_test/empty.xml", "malformed")],
    )


def test_answer_commands(spark, root, run):
    run("generate", "--model", "string:capwords")
    run("ingest")
    backfill_csv = "id_error,data_execucao,origem\n1,2026-01-05T02:00:00,first\n1,2026-01-05T02:00:00,last\n"
    write_file(root / "answers" / "CSV_output_2026-01-05.csv", backfill_csv)
    write_file(root / "answers" / "CSV_output_2026-01-06.csv", "")
    for _ in range(2):
        run("backfill")
    history_df = spark.read.parquet(f"{root}/answer_history")
    assert_rows(history_df.select("origem"), [("MAPEADO",), ("INFERIDO",), ("last",)])
    run("refine", "--replies", f"{root}/replies")
    assert (root / "answers" / "base_refinada_20260201.csv").exists()


def test_nightly_command(root, run, capsys):
    run(
        "nightly",
        "--responses",
        f"{root}/responses",
        "--replies",
        f"{root}/replies",
        *PROD,
    )
    assert "refine" in capsys.readouterr().out


def test_nightly_fails_when_all_files_are_rejected(root, run):
    write_file(root / "landing" / "input_test" / "a.xml", "<cut")
    with pytest.raises(SystemExit, match="1"):
        run(
            "nightly",
            "--responses",
            f"{root}/responses",
            "--replies",
            f"{root}/replies",
        )


def test_query_command(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "query",
            "answers_by_origin",
            f"{data_root}/sf0.001",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 5


def test_unknown_environment_is_rejected():
    with pytest.raises(SystemExit):
        cli.main(["flatten", "--root", "anywhere", "--environment", "STAGING"])
