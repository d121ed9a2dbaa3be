"""Tests for answer generation, ingestion and refinement on real files. Errors, feedback and replies are synthetic."""

import csv
import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, substring_index

from carimbo.answers import queries, sql
from carimbo.answers.files import AnswerFolder
from carimbo.answers.history_table import HistoryTable
from carimbo.answers.text_model import LiveModel
from carimbo.answers.vocabulary import ReplyKind
from carimbo.plans.generate import generate_answers
from carimbo.plans.ingest import ingest_answer_history
from carimbo.plans.refine import refine_answers
from carimbo.sources.snapshot import read_table
from tests.support.builders import (
    NOON,
    add_parquet_file,
    create_dataframe,
    build_feedback_row,
    write_file,
)
from tests.support.compare import assert_rows, collect_rows, run_duckdb_query

RUN_TIME = datetime(2026, 2, 1, 2)


def read_csv_rows(folder):
    part_files = sorted(folder.glob("*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines(keepends=True))
    ]


def assert_in_order(prompt, values):
    position = 0
    for value in values:
        text = "nan" if value is None else str(value)
        position = prompt.index(text, position) + len(text)


@pytest.fixture
def model():
    def complete(prompt):
        if "makes the call fail" in prompt:
            raise ConnectionError
        if "CAUSA_RAIZ_REFINADA:" in prompt:
            return "CAUSA_RAIZ_REFINADA: new cause\nCORRECAO_REFINADA: new correction"
        return "CAUSA_RAIZ: guessed\nCORRECAO: 1. a,\n2. b\nCONFIANCA: MEDIA"

    return LiveModel(complete, workers=2)


@pytest.fixture
def generate(spark, tmp_path, model):
    catalog_path = write_file(
        tmp_path / "catalog.csv",
        'id_error,description,id_regra\n3,makes the call fail,9\n1,"a, b",9\n2,c,\n,d,9\n',
    )
    header = "id_error;description;id_regra;causa_raiz;correcao\n"
    default_kb_path = write_file(
        tmp_path / "base.csv", header + '1;a;9;first;x\n1;a;9;"last; ""best""";\n'
    )

    def run(run_time=RUN_TIME, kb_path=default_kb_path):
        return generate_answers(
            spark,
            catalog_path,
            kb_path,
            f"{tmp_path}/feedback",
            f"{tmp_path}/out",
            run_time,
            model,
        )

    return run


def test_answers_are_written_in_catalog_order_and_rerun_overwrites_same_date(
    spark, tmp_path, generate
):
    for run_time in (
        RUN_TIME - timedelta(days=1),
        RUN_TIME,
        RUN_TIME + timedelta(hours=1),
    ):
        generate(run_time)
    latest_rows = read_csv_rows(tmp_path / "out" / "CSV_output_2026-02-01.csv")
    assert [
        (row["id_error"], row["causa_raiz"], row["correcao"], row["origem"])
        for row in latest_rows
    ] == [
        ("3", "ERRO_GERACAO", "ERRO_GERACAO", "ERRO"),
        ("1", 'last; "best"', "", "MAPEADO"),
        ("2", "guessed", "1. a,\n2. b", "INFERIDO"),
        ("", "ERRO_GERACAO", "ERRO_GERACAO", "ERRO"),
    ]
    assert {row["versao"] for row in latest_rows} == {
        "v20260201_030000"
    } and "row_no" not in latest_rows[0]
    assert len(read_csv_rows(tmp_path / "out" / "CSV_output_2026-01-31.csv")) == 4
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/prompts/answer_2026-02-01").select(
            "id_error"
        ),
        [(2,), (3,)],
    )


def test_invalid_reply_does_not_abort_other_model_calls(spark):
    replies = {
        "text": "é",
        "nothing": None,
        "no text": 5,
        "half a character": chr(0xD800),
    }
    rows = [
        (index, index, prompt) for index, prompt in enumerate([*replies, "unknown"])
    ]
    prompts_df = create_dataframe(
        spark, "row_no bigint, id_error bigint, prompt string", rows
    )
    replies_df = LiveModel(replies.__getitem__, workers=1).replies(
        prompts_df, ReplyKind.ANSWER
    )
    result_df = replies_df.select("reply_text", substring_index("error_text", ":", 1))
    expected_failures = [
        (None, name) for name in ("AttributeError", "UnicodeEncodeError", "KeyError")
    ]
    assert_rows(result_df, [("é", None), (None, None), *expected_failures])


@pytest.mark.parametrize("kind", ReplyKind)
def test_retry_resends_only_prompts_without_valid_reply(spark, tmp_path, kind):
    schema = "row_no bigint, id_feedback bigint, id_error bigint, prompt string"
    prompts_df = create_dataframe(
        spark, schema, [(1, 1, 1, "answered"), (2, 2, 2, "failed")]
    )
    LiveModel({"answered": "first"}.__getitem__).replies(
        prompts_df, kind, str(tmp_path)
    )
    for reply in ("second", "third"):
        replies_df = LiveModel(lambda prompt, reply=reply: reply).replies(
            prompts_df, kind, str(tmp_path)
        )
        assert_rows(
            replies_df.select("id_error", "reply_text"), [(1, "first"), (2, "second")]
        )
    assert spark.read.parquet(str(tmp_path)).select("reply_id").distinct().count() == 3


def test_backfill_rerun_does_not_duplicate_quarantined_rows(spark, tmp_path):
    history = HistoryTable(spark, f"{tmp_path}/history")
    rows = [
        {"row_no": row_no, "file_name": "f", "id_error": 1, "data_execucao": "soon"}
        for row_no in (1, 2)
    ]
    for _ in range(2):
        history.backfill(create_dataframe(spark, "answer_files", rows))
        assert spark.read.json(history.quarantine).count() == 2


def test_backfill_uses_one_scan_per_distinct_header(spark, tmp_path):
    for day in range(1, 21):
        (tmp_path / f"CSV_output_2026-01-{day:02}.csv").write_text(
            f'id_error,causa_raiz\n{day},"a\nb"\n{-day},c\n'
        )
    (tmp_path / "CSV_output_2025-12-30.csv").write_text("")
    (tmp_path / "CSV_output_2025-12-31.csv").write_text(
        "causa_raiz,mood,id_error\nswapped,calm,0\n"
    )
    (tmp_path / "CSV_output_draft.csv").write_text("id_error\n99\n")
    (parts_dir := tmp_path / "CSV_output_2026-01-21.csv").mkdir()
    (parts_dir / "part-0.csv").write_text("")
    (parts_dir / "part-1.csv").write_text('id_error,causa_raiz\n21,"a\nb"\n-21,c\n')
    answers_df = AnswerFolder(spark, str(tmp_path)).read_all_answers()
    same_header_rows = [
        row for day in range(1, 22) for row in ((day, "a\nb", None), (-day, "c", None))
    ]
    sorted_rows = (
        answers_df.orderBy("row_no").select("id_error", "causa_raiz", "mood").collect()
    )
    assert sorted_rows == [(0, "swapped", "calm"), *same_header_rows]
    assert answers_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2


def test_generation_is_skipped_without_knowledge_base(tmp_path, generate):
    assert generate(kb_path=f"{tmp_path}/absent.csv").isEmpty()
    assert not (tmp_path / "out").exists()


def test_oldest_feedback_determines_next_answer(spark, tmp_path, generate, model):
    feedback_rows = [
        build_feedback_row(1, 1, False, None, sugestao_causa_raiz="say why"),
        build_feedback_row(
            2,
            1,
            True,
            False,
            sugestao_correcao="say how",
            data_feedback=NOON + timedelta(days=1),
        ),
        build_feedback_row(
            3,
            2,
            False,
            False,
            sugestao_correcao="makes the call fail",
            data_feedback=None,
        ),
        build_feedback_row(4, 2, False, False, sugestao_correcao=""),
    ]
    feedback_path = add_parquet_file(tmp_path / "feedback", "feedback", feedback_rows)
    refine_answers(
        spark,
        feedback_path,
        f"{tmp_path}/absent.csv",
        f"{tmp_path}/out",
        RUN_TIME,
        model,
    )
    refined_rows = read_csv_rows(tmp_path / "out" / "base_refinada_20260201.csv")
    assert [
        (row["causa_raiz"], row["correcao"], row["origem"]) for row in refined_rows
    ] == [
        ("old cause", "new correction", "REFINADO_FEEDBACK"),
        ("new cause", "old correction", "REFINADO_FEEDBACK"),
        ("old cause", "old correction", "ERRO_REFINAMENTO"),
    ]
    answers_df = (
        generate()
        .filter("origem = 'REFINADO_FEEDBACK'")
        .select("id_error", "causa_raiz")
    )
    assert_rows(answers_df, [(1, "new cause"), (2, "old cause")])


def test_refinement_is_skipped_without_open_feedback(spark, tmp_path, model):
    feedback_rows = [
        build_feedback_row(1, 1, False, True, sugestao_causa_raiz="too late"),
        *[build_feedback_row(2, 1, True, True)] * 10,
    ]
    feedback_path = add_parquet_file(tmp_path / "feedback", "feedback", feedback_rows)
    assert refine_answers(
        spark,
        feedback_path,
        f"{tmp_path}/absent.csv",
        f"{tmp_path}/out",
        RUN_TIME,
        model,
    ).isEmpty()
    assert not (tmp_path / "out").exists()


def test_latest_refined_file_is_selected_by_modification_time(spark, tmp_path):
    folder = AnswerFolder(spark, str(tmp_path))
    assert folder.read_newest_refined().isEmpty()
    names = [
        "base_refinada_9.csv",
        "base_refinada_1.csv",
        "base_refinada_2.CSV",
        "base_refinada_3.csv.bak",
        "x.csv",
    ]
    for mtime_offset, name in enumerate(names):
        os.utime(
            write_file(tmp_path / name, f"id_error,causa_raiz\n1,{name}\n"),
            (0, 1000 + mtime_offset),
        )
    assert_rows(
        folder.read_newest_refined().select("causa_raiz"), [("base_refinada_1.csv",)]
    )


def test_history_ingestion_appends_rows_and_evolves_schema(spark, tmp_path):
    def ingest(day, label=None):
        return ingest_answer_history(
            spark, str(tmp_path), f"{tmp_path}/history", date(2026, 1, day), label
        )

    write_file(
        tmp_path / "CSV_output_2026-01-01.csv",
        "id_error,data_execucao\n1,2026-01-01T23:30:00\n2,soon\n",
    )
    write_file(
        tmp_path / "CSV_output_2026-01-02.csv",
        "id_error,data_execucao,team\n1,2026-01-02T02:00:00.5,tax\n",
    )
    assert ingest(3) == (0, 0)
    assert ingest(1) == (1, 1)
    (first_file,) = (tmp_path / "history" / "run_date=2026-01-01").glob("*.parquet")
    assert [ingest(2, "second"), ingest(2, "second"), ingest(2)] == [
        (1, 2),
        (0, 2),
        (1, 3),
    ]

    history = HistoryTable(spark, f"{tmp_path}/history")
    assert first_file.exists()
    assert_rows(
        history.read().select("id_error", "team"), [(1, None), (1, "tax"), (1, "tax")]
    )
    quarantined_df = spark.read.json(history.quarantine).select(
        "data_execucao", "missing_field"
    )
    assert_rows(quarantined_df, [("soon", "data_execucao")])
    with pytest.raises(TypeError, match="team is stored as string"):
        history.append(history.read().withColumn("team", lit(1)))


def test_history_files_are_clustered_by_error_and_rule(
    spark, tmp_path, awkward_snapshot
):
    HistoryTable(spark, str(tmp_path)).append(
        read_table(spark, awkward_snapshot, "answer_history")
    )
    files = list(tmp_path.glob("run_date=*/*.parquet"))
    for path in files:
        keys = [
            (row["id_error"], row["id_regra"] or 0)
            for row in pq.read_table(path).to_pylist()
        ]
        assert keys == sorted(keys)
    assert len(files) == len({path.parent for path in files}) > 1


def test_generation_prompts_include_examples_and_target_error(spark, snapshot):
    kb_rows = run_duckdb_query(snapshot, "FROM knowledge_base ORDER BY row_no LIMIT 30")
    refined_rows = run_duckdb_query(
        snapshot, f"{sql.NEWEST_REFINED_FILE} ORDER BY row_no LIMIT 10"
    )
    answers = run_duckdb_query(snapshot, f"{sql.GENERATED_ANSWERS} ORDER BY row_no")
    unresolved_errors = [
        row for row in answers if row["origem"] in ("INFERIDO", "ERRO")
    ]
    example_values = [
        row[name]
        for row in kb_rows
        for name in ("id_error", "description", "id_regra", "causa_raiz", "correcao")
    ]
    example_values += [
        row[name]
        for row in refined_rows
        for name in ("id_error", "description", "causa_raiz", "correcao")
    ]
    row_numbers = [
        ",".join(str(row["row_no"]) for row in rows) for rows in (kb_rows, refined_rows)
    ]
    prompts = collect_rows(
        queries.generation_prompts(spark, snapshot).orderBy("row_no")
    )
    for row, error in zip(prompts, unresolved_errors, strict=True):
        assert [row["row_no"], row["example_rows"], row["refined_rows"]] == [
            error["row_no"],
            *row_numbers,
        ]
        error_values = [error["id_error"], error["description"], error["id_regra"]]
        assert_in_order(
            row["prompt"],
            [*example_values, *error_values, "CAUSA_RAIZ:", "CORRECAO:", "CONFIANCA:"],
        )


def test_refinement_prompts_target_only_rejected_fields(spark, snapshot):
    examples = run_duckdb_query(
        snapshot, "FROM knowledge_base ORDER BY row_no LIMIT 10"
    )
    feedback_rows = run_duckdb_query(
        snapshot, f"{sql.OPEN_FEEDBACK} ORDER BY id_feedback"
    )
    prompts = collect_rows(
        queries.refinement_prompts(spark, snapshot).orderBy("id_feedback")
    )
    for row, feedback in zip(prompts, feedback_rows, strict=True):
        expected = [
            example[name]
            for example in examples
            for name in ("description", "causa_raiz", "correcao")
        ]
        expected += [
            feedback[name]
            for name in (
                "id_error",
                "inconsistencia",
                "causa_raiz_gerada",
                "correcao_gerada",
            )
        ]
        for flag_column, field in (
            ("asks_cause", "causa_raiz"),
            ("asks_correction", "correcao"),
        ):
            assert row[flag_column] is (
                feedback[f"flag_{field}_util"] is False
                and bool(feedback[f"sugestao_{field}"])
            )
            expected += (
                [feedback["usuario"], feedback[f"sugestao_{field}"]]
                if row[flag_column]
                else []
            )
        assert (
            row["prompt"].count(" discorda ")
            == row["asks_cause"] + row["asks_correction"]
        )
        assert row["example_rows"] == ",".join(
            str(example["row_no"]) for example in examples
        )
        assert_in_order(
            row["prompt"], [*expected, "CAUSA_RAIZ_REFINADA:", "CORRECAO_REFINADA:"]
        )
