"""Tests for extraction and table maintenance, with reruns and failures. All files, valid or malformed, are synthetic."""

import io
import json
import urllib.error
import urllib.request
from datetime import date

import pytest
from carimbo.documents.parsing import parse_documents
from carimbo.downloads import reports
from carimbo.downloads.key_files import KeyState, read_key_list
from carimbo.downloads.refetch import release_unsatisfied_keys
from carimbo.downloads.service import HttpDocumentService
from carimbo.lines import maintenance
from carimbo.lines.table import get_lines_table
from carimbo.plans.extract import (
    extract_documents,
    read_extracted_files,
    make_replay_fetcher,
    make_service_fetcher,
)
from carimbo.sources.filesystem import FileSystem
from tests.support.builders import (
    build_zip_archive,
    create_dataframe,
    key,
    build_xml_file_row,
    build_line_item_row,
    build_response_row,
    build_sales_invoice_xml,
    write_file,
)
from tests.support.compare import assert_rows, collect_rows


def files(spark, **texts):
    return create_dataframe(
        spark,
        "xml_files",
        [build_xml_file_row(f"{name}.xml", text) for name, text in texts.items()],
    )


def values(spark, path):
    return sorted(
        row[0]
        for row in get_lines_table(spark, str(path))
        .read()
        .select("produto_valor_total")
        .collect()
    )


class TestExtraction:
    @pytest.fixture
    def extract(self, spark, tmp_path):
        key_list_path = write_file(
            tmp_path / "wanted.csv", 'CHAVE ACESSO\n"04"\n  "03"\n\n"""02"""\n01\n04\n'
        )
        responses = [
            build_response_row(1, ["04", "03"], build_zip_archive(("04.xml", "<a/>"))),
            build_response_row(2, ["02"], None, 500),
        ]
        replay_fetcher = make_replay_fetcher(
            create_dataframe(spark, "download_batches", responses)
        )

        def run(fetcher=replay_fetcher, **options):
            report_df = extract_documents(
                spark,
                key_list_path,
                f"{tmp_path}/state",
                f"{tmp_path}/out",
                fetcher,
                **options,
            )
            return {row.chave_acesso: row.status for row in report_df.collect()}

        return run

    def test_requests_preserve_key_order_and_rerun_skips_processed_keys(
        self, spark, tmp_path, extract
    ):
        assert extract(batch_size=2) == {
            "04": "downloaded",
            "03": "downloaded",
            "02": "failed",
            "01": "pending",
        }
        assert_rows(
            spark.read.json(f"{tmp_path}/out/requests"),
            [(1, ["04", "03"]), (2, ["02", "01"]), (3, ["04"])],
        )
        assert_rows(
            spark.read.parquet(f"{tmp_path}/out/failed_batches").select("batch_id"),
            [(2,)],
        )
        assert extract() == {
            "04": "already_processed",
            "03": "already_processed",
            "02": "failed",
            "01": "pending",
        }
        assert_rows(spark.read.json(f"{tmp_path}/out/requests"), [(1, ["02", "01"])])
        assert_rows(
            spark.read.csv(f"{tmp_path}/state", header=True).select("CHAVE ACESSO"),
            [("03",), ("04",)],
        )
        assert_rows(
            read_extracted_files(spark, f"{tmp_path}/out").drop("landed_at"),
            [("04.xml", "<a/>")],
        )
        assert_rows(
            spark.read.parquet(f"{tmp_path}/out/run_rates").select(
                "batches", "xml_count"
            ),
            [(2, 1)],
        )

    def test_only_delivered_excludes_undelivered_keys_from_state(
        self, spark, tmp_path, extract
    ):
        assert extract(only_delivered=True)["03"] == "failed"
        assert_rows(KeyState(spark, f"{tmp_path}/state").read(), [("04",)])

    def test_handles_partial_service_failures(self, spark, tmp_path, extract):
        zip_bytes = build_zip_archive(("04.xml", "<a/>"))

        def fake_service(keys):
            if keys == ["02", "01"]:
                raise TimeoutError("timed out")
            return (200, zip_bytes) if len(keys) == 2 else (429, b"slow down")

        fetcher = make_service_fetcher(fake_service, f"{tmp_path}/responses", workers=2)
        assert extract(fetcher, batch_size=2) == {
            "04": "downloaded",
            "03": "downloaded",
            "02": "failed",
            "01": "failed",
        }
        responses_df = spark.read.parquet(f"{tmp_path}/responses").select(
            "http_status", "error_text", "zip_bytes"
        )
        assert_rows(
            responses_df,
            [
                (200, None, zip_bytes),
                (None, "TimeoutError: timed out", None),
                (429, "HTTP 429", None),
            ],
        )
        throughput_df = reports.compute_throughput(
            spark.read.parquet(f"{tmp_path}/responses")
        )
        assert (
            throughput_df.filter("download_rate > 0 AND upload_rate > 0").count() == 1
        )
        assert_rows(
            spark.read.parquet(f"{tmp_path}/out/run_rates"), collect_rows(throughput_df)
        )

    def test_state_stores_keys_verbatim_without_duplicates(self, spark, tmp_path):
        write_file(tmp_path / "state" / "taken_over.csv", 'CHAVE ACESSO\n"""old"""\n')
        state = KeyState(spark, f"{tmp_path}/state")
        edge_case_keys = [("a\nb",), ('"q"',), ("q",), (" \r",), ("old",)]
        for _ in range(2):
            state.add(create_dataframe(spark, "k string", edge_case_keys))
        assert_rows(state.read(), edge_case_keys)

    def test_read_key_list_raises_on_missing_column_or_file(self, spark, tmp_path):
        with pytest.raises(ValueError, match="CHAVE ACESSO"):
            read_key_list(spark, write_file(tmp_path / "other.csv", "chave\n1\n"))
        with pytest.raises(FileNotFoundError):
            read_key_list(spark, f"{tmp_path}/absent.csv")

    def test_http_service_posts_keys_as_json(self, monkeypatch):
        def fake_urlopen(request, timeout):
            assert (request.method, request.get_header("Accept"), timeout) == (
                "POST",
                "application/zip",
                300,
            )
            if json.loads(request.data) != ["01"]:
                raise urllib.error.HTTPError(
                    request.full_url, 503, "busy", {}, io.BytesIO()
                )
            return urllib.request.addinfourl(
                io.BytesIO(b"zip"), {}, request.full_url, 200
            )

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        service = HttpDocumentService("https://documents.example/zip")
        assert (service(["01"]), service(["02"])) == ((200, b"zip"), (503, b""))

    def test_released_keys_are_removed_from_state(self, spark, tmp_path):
        state = KeyState(spark, f"{tmp_path}/state")
        state.add(
            create_dataframe(
                spark, "k string", [(key(number),) for number in (1, 2, 3, 4)]
            )
        )
        documents_df = parse_documents(
            files(
                spark,
                **{key(1): build_sales_invoice_xml(1, "2026-01-01"), key(2): "<cut"},
            )
        )
        lines_df = create_dataframe(
            spark, "fiscal_lines", [build_line_item_row(chave_acesso=f"NFe{key(3)}")]
        )
        released_df = release_unsatisfied_keys(
            state, documents_df, lines_df, f"{tmp_path}/again"
        )
        assert_rows(
            released_df, [(key(2), 1, "unusable_files"), (key(4), 0, "no_file")]
        )
        assert_rows(
            read_key_list(spark, f"{tmp_path}/again").select("raw_key"),
            [(key(2),), (key(4),)],
        )
        assert_rows(state.read(), [(key(1),), (key(3),)])
        assert release_unsatisfied_keys(
            state, documents_df, lines_df, f"{tmp_path}/later"
        ).isEmpty()


class TestUpkeep:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = get_lines_table(spark, f"{tmp_path}/lines")
        rows = [
            build_line_item_row(chave_acesso=f"NFe{key(1)}", produto_valor_total=1.0),
            build_line_item_row(chave_acesso=f"NFe{key(1)}", produto_valor_total=2.0),
            build_line_item_row(produto_valor_total=3.0, data_emissao="2025-11-03"),
        ]
        table.append(create_dataframe(spark, "fiscal_lines", rows))
        return table

    @pytest.fixture
    def incoming(self, spark):
        return files(
            spark,
            a=build_sales_invoice_xml(1, "2025-11-02", 10),
            b=build_sales_invoice_xml(2, "2025-11-03", 20, 30),
            c='<a><ide v=""/></a>',
        )

    def test_compaction_skips_already_compacted_partitions(
        self, spark, tmp_path, table
    ):
        (unaffected_file,) = (tmp_path / "lines" / "data_emissao=2025-11-01").glob(
            "*.parquet"
        )
        for amount in (3.0, 4.0):
            table.append(
                create_dataframe(
                    spark,
                    "fiscal_lines",
                    [
                        build_line_item_row(
                            produto_valor_total=amount, data_emissao="2025-11-03"
                        )
                    ],
                )
            )
        assert_rows(
            maintenance.compact(table),
            [("2025-11-01", 2, 2, 3.0), ("2025-11-03", 3, 2, 7.0)],
        )
        compacted_files = table.read().inputFiles()
        assert unaffected_file.exists() and len(compacted_files) == 2
        maintenance.compact(table)
        assert sorted(table.read().inputFiles()) == sorted(compacted_files)

    def test_compaction_merges_files_that_fit_in_one_output_file(self, spark, tmp_path):
        df = spark.range(0, 8 * 21_000, 1, 8).selectExpr(
            "string(id) AS produto_sku", "'2025-11-01' AS data_emissao"
        )
        df.write.partitionBy("data_emissao").parquet(f"{tmp_path}/lines")
        table = get_lines_table(spark, f"{tmp_path}/lines")
        assert_rows(
            maintenance.compact(table), [("2025-11-01", 168_000, 168_000, None)]
        )
        assert len(table.read().inputFiles()) == 1
