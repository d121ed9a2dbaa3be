"""Tests for parsing cancellation events and voiding their documents. All events, valid or malformed, are synthetic."""

import itertools
import re
from datetime import timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from carimbo.documents.events import extract_cancellations
from carimbo.lines import queries, voiding
from carimbo.lines.table import get_lines_table
from carimbo.sources.filesystem import FileSystem
from tests.support.builders import (
    NOON,
    build_event_xml,
    create_dataframe,
    key,
    build_xml_file_row,
    build_line_item_row,
)
from tests.support.compare import assert_rows, read_table_rows
from tests.support.failures import SimulatedJobFailure, stop_at
from tests.support.plain import get_descendants, group_rows_by


def get_expected_cancellations(snapshot):
    def get_first_text(elements):
        return "".join(
            node.data for element in elements[:1] for node in element.childNodes
        ).strip()

    files = read_table_rows(snapshot, "xml_files") + read_table_rows(
        snapshot, "event_files"
    )
    cancellations = []
    for file in sorted(
        files,
        key=lambda file: (file["landed_at"], file["file_path"], file["xml_text"] or ""),
    ):
        try:
            document = minidom.parseString((file["xml_text"] or "").encode())
        except ExpatError:
            continue
        elements = (
            get_descendants(document)
            if file["file_path"].lower().endswith(".xml")
            else []
        )
        for info in (
            element for _, element in elements if element.tagName == "infEvento"
        ):
            event_type = get_first_text(
                [child for child in info.childNodes if child.nodeName == "tpEvento"]
            )
            access_key = get_first_text(
                [
                    child
                    for child in info.childNodes
                    if child.nodeName in ("chNFe", "chCTe", "chMDFe")
                ]
            )
            if (
                info.parentNode.nodeName == "evento"
                and event_type == "110111"
                and re.fullmatch("[0-9]{44}", access_key)
            ):
                reason = get_first_text(info.getElementsByTagName("xJust")) or None
                cancellations.append(
                    (access_key, file["file_path"], file["landed_at"], reason)
                )
    return group_rows_by(cancellations, lambda cancellation: cancellation[0])


def bare_key(row):
    return re.sub(r"\A[A-Za-z]*", "", row["chave_acesso"])


def test_extracts_only_valid_cancellation_events(spark):
    receipt_xml = f"<retEvento><infEvento><chNFe>{key(1)}</chNFe><tpEvento>110111</tpEvento></infEvento></retEvento>"
    reasons_xml = "<a><xJust> <![CDATA[a<b]]>&#233; </xJust></a><xJust>no</xJust>"
    padded_xml = build_event_xml(f" {key(2)}\n", " 110111 ", reasons_xml, "chCTe")
    ignored_events = [
        build_event_xml(key(3), "110110"),
        build_event_xml(key(3)[1:]),
        build_event_xml(key(3))[:-1],
        f"<a><!--{build_event_xml(key(3))}--></a>",
    ]
    ignored_events += [
        build_event_xml(key(3)).replace("evento>", "p:evento>"),
        build_event_xml(f"</chNFe><chNFe>{key(3)}"),
        receipt_xml,
        None,
    ]
    files = [
        build_xml_file_row("a.xml", build_event_xml(key(1)), NOON + timedelta(1)),
        build_xml_file_row(
            "b.XML",
            f"\ufeff<proc>{build_event_xml(key(1), details='<xJust/>')}{receipt_xml}</proc>",
        ),
        build_xml_file_row(
            "c.xml", f"<lot><deep>{padded_xml}</deep>{build_event_xml(key(2))}</lot>"
        ),
        build_xml_file_row("d.xml.tmp", build_event_xml(key(3))),
        *(
            build_xml_file_row(f"{index}.xml", text)
            for index, text in enumerate(ignored_events)
        ),
    ]
    expected = [(key(1), 2, "b.XML", NOON, None), (key(2), 2, "c.xml", NOON, "a<bé")]
    assert_rows(
        extract_cancellations(create_dataframe(spark, "xml_files", files)), expected
    )


def test_cancelled_documents_match_reference_implementation(spark, snapshot):
    lines_by_key = group_rows_by(read_table_rows(snapshot, "fiscal_lines"), bare_key)
    expected = []
    for access_key, events in get_expected_cancellations(snapshot).items():
        rows = lines_by_key.get(access_key, [])
        aggregates = (
            agg_func(
                (row[column] for row in rows if row[column] is not None), default=None
            )
            for column, agg_func in (
                ("data_emissao", min),
                ("emisor_cnpj", min),
                ("total_vnf", max),
            )
        )
        status = "voided" if rows else "not_stored"
        expected.append(
            (access_key, len(events), *events[0][1:], status, len(rows), *aggregates)
        )
    assert {row[5] for row in expected} == {"voided", "not_stored"}
    assert_rows(queries.cancelled_documents(spark, snapshot), expected)


def test_removal_report_reconciles_all_rows(spark, snapshot):
    cancellations = get_expected_cancellations(snapshot)
    expected = []
    for issue_date, rows in group_rows_by(
        read_table_rows(snapshot, "fiscal_lines"), lambda row: row["data_emissao"]
    ).items():
        active_rows, voided_rows = (
            [row for row in rows if (bare_key(row) in cancellations) == is_cancelled]
            for is_cancelled in (False, True)
        )
        totals = [
            sum((row["produto_valor_total"] for row in group), 0.0)
            for group in (active_rows, voided_rows)
        ]
        voided_icms = sum((row["produto_icms_vicms"] for row in voided_rows), 0.0)
        voided_keys = {row["chave_acesso"] for row in voided_rows}
        expected.append(
            (
                issue_date,
                len(active_rows),
                totals[0],
                len(voided_keys),
                len(voided_rows),
                totals[1],
                voided_icms,
            )
        )
    assert_rows(queries.remove_cancelled_lines_job(spark, snapshot), expected)


def test_retries_move_rows_exactly_once_and_skip_unaffected_partitions(spark, tmp_path):
    lines_table = get_lines_table(spark, f"{tmp_path}/lines")
    voided_table = get_lines_table(spark, f"{tmp_path}/voided")
    cancelled_row = build_line_item_row(
        chave_acesso=f"NFe{key(1)}", produto_valor_total=2.0
    )
    rows = [
        cancelled_row,
        cancelled_row,
        build_line_item_row(produto_valor_total=1.0),
        cancelled_row | {"data_emissao": "a"},
        build_line_item_row(data_emissao="b"),
    ]
    lines_table.append(create_dataframe(spark, "fiscal_lines", rows))
    (unaffected_file,) = tmp_path.glob("lines/data_emissao=b/*.parquet")
    cancelled_df = create_dataframe(spark, "access_key string", [(key(1),), (key(2),)])
    for failure_step in itertools.count(2, 2):
        try:
            with stop_at(FileSystem, "rename", failure_step):
                voiding.remove_cancelled(lines_table, voided_table, cancelled_df)
            break
        except SimulatedJobFailure:
            continue
    expected = [
        ("2025-11-01", 1, 1.0, 1, 2, 4.0, 0.0),
        ("a", 0, 0.0, 1, 1, 2.0, 0.0),
        ("b", 1, 0.0, 0, 0, 0.0, 0.0),
    ]
    assert_rows(
        voiding.remove_cancelled(lines_table, voided_table, cancelled_df), expected
    )
    assert failure_step > 4 and unaffected_file.exists()
