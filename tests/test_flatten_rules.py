"""Tests for the flattening rules, with a dedicated XML document for each rule."""

import random
from xml.dom import expatbuilder

import pyarrow.parquet as pq
import pytest

from carimbo.documents.flatten import flatten_lines
from carimbo.documents.layout import LINE_SCHEMA
from carimbo.documents.parsing import parse_documents
from carimbo.sources.snapshot import table_path
from tests.support import plain
from tests.support.builders import create_dataframe, build_xml_file_row
from tests.support.compare import assert_rows, collect_rows
from tests.support.xml_cases import CASES, build_case_path


def create_case_files_df(spark, *case_names):
    return create_dataframe(
        spark,
        "xml_files",
        [
            build_xml_file_row(build_case_path(name), CASES[name].xml)
            for name in case_names
        ],
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    documents_df = parse_documents(create_case_files_df(spark, *CASES)).drop("node")
    return {row["file_path"]: row for row in collect_rows(documents_df)}


@pytest.fixture(scope="module")
def flat_rows(spark):
    lines_df = flatten_lines(
        parse_documents(create_case_files_df(spark, *CASES))
    ).orderBy("line_no")
    return plain.group_rows_by(collect_rows(lines_df), lambda row: row["file_path"])


@pytest.mark.parametrize("name", CASES)
def test_flattening_rule(verdicts, flat_rows, name):
    case = CASES[name]
    parse_result = verdicts[build_case_path(name)]
    rows = flat_rows.get(build_case_path(name), [])
    expected = case.rows or ([{}] if case.status == "ok" else [])
    assert parse_result["status"] == case.status
    assert parse_result["line_count"] == len(rows) == len(expected)
    assert [
        {column: row[column] for column in expected_row}
        for row, expected_row in zip(rows, expected)
    ] == expected


def test_fuzzed_documents_match_reference_implementation(spark, data_root):
    # The mutations are synthetic: elements are dropped, duplicated, emptied, moved, renamed or overwritten.
    rng = random.Random(3)
    originals = [
        doc
        for doc in plain.landed_documents(f"{data_root}/sf0.01")
        if 0 < len(doc.lines) < 5
    ]
    files = []
    for index, original in enumerate(rng.choices(originals, k=1000)):
        dom = expatbuilder.parseString(original.text, namespaces=False)
        for _, element in rng.sample(plain.get_descendants(dom.documentElement), 6):
            mutate_element(element, rng)
        files.append(build_xml_file_row(f"{index}/{original.path}", dom.toxml()))
    expected = [plain.read_document(*file.values()) for file in files]
    documents_df = parse_documents(create_dataframe(spark, "xml_files", files))
    assert {doc.status for doc in expected} == {
        "ok",
        "no_info_node",
        "bad_group",
        "bad_number",
    }
    assert_rows(
        documents_df.select("file_path", "status"),
        [(doc.path, doc.status) for doc in expected],
    )
    assert_rows(flatten_lines(documents_df), plain.flatten_documents(expected))


def mutate_element(element, rng):
    parent = element.parentNode
    mutation_type = rng.randrange(7)
    if parent is None:
        return
    if mutation_type == 0:
        parent.removeChild(element)
    elif mutation_type == 1:
        parent.appendChild(element.cloneNode(deep=rng.random() < 0.5))
    elif mutation_type == 2:
        parent.appendChild(element)
    elif mutation_type == 3:
        element.tagName = element.tagName.swapcase()
    elif mutation_type == 4:
        element.setAttribute("note", "")
    else:
        for child in list(element.childNodes):
            element.removeChild(child)
        element.appendChild(
            element.ownerDocument.createTextNode(rng.choice(["", " ", " 1e1 ", "1,0"]))
        )


def test_parse_errors_include_location(verdicts):
    assert verdicts[build_case_path("empty tax group")]["problem"].startswith(
        "det/imposto/ICMS/* "
    )
    assert verdicts[build_case_path("one bad item rejects all")]["problem"].startswith(
        "det/prod/qCom "
    )
    assert "line 1" in verdicts[build_case_path("bare ampersand")]["problem"]


def test_lenient_parsing_accepts_bad_groups_but_rejects_bad_numbers(spark):
    files_df = create_case_files_df(
        spark, "empty customer", "two issuers", "bad group before bad number"
    )
    lines_df = flatten_lines(parse_documents(files_df, strict=False)).select(
        "emisor_cnpj", "cliente_nome"
    )
    assert_rows(lines_df, [("N/A", "N/A"), ("1", "N/A")])


def test_line_schema_matches_stored_table(data_root):
    stored_schema = pq.read_schema(table_path(f"{data_root}/sf0.001", "fiscal_lines"))
    declared_fields = [
        (field.name, field.dataType.simpleString()) for field in LINE_SCHEMA
    ]
    assert declared_fields == [(field.name, str(field.type)) for field in stored_schema]
