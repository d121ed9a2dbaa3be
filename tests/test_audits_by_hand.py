"""Tests for each audit and summary, using small synthetic inputs and hand-computed expected results."""

import pytest
from carimbo.learning.segments import build_issuer_profiles
from carimbo.lines import audits, summaries
from tests.support.builders import create_dataframe, key, build_line_item_row
from tests.support.compare import assert_rows

INFINITY = float("inf")


@pytest.fixture
def table(spark):
    """Return a factory for line item DataFrames. Keyword arguments set column defaults for all rows."""
    return lambda *rows, **defaults: create_dataframe(
        spark, "fiscal_lines", [build_line_item_row(**defaults | row) for row in rows]
    )


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def test_finds_access_key_failures(table):
    # From the right, the digits 1, 5, 5, 5 and 3 have weights 3, 7, 8, 3 and 4. Sum: 105; check digit: 11 - 105 % 11 = 5.
    prefix = "NFe35" + "0" * 18 + "55" + "0" * 11 + "1" + "0" * 9
    header = {"ide_cuf": "35", "emisor_cnpj": "0", "ide_mod": "55", "ide_serie": "0"}
    items = rows(
        "chave_acesso numero_factura",
        (f"{prefix}5", "01"),
        *[(f"{prefix}4", "2")] * 2,
        (prefix, "1"),
    )
    expected = [
        (f"{prefix}4", "check_digit", 2),
        (f"{prefix}4", "number", 2),
        (prefix, "format", 1),
    ]
    assert_rows(audits.find_access_key_failures(table(*items, **header)), expected)


def test_finds_total_mismatches(table):
    items = rows(
        "chave_acesso total_valor_produtos produto_valor_total",
        *[("within a cent", 3.0, 1.005)] * 2,
        ("within a cent", 3.0, 2.0),
        ("short", 3.0, 1.005),
        ("short", 3.0, 2.005),
        ("huge", 2e16, 1.0),
        ("beyond cents", 1e30, 1.0),
        ("sum beyond cents", 1.0, 9e16),
        ("sum beyond cents", 1.0, 8e16),
        ("infinite", 1.0, 1.0),
        ("infinite", 1.0, INFINITY),
        ("N/A", 9.0, 1.0),
    )
    expected = [
        ("short", 300, 302, -2),
        ("huge", 2 * 10**18, 100, 2 * 10**18 - 100),
        ("beyond cents", None, 100, None),
        ("sum beyond cents", 100, None, None),
        ("infinite", 100, None, None),
    ]
    assert_rows(
        audits.find_total_mismatches(table(*items, ide_mod="55")).drop("measure"),
        expected,
    )


def test_finds_tax_mismatches(table):
    items = rows(
        "produto_pis_vbc produto_pis_ppis produto_pis_vpis",
        (10.0, 1.65, 0.18),
        *[(10.0, 1.65, 0.15)] * 2,
        (0.004, 1.65, 5.0),
        (2e16, 10.0, 1.0),
        (1.0, 1e15, 1.0),
        (INFINITY, 1.0, 1.0),
    )
    expected = [
        (1000, 15, 17),
        (2 * 10**18, 100, 2 * 10**17),
        (100, 100, 10**15),
        (None, 100, None),
    ]
    assert_rows(
        audits.find_tax_mismatches(table(*items)),
        [("N/A", "N/A", "N/A", "pis", *row) for row in expected],
    )


def test_finds_cfop_mismatches(table):
    items = rows(
        "ide_tpnf cliente_uf produto_cfop produto_valor_total",
        ("1", "SP", "5102", 1.0),
        ("1", "RJ", "5102", 2.0),
        ("0", "SP", "5102", 4.0),
        ("1", "EX", "7101", 8.0),
        ("0", "RJ", "2202", 16.0),
        ("1", "N/A", "6102", 32.0),
    )
    assert_rows(
        audits.find_cfop_mismatches(table(*items, emisor_uf="SP")),
        [("N/A", "5102", 3, 2, 6.0)],
    )


def test_finds_numbering_gaps_and_duplicates(table):
    items = rows(
        "numero_factura chave_acesso",
        ("1", "a"),
        ("02", "b"),
        ("2", "c"),
        ("6", "d"),
        ("8", "e"),
        ("x", "f"),
    )
    series_df = table(*items, emisor_cnpj="9", ide_mod="55", ide_serie="1")
    assert_rows(
        audits.find_numbering_gaps(series_df),
        [("9", "55", "1", 3, 5, 3), ("9", "55", "1", 7, 7, 1)],
    )
    assert_rows(
        audits.find_duplicate_numbers(series_df), [("9", "55", "1", 2, 2, "b", "c")]
    )


def test_finds_price_outliers(table):
    items = rows(
        "produto_valor_unitario",
        *[(price,) for price in (1.0, 1.25, 9.0, 10.0, 11.0, 80.0, 81.0, 0.0)],
    )
    outliers_df = audits.find_price_outliers(
        table(*items, produto_ncm="12345678"), min_lines=7
    )
    expected = [(1.0, 10.0, "low"), (81.0, 10.0, "high")]
    assert_rows(
        outliers_df.select("produto_valor_unitario", "median_price", "side"), expected
    )


def test_stratified_document_sample(table):
    items = rows(
        "emisor_cnpj chave_acesso",
        *[("big", access_key) for access_key in "aabcde"],
        ("small", "f"),
        ("small", "N/A"),
    )
    sample_df = audits.sample_documents(table(*items), size=2).select(
        "emisor_cnpj", "draw_no", "stratum_size", "weight"
    )
    assert_rows(
        sample_df, [("big", 1, 5, 2.5), ("big", 2, 5, 2.5), ("small", 1, 1, 1.0)]
    )


def test_completeness_profile(table):
    items = rows(
        "produto_sku produto_frete",
        (None, "0"),
        ("N/A", "0.0"),
        ("x", "0.00"),
        ("x", "0.00"),
    )
    profile_df = audits.profile_completeness(table(*items, ide_mod="55")).filter(
        "column_name IN ('produto_sku', 'produto_frete')"
    )
    assert_rows(
        profile_df, [("55", "produto_sku", 1, 1, 2), ("55", "produto_frete", 0, 2, 2)]
    )


def test_tax_rollup(table):
    items = rows(
        "emisor_cnpj chave_acesso ide_tpnf produto_icms_vicms",
        *[("a", "1", "1", 1.0)] * 2,
        ("a", "1", "1", 2.0),
        (None, "N/A", "1", 4.0),
        ("a", "2", "0", 8.0),
    )
    rollup_df = summaries.build_tax_rollup(table(*items, emisor_uf="SP")).select(
        "detail_level",
        "issue_month",
        "emisor_uf",
        "emisor_cnpj",
        "document_count",
        "line_count",
        "icms",
    )
    subtotal_keys = [
        (0, "ALL", "ALL", "ALL"),
        (1, "2025-11", "ALL", "ALL"),
        (2, "2025-11", "SP", "ALL"),
    ]
    issuer_rows = [
        (3, "2025-11", "SP", "a", 1, 2, 3.0),
        (3, "2025-11", "SP", "N/A", 0, 1, 4.0),
    ]
    assert_rows(
        rollup_df,
        [(*group_key, 1, 3, 7.0) for group_key in subtotal_keys] + issuer_rows,
    )


def test_icms_ledger(table):
    columns = "ide_mod produto_icms_cst produto_icms_vbc produto_icms_vicms"
    items = rows(
        columns,
        ("55", "00", 100.0, 18.0),
        ("65", "00", 300.0, 12.0),
        ("55", "40", 0.0, 0.0),
    )
    items += rows(columns, ("57", "00", 9.0, 9.0))
    ledger_df = summaries.build_icms_ledger(table(*items)).select(
        "produto_icms_cst", "line_count", "icms", "effective_rate"
    )
    assert_rows(ledger_df, [("00", 2, 30.0, 7.5), ("40", 1, 0.0, None)])


def test_state_flows(table):
    columns = "chave_acesso cliente_uf total_vnf produto_difal_vicmsufdest"
    items = rows(
        columns,
        ("a", "RJ", 50.0, 1.0),
        ("a", "RJ", 50.0, 2.0),
        ("b", "RJ", 7.0, 4.0),
        ("c", "SP", 9.0, 8.0),
    )
    flows_df = summaries.summarize_state_flows(
        table(*items, emisor_uf="SP", ide_tpnf="1")
    )
    assert_rows(flows_df, [("SP", "RJ", 2, 57.0, 7.0, 0.0, 0.0)])


def test_top_taxed_products(table):
    columns = "produto_sku produto_icms_vicms produto_ipi_vipi"
    items = rows(columns, ("b", 0.005, 0.005), ("a", 0.02, 0.0), ("c", 0.01, 0.0))
    items += rows(columns, ("huge", 2e16, 0.0), ("beyond", 9e16, 9e16))
    ranked_df = summaries.get_top_taxed_products(
        table(*items, emisor_cnpj="9", ide_tpnf="1"), count=4
    )
    expected = [(1, "beyond", None), (2, "huge", 2 * 10**18), (3, "a", 2), (4, "b", 2)]
    assert_rows(ranked_df.select("rank_no", "produto_sku", "tax_cents"), expected)


def test_issuer_profile_shares(table):
    columns = "emisor_cnpj ide_mod produto_icms_csosn produto_ipi_vipi produto_difal_vicmsufdest"
    items = rows(
        columns,
        *[("a", "65", "102", 1.0, 0.0)] * 3,
        ("a", "57", None, 2.0, 1.0),
        ("a", "67", "N/A", 0.0, 0.0),
    )
    assert_rows(
        build_issuer_profiles(table(*items, {"emisor_cnpj": None})),
        [("a", 0.6, 0.4, 0.6, 0.8, 0.2)],
    )
