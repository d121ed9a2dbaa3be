"""Edge-case snapshots with data as dirty as the table contracts allow. All corruption is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from carimbo.sources.snapshot import SCHEMAS, table_path
from tests.support.builders import (
    build_zip_archive,
    make_invoice_xml,
    item,
    key,
    build_xml_file_row,
    build_response_row,
    build_sales_invoice_xml,
)
from tests.support.xml_cases import CASES, build_case_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "N/A",
    "nan",
    ' "a";b,\\ ',
    "one\r\ntwo\n",
    "{id_error}",
    "#é🙂",
    "Ａ",
]

_EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    '""',
    '" "',
    "3,5E+43",
    "CHAVE ACESSO",
    'a"b',
    "\t1",
    key(1) + " ",
]

_EDGE_CASE_REPLIES = [
    None,
    "",
    "CONFIANCA:\N{NO-BREAK SPACE} ",
    "CORRECAO: b CAUSA_RAIZ: a CAUSA_RAIZ: again CONFIANCA:ALTA, sim",
    "**CAUSA_RAIZ:** a\ncorrecao: b\N{EM SPACE}",
    "CAUSA_RAIZ_REFINADA: \n CORRECAO_REFINADA: b CORRECAO_REFINADA: again",
]

_EDGE_CASE_RUN_TIMES = [
    None,
    "2026-01-31 02:00:00",
    "2026-01-31T24:00:00",
    "2026-01-31T02:00:00Z",
]
_EDGE_CASE_RUN_TIMES += [
    "2026-01-31T02:00:00.1234567",
    "2026-01-31T23:59:59.5",
    "2026-01-31T02:00:00\n",
]

_MIDNIGHT = datetime(2026, 1, 22)
_ANSWER_TEXTS = dict.fromkeys(
    ["description", "causa_raiz", "correcao"], EDGE_CASE_TEXTS
)
_LABELS = dict.fromkeys(["versao", "origem", "confianca", "hash_resposta"], [None, "x"])
_IDS = {"id_error": [None, 2, 2, 3], "id_regra": [None, 1]}

# Edge-case values by table and column. They replace about 20% of each column's values.
_REPLACEMENT_VALUES = {
    "xml_files": {"landed_at": [_MIDNIGHT, datetime(2026, 1, 1)]},
    "event_files": {
        "landed_at": [_MIDNIGHT],
        "xml_text": [None, "", "<evento><infEvento>"],
    },
    "download_batches": {"upload_seconds": [None]},
    "key_list": {"raw_key": _EDGE_CASE_KEYS + [key(1), key(2), key(3)] * 5},
    "processed_keys": {"raw_key": _EDGE_CASE_KEYS},
    "fiscal_lines": {
        **dict.fromkeys(
            ["emisor_cnpj", "emisor_uf", "cliente_uf", "cliente_cnpj_cpf"],
            [None, "N/A", "", "EX"],
        ),
        **dict.fromkeys(
            ["ide_mod", "ide_serie", "produto_sku", "produto_nome"], [None, "N/A", "0"]
        ),
        "chave_acesso": [
            "N/A",
            f"NFe{key(1)}\n",
            *(f"NFe{key(number)}" for number in range(1, 20)),
        ],
        "ide_nfref": [None, *(key(number) for number in range(1, 24))],
        "numero_factura": [None, "007", "7", "999999999", "1234567890", "7\n"],
        "ide_tpnf": [None, "0", "0"],
        "produto_ncm": [None, "00000000", *["12345678"] * 12],
        "produto_valor_unitario": [0.0, -1.0, float("inf"), float("nan"), 1e6, 0.01],
        "produto_valor_total": [1.005, -2.675, 0.125],
        "produto_icms_vicms": [0.005, -0.015],
        "data_emissao": ["data_invalida", "2025-11-01"],
    },
    "error_catalog": {**_IDS, "description": EDGE_CASE_TEXTS},
    "knowledge_base": {**_IDS, **_ANSWER_TEXTS},
    "feedback": {
        "id_error": [None, None, 2],
        **dict.fromkeys(
            ["flag_causa_raiz_util", "flag_correcao_util"], [None, True, True]
        ),
        **dict.fromkeys(
            [
                "causa_raiz_gerada",
                "sugestao_causa_raiz",
                "sugestao_correcao",
                "usuario",
            ],
            EDGE_CASE_TEXTS,
        ),
        "data_feedback": [None, _MIDNIGHT],
    },
    "refined_answers": {"id_error": [None, 2], **_ANSWER_TEXTS},
    "model_replies": {
        "reply_text": _EDGE_CASE_REPLIES,
        "error_text": [None, ""],
        "id_feedback": [None],
    },
    "answer_history": {
        "id_error": [2],
        "data_execucao": [_MIDNIGHT],
        **_ANSWER_TEXTS,
        **_LABELS,
    },
    "answer_files": {
        **_IDS,
        **_ANSWER_TEXTS,
        **_LABELS,
        "data_geracao": [None, "2026-1-31", "2026-01-31T00", "2026-13-01"],
        "data_execucao": _EDGE_CASE_RUN_TIMES,
    },
}

_TABLES_ALLOWING_DUPLICATES = (
    "processed_keys",
    "fiscal_lines",
    "feedback",
    "answer_history",
)


def write_edge_case_snapshot(source_dir: str, output_dir: Path, seed: int = 1) -> str:
    """Copy a snapshot, injecting duplicate rows, hot keys, and edge-case values, XML documents and ZIP archives."""
    rng = random.Random(seed)
    for table_name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, table_name))
        rows = table.to_pylist()
        for row in rows:
            row |= {
                column: rng.choice(values)
                for column, values in _REPLACEMENT_VALUES[table_name].items()
                if rng.random() < 0.2
            }
        if table_name == "feedback":
            # Feedback rows that share an ID must remain exact duplicates.
            rows = list({row["id_feedback"]: row for row in rows}.values())
        if table_name in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 5) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rows += {
            "xml_files": _make_edge_case_files(),
            "download_batches": _make_edge_case_responses(),
        }.get(table_name, [])
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            table_path(str(output_dir), table_name),
        )
    return str(output_dir)


def write_empty_snapshot(source_dir: str, output_dir: Path) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            pq.read_schema(table_path(source_dir, table_name)).empty_table(),
            table_path(str(output_dir), table_name),
        )
    return str(output_dir)


def _make_edge_case_files() -> list[dict]:
    next_day = _MIDNIGHT + timedelta(days=1)
    references_xml = "".join(
        f"<NFref><refNFe>{key(number)}</refNFe></NFref>" for number in (40, 41, 5)
    )
    return [
        *(
            build_xml_file_row(build_case_path(name), case.xml)
            for name, case in CASES.items()
        ),
        build_xml_file_row("loose.XML", build_sales_invoice_xml(2, "2025-11-03", 5.0)),
        build_xml_file_row(
            "202601/a.xml",
            build_sales_invoice_xml(2, "2026-01-30", 1.005, 2.0),
            next_day,
        ),
        build_xml_file_row(
            "202601/b.xml",
            build_sales_invoice_xml(2, "2025-11-02", 7.0, 8.0, 9.0, issuer=""),
            next_day,
        ),
        build_xml_file_row(
            "202601/c.xml",
            make_invoice_xml(item("<vProd>x</vProd>"), number=2),
            next_day,
        ),
        build_xml_file_row(
            "202601/links.xml", make_invoice_xml(ide=references_xml, number=40)
        ),
        build_xml_file_row("202601/d.xml\n", make_invoice_xml()),
    ]


def _make_edge_case_responses() -> list[dict]:
    first_file = f"{key(1)}.xml"
    second_file = f"{key(2)}.XML"
    corrupt_zip = build_zip_archive((first_file, "<a>intact</a>")).replace(
        b"intact", b"broken"
    )
    mixed_zip = build_zip_archive(
        ("d.xml/", ""),
        ("e.xml", ""),
        ("r.txt", "x"),
        (first_file, "<old/>"),
        (f"sub/{first_file}", build_sales_invoice_xml(1, "", 2.0)),
    )
    return [
        build_response_row(9001, [key(1), key(1), key(9), "", None], mixed_zip),
        build_response_row(9002, [key(3)], corrupt_zip),
        build_response_row(
            9003,
            [key(2)],
            build_zip_archive(
                (second_file, build_sales_invoice_xml(2, "2026-01-02", 3.0))
            ),
        ),
        build_response_row(
            9004,
            [key(2)],
            build_zip_archive(
                (
                    second_file,
                    make_invoice_xml("<emit><xNome>São</xNome></emit>").encode(
                        "latin-1"
                    ),
                )
            ),
        ),
        build_response_row(
            9005,
            [key(3)],
            build_zip_archive(("wide.xml", make_invoice_xml().encode("utf-16"))),
            status=500,
        ),
        build_response_row(
            9006,
            [],
            build_zip_archive(("wide.xml", make_invoice_xml().encode("utf-16"))),
        ),
        build_response_row(9007, [key(3)], mixed_zip[:-30]),
        build_response_row(9008, [key(3)], build_zip_archive()),
        build_response_row(9009, [key(3)], None),
        build_response_row(9010, [key(3)], None, status=None),
    ]
