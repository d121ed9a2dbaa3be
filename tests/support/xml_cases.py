"""One synthetic document per flattening rule, with its expected result. Many are intentionally invalid."""

from typing import NamedTuple

from tests.support.builders import make_invoice_xml, item, key


class XmlCase(NamedTuple):
    """An XML input and its expected flattening result.

    ``rows`` holds a subset of the values of each flattened row. If omitted, an accepted document should yield one row.
    """

    xml: str | None
    status: str = "ok"
    rows: list[dict] | None = None
    model: str = "55"


def _build_invoice_with_taxes(taxes: str) -> str:
    return make_invoice_xml(item(taxes=taxes))


def _build_invoice_with_amount(amount: str) -> str:
    return make_invoice_xml(item(f"<vProd>{amount}</vProd>"))


def _build_issue_date_case(timestamp: str, expected_partition: str) -> XmlCase:
    return XmlCase(
        make_invoice_xml(ide=f"<dhEmi>{timestamp}</dhEmi>"),
        rows=[{"data_emissao": expected_partition}],
    )


_INFO_NODE_XML = '<infNFe Id="first"><ide><nNF>1</nNF></ide></infNFe>'
_FIRST_NODE_ROWS = [{"chave_acesso": "first"}]
_PARTIES_XML = (
    "<rem><CNPJ>sender</CNPJ><enderReme><UF>AM</UF></enderReme></rem>"
    "<dest><CPF>recipient</CPF><enderDest><UF>BA</UF></enderDest></dest>"
    "<toma><CNPJ>taker</CNPJ><enderToma><UF>CE</UF></enderToma></toma>"
    "<total><ICMSTot><vNF>9.5</vNF></ICMSTot></total>"
)


def _build_parties_case(
    model: str, customer: str, state: str, sender: str, total: float
) -> XmlCase:
    expected_row = {
        "cliente_cnpj_cpf": customer,
        "cliente_uf": state,
        "cte_rem_cnpj": sender,
        "total_vnf": total,
    }
    return XmlCase(make_invoice_xml(_PARTIES_XML), rows=[expected_row], model=model)


CASES = {
    "undecodable": XmlCase(None, "malformed"),
    "empty file": XmlCase("", "malformed"),
    "cut off": XmlCase(make_invoice_xml()[:-4], "malformed"),
    "text after the root": XmlCase(make_invoice_xml() + "junk", "malformed"),
    "two roots": XmlCase(make_invoice_xml() * 2, "malformed"),
    "bare ampersand": XmlCase(
        make_invoice_xml("<emit><xNome>A & B</xNome></emit>"), "malformed"
    ),
    "byte-order mark": XmlCase('\ufeff<?xml version="1.0"?>' + make_invoice_xml()),
    "declared encoding is ignored": XmlCase(
        '<?xml version="1.0" encoding="ISO-8859-1"?>'
        + make_invoice_xml("<emit><xNome>São</xNome></emit>"),
        rows=[{"emisor_razao_social": "São"}],
    ),
    "external entity is not loaded": XmlCase(
        '<!DOCTYPE a [<!ENTITY x SYSTEM "file:///etc/hostname">]>'
        + make_invoice_xml("<emit><xNome>&x;</xNome></emit>"),
        rows=[{"emisor_razao_social": None}],
    ),
    "event without ide": XmlCase("<procEvento><evento/></procEvento>", "no_info_node"),
    "empty ide": XmlCase(make_invoice_xml(ide=" "), "no_info_node"),
    "two ide": XmlCase(make_invoice_xml("<ide><nNF>2</nNF></ide>"), "no_info_node"),
    "prefixed names": XmlCase(
        '<n:a xmlns:n="urn:x"><n:ide><n:nNF>1</n:nNF></n:ide></n:a>', "no_info_node"
    ),
    "upper-case names": XmlCase("<a><IDE><nNF>1</nNF></IDE></a>", "no_info_node"),
    "ide with only an attribute": XmlCase(
        '<a><ide v="1"/></a>', rows=[{"chave_acesso": "N/A"}]
    ),
    "bare node": XmlCase(_INFO_NODE_XML, rows=_FIRST_NODE_ROWS),
    "default namespace": XmlCase(
        f'<NFe xmlns="urn:x">{_INFO_NODE_XML}</NFe>', rows=_FIRST_NODE_ROWS
    ),
    "very deep envelope": XmlCase(
        "<e>" * 1500 + _INFO_NODE_XML + "</e>" * 1500, rows=_FIRST_NODE_ROWS
    ),
    "lot of two": XmlCase(
        f"<lot><x><y>{_INFO_NODE_XML}</y></x>{_INFO_NODE_XML.replace('first', 'second')}</lot>",
        rows=_FIRST_NODE_ROWS,
    ),
    "ide in a comment": XmlCase(
        f"<a><!-- <ide><nNF>0</nNF></ide> -->{_INFO_NODE_XML}</a>",
        rows=_FIRST_NODE_ROWS,
    ),
    "missing element": XmlCase(
        make_invoice_xml(),
        rows=[{"ide_serie": "N/A", "emisor_uf": "N/A", "total_vnf": 0.0}],
    ),
    "fallback": XmlCase(
        make_invoice_xml(ide="<nCT>007</nCT>"), rows=[{"numero_factura": "007"}]
    ),
    "empty takes no fallback": XmlCase(
        make_invoice_xml(ide="<nNF/><nCT>7</nCT>"), rows=[{"numero_factura": None}]
    ),
    "leaf in another case": XmlCase(
        make_invoice_xml(ide="<NNF>7</NNF>"), rows=[{"numero_factura": "N/A"}]
    ),
    "decoded and trimmed": XmlCase(
        make_invoice_xml(
            "<emit><xNome>\n M&#233;<!-- c -->l <![CDATA[<&>]]> </xNome></emit>"
        ),
        rows=[{"emisor_razao_social": "Mél <&>"}],
    ),
    "invoice parties": _build_parties_case("55", "recipient", "BA", "N/A", 9.5),
    "consumer parties": _build_parties_case("65", "recipient", "BA", "N/A", 9.5),
    "freight parties": _build_parties_case("57", "recipient", "BA", "sender", 0.0),
    "service parties": _build_parties_case("67", "taker", "CE", "N/A", 0.0),
    "parties without a model": _build_parties_case("xx", "recipient", "BA", "N/A", 0.0),
    "local date": _build_issue_date_case("2025-12-31T23:59:59-03:00", "2025-12-31"),
    "date alone": _build_issue_date_case("2024-02-29", "2024-02-29"),
    "impossible date": _build_issue_date_case("2025-02-29T10:00:00", "data_invalida"),
    "short date": _build_issue_date_case("2025-2-3", "data_invalida"),
    "date with a space": _build_issue_date_case("2025-02-03 10:00:00", "data_invalida"),
    "empty date": _build_issue_date_case("", "data_invalida"),
    "first of two references": XmlCase(
        make_invoice_xml(
            ide="<NFref><refNFe> 1 </refNFe></NFref><NFref><refNFe>2</refNFe></NFref>"
        ),
        rows=[{"ide_nfref": "1"}],
    ),
    "paper reference": XmlCase(
        make_invoice_xml(ide="<NFref><refNF><cUF>31</cUF><nNF>9</nNF></refNF></NFref>"),
        rows=[{"ide_nfref": "{cUF=31, nNF=9}"}],
    ),
    "other kind of reference first": XmlCase(
        make_invoice_xml(
            ide="<NFref><refCTe>1</refCTe></NFref><NFref><refNFe>2</refNFe></NFref>"
        ),
        rows=[{"ide_nfref": "N/A"}],
    ),
    "reference with an empty key": XmlCase(
        make_invoice_xml(ide="<NFref><refNFe/></NFref>"), rows=[{"ide_nfref": None}]
    ),
    "lone empty reference": XmlCase(
        make_invoice_xml(ide="<NFref/>"), rows=[{"ide_nfref": "N/A"}]
    ),
    "empty reference among two": XmlCase(
        make_invoice_xml(ide="<NFref/><NFref><refNFe>2</refNFe></NFref>"), "bad_group"
    ),
    "empty customer": XmlCase(make_invoice_xml("<dest> </dest>"), "bad_group"),
    "empty address": XmlCase(
        make_invoice_xml("<emit><enderEmit/></emit>"), "bad_group"
    ),
    "text for a group": XmlCase(make_invoice_xml("<emit>somebody</emit>"), "bad_group"),
    "two issuers": XmlCase(
        make_invoice_xml("<emit><CNPJ>1</CNPJ></emit>" * 2), "bad_group"
    ),
    "group of unknown children": XmlCase(
        make_invoice_xml("<dest><other>1</other></dest>"),
        rows=[{"cliente_nome": "N/A"}],
    ),
    "empty sender of an invoice": XmlCase(make_invoice_xml("<rem/><toma/>")),
    "empty sender of freight": XmlCase(
        make_invoice_xml("<rem/>"), "bad_group", model="57"
    ),
    "empty recipient of a service": XmlCase(
        make_invoice_xml("<dest/><total/>"), model="67"
    ),
    "empty taker of a service": XmlCase(
        make_invoice_xml("<toma/>"), "bad_group", model="67"
    ),
    "bad group before bad number": XmlCase(
        make_invoice_xml("<dest/>" + item("<vProd>x</vProd>")), "bad_group"
    ),
    "no items": XmlCase(
        make_invoice_xml(),
        rows=[{"line_no": 0, "produto_sku": "N/A", "produto_frete": "0.0"}],
    ),
    "lone empty item": XmlCase(
        make_invoice_xml("<det/>"), rows=[{"line_no": 0, "produto_vseg": "0.0"}]
    ),
    "item with only a number": XmlCase(
        make_invoice_xml('<det nItem="4"/>'),
        rows=[{"line_no": 1, "produto_nro_item": "4", "produto_frete": "0"}],
    ),
    "empty item among two": XmlCase(make_invoice_xml(item() + "<det/>"), "bad_group"),
    "equal items": XmlCase(
        make_invoice_xml(item() * 2), rows=[{"line_no": 1}, {"line_no": 2}]
    ),
    "freight is text": XmlCase(
        make_invoice_xml(item("<vFrete>a combinar</vFrete><vSeg/>")),
        rows=[{"produto_frete": "a combinar", "produto_vseg": None}],
    ),
    **{
        f"amount {text!r}": XmlCase(
            _build_invoice_with_amount(text), rows=[{"produto_valor_total": value}]
        )
        for text, value in {
            " 1.50\n": 1.5,
            "+2": 2.0,
            "-.5": -0.5,
            "12.": 12.0,
            "1E2": 100.0,
        }.items()
    },
    **{
        f"amount {text!r}": XmlCase(_build_invoice_with_amount(text), "bad_number")
        for text in (
            "",
            "19,90",
            "1d",
            "1f",
            "NaN",
            "inf",
            "0x10",
            "1_000",
            ".",
            "1e",
            "1 2",
            "١",
            "<v>1</v>",
        )
    },
    "one bad item rejects all": XmlCase(
        make_invoice_xml(item() + item("<qCom>2 un</qCom>")), "bad_number"
    ),
    "bad total": XmlCase(
        make_invoice_xml("<total><ICMSTot><vNF/></ICMSTot></total>"), "bad_number"
    ),
    "bad total that is not read": XmlCase(
        make_invoice_xml("<total><ICMSTot><vNF/></ICMSTot></total>"), model="57"
    ),
    "first tax group in document order": XmlCase(
        _build_invoice_with_taxes(
            "<ICMS><ICMSST><CST>41</CST></ICMSST><ICMS00><CST>00</CST><vBC>x</vBC></ICMS00></ICMS>"
        ),
        rows=[{"produto_icms_cst": "41", "produto_icms_vbc": 0.0}],
    ),
    "tax with a base": XmlCase(
        _build_invoice_with_taxes(
            "<ICMS><ICMS00><vBC>10</vBC><pICMS>18</pICMS><vICMS>1.8</vICMS></ICMS00></ICMS>"
        ),
        rows=[
            {
                "produto_icms_vbc": 10.0,
                "produto_icms_picms": 18.0,
                "produto_icms_vicms": 1.8,
            }
        ],
    ),
    "tax without a base": XmlCase(
        _build_invoice_with_taxes(
            "<ICMS><G><CSOSN>102</CSOSN><pICMS>x</pICMS><vICMS>1</vICMS><vFCP>2</vFCP></G></ICMS>"
        ),
        rows=[
            {
                "produto_icms_cst": "102",
                "produto_icms_vicms": 0.0,
                "produto_icms_vfcp": 2.0,
            }
        ],
    ),
    "excise needs no base": XmlCase(
        _build_invoice_with_taxes(
            "<IPI><cEnq>999</cEnq><IPITrib><CST>50</CST><vIPI>3</vIPI></IPITrib></IPI>"
        ),
        rows=[{"produto_ipi_cst": "50", "produto_ipi_vipi": 3.0}],
    ),
    "substitution inside PIS": XmlCase(
        _build_invoice_with_taxes(
            "<PIS><PISNT><CST>06</CST></PISNT><PISST><vPIS>4</vPIS></PISST></PIS>"
        ),
        rows=[{"produto_pis_cst": "06", "produto_pis_pisst": 4.0}],
    ),
    "substitution beside PIS": XmlCase(
        _build_invoice_with_taxes("<PISST><vPIS>4</vPIS></PISST>"),
        rows=[{"produto_pis_pisst": 0.0}],
    ),
    "PIS by quantity": XmlCase(
        _build_invoice_with_taxes(
            "<PIS><PISQtde><CST>03</CST><vPIS>4</vPIS></PISQtde></PIS>"
        ),
        rows=[
            {
                "produto_pis_cst": "03",
                "produto_pis_vpis": 0.0,
                "produto_pis_pisqtde": "N/A",
            }
        ],
    ),
    "partial differential": XmlCase(
        _build_invoice_with_taxes(
            "<ICMSUFDest><pICMSInter>7</pICMSInter></ICMSUFDest>"
        ),
        rows=[{"produto_difal_picmsinter": 7.0, "produto_difal_vicmsufdest": 0.0}],
    ),
    "taxes that may be empty": XmlCase(
        _build_invoice_with_taxes("<ICMS/><COFINS/><IPI/>"),
        rows=[{"produto_icms_cst": "N/A"}],
    ),
    "empty PIS": XmlCase(_build_invoice_with_taxes("<PIS/>"), "bad_group"),
    "empty differential": XmlCase(
        _build_invoice_with_taxes("<ICMSUFDest/>"), "bad_group"
    ),
    "empty tax group": XmlCase(
        _build_invoice_with_taxes("<ICMS><ICMS40/></ICMS>"), "bad_group"
    ),
    "empty excise group": XmlCase(
        _build_invoice_with_taxes("<IPI><cEnq>9</cEnq><IPINT/></IPI>"), "bad_group"
    ),
    "repeated amount": XmlCase(
        make_invoice_xml(item("<vProd>1</vProd>" * 2)), "bad_number"
    ),
    "repeated text": XmlCase(
        make_invoice_xml(item("<vFrete>1</vFrete><vFrete>2</vFrete>")),
        rows=[{"produto_frete": "1"}],
    ),
    "repeated rate without a base": XmlCase(
        _build_invoice_with_taxes(f"<ICMS><G>{'<pICMS>1</pICMS>' * 2}</G></ICMS>")
    ),
    "repeated tax group": XmlCase(
        _build_invoice_with_taxes(
            f"<ICMS>{'<ICMS40><CST>40</CST></ICMS40>' * 2}</ICMS>"
        ),
        "bad_group",
    ),
}


def build_case_path(case_name: str) -> str:
    return f"202512/{case_name.replace('/', ' ')}/{key(1, CASES[case_name].model)}.xml"
