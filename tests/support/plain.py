"""Plain Python reference implementation of document and archive parsing, used to verify the Spark jobs.

It reads one file at a time and shares no code with the library: it uses a DOM, and derives column names by
convention instead of from the layout table.
"""

import hashlib
import io
import re
import zipfile
import zlib
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cache
from xml.dom import expatbuilder
from xml.dom.minidom import Element
from xml.parsers.expat import ExpatError

from tests.support.compare import read_table_rows


@dataclass
class Document:
    path: str
    landed_at: datetime | None
    text: str | None
    status: str = "ok"
    node: Element | None = None
    node_path: str | None = None
    lines: list[dict] = field(default_factory=list)

    @property
    def model(self) -> str | None:
        digits = self.path.split("/")[-1][20:22]
        return digits if re.fullmatch("[0-9]{2}", digits) else None

    @property
    def references(self) -> list[Element]:
        return get_child_elements(get_child_elements(self.node, "ide")[0], "NFref")


def get_child_elements(
    element: Element | None, tag: str | None = None
) -> list[Element]:
    nodes = [] if element is None else element.childNodes
    return [
        node
        for node in nodes
        if isinstance(node, Element) and tag in (None, node.tagName)
    ]


def get_element_text(element: Element) -> str:
    if get_child_elements(element):
        return (
            "{"
            + ", ".join(
                f"{child.tagName}={get_element_text(child)}"
                for child in get_child_elements(element)
            )
            + "}"
        )
    text_node_types = (element.TEXT_NODE, element.CDATA_SECTION_NODE)
    return "".join(
        node.data for node in element.childNodes if node.nodeType in text_node_types
    ).strip()


def has_children_or_attributes(element: Element) -> bool:
    return bool(get_child_elements(element)) or element.hasAttributes()


def get_descendants(element: Element) -> list[tuple[str, Element]]:
    visited, stack = [], [("", element)]
    while stack:
        path, current = stack.pop()
        visited.append((path.lstrip("/"), current))
        stack.extend(
            (f"{path}/{child.tagName}", child)
            for child in get_child_elements(current)[::-1]
        )
    return visited[1:]


class _Flattener:
    def __init__(self, document: Document) -> None:
        self.document = document
        self.faults: set[str] = set()

    def all(self, parent: Element | None, tag: str, optional: bool) -> list[Element]:
        matches = get_child_elements(parent, tag)
        is_single_empty = (
            len(matches) == 1
            and not has_children_or_attributes(matches[0])
            and not get_element_text(matches[0])
        )
        return [] if optional and is_single_empty else matches

    def checked(self, matches: list[Element]) -> Element | None:
        if matches and (len(matches) > 1 or not has_children_or_attributes(matches[0])):
            self.faults.add("bad_group")
        return matches[0] if matches else None

    def group(
        self, parent: Element | None, tag: str, optional: bool = False
    ) -> Element | None:
        return self.checked(self.all(parent, tag, optional))

    def first(self, parent: Element | None, prefix: str = "") -> Element | None:
        tags = [
            child.tagName
            for child in get_child_elements(parent)
            if child.tagName.startswith(prefix)
        ]
        return self.group(parent, tags[0]) if tags else None

    def text(
        self, group: Element | None, tags: str, default: str = "N/A"
    ) -> str | None:
        matches = [
            child for tag in tags.split() for child in get_child_elements(group, tag)
        ]
        return (get_element_text(matches[0]) or None) if matches else default

    def texts(
        self, group: Element | None, prefix: str, tags: str, **aliases: str
    ) -> dict:
        tags_by_column = {tag.lower(): tag for tag in tags.split()} | aliases
        return {
            prefix + column: self.text(group, tag)
            for column, tag in tags_by_column.items()
        }

    def amounts(
        self, group: Element | None, prefix: str, tags: str, **aliases: str
    ) -> dict:
        values = {}
        for column, tag in (
            {tag.lower(): tag for tag in tags.split()} | aliases
        ).items():
            raw_value = (
                len(get_child_elements(group, tag)) < 2 and self.text(group, tag, "0")
            ) or ""
            try:
                values[prefix + column] = float(
                    raw_value if set(raw_value) <= set("0123456789+-.eE") else ""
                )
            except ValueError:
                self.faults.add("bad_number")
        return values

    def levied(self, group: Element | None, tax: str) -> dict:
        group_with_base = group if get_child_elements(group, "vBC") else None
        return self.amounts(
            group_with_base, f"produto_{tax.lower()}_", f"vBC p{tax} v{tax}"
        )

    def header(self) -> dict:
        node = self.document.node
        model = self.document.model
        ide = self.group(node, "ide")
        emit = self.group(node, "emit")
        customer = self.group(node, "toma" if model == "67" else "dest")
        address = self.group(customer, "enderToma" if model == "67" else "enderDest")
        sender = self.group(node, "rem") if model == "57" else None
        totals = (
            self.group(self.group(node, "total"), "ICMSTot")
            if model in ("55", "65")
            else None
        )
        document_id = node.getAttribute("Id") if node.hasAttribute("Id") else "N/A"
        address_tags = "xLgr nro xBairro xMun CEP UF"
        total_tags = "vNF vFCP vIPI vBC vST vFCPST vFCPSTRet vBCST vCOFINS vFrete vICMS vICMSDeson vOutro vPIS vSeg"
        return {
            "file_path": self.document.path,
            "model": model,
            "chave_acesso": document_id,
            "cte_infcte": document_id,
            "numero_factura": self.text(ide, "nNF nCT"),
            "data_emissao": _parse_issue_date(self.text(ide, "dhEmi")),
            "ide_nfref": self.text(
                self.checked(self.all(ide, "NFref", True)[:1]), "refNFe refNF"
            ),
            **self.texts(
                ide, "ide_", "serie mod cUF cDV dhSaiEnti indFinal tpEmis tpNF"
            ),
            **self.texts(ide, "ide_", "", data_emissao="dhEmi", cmunicipio="cMunFG"),
            **self.texts(ide, "cte_ide_", "CFOP cDV"),
            **self.texts(emit, "emisor_", "CNPJ IE", razao_social="xNome"),
            **self.texts(
                self.group(emit, "enderEmit"),
                "emisor_",
                f"{address_tags} fone cPais xFant",
                cmunicipio="cMun",
            ),
            **self.texts(customer, "cliente_", "IE", cnpj_cpf="CNPJ CPF", nome="xNome"),
            **self.texts(customer, "cte_dest_", "CPF xNome email"),
            **self.texts(
                address, "cliente_", f"{address_tags} xCpl fone", cmunicipio="cMun"
            ),
            **self.texts(address, "cte_dest_enderdest_", f"{address_tags} cMun cPais"),
            **self.texts(sender, "cte_rem_", "CNPJ IE xNome xFant fone email"),
            **self.texts(
                self.group(sender, "enderReme"),
                "cte_rem_enderreme_",
                f"{address_tags} cMun cPais",
            ),
            **self.amounts(
                totals, "total_", total_tags, valor_produtos="vProd", desconto="vDesc"
            ),
        }

    def item(self, det: Element | None) -> dict:
        product = self.group(det, "prod")
        taxes = self.group(det, "imposto")
        icms = self.first(self.group(taxes, "ICMS", True))
        pis = self.first(self.group(taxes, "PIS"))
        cofins = self.first(self.group(taxes, "COFINS", True))
        ipi = self.first(self.group(taxes, "IPI", True), "IPI")
        default_charge = "0.0" if det is None else "0"
        difal_tags = (
            "vFCPUFDest vICMSUFDest pFCPUFDest pICMSInter pICMSUFDest vICMSUFRemet"
        )
        return {
            "produto_nro_item": (
                det.getAttribute("nItem")
                if det and det.hasAttribute("nItem")
                else "N/A"
            ),
            "produto_frete": self.text(product, "vFrete", default_charge),
            "produto_vseg": self.text(product, "vSeg", default_charge),
            "icms_group": icms.tagName if icms else "N/A",
            **self.texts(product, "produto_", "CFOP CEST NCM cBenef cEANTrib uTrib"),
            **self.texts(
                product,
                "produto_",
                "",
                sku="cProd",
                nome="xProd",
                ean="cEAN",
                unidad="uCom",
            ),
            **self.amounts(
                product, "produto_", "qTrib vUnTrib", cantidad="qCom", desconto="vDesc"
            ),
            **self.amounts(
                product, "produto_valor_", "", unitario="vUnCom", total="vProd"
            ),
            **self.texts(icms, "produto_icms_", "CSOSN orig", cst="CST CSOSN"),
            **self.amounts(
                icms,
                "produto_icms_",
                "vFCP pICMSEfet pICMSST pRedBC pST vBCEfet vBCFCPSTRet vBCST",
            ),
            **self.amounts(
                icms,
                "produto_icms_",
                "vBCSTRet vICMSDeson vICMSEfet vICMSST vICMSSTRet vICMSSubstituto",
            ),
            **self.levied(icms, "ICMS"),
            **self.texts(pis, "produto_pis_", "CST PISQtde"),
            **self.levied(pis, "PIS"),
            **self.amounts(
                self.group(self.group(taxes, "PIS"), "PISST"),
                "produto_pis_",
                "",
                pisst="vPIS",
            ),
            **self.texts(cofins, "produto_cofins_", "CST"),
            **self.levied(cofins, "COFINS"),
            **self.texts(ipi, "produto_ipi_", "CST"),
            **self.amounts(ipi, "produto_ipi_", "vBC pIPI vIPI"),
            **self.amounts(
                self.group(taxes, "ICMSUFDest"), "produto_difal_", difal_tags
            ),
        }

    def lines(self) -> list[dict]:
        header = self.header()
        items = list(enumerate(self.all(self.document.node, "det", True), start=1))
        rows = [
            header | self.item(self.checked([det])) | {"line_no": line_no}
            for line_no, det in items
        ]
        return rows or [header | self.item(None) | {"line_no": 0}]


def _parse_issue_date(timestamp: str | None) -> str:
    date_part = (timestamp or "").split("T")[0]
    try:
        return (
            date_part
            if date.fromisoformat(date_part).isoformat() == date_part
            else "data_invalida"
        )
    except ValueError:
        return "data_invalida"


def read_document(path: str, landed_at: datetime | None, text: str | None) -> Document:
    document = Document(path, landed_at, text)
    try:
        dom = expatbuilder.parseString(text or "", namespaces=False)
    except ExpatError:
        return Document(path, landed_at, text, "malformed")
    for node_path, element in get_descendants(dom):
        if [
            has_children_or_attributes(ide)
            for ide in get_child_elements(element, "ide")
        ] == [True]:
            document.node, document.node_path = element, node_path
            flattener = _Flattener(document)
            lines = flattener.lines()
            document.status = min(flattener.faults, default="ok")
            document.lines = [] if flattener.faults else lines
            return document
    return Document(path, landed_at, text, "no_info_node")


@cache
def landed_documents(snapshot: str) -> list[Document]:
    files = read_table_rows(snapshot, "xml_files")
    return [
        read_document(*file.values())
        for file in files
        if file["file_path"].lower().endswith(".xml")
    ]


def flatten_documents(documents: list[Document]) -> list[dict]:
    return [line for document in documents for line in document.lines]


def get_latest_documents(snapshot: str) -> dict[str, Document]:
    sorted_documents = sorted(
        landed_documents(snapshot),
        key=lambda document: (document.landed_at, document.path),
    )
    latest = {
        document.lines[0]["chave_acesso"]: document
        for document in sorted_documents
        if document.lines
    }
    latest.pop("N/A", None)
    return latest


@cache
def members(snapshot: str) -> list[dict]:
    """Return the archive members of all HTTP 200 responses, in delivery order."""
    member_rows = []
    for batch in sorted(
        read_table_rows(snapshot, "download_batches"),
        key=lambda batch: batch["batch_id"],
    ):
        if batch["http_status"] == 200:
            member_rows += [
                {"batch_id": batch["batch_id"], **member}
                for member in _unzip(batch["zip_bytes"] or b"")
            ]
    return member_rows


def _unzip(zip_bytes: bytes) -> list[dict]:
    if not zipfile.is_zipfile(io.BytesIO(zip_bytes)):
        null_fields = dict.fromkeys(["member_name", "size_bytes", "content_md5"])
        return [{"member_no": 0, "outcome": "bad_archive", **null_fields}]
    archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
    member_rows = []
    for member_no, entry in enumerate(archive.filelist, start=1):
        name = entry.filename
        member = {
            "member_no": member_no,
            "member_name": name,
            "size_bytes": entry.file_size,
            "content_md5": None,
        }
        skip_reasons = {
            "directory": entry.is_dir(),
            "empty": not entry.file_size,
            "not_xml": name[-4:].lower() != ".xml",
        }
        member["outcome"] = next(
            (outcome for outcome, applies in skip_reasons.items() if applies), "xml"
        )
        try:
            if member["outcome"] == "xml":
                member["content"], member["file_name"] = (
                    archive.read(entry),
                    name.split("/")[-1],
                )
                member["content_md5"] = hashlib.md5(member["content"]).hexdigest()
        except (zipfile.BadZipFile, zlib.error):
            member["outcome"] = "unreadable"
        member_rows.append(member)
    return member_rows


def build_landing_store(snapshot: str) -> dict[str, dict]:
    store: dict[str, dict] = {}
    for member in members(snapshot):
        if name := member.get("file_name"):
            store[name] = member | {
                "deliveries": store.get(name, {}).get("deliveries", 0) + 1
            }
    return store


def get_delivered_documents(snapshot: str) -> list[Document]:
    documents = []
    for name, member in build_landing_store(snapshot).items():
        try:
            documents.append(read_document(name, None, member["content"].decode()))
        except UnicodeDecodeError:
            documents.append(read_document(name, None, None))
    return documents


def read_processed_keys(snapshot: str) -> set[str]:
    return {
        (row["raw_key"] or "").strip('"')
        for row in read_table_rows(snapshot, "processed_keys")
    } - {""}


def get_completed_keys(snapshot: str) -> dict[str, int]:
    """Map each key requested in a successful batch to the ID of its latest successful batch."""
    successful_batch_ids = sorted(
        {
            member["batch_id"]
            for member in members(snapshot)
            if member["outcome"] == "xml"
        }
    )
    keys_by_batch = {
        row["batch_id"]: row["requested_keys"]
        for row in read_table_rows(snapshot, "download_batches")
    }
    return {
        key: batch_id
        for batch_id in successful_batch_ids
        for key in keys_by_batch[batch_id]
        if key
    }


def group_rows_by(rows: list, key) -> dict[object, list]:
    groups: dict[object, list] = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups
