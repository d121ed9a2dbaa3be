"""Builders for small test documents, archives and tables. All names, keys and corrupt contents are synthetic."""

import io
import warnings
import zipfile
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carimbo.documents.layout import COLUMNS
from carimbo.sources.snapshot import SCHEMAS

NOON = datetime(2026, 1, 15, 12)


def key(number: int, model: str = "55") -> str:
    return f"35260100000000000191{model}001{number:09}1000000010"


def item(product: str = "<cProd>1</cProd>", taxes: str = "", number: int = 1) -> str:
    return f'<det nItem="{number}"><prod>{product}</prod>{f"<imposto>{taxes}</imposto>" if taxes else ""}</det>'


def make_invoice_xml(body: str = "", ide: str = "<nNF>1</nNF>", number: int = 1) -> str:
    return f'<nfeProc><NFe><infNFe Id="NFe{key(number)}"><ide>{ide}</ide>{body}</infNFe></NFe></nfeProc>'


def build_sales_invoice_xml(
    number: int, issue_date: str, *amounts: float, issuer: str = "191"
) -> str:
    """Build an invoice with one line item per amount, each taxed at 10%."""
    items = "".join(
        item(
            f"<vProd>{amount}</vProd>",
            f"<ICMS><G><vBC>{amount}</vBC><vICMS>{amount / 10}</vICMS></G></ICMS>",
            line_no,
        )
        for line_no, amount in enumerate(amounts, start=1)
    )
    total = f"<total><ICMSTot><vNF>{sum(amounts)}</vNF></ICMSTot></total>"
    return make_invoice_xml(
        f"<emit><CNPJ>{issuer}</CNPJ></emit>{items}{total}",
        f"<dhEmi>{issue_date}T10:00:00</dhEmi>",
        number,
    )


def build_event_xml(
    access_key: str,
    event_type: str = "110111",
    details: str = "<xJust>by mistake</xJust>",
    key_tag: str = "chNFe",
) -> str:
    """Build the XML for a document event (a cancellation by default)."""
    body = f"<{key_tag}>{access_key}</{key_tag}><tpEvento>{event_type}</tpEvento><detEvento>{details}</detEvento>"
    return f"<evento><infEvento>{body}</infEvento></evento>"


def build_zip_archive(*members: tuple[str, str | bytes]) -> bytes:
    """Build an uncompressed ZIP archive, allowing duplicate member names."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def build_response_row(
    batch_id: int, keys: list[str], body: bytes | None, status: int | None = 200
) -> dict:
    return {
        "batch_id": batch_id,
        "requested_at": NOON,
        "requested_keys": keys,
        "http_status": status,
        "zip_bytes": body,
        "download_seconds": 1.5,
    }


def build_xml_file_row(
    path: str, xml_text: str | None, landed_at: datetime = NOON
) -> dict:
    return {"file_path": path, "landed_at": landed_at, "xml_text": xml_text}


def build_line_item_row(**overrides: object) -> dict:
    """Build a line item row, using defaults for unspecified columns."""
    defaults = {column.name: 0.0 if column.is_number else "N/A" for column in COLUMNS}
    return {**defaults, "data_emissao": "2025-11-01", **overrides}


def build_feedback_row(
    number: int,
    error_id: int | None,
    cause_ok: bool | None,
    correction_ok: bool | None,
    **overrides,
) -> dict:
    return {
        "id_feedback": number,
        "id_error": error_id,
        "causa_raiz_gerada": "old cause",
        "correcao_gerada": "old correction",
        "flag_causa_raiz_util": cause_ok,
        "flag_correcao_util": correction_ok,
        "data_feedback": NOON,
        **overrides,
    }


def create_dataframe(
    spark: SparkSession, schema: str, rows: list[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from a DDL schema or a snapshot table name. Columns missing from a row are null."""
    spark_schema, table = _build_arrow_table(schema, rows)
    return spark.createDataFrame(table, spark_schema)


def add_parquet_file(directory: Path, schema: str, rows: list[dict | tuple]) -> str:
    """Add a Parquet part file to simulate an upstream write, and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _build_arrow_table(schema, rows)[1],
        directory / f"part-{len(list(directory.iterdir()))}.parquet",
    )
    return str(directory)


def write_file(path: Path, content: str | bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(path)


def _build_arrow_table(
    schema: str, rows: list[dict | tuple]
) -> tuple[StructType, pa.Table]:
    resolved_schema = SCHEMAS.get(schema, schema)
    spark_schema = (
        StructType.fromDDL(resolved_schema)
        if isinstance(resolved_schema, str)
        else resolved_schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark_schema, pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
