"""Flatten parsed documents into rows. Expressions are SQL strings, since building hundreds of them is far
cheaper than building ``Column`` objects. Spark prunes any that a query does not select.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carimbo.documents.layout import COLUMNS, PARTITION_COLUMN, FlatColumn, ColumnKind
from carimbo.documents.parsing import (
    OK,
    filter_accepted,
    get_parsed_columns,
    raw_text_sql,
    get_rejections,
)
from carimbo.functions.dates import issue_date
from carimbo.functions.text import MISSING

# Rejected files are written with the line items in their own partition, reusing string columns for status and problem.
REJECTED_PARTITION = "rejected"
_REJECTION_COLUMN_MAP = {"numero_factura": "status", "produto_nome": "problem"}


def flatten_headers(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return one row per accepted document with ``file_path``, the document-level columns and ``extra_exprs``."""
    return _select_headers(filter_accepted(documents), *extra_exprs)


def flatten_lines(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return one row per item of each accepted document with ``file_path``, ``line_no`` and all flat columns.

    ``line_no`` is 1-based. A document without items produces one row of defaults, with ``line_no`` 0.
    ``extra_exprs`` may reference the raw ``item`` struct.
    """
    return _explode_items(
        flatten_headers(documents, "node.det AS items"),
        get_parsed_columns(documents),
        *extra_exprs,
    )


def flatten_with_rejections(documents: DataFrame) -> DataFrame:
    """Return ``flatten_lines`` rows plus a ``REJECTED_PARTITION`` row per rejected file, so one write saves both."""
    headers = _select_headers(
        documents, f"IF(status = '{OK}', node.det, NULL) AS items", "status", "problem"
    )
    rejection_exprs = _REJECTION_COLUMN_MAP | {
        PARTITION_COLUMN: f"'{REJECTED_PARTITION}'"
    }
    overrides = {
        name: F.expr(f"IF(status = '{OK}', {name}, {expr})")
        for name, expr in rejection_exprs.items()
    }
    lines = _explode_items(headers, get_parsed_columns(documents), "status", "problem")
    return lines.withColumns(overrides).drop("status", "problem")


def extract_rejections(flattened_rows: DataFrame) -> DataFrame:
    """Extract the rejections from ``flatten_with_rejections`` output, using the error log schema."""
    rejection_columns = (
        col(name).alias(alias) for name, alias in _REJECTION_COLUMN_MAP.items()
    )
    return get_rejections(
        flattened_rows.filter(col(PARTITION_COLUMN) == REJECTED_PARTITION).select(
            "file_path", *rejection_columns
        )
    )


def sum_over_items(column_name: str) -> str:
    """Build a SQL expression that sums an item column per document, avoiding an explode and group-by."""
    (column,) = (column for column in COLUMNS if column.name == column_name)
    return f"coalesce(aggregate(node.det, 0D, (total, item) -> total + {_amount_sql(column)}), 0D)"


def _select_headers(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    header_exprs = (
        _column_sql(column)
        for column in get_parsed_columns(documents)
        if not column.is_per_item
    )
    headers = documents.selectExpr("file_path", *header_exprs, *extra_exprs)
    return headers.withColumn(PARTITION_COLUMN, issue_date(col("ide_data_emissao")))


def _explode_items(
    headers: DataFrame, columns: list[FlatColumn], *extra_exprs: str
) -> DataFrame:
    return headers.selectExpr(
        "*", "posexplode_outer(items) AS (place, item)"
    ).selectExpr(
        "file_path",
        "coalesce(place + 1, 0) AS line_no",
        *(
            _column_sql(column) if column.is_per_item else column.name
            for column in columns
        ),
        PARTITION_COLUMN,
        *extra_exprs,
    )


def _amount_sql(column: FlatColumn) -> str:
    return f"coalesce(try_cast({raw_text_sql(column)} AS DOUBLE), 0D)"


def _text_sql(column: FlatColumn, default: str) -> str:
    text_expr = raw_text_sql(column)
    return f"CASE WHEN {text_expr} IS NULL THEN {default} WHEN {text_expr} <> '' THEN {text_expr} END"


def _column_sql(column: FlatColumn) -> str:
    if column.is_number:
        expr = _amount_sql(column)
    elif column.kind is ColumnKind.CHARGE:
        expr = _text_sql(column, "IF(place IS NULL, '0.0', '0')")
    elif column.is_attribute:
        expr = f"coalesce({raw_text_sql(column)}, '{MISSING}')"
    else:
        expr = _text_sql(column, f"'{MISSING}'")
    return f"{expr} AS {column.name}"
