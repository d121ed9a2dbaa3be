"""Expected output schema of each query: column names, order and types."""

from carimbo.documents.layout import LINE_SCHEMA

_FLAT_COLUMNS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in LINE_SCHEMA
)
