"""Column expressions that parse the paths of landed files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_like,
    regexp_replace,
    regexp_substr,
    substring,
    substring_index,
)


def base_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)


def strip_extension(name: Column | str) -> Column:
    """Remove the last extension from a file name."""
    return regexp_replace(name, r"\.[^.]*\z", "")


def is_xml_name(path: Column | str) -> Column:
    """Check whether a path ends in ``.xml`` (case-insensitive)."""
    return regexp_like(path, lit(r"(?i)\.xml\z"))


def document_model(path: Column | str) -> Column:
    """Extract the document model from an access-key file name: characters 21-22 if digits, else null."""
    return regexp_substr(substring(base_name(path), 21, 2), lit("[0-9]{2}"))
