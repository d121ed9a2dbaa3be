"""Text matching, trimming and splitting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split_part,
    substring_index,
    transform,
)

# Placeholder in the line item table's text columns when the element is missing from the document.
MISSING = "N/A"

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def is_known(name: str) -> Column:
    """Check whether a column is neither null nor the ``MISSING`` placeholder."""
    return col(name).isNotNull() & (col(name) != MISSING)


def fill_missing(name: str) -> Column:
    """Replace nulls with the ``MISSING`` placeholder, keeping the column name."""
    return coalesce(name, lit(MISSING)).alias(name)


def format_value(value: Column) -> Column:
    """Format a value as a string for fingerprints and prompts, rendering null as ``nan``."""
    return coalesce(value.cast("string"), lit("nan"))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}+|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def first_word(text: Column) -> Column:
    """Return the first whitespace-delimited word, or ``''`` if there is none."""
    return regexp_extract(text, f"[^{_WHITESPACE_PATTERN}]+", 0)


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens of letters and decimal digits, preserving order."""
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(r"[\p{L}\p{Nd}]+"), 0)
    return transform(tokens, lambda token: lower(token))


def extract_section(text: Column, marker: str, until: str | None = None) -> Column:
    """Extract the trimmed text after ``marker``, up to its next occurrence or ``until``; ``''`` if no marker."""
    section = split_part(text, lit(marker), lit(2))
    if until is not None:
        section = substring_index(section, until, 1)
    return strip_whitespace(section)
