"""Strict date and time parsing, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_sub,
    lit,
    substring,
    substring_index,
    when,
)

from carimbo.functions.text import full_match

# Partition value for documents whose issue date cannot be parsed.
INVALID_DATE = "data_invalida"

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def parse_iso_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date; null for anything else."""
    return when(full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm:ss`` timestamp with up to six fractional digits; null for anything else."""
    return when(
        full_match(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would shift the value by the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def issue_date(issued_at: Column) -> Column:
    """Return a document's partition value: the issuer's local date, or ``INVALID_DATE`` if unparseable."""
    day = substring_index(issued_at, "T", 1)
    return when(parse_iso_date(day).isNotNull(), day).otherwise(INVALID_DATE)


def issue_month() -> Column:
    """Return the ``yyyy-MM`` of a line item's partition value, leaving ``INVALID_DATE`` unchanged."""
    day = col("data_emissao")
    return (
        when(day == INVALID_DATE, day)
        .otherwise(substring(day, 1, 7))
        .alias("issue_month")
    )


def processing_folder(run_date: Column) -> Column:
    """Return the ``yyyyMM`` folder that a run processes. A run on day 1 closes out the previous month."""
    return date_format(date_sub(run_date, 1), "yyyyMM")


def processing_folder_name(run_date: date) -> str:
    """Like ``processing_folder``, but for a Python date."""
    return f"{run_date - timedelta(days=1):%Y%m}"
