"""Cleaning, extraction and validation of the 44-digit access key that identifies a fiscal document."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    concat,
    floor,
    lit,
    ltrim,
    nullif,
    pmod,
    regexp_substr,
    right,
    substring,
    when,
)

from carimbo.functions.text import full_match

KEY_PATTERN = "[0-9]{44}"


def clean_state_key(raw: Column | str) -> Column:
    """Strip the enclosing quotes from a key in the processed-key state; null if the result is empty."""
    return nullif(btrim(raw, lit('"')), lit(""))


def clean_listed_key(raw: Column | str) -> Column:
    """Strip leading spaces, then enclosing quotes, from a key in the key list; null if the result is empty."""
    return clean_state_key(ltrim(raw))


def is_access_key(text: Column | str) -> Column:
    """Check whether a string is exactly 44 digits."""
    return full_match(text, KEY_PATTERN)


def extract_access_key(text: Column | str) -> Column:
    """Extract the first 44 consecutive digits from a string; null if there is no match."""
    return regexp_substr(text, lit(KEY_PATTERN))


def extract_document_key(document_id: Column | str = "chave_acesso") -> Column:
    """Extract the key from a document id (optional letter prefix plus key); null for any other format."""
    return when(
        full_match(document_id, f"[A-Za-z]*{KEY_PATTERN}"), right(document_id, lit(44))
    )


def extract_invoice_key(document_id: Column | str) -> Column:
    """Extract the key from an invoice id (``NFe`` prefix plus key); null for any other format."""
    return when(
        full_match(document_id, f"NFe{KEY_PATTERN}"), substring(document_id, 4, 44)
    )


def check_digit(key: Column | str) -> Column:
    """Compute a key's modulo-11 check digit from its first 43 digits, weighted 2 to 9 from the right."""

    def add_weighted_digits(acc: Column, block: Column) -> Column:
        return sum(
            (
                floor(block / 10**position) % 10 * (2 + position)
                for position in range(8)
            ),
            acc,
        )

    # The weights repeat every eight digits, and arithmetic on six such blocks is faster than 43 substrings.
    padded = concat(lit("00000"), key)
    blocks = array(
        *(substring(padded, start, 8).try_cast("bigint") for start in range(1, 49, 8))
    )
    # Remainders 0 and 1 both give 0.
    return pmod(-aggregate(blocks, lit(0).cast("bigint"), add_weighted_digits), 11) % 10
