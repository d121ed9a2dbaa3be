"""Exact arithmetic on amounts that are stored as doubles.

Values that cannot be represented become null, and nulls propagate to every derived value. Audits always report
such rows instead of skipping them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when


def cents(name: str) -> Column:
    """Convert to integer cents, rounding half away from zero; null if non-finite or on bigint overflow."""
    return expr(f"try_cast(try_cast(`{name}` AS DECIMAL(20, 2)) * 100 AS BIGINT)")


def round_to_four_decimals(name: str) -> Column:
    """Round a rate or quantity to four decimals, half away from zero; null unless its magnitude is below 1e24."""
    return col(name).try_cast("decimal(28, 4)")


def sum_cents(name: str) -> Column:
    """Sum integer cents exactly; null if any input is null or the sum overflows a bigint.

    The high bits are summed as doubles, which represent them exactly, cannot overflow and propagate nulls as NaN.
    """
    high_bits_sum = f"try_cast(sum(coalesce(double(shiftright(`{name}`, 16)), double('NaN'))) AS BIGINT)"
    return expr(f"try_add(try_multiply({high_bits_sum}, 65536), sum(`{name}` & 65535))")


def max_cents(name: str) -> Column:
    """Return the maximum of an integer cents column; null if any input is null."""
    # Safe as a sentinel: no double converts to exactly this many cents.
    null_sentinel = lit(2**63 - 1)
    max_value = F.max(coalesce(name, null_sentinel))
    return when(max_value < null_sentinel, max_value)


def is_valid_price(name: str) -> Column:
    """Check whether an amount is positive and finite. Spark sorts NaN above infinity, so NaN fails too."""
    return (col(name) > 0) & (col(name) < float("inf"))
