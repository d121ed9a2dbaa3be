"""Homomorphic fingerprints of a text's multiset of paragraphs, using only native Spark expressions.

Each paragraph is hashed to a wide vector, and the fingerprint is the lane-wise sum of those vectors modulo 2 ** 32
(Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997). Fingerprints are therefore independent
of paragraph order and support incremental inserts and deletes without the full text. Vector entries are signed
16-bit integers, so sums rarely overflow and the fingerprints can also estimate the paragraph overlap of two texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    sha2,
    shiftleft,
    shiftright,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

LANES = 128
LANE_BITS = 32
ENTRY_BITS = 16


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of each full text as ``output_col``, replacing any existing column with that name.

    Requires no shuffle and preserves all rows, including duplicates. Empty input produces empty output.
    """
    return docs.withColumn(output_col, fingerprint(text_col))


def fingerprint(text: Column | str) -> Column:
    """Hash a text to an array of ``LANES`` integers. Paragraphs are non-empty lines; null or empty text gives zeros."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_vector(acc: Column, digest: Column) -> Column:
        return transform(
            acc,
            lambda total, lane: total
            + shiftright(xxhash64(lane, digest), 64 - ENTRY_BITS),
        )

    zeros = array_repeat(lit(0).cast("long"), LANES)
    return transform(aggregate(digests, zeros, add_vector), _wrap_to_int32)


def insert_paragraphs(
    fingerprint_col: Column | str, paragraphs: Column | str
) -> Column:
    """Add the paragraphs of another text to a fingerprint. A null fingerprint stays null."""
    return zip_with(
        fingerprint_col,
        fingerprint(paragraphs),
        lambda a, b: _wrap_to_int32(a.cast("long") + b),
    )


def delete_paragraphs(
    fingerprint_col: Column | str, paragraphs: Column | str
) -> Column:
    """Remove the paragraphs of another text from a fingerprint, one occurrence each."""
    return zip_with(
        fingerprint_col,
        fingerprint(paragraphs),
        lambda a, b: _wrap_to_int32(a.cast("long") - b),
    )


def combine_fingerprints(
    docs: DataFrame, *keys: str, name: str = "fingerprint"
) -> DataFrame:
    """Sum fingerprints per group, or over the whole table, to get the fingerprint of the combined paragraphs.

    Comparing two sums verifies that a shuffle, split or copy preserved every paragraph, without joining the tables.
    Each task emits one partial sum per group, regardless of group size. Duplicate rows each contribute, null
    fingerprints are ignored, and null keys form their own group. Empty input yields no rows when grouped, and an
    all-zero fingerprint otherwise.
    """
    # A 64-bit sum can accumulate 2 ** 48 paragraphs without overflow.
    totals = array(*(F.sum(col(name)[lane]) for lane in range(LANES)))
    return docs.groupBy(*keys).agg(
        transform(totals, lambda total: _wrap_to_int32(zeroifnull(total))).alias(name)
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' paragraphs from their fingerprints.

    Returns 1 only for equal fingerprints. The standard error is at most about 0.05.
    """

    def sum_lanes(term_fn) -> Column:
        terms = zip_with(
            left, right, lambda a, b: term_fn(a.cast("double"), b.cast("double"))
        )
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    sums = array(
        struct(
            sum_lanes(lambda a, b: a * b).alias("shared"),
            sum_lanes(lambda a, b: (a - b) ** 2).alias("apart"),
        )
    )

    def compute_jaccard(stats: Column) -> Column:
        estimate = stats.shared / (stats.shared + stats.apart)
        return (
            when(stats.apart == 0, 1.0).when(stats.shared <= 0, 0.0).otherwise(estimate)
        )

    # Pass the sums as a lambda argument so that each is evaluated only once.
    return transform(sums, compute_jaccard)[0]


def fingerprint_to_hex(fingerprint_col: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    mask = (1 << LANE_BITS) - 1
    hex_lanes = transform(
        fingerprint_col,
        lambda lane: lpad(F.hex(lane.bitwiseAND(mask)), LANE_BITS // 4, "0"),
    )
    return lower(array_join(hex_lanes, ""))


def _wrap_to_int32(total: Column) -> Column:
    return shiftright(shiftleft(total, 64 - LANE_BITS), 64 - LANE_BITS).cast("int")
