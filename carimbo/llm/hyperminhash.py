"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

Each shingle hash maps to a bucket and a value between 0 and 1. A bucket's register stores its minimum value as a
16-bit float: the number of leading zeros, and the ten bits after the first set bit.
"""

import math

import numpy as np
import pyarrow as pa

from carimbo.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    split_by_offsets,
    splitmix64,
)
from carimbo.llm.texts import hash_strings, split_words, hash_windows

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
EMPTY_REGISTER = 0

# Probability that a pair exactly at the threshold shares no LSH band. It drops steeply above the threshold.
MISS_PROBABILITY = 1e-5
# Number of standard deviations an estimate may fall below the threshold before the pair is discarded.
ESTIMATE_MARGIN = 5.5

_FRACTION_BITS = 52


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(texts, lower=True)
    hashes, offsets = hash_windows(
        hash_strings(words.distinct)[words.codes], words.offsets, width
    )
    for text_hashes in split_by_offsets(hashes, offsets):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return split_by_offsets(
        hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
    )


def get_set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64, len(sets))


def build_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Build one sketch per set, as a row of ``BUCKETS`` registers."""
    hashes = np.concatenate([np.empty(0, np.uint64), *sets])
    register_indices = offsets_to_row_indices(
        lengths_to_offsets(get_set_sizes(sets))
    ) * BUCKETS + (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
    # The sets are sorted and the top bits select the bucket, so each bucket's first hash is its minimum.
    bucket_starts = np.flatnonzero(np.diff(register_indices, prepend=-1))
    min_hashes = (hashes[bucket_starts] << np.uint64(BUCKET_BITS)) >> np.uint64(
        64 - _FRACTION_BITS
    )
    significand, exponent = np.frexp((min_hashes + 0.5) * 2.0**-_FRACTION_BITS)
    mantissa = ((2 * significand - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.full(len(sets) * BUCKETS, EMPTY_REGISTER, np.uint16)
    registers[register_indices[bucket_starts]] = (
        (1 - exponent) << MANTISSA_BITS
    ) | mantissa
    return registers.reshape(-1, BUCKETS)


def choose_band_width(threshold: float) -> int:
    """Return the largest band width, in registers, whose false negative rate is within ``MISS_PROBABILITY``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (n for n in widths if (1 - threshold**n) ** (BUCKETS // n) <= MISS_PROBABILITY),
        default=1,
    )


def compute_band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Compute a 64-bit key for each band of ``band_width`` registers in each sketch."""
    n_bands = BUCKETS // band_width
    bands = _densify(registers)[:, : n_bands * band_width].reshape(
        -1, n_bands, band_width
    )
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(registers), 1))
    for position in range(band_width):
        keys = splitmix64(keys) ^ bands[:, :, position]
    return splitmix64(keys).view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of non-empty buckets that match, corrected for random collisions."""
    n_both_empty = np.count_nonzero((left | right) == EMPTY_REGISTER, axis=-1)
    n_matches = np.count_nonzero(left == right, axis=-1) - n_both_empty
    collisions = expected_collisions(n_left, n_right)
    return (n_matches - collisions) / np.maximum(
        BUCKETS - n_both_empty - collisions, 1e-9
    )


def expected_collisions(n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Return the expected number of matching buckets between sketches of disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. Two minima collide if they fall into the same
    mantissa quantization step, and the step size halves with each additional leading zero.
    """
    left_rate = np.asarray(n_left) / BUCKETS
    right_rate = np.asarray(n_right) / BUCKETS
    total_rate = np.maximum(left_rate + right_rate, 1 / BUCKETS)
    return (
        BUCKETS
        * left_rate
        * right_rate
        / total_rate**2
        * np.interp(np.log2(total_rate), *_COLLISION_CURVE)
    )


def may_reach_threshold(
    left: np.ndarray,
    right: np.ndarray,
    n_left: np.ndarray,
    n_right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return whether two sets could meet the similarity threshold, given their sizes and sketches."""
    margin = (
        ESTIMATE_MARGIN * math.sqrt(threshold * (1 - threshold) / BUCKETS) + 1 / BUCKETS
    )
    passes_size_filter = np.minimum(n_left, n_right) + 1 > threshold * np.maximum(
        n_left, n_right
    )
    return passes_size_filter & (
        estimate_jaccard(left, right, n_left, n_right) >= threshold - margin
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own fixed pseudorandom probe order.

    Short texts leave most buckets empty, and would otherwise all collide on bands of empty registers.
    """
    densified = registers.astype(np.uint64) | (
        np.arange(BUCKETS, dtype=np.uint64) << np.uint64(16)
    )
    is_occupied = registers != EMPTY_REGISTER
    rows, buckets = np.nonzero(~is_occupied & is_occupied.any(axis=1, keepdims=True))
    for probes in _build_probe_orders():
        if not len(rows):
            break
        found = is_occupied[rows, probes[buckets]]
        densified[rows[found], buckets[found]] = densified[
            rows[found], probes[buckets[found]]
        ]
        rows, buckets = rows[~found], buckets[~found]
    return densified


def _build_probe_orders() -> np.ndarray:
    return np.argsort(
        splitmix64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, BUCKETS),
        axis=1,
    ).T


def _compute_collision_curve() -> tuple[np.ndarray, np.ndarray]:
    """Tabulate rate times the mean quantization step at the minimum, by log2 of two sets' combined rate per bucket."""
    exponents = np.arange(-BUCKET_BITS, 32, 0.25)
    rates = 2.0 ** exponents[:, None]
    lower_bounds = 2.0 ** -np.arange(1, _FRACTION_BITS + 1)
    weighted_steps = (
        lower_bounds
        / (1 << MANTISSA_BITS)
        * (np.exp(-rates * lower_bounds) - np.exp(-2 * rates * lower_bounds))
    )
    return exponents, (rates * weighted_steps).sum(axis=1)


_COLLISION_CURVE = _compute_collision_curve()
