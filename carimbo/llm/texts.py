"""Arrow helpers that process text in slices of a few megabytes, handling each distinct part only once."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from carimbo.llm.arrays import (
    lengths_to_offsets,
    reduce_per_row,
    slice_by_size,
    splitmix64,
)

# Bytes of text that a task expands into arrays at once. A larger document gets its own slice and is never split.
SLICE_BYTES = 4 << 20
# Per-row overhead added to the text size, so that slices of empty texts are bounded too.
ROW_BYTES = 512
# Size limit for a cache's keys and values, enough for over half a million words.
MAX_CACHE_BYTES = 20 << 20


class Parts(NamedTuple):
    """Dictionary-encoded text parts. The parts of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, parts: pa.Array, offsets: np.ndarray) -> "Parts":
        encoded = parts.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct part, over the parts of each text."""
        return reduce_per_row(np.asarray(values)[self.codes], self.offsets)

    def only(self, mask: np.ndarray | pa.Array) -> "Parts":
        """Filter the parts of each text by ``mask``, which has one boolean per distinct part."""
        mask = np.asarray(mask)
        part_mask = mask[self.codes]
        codes = (np.cumsum(mask, dtype=np.int32) - 1)[self.codes[part_mask]]
        return Parts(
            self.distinct.filter(mask),
            codes,
            lengths_to_offsets(reduce_per_row(part_mask, self.offsets)),
        )


class BatchCache:
    """Memoizes an expensive batch function by key. The cache is cleared when it exceeds its capacity.

    It lives as long as its worker, so entries are stored in Arrow arrays, which use a fifth of the memory of a dict.
    """

    def __init__(
        self,
        compute: Callable[[list], Iterable],
        returns: pa.DataType,
        capacity: int = MAX_CACHE_BYTES,
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._keys = None
        self._values = pa.array([], returns)

    def __call__(self, distinct_keys: pa.Array) -> pa.Array:
        if (
            self._keys is None
            or self._keys.nbytes + self._values.nbytes > self._capacity
        ):
            self._keys, self._values = pa.array([], distinct_keys.type), pa.array(
                [], self._values.type
            )
        batch_indices = pc.index_in(self._keys, distinct_keys)
        cache_indices = np.full(len(distinct_keys), -1)
        cache_indices[np.asarray(batch_indices.drop_null())] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._keys) + np.arange(len(misses))
        keys = distinct_keys.take(misses)
        values = pa.array(self._compute(np.asarray(keys).tolist()), self._values.type)
        if len(values) != len(keys):
            raise ValueError(f"{len(keys)} keys gave {len(values)} values")
        self._keys, self._values = pa.concat_arrays(
            [self._keys, keys]
        ), pa.concat_arrays([self._values, values])
        return self._values.take(cache_indices)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices with about ``SLICE_BYTES`` of text, releasing unused Arrow memory after each one."""
    for row_slice in slice_by_size(
        np.asarray(pc.binary_length(texts)) + ROW_BYTES, SLICE_BYTES
    ):
        yield row_slice
        pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str, compute: Callable[[pa.Array], pa.Array], returns: str
) -> Column:
    """Apply ``compute`` to a text column as an Arrow UDF, one slice of whole texts at a time."""

    def compute_by_slice(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    # Nondeterministic, so the optimizer does not duplicate the UDF in every filter and projection that uses it.
    return arrow_udf(compute_by_slice, returns).asNondeterministic()(
        sanitize_text(text)
    )


def split_words(texts: pa.Array, lower: bool = False) -> Parts:
    """Split texts into non-empty words on ASCII whitespace, optionally lowercasing A-Z."""
    words = _lists_to_parts(
        pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    )
    return words.only(pc.greater(pc.binary_length(words.distinct), 0))


def split_lines(texts: pa.Array) -> Parts:
    """Split texts on line feeds, dropping blank lines."""
    lines = _lists_to_parts(pc.split_pattern(texts, "\n"))
    return lines.only(pc.match_substring_regex(lines.distinct, r"[^\x20\x09-\x0D]"))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(strings.cast(pa.large_binary()))),
        np.uint64,
    )


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of ``width`` values per row. A shorter row has one window and an empty row has none."""
    row_lengths = np.diff(offsets)
    window_counts = np.where(row_lengths > 0, np.maximum(row_lengths - width + 1, 1), 0)
    window_offsets = lengths_to_offsets(window_counts)
    starts = np.arange(window_offsets[-1]) + np.repeat(
        (offsets - window_offsets)[:-1], window_counts
    )
    combined = hashes[starts]
    for step in range(1, width):
        short_windows = window_offsets[:-1][(row_lengths > 0) & (row_lengths <= step)]
        extended = splitmix64(combined) ^ hashes.take(starts + step, mode="clip")
        extended[short_windows] = combined[short_windows]
        combined = extended
    return splitmix64(combined), window_offsets


def _lists_to_parts(lists: pa.Array) -> Parts:
    return Parts.of(
        lists.flatten(), lengths_to_offsets(np.asarray(lists.value_lengths()))
    )
