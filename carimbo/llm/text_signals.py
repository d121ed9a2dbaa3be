"""Document-level text quality signals that distinguish prose from noise."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from carimbo.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    reduce_per_row,
    splitmix64,
)
from carimbo.llm.texts import Parts, map_texts, split_lines, split_words

SIGNALS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_letter_words": "words with a letter",
    "n_plain_words": "words of letters, with no more punctuation than prose puts around a word",
    "n_upper_words": "words whose letters are all capitals",
    "n_echo_words": "words equal to the word before",
    "n_top_word": "occurrences of the commonest word",
    "n_repeat_words": "words in three-word windows that occur twice or more, the first time included",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_closed_lines": "such lines that end as a sentence does",
}

_SYMBOLS = b"#*$%&|<>"
_PLAIN_WORD_PATTERN = (
    r"""^["'(\[¿¡«“‘]?[\pL\pM]+(['’-][\pL\pM]+)*[.,;:!?]?["')\]»”’]?[.,;:]?$"""
)
_TERMINAL_PUNCTUATION_PATTERN = r"""(^|[^.!?])[.!?。]["')»”]?$"""


def text_signals(text: Column | str) -> Column:
    """Return a struct with one long field per entry in ``SIGNALS``. All fields are 0 for null or empty text."""
    return map_texts(
        text, _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )


def flag_consecutive_repeats(words: Parts) -> np.ndarray:
    """Return a boolean mask of the words that equal the previous word in the same text."""
    is_repeat = np.zeros(len(words.codes) + 1, bool)
    is_repeat[1:-1] = words.codes[1:] == words.codes[:-1]
    is_repeat[words.offsets] = False
    return is_repeat[:-1]


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lines = split_lines(texts)
    data, byte_offsets = get_bytes_and_offsets(words.distinct)
    line_suffixes = pc.utf8_slice_codeunits(
        pc.ascii_rtrim_whitespace(lines.distinct), -3
    )
    signals = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": words.total(
            reduce_per_row(np.isin(data, list(_SYMBOLS), kind="table"), byte_offsets)
        ),
        "n_letter_words": words.total(pc.match_substring_regex(words.distinct, r"\pL")),
        "n_plain_words": words.total(
            pc.match_substring_regex(words.distinct, _PLAIN_WORD_PATTERN)
        ),
        "n_upper_words": words.total(pc.utf8_is_upper(words.distinct)),
        "n_echo_words": reduce_per_row(flag_consecutive_repeats(words), words.offsets),
        "n_top_word": reduce_per_row(*_count_part_frequencies(words), np.maximum),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts - np.diff(_count_part_frequencies(lines)[1]),
        "n_closed_lines": lines.total(
            pc.match_substring_regex(line_suffixes, _TERMINAL_PUNCTUATION_PATTERN)
        ),
    }
    return pa.StructArray.from_arrays(
        [pa.array(signals[name], pa.int64()) for name in SIGNALS], list(SIGNALS)
    )


def _count_part_frequencies(parts: Parts) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequency of each distinct part per text, and each text's offset into those frequencies."""
    pairs, counts = np.unique(
        (offsets_to_row_indices(parts.offsets) << 32) | parts.codes, return_counts=True
    )
    return counts, lengths_to_offsets(
        np.bincount(pairs >> 32, minlength=len(parts.counts))
    )


def _count_repeated_words(words: Parts) -> np.ndarray:
    row_indices = offsets_to_row_indices(words.offsets)
    codes = words.codes.astype(np.int64)
    starts = np.flatnonzero(row_indices[2:] == row_indices[:-2])
    prefixes = (row_indices[starts] << 32) | codes[starts]
    suffixes = (codes[starts + 1] << 32) | codes[starts + 2]
    trigrams = pa.array(
        splitmix64(prefixes.view(np.uint64)) ^ suffixes.view(np.uint64)
    ).dictionary_encode()
    trigram_codes = np.asarray(trigrams.indices)
    repeat_starts = starts[np.bincount(trigram_codes)[trigram_codes] > 1]
    in_repeat = np.zeros(len(codes), bool)
    in_repeat[repeat_starts] = in_repeat[repeat_starts + 1] = in_repeat[
        repeat_starts + 2
    ] = True
    return reduce_per_row(in_repeat, words.offsets)
