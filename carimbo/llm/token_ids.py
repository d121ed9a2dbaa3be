"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from carimbo.llm.arrays import to_binary_array, get_bytes_and_offsets, split_by_offsets
from carimbo.llm.texts import BatchCache, Parts, split_words

# Ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 200
# Latin letters unaffected by Unicode normalization, with an optional trailing period or comma.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_PROBE_TEXT = " One two,  THREE.\t4\n5\x0bÉté\x0c(seven)\r\nit's . Straße, camelCase "


class TextEncoder:
    """Encodes whole texts without added special tokens, truncation or padding.

    Only the contents of the tokenizer file are serialized, so executors do not need a local copy of the file.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    @classmethod
    def load(cls, path: str) -> "TextEncoder":
        return cls(Path(path).read_text(encoding="utf-8"))

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if self._by_word is not None:
            return self._by_word.encode(texts)
        return [np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_word(self) -> "WordEncoder | None":
        """The fast-path encoder, if the tokenizer has an end-of-word suffix and both agree on the probe text."""
        if not getattr(self._tokenizer.model, "end_of_word_suffix", None):
            return None
        encoder = WordEncoder(self._tokenizer)
        return (
            encoder
            if encoder.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            == self._ids(_PROBE_TEXT)
            else None
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class WordEncoder:
    """Encodes each distinct word once. Requires a lowercasing byte-level tokenizer with an end-of-word suffix.

    The library spends most of its time on normalization and pre-tokenization. Plain words need little of either,
    so they are passed directly to the BPE model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._merger = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._merger.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._plain, self._others = BatchCache(self._merge, pa.binary()), BatchCache(
            self._encode_fully, pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        is_plain = np.asarray(
            pc.match_substring_regex(words.distinct, _PLAIN_WORD_PATTERN)
        )
        lowercased = pc.utf8_lower(words.distinct.filter(is_plain))
        parts = split_words(
            pc.replace_substring(pc.replace_substring(lowercased, ".", " ."), ",", " ,")
        )
        plain_ids = _concat_part_ids(self._plain(parts.distinct), parts)
        other_ids = self._others(words.distinct.filter(~is_plain))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        data, byte_offsets = get_bytes_and_offsets(
            _concat_part_ids(
                pa.concat_arrays([plain_ids, other_ids]).take(indices), words
            )
        )
        return split_by_offsets(data.view(ID_TYPE), byte_offsets // ID_TYPE.itemsize)

    def _merge(self, words: list[str]) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            ids = np.array(
                self._merger.encode(
                    " ".join(words[start : start + _WORDS_PER_CALL])
                ).ids,
                ID_TYPE,
            )
            yield from _split_ids_to_bytes(
                ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
            )

    def _encode_fully(self, words: list[str]) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            yield from _split_ids_to_bytes(
                np.array(encoding.ids, ID_TYPE),
                np.searchsorted(encoding.word_ids, range(len(batch) + 1)),
            )


def _split_ids_to_bytes(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    data = ids.tobytes()
    return [
        data[start:end]
        for start, end in pairwise((offsets * ID_TYPE.itemsize).tolist())
    ]


def _concat_part_ids(ids: pa.Array, parts: Parts) -> pa.Array:
    """Concatenate the token ids of each text's parts. ``ids`` has one binary value per distinct part."""
    data, byte_offsets = get_bytes_and_offsets(ids.take(parts.codes))
    return to_binary_array(data, byte_offsets[parts.offsets])
