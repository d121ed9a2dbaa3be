"""SentencePiece vocabulary lookup tables for BPE merging and lattice segmentation."""

import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

from carimbo.llm.arrays import to_binary_array, get_bytes_and_offsets
from carimbo.llm.texts import Parts

# SentencePiece's whitespace marker. This module converts it back to a plain space, which is two bytes shorter.
SPACE_MARK = "▁".encode()


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A SentencePiece model without user-defined symbols.

    Only the model bytes are serialized, so executors do not need a local copy of the file. Each worker builds the
    lookup tables once.
    """

    def __init__(self, model: bytes) -> None:
        self._model = model

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        return cls(Path(path).read_bytes())

    def __getstate__(self) -> dict:
        return {"_model": self._model}

    def __len__(self) -> int:
        return self.processor.get_piece_size()

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def pieces(self) -> dict[bytes, int]:
        """Piece-to-id mapping for pieces that can match text. Excludes control, unknown, byte and unused pieces."""
        model = self.processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(len(self))
            if not any(check(piece_id) for check in special_checks)
        )
        return {
            model.id_to_piece(piece_id).encode().replace(SPACE_MARK, b" "): piece_id
            for piece_id in normal_ids
        }

    @cached_property
    def byte_ids(self) -> np.ndarray:
        """The byte-fallback id of each byte value, or the unknown id if the model has no piece for that byte."""
        return np.array(
            [self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
            np.int32,
        )

    @cached_property
    def scores(self) -> np.ndarray:
        return np.array(
            [self.processor.get_score(piece_id) for piece_id in range(len(self))]
        )

    @cached_property
    def log_probabilities(self) -> np.ndarray:
        """The unigram log probability (natural log) of each id.

        A unigram model stores these directly. A BPE model stores integer ranks instead, which are converted to
        probabilities using Zipf's law. Byte and unknown pieces get the score of the rarest piece.
        """
        normal_ids = np.fromiter(self.pieces.values(), np.int64)
        scores = self.scores[normal_ids]
        if np.array_equal(scores, scores.round()):
            weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
            scores = np.log(weights / weights.sum())
        all_scores = np.full(len(self), scores.min())
        all_scores[normal_ids] = scores
        return all_scores

    def spans(self, texts: pa.Array) -> Parts:
        """Normalize texts and split them between any two bytes that are never adjacent within a piece.

        No piece crosses these boundaries, so each distinct span can be tokenized independently and only once.
        """
        normalize = self.processor.normalize
        normalized = [
            normalize(text).replace(SPACE_MARK, b" ")
            for text in np.asarray(texts.cast(pa.large_binary()))
        ]
        data, offsets = get_bytes_and_offsets(pa.array(normalized, pa.large_binary()))
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self._separable[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return Parts.of(to_binary_array(data, starts), np.searchsorted(starts, offsets))

    @cached_property
    def _separable(self) -> np.ndarray:
        separable = np.ones((256, 256), bool)
        # Never split before a UTF-8 continuation byte.
        separable[:, 0x80:0xC0] = False
        for pair in {pair for piece in self.pieces for pair in pairwise(piece)}:
            separable[pair] = False
        return separable.ravel()
