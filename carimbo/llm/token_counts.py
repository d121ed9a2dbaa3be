"""Byte-pair encoding (BPE) token counts, computed without materializing the token ids."""

from functools import cached_property
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from carimbo.llm.texts import BatchCache, map_texts
from carimbo.llm.vocabulary import Vocabulary


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece BPE token count of the whole text, excluding BOS and EOS tokens.

    Requires no shuffle and preserves all rows, including duplicates. Empty input gives empty output. Null or empty
    text has 0 tokens. Strings such as ``<s>`` are treated as plain text. An existing ``n_tokens`` is overwritten.
    """
    # Broadcast the counter so that it and its cache are reused across tasks. It is the size of the model file.
    counter = docs.sparkSession.sparkContext.broadcast(BpeTokenCounter(vocabulary))
    return docs.withColumn(
        "n_tokens",
        map_texts(text_col, lambda texts: counter.value.count(texts), "long"),
    )


class BpeTokenCounter:
    """Counts the symbols that remain once no adjacent pair can be merged into a vocabulary piece."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def count(self, texts: pa.Array) -> pa.Array:
        spans = self._vocabulary.spans(texts)
        return pa.array(spans.total(self._memo(spans.distinct)))

    @cached_property
    def _memo(self) -> BatchCache:
        return BatchCache(
            lambda spans: (self._count_span(span.decode()) for span in spans),
            pa.int32(),
        )

    @cached_property
    def _ranks(self) -> dict[str, float]:
        ranks = (-self._vocabulary.scores).tolist()
        return {
            piece.decode(): ranks[piece_id]
            for piece, piece_id in self._vocabulary.pieces.items()
        }

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        if len(set(self._vocabulary.byte_ids.tolist())) < 256:
            raise ValueError("counting needs a model with byte fallback")
        return frozenset(piece for piece in self._ranks if len(piece) == 1)

    def _count_span(self, span: str) -> int:
        num_symbols = len(span)
        if not self._alphabet.issuperset(span):
            num_symbols += sum(
                len(symbol.encode()) - 1
                for symbol in span
                if symbol not in self._alphabet
            )
        return num_symbols - count_merges(span, self._ranks)


def count_merges(text: str, ranks: dict[str, float]) -> int:
    """Count BPE merges in O(n log n), merging the lowest-ranked adjacent pair first and the leftmost on ties.

    Symbols form a doubly linked list and are identified by the index of their first character. Pairs invalidated
    by an earlier merge stay in the heap and are skipped when popped (lazy deletion).
    """
    length, get_rank = len(text), ranks.get
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(length - 1)
        if (rank := get_rank(text[i : i + 2])) is not None
    ]
    heapify(heap)
    next_index = list(range(1, length + 2))
    prev_index = list(range(-1, length))
    num_merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_index[left] != right or next_index[right] != end:
            continue
        num_merges += 1
        next_index[left], next_index[right], prev_index[end] = end, -1, left
        if left and (rank := get_rank(text[prev_index[left] : end])) is not None:
            heappush(heap, (rank, prev_index[left], left, end))
        if (
            end < length
            and (rank := get_rank(text[left : next_index[end]])) is not None
        ):
            heappush(heap, (rank, left, end, next_index[end]))
    return num_merges
