"""Sequence packing with first-fit decreasing, applied to random document groups that each fit in one task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    when,
)

from carimbo.llm.draws import with_unique_random_draws
from carimbo.llm.texts import ROW_BYTES, iter_text_slices, sanitize_text
from carimbo.llm.token_ids import ID_TYPE, TextEncoder

# About 3,000 typical documents, or 800 sequences. Only the last sequence in a group is significantly underfilled.
GROUP_BYTES = 8 << 20

_PIECE_COLUMNS = "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    capacity: int = 4096,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and pack the result into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder. Returns one row per
    piece: the key, ``start`` within the document, ``length``, ``doc_tokens``, ``ids`` as little-endian 32-bit
    integers, ``sequence_id`` and ``offset`` within the sequence. Sequence ids are unique but have gaps between groups.

    Documents are hash-partitioned by seed and key into groups of about ``group_bytes``, so the result is independent
    of input partitioning and no group is dominated by one source or by duplicates of one text. Texts are shuffled
    once, before tokenization, because they are smaller than their token ids.

    Null or empty text encodes to just ``eos_id``. Rows with duplicate or null keys are all packed, and are assigned
    to groups independently. Pieces of equal length are placed in hash order. Empty input returns no rows. Other
    columns are not read.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one id, not {capacity}")
    texts = docs.select(col(key).alias("key"), sanitize_text(text).alias("text"))
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0] or 0
    )
    # Broadcast the encoder so that it and its cache are reused across tasks. It is the size of the tokenizer file.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def pack_group(group: pa.Table) -> pa.Table:
        sorted_docs = group.sort_by("draw").combine_chunks().to_batches()[0]
        pieces = pa.Table.from_batches(
            _split_into_pieces(sorted_docs, broadcast_encoder.value, eos_id, capacity)
        )
        bins, offsets = first_fit_decreasing(pieces["length"].to_pylist(), capacity)
        sequence_ids = (group["group"][0].as_py() << 32) + bins
        return pieces.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))

    with_draws = with_unique_random_draws(texts, seed)
    grouped = with_draws.withColumn(
        "group", pmod("draw", lit(total_bytes // group_bytes + 1))
    ).groupBy("group")
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {_PIECE_COLUMNS}"
    return grouped.applyInArrow(pack_group, schema).withColumnRenamed("key", key)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, lengths, ids)`` rows, padded to ``capacity``.

    ``lengths`` lists the piece lengths in order, for building attention masks. Sequences whose length is already
    a power of two are not padded, since accelerators accept those sizes.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("used")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_bytes = (
        when(bit_count("used") == 1, col("used")).otherwise(capacity) * ID_TYPE.itemsize
    )
    ids = rpad(
        concatenated_ids,
        padded_bytes.cast("int"),
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id", col("pieces.length").alias("lengths"), ids.alias("ids")
    )


def first_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the first bin it fits in. Return each item's bin and offset.

    Bins are the leaves of a tournament tree where each node stores the maximum free space in its subtree, so
    finding and updating the first bin that fits takes logarithmic time.
    """
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        node, length = 1, lengths[item]
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[item], offsets[item] = node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _split_into_pieces(
    docs: pa.RecordBatch, encoder: TextEncoder, eos_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    eos = np.array([eos_id], ID_TYPE)
    for row_slice in iter_text_slices(docs["text"]):
        encoded_docs = [
            np.concatenate([ids, eos])
            for ids in encoder.encode(docs["text"][row_slice])
        ]
        piece_starts = [
            (row, start)
            for row, ids in enumerate(encoded_docs)
            for start in range(0, len(ids), capacity)
        ]
        pieces = [
            encoded_docs[row][start : start + capacity] for row, start in piece_starts
        ]
        yield pa.record_batch(
            {
                "key": docs["key"][row_slice].take([row for row, _ in piece_starts]),
                "start": [start for _, start in piece_starts],
                "length": [len(piece) for piece in pieces],
                "doc_tokens": [len(encoded_docs[row]) for row, _ in piece_starts],
                "ids": [piece.tobytes() for piece in pieces],
            }
        )
