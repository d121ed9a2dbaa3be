"""SentencePiece segmentation sampling (without replacement) and decoding.

Adding Gumbel noise to each segmentation's log probability and taking the top k yields k distinct samples
(Kool et al., "Stochastic Beams and Where to Find Them", 2019). A* search finds them without full enumeration: the
maximum perturbed score of a set of segmentations is itself a Gumbel variable, located at the set's log probability,
and the lattice's forward scores give that probability exactly.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, forall, lit, when, xxhash64

from carimbo.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    reduce_per_row,
    split_by_offsets,
    slice_by_size,
    splitmix64,
)
from carimbo.llm.lattice import Lattice, UnigramModel
from carimbo.llm.texts import SLICE_BYTES, iter_text_slices, sanitize_text
from carimbo.llm.vocabulary import Vocabulary

# Decode and emit samples once they cover this many bytes of text, to limit memory use on top of the lattice.
_OUTPUT_BYTES = 1 << 19

_SAMPLE_COLUMNS = (
    "sample int, ids array<int>, log_probability double, perturbed_score double, log_inclusion double, "
    "lossless boolean"
)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each full text, or all of them if fewer exist.

    A segmentation's weight is the product of its piece probabilities raised to ``alpha``. Returns one row per
    segmentation: the key, the zero-based ``sample`` index, ``ids``, ``log_probability`` given the text,
    ``perturbed_score``, ``log_inclusion`` and ``lossless``. Probability divided by inclusion probability is the
    importance weight for an unbiased mean over all segmentations. ``lossless`` is true if the ids decode back to the
    text, which holds unless the model normalizes the text or the text contains the whitespace marker U+2581.

    Sampling depends only on the seed, key and text, so task retries and duplicate rows produce the same samples.
    Null keys are treated like any other key. Null or empty text has one segmentation with no ids. Empty input
    returns no rows. Other columns are not read, and no shuffle is needed.
    """
    if samples < 1:
        raise ValueError(f"at least one sample is needed, not {samples}")
    model = UnigramModel(vocabulary, alpha * vocabulary.log_probabilities)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        (model, Decoder(vocabulary))
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield from _sample_batch(
                    batch[row_slice], samples, *broadcast_tokenizer.value
                )

    seeded = docs.select(
        col(key).alias("key"),
        xxhash64(lit(seed), key).alias("seed"),
        sanitize_text(text).alias("text"),
    )
    schema = f"key {seeded.schema['key'].dataType.simpleString()}, {_SAMPLE_COLUMNS}"
    return seeded.mapInArrow(sample_partition, schema).withColumnRenamed("key", key)


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode each token id array as SentencePiece would, adding or replacing the ``text`` column.

    All rows are preserved. The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    broadcast_decoder = df.sparkSession.sparkContext.broadcast(Decoder(vocabulary))

    def decode(id_lists: pa.Array) -> pa.Array:
        slices = slice_by_size(np.asarray(id_lists.value_lengths()), SLICE_BYTES)
        return pa.concat_arrays(
            [
                broadcast_decoder.value.decode(id_lists[row_slice])
                for row_slice in slices
            ]
        )

    is_valid = forall(ids, lambda piece_id: piece_id.between(0, len(vocabulary) - 1))
    valid_ids = when(is_valid, col(ids)).otherwise(array()).cast("array<int>")
    return df.withColumn(text, when(is_valid, arrow_udf(decode, "string")(valid_ids)))


class Decoder:
    """Decodes ids by concatenating their bytes. Falls back to SentencePiece on control/unknown ids or invalid UTF-8."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = np.asarray(id_lists.flatten())
        offsets = lengths_to_offsets(np.asarray(id_lists.value_lengths()))
        piece_bytes = self._spellings.take(ids)
        special_counts = reduce_per_row(np.asarray(piece_bytes.is_null()), offsets)
        data, byte_offsets = get_bytes_and_offsets(piece_bytes.fill_null(b""))
        row_bytes = np.asarray(to_binary_array(data, byte_offsets[offsets]))
        return pa.array(
            list(
                map(
                    self._finish,
                    row_bytes,
                    split_by_offsets(ids, offsets),
                    special_counts,
                )
            ),
            pa.string(),
        )

    def _finish(self, text_bytes: bytes, ids: np.ndarray, special_count: int) -> str:
        text = text_bytes.decode(errors="replace")
        if special_count or "�" in text:
            return self._vocabulary.processor.decode(ids.tolist())
        starts_with_marker = (
            text.startswith(" ") and ids[0] != self._vocabulary.byte_ids[ord(" ")]
        )
        return text[1:] if self._adds_space and starts_with_marker else text

    @cached_property
    def _adds_space(self) -> bool:
        return self._vocabulary.processor.normalize("a") != "a"

    @cached_property
    def _spellings(self) -> pa.Array:
        bytes_by_id = {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._vocabulary.byte_ids.tolist())
        }
        bytes_by_id |= {
            piece_id: piece_bytes
            for piece_bytes, piece_id in self._vocabulary.pieces.items()
        }
        bytes_by_id.pop(self._vocabulary.processor.unk_id(), None)
        return pa.array(
            [bytes_by_id.get(piece_id) for piece_id in range(len(self._vocabulary))],
            pa.large_binary(),
        )


class Sample(NamedTuple):
    ids: np.ndarray
    log_probability: float
    perturbed_score: float
    log_inclusion: float


class SearchHypothesis(NamedTuple):
    """The set of segmentations that end with one of the ``options`` edges in ``span``, followed by ``tail``."""

    span: int
    options: list[int]
    tail: np.ndarray


class GumbelSearch:
    """Gumbel-perturbed A* search from the end of each text to its start.

    The best child of a hypothesis inherits its perturbed score and is sampled according to the child probabilities.
    Each popped hypothesis is therefore rolled out directly to a complete segmentation, and only the branches not
    taken are queued. Rollouts are independent of their starting point, so they are presampled for all texts at once.
    """

    def __init__(
        self, texts: pa.Array, seeds: np.ndarray, model: UnigramModel, samples: int
    ) -> None:
        self._spans = model.vocabulary.spans(texts)
        self._seeds = seeds
        self._unknown = model.vocabulary.processor.unk_id()
        self._lattice = lattice = Lattice(self._spans.distinct, model)
        self._share = np.exp(lattice.log_share)
        # Each node's last incoming edge absorbs any probability mass lost to floating-point rounding.
        self._share[lattice.first_edge[lattice.n_spans + 1 :] - 1] = np.inf
        self._runs = [self._draw_runs(sample_index) for sample_index in range(samples)]

    def top(self, row: int) -> list[Sample]:
        """Return the top segmentations of one text, in descending order of perturbed score."""
        rng = np.random.default_rng(self._seeds[row])
        tiebreaker = count()
        first_span, end_span = self._spans.offsets[row : row + 2]
        heap = [
            (
                -rng.gumbel(),
                next(tiebreaker),
                SearchHypothesis(end_span - first_span, [], np.empty(0, np.int32)),
            )
        ]
        results = []
        for edges, offsets in self._runs:
            if not heap:
                break
            cost, _, (span, options, tail) = heappop(heap)
            prefix = edges[offsets[first_span] : offsets[first_span + span]]
            path = np.concatenate([prefix, self._finish_span(options, rng), tail])
            log_probs = self._lattice.log_share[path]
            results.append((self._ids(path), float(log_probs.sum()), -cost))
            max_branches = len(self._runs) + 1 - len(results)
            for score, branch in self._branches(
                path, log_probs, len(path) - len(tail), options, max_branches, rng
            ):
                # Truncate the branch's Gumbel variable so it cannot exceed the score of the segmentation just found.
                heappush(heap, (np.logaddexp(cost, -score), next(tiebreaker), branch))
        threshold = -heap[0][0] if heap else -math.inf
        return [
            Sample(
                ids, log_prob, score, _log_inclusion_probability(log_prob - threshold)
            )
            for ids, log_prob, score in results
        ]

    def _draw_runs(self, sample_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path through each span of each text. Return the edges in text order and the per-span offsets."""
        lattice, spans = self._lattice, self._spans
        stream_seeds = splitmix64(
            self._seeds + np.uint64(sample_index)
        ) - spans.offsets[:-1].astype(np.uint64)
        active_spans = np.arange(len(spans.codes), dtype=np.int32)
        rng_state = np.repeat(stream_seeds, spans.counts) + active_spans.astype(
            np.uint64
        )
        nodes = lattice.ends[spans.codes]
        steps = []
        lengths = np.zeros(len(active_spans), np.int64)
        while len(active_spans):
            rng_state = splitmix64(rng_state)
            edges = self._pick(
                nodes, (rng_state >> np.uint64(11)).view(np.int64) * 2.0**-53
            )
            steps.append((active_spans, edges))
            lengths[active_spans] = len(steps)
            nodes = lattice.source[edges]
            unfinished = np.flatnonzero(nodes >= lattice.n_spans)
            active_spans = active_spans[unfinished]
            nodes = nodes[unfinished]
            rng_state = rng_state[unfinished]
        offsets = lengths_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.int32)
        for steps_from_end, (active_spans, edges) in enumerate(steps, 1):
            paths[offsets[active_spans + 1] - steps_from_end] = edges
        return paths, offsets

    def _pick(self, nodes: np.ndarray, uniform_draws: np.ndarray) -> np.ndarray:
        """Select one incoming edge per node by inverse CDF sampling."""
        edges = self._lattice.first_edge[nodes]
        pending = np.arange(len(nodes))
        residual = uniform_draws - self._share[edges]
        while len(unfinished := np.flatnonzero(residual >= 0)):
            pending = pending[unfinished]
            edges[pending] = next_edges = edges[pending] + 1
            residual = residual[unfinished] - self._share[next_edges]
        return edges

    def _finish_span(self, options: list[int], rng: np.random.Generator) -> np.ndarray:
        """Sample a path from the start of a span that ends in one of the given edges."""
        path = []
        while options:
            path.append(
                options[
                    np.argmax(
                        self._lattice.log_share[options] + rng.gumbel(size=len(options))
                    )
                ]
            )
            options = self._edges_into(self._lattice.source[path[-1]])
        return np.array(path[::-1], np.int32)

    def _branches(
        self,
        path: np.ndarray,
        log_probs: np.ndarray,
        num_free: int,
        options: list[int],
        max_branches: int,
        rng,
    ) -> Iterator[tuple[float, SearchHypothesis]]:
        """Partition a hypothesis's remaining segmentations by the last edge at which they differ from ``path``.

        Only the first ``num_free`` edges can differ. All branch scores are perturbed, but only the top
        ``max_branches`` are yielded, since the search ends before reaching the rest.
        """
        lattice = self._lattice
        untried = [edge for edge in options if edge != path[num_free - 1]]
        with np.errstate(divide="ignore"):
            scores = np.log(-np.expm1(log_probs[:num_free]))
        if options:
            scores[-1] = np.logaddexp.reduce(lattice.log_share[untried])
        scores += (
            np.cumsum(log_probs[::-1])[::-1][:num_free]
            - log_probs[:num_free]
            - np.log(rng.standard_exponential(num_free))
        )
        for _ in range(min(max_branches, num_free)):
            index = np.argmax(scores)
            if scores[index] == -math.inf:
                return
            siblings = [
                edge
                for edge in self._edges_into(lattice.target[path[index]])
                if edge != path[index]
            ]
            span = (
                np.count_nonzero(lattice.source[path[: index + 1]] < lattice.n_spans)
                - 1
            )
            yield scores[index], SearchHypothesis(
                span,
                untried if options and index == num_free - 1 else siblings,
                path[index + 1 :],
            )
            scores[index] = -math.inf

    def _edges_into(self, node: int) -> list[int]:
        return list(
            range(self._lattice.first_edge[node], self._lattice.first_edge[node + 1])
        )

    def _ids(self, path: np.ndarray) -> np.ndarray:
        """Return a path's token ids. Without byte fallback, consecutive unknown bytes collapse to one unknown id."""
        ids = self._lattice.piece[path]
        is_unknown = ids == self._unknown
        return (
            np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))
            if is_unknown.any()
            else ids
        )


def _log_inclusion_probability(margin: float) -> float:
    """Return the log probability that a Gumbel variable located ``margin`` above a threshold exceeds it."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))


def _sample_batch(
    batch: pa.RecordBatch, samples: int, model: UnigramModel, decoder: Decoder
) -> Iterator[pa.RecordBatch]:
    search = GumbelSearch(
        batch["text"], np.asarray(batch["seed"]).view(np.uint64), model, samples
    )
    for row_slice in slice_by_size(
        np.asarray(pc.binary_length(batch["text"])), max(_OUTPUT_BYTES // samples, 1)
    ):
        results = (
            (row, search.top(row)) for row in range(row_slice.start, row_slice.stop)
        )
        yield _samples_to_record_batch(
            batch,
            [
                (row, index, *sample)
                for row, top_k in results
                for index, sample in enumerate(top_k)
            ],
            decoder,
        )


def _samples_to_record_batch(
    batch: pa.RecordBatch, sample_rows: list[tuple], decoder: Decoder
) -> pa.RecordBatch:
    row_indices, sample_indices, ids, *scores = map(list, zip(*sample_rows))
    id_lists = to_list_array(
        np.concatenate(ids),
        lengths_to_offsets(np.array([len(sample_ids) for sample_ids in ids])),
    )
    columns = {
        "key": batch["key"].take(row_indices),
        "sample": pa.array(sample_indices, pa.int32()),
        "ids": id_lists,
    }
    columns |= {
        name: pa.array(values, pa.float64())
        for name, values in zip(Sample._fields[1:], scores)
    }
    return pa.record_batch(
        columns
        | {
            "lossless": pc.equal(
                decoder.decode(id_lists), batch["text"].take(row_indices)
            )
        }
    )
