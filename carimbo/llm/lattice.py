"""Vectorized segmentation lattices for batches of short spans, with the forward algorithm in log space."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from carimbo.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from carimbo.llm.vocabulary import Vocabulary


class UnigramModel:
    """A vocabulary with a natural-log score for each piece id."""

    def __init__(self, vocabulary: Vocabulary, scores: np.ndarray) -> None:
        self.vocabulary, self.scores = vocabulary, scores

    @cached_property
    def trie(self) -> "EndingTrie":
        return EndingTrie(self.vocabulary.pieces)


class EndingTrie:
    """An array-backed trie of reversed pieces for vectorized, byte-by-byte lookups. State 0 is the root."""

    def __init__(self, pieces: dict[bytes, int]) -> None:
        states, children = {b"": 0}, defaultdict(dict)
        for piece in pieces:
            for start in reversed(range(len(piece))):
                children[states[piece[start + 1 :]]][piece[start]] = states.setdefault(
                    piece[start:], len(states)
                )
        self.piece = np.array([pieces.get(suffix, -1) for suffix in states], np.int32)
        self._row = np.zeros(len(states), np.int32)
        self._parent = np.full(len(states), -1, np.int32)
        # A state's row only covers its lowest to highest byte, so each transition must be validated by a parent check.
        # Out-of-range lookups are clipped to the ends of the table and return the root, which has no parent.
        table = [0]
        for state, transitions in children.items():
            self._row[state] = len(table) - min(transitions)
            self._parent[list(transitions.values())] = state
            table.extend(
                transitions.get(byte, 0)
                for byte in range(min(transitions), max(transitions) + 1)
            )
        self._table = np.array([*table, 0], np.int32)

    def advance(
        self, states: np.ndarray, byte_values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the lookups that have a transition for their byte, and their next states."""
        next_states = self._table.take(self._row[states] + byte_values, mode="clip")
        valid_indices = np.flatnonzero(self._parent[next_states] == states)
        return valid_indices, next_states[valid_indices]


class Lattice:
    """A segmentation lattice with a node per byte position in each span and an edge per matching piece.

    Nodes are numbered by their distance from the span's start, so that each recursion step processes one
    contiguous level of all spans. The first ``n_spans`` nodes are start nodes, and ``ends`` holds each span's end node.
    The edges into node ``n`` are ``first_edge[n]:first_edge[n + 1]``; each has a ``source`` and a ``piece``.
    ``forward`` is the log of the total weight of all paths from the start to a node.
    """

    def __init__(self, spans: pa.Array, model: UnigramModel) -> None:
        self.n_spans = len(spans)
        self._scores = model.scores
        self._order_edges(*self._find_edges(model, *self._lay_out(spans)))
        self.forward = np.zeros(len(self.first_edge) - 1)
        for nodes, edges in self._by_level(range(1, len(self._levels) - 1)):
            weights = self.forward[self.source[edges]] + self._scores[self.piece[edges]]
            self.forward[nodes] = np.logaddexp.reduceat(
                weights, self.first_edge[nodes] - edges.start
            )

    @property
    def log_marginals(self) -> np.ndarray:
        """The log probability of each span, marginalized over all of its segmentations."""
        return self.forward[self.ends]

    @cached_property
    def log_share(self) -> np.ndarray:
        """The log probability of each edge, given that the path reaches its target node."""
        log_probs = self.forward[self.source]
        log_probs += self._scores[self.piece]
        log_probs -= self.forward[self.target]
        return log_probs

    def expected_counts(self, occurrences: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece id over all segmentations, weighting spans by ``occurrences``."""
        node_counts = np.zeros(len(self.forward))
        node_counts[self.ends] = occurrences
        edge_counts = np.exp(self.log_share)
        for _, edges in self._by_level(range(len(self._levels) - 2, 0, -1)):
            edge_counts[edges] *= node_counts[self.target[edges]]
            node_counts[self.source[edges]] += edge_counts[edges]
        return np.bincount(self.piece, edge_counts, len(self._scores))

    def _lay_out(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Assign node ids, and return each node's preceding byte and preceding node."""
        data, offsets = get_bytes_and_offsets(spans)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        level_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        self._levels = lengths_to_offsets(level_sizes)
        self.ends = self._levels[lengths] + np.argsort(longest_first)
        level = offsets_to_row_indices(self._levels)
        nodes = np.arange(self._levels[-1])
        span_start = offsets[longest_first][nodes - self._levels[level]]
        return data[span_start + level - 1], (nodes - level_sizes[level - 1]).astype(
            np.int32
        )

    def _find_edges(
        self, model: UnigramModel, last_byte: np.ndarray, prev_node: np.ndarray
    ) -> list[np.ndarray]:
        """Return the targets, sources and pieces of all edges by scanning backwards from all nodes at once."""
        targets = np.arange(self.n_spans, len(prev_node), dtype=np.int32)
        sources = targets
        states = np.zeros(len(targets), np.int32)
        is_single_char = np.ones(len(targets), bool)
        needs_byte_fallback = np.arange(len(prev_node)) >= self.n_spans
        edge_batches = []
        while len(targets):
            valid_indices, states = model.trie.advance(states, last_byte[sources])
            targets = targets[valid_indices]
            sources = sources[valid_indices]
            is_single_char = is_single_char[valid_indices]
            is_continuation_byte = (last_byte[sources] & 0xC0) == 0x80
            sources = prev_node[sources]
            pieces = model.trie.piece[states]
            matches = np.flatnonzero(pieces >= 0)
            edge_batches.append((targets[matches], sources[matches], pieces[matches]))
            needs_byte_fallback[targets[matches[is_single_char[matches]]]] = False
            active = np.flatnonzero(sources >= self.n_spans)
            is_single_char &= is_continuation_byte
            targets = targets[active]
            sources = sources[active]
            states = states[active]
            is_single_char = is_single_char[active]
        # Add byte fallback edges where no single-character piece ends. Inside a known character these are dead ends.
        targets = np.flatnonzero(needs_byte_fallback).astype(np.int32)
        edge_batches.append(
            (targets, prev_node[targets], model.vocabulary.byte_ids[last_byte[targets]])
        )
        return [np.concatenate(column) for column in zip(*edge_batches)]

    def _order_edges(
        self, target: np.ndarray, source: np.ndarray, piece: np.ndarray
    ) -> None:
        order = np.argsort(target, kind="stable")
        self.target, self.source, self.piece = (
            target[order],
            source[order],
            piece[order],
        )
        self.first_edge = lengths_to_offsets(
            np.bincount(target, minlength=self._levels[-1])
        )

    def _by_level(self, levels: Iterable[int]) -> Iterator[tuple[slice, slice]]:
        for level in levels:
            start = self._levels[level]
            end = self._levels[level + 1]
            yield slice(start, end), slice(self.first_edge[start], self.first_edge[end])
