"""Segmentation lattices for a batch of words, built on a shared trie.

Each trie node represents a prefix, and each lattice edge a piece that ends at that node. Words with
a common prefix share its node, so its forward score is computed only once. Nodes are numbered in
level order, and each level is processed as one vectorized operation.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cradlewatch.llm.batches import lengths_to_offsets, flatten_strings


class PieceFinder(NamedTuple):
    """A trie of reversed pieces, used to find all pieces that end at a given byte.

    The transition ``256 * state + byte`` leads to the state given by its 1-based ``steps`` index.
    """

    steps: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "PieceFinder":
        transitions: dict[int, int] = {}
        final_states = []
        for piece in pieces:
            state = 0
            for byte in reversed(piece):
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            final_states.append(state)
        piece_at = np.full(len(transitions) + 1, -1, np.int32)
        piece_at[final_states] = np.arange(len(pieces))
        return cls(np.fromiter(transitions, np.int32), piece_at)

    def table(self) -> np.ndarray:
        """Build the dense state transition table, with 0 for missing transitions."""
        table = np.zeros(
            256 * len(self.piece_at), np.min_scalar_type(len(self.piece_at))
        )
        table[self.steps] = np.arange(1, len(self.piece_at))
        return table


class Lattice:
    """All segmentations of a batch of distinct words. ``terminals`` holds each word's last node."""

    def __init__(self, words: pa.Array, finder: PieceFinder):
        data, offsets = flatten_strings(words)
        node_at, end_positions = self._insert(
            data, offsets, pc.sort_indices(words).to_numpy()
        )
        self._connect(data, node_at, end_positions, finder)

    @property
    def n_nodes(self) -> int:
        return int(self._levels[-1])

    def best_lengths(self, weights: np.ndarray) -> np.ndarray:
        """Return the piece count of each word's Viterbi segmentation, preferring fewer on ties."""
        best_scores = np.zeros(self.n_nodes)
        lengths = np.zeros(self.n_nodes, np.int32)
        for nodes, edges, edge_starts in self._by_level():
            sources = self._sources[edges]
            scores = best_scores[sources] + weights[self._pieces[edges]]
            best_scores[nodes] = np.maximum.reduceat(scores, edge_starts)
            is_best = scores >= best_scores[self._targets[edges]] - 1e-9
            candidate_lengths = np.where(is_best, lengths[sources], self.n_nodes)
            lengths[nodes] = np.minimum.reduceat(candidate_lengths, edge_starts) + 1
        return lengths[self.terminals]

    def log_marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log marginal probability over all of its segmentations."""
        return self._forward(weights)[self.terminals]

    def expected_uses(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``counts``."""
        forward = self._forward(weights)
        edge_flow = np.exp(
            forward[self._sources] + weights[self._pieces] - forward[self._targets]
        )
        node_flow = np.bincount(self.terminals, counts, self.n_nodes)
        for _, edges, _ in self._by_level(backwards=True):
            edge_flow[edges] *= node_flow[self._targets[edges]]
            np.add.at(node_flow, self._sources[edges], edge_flow[edges])
        return np.bincount(self._pieces, edge_flow, len(weights))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        forward = np.zeros(self.n_nodes)
        for nodes, edges, edge_starts in self._by_level():
            scores = forward[self._sources[edges]] + weights[self._pieces[edges]]
            forward[nodes] = np.logaddexp.reduceat(scores, edge_starts)
        return forward

    def _by_level(
        self, backwards: bool = False
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each level's nodes, incoming edges, and per-node start offsets into those edges."""
        levels = range(len(self._levels) - 1)
        for level in reversed(levels) if backwards else levels:
            start, stop = self._levels[level : level + 2]
            edge_starts = self._edge_bounds[start:stop]
            edges = slice(edge_starts[0], self._edge_bounds[stop])
            yield slice(start, stop), edges, edge_starts - edge_starts[0]

    def _insert(
        self, data: np.ndarray, offsets: np.ndarray, order: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the trie and return the node after each byte and a last-byte position per node.

        Words with a common prefix are adjacent in sorted order, so a word creates a new node at
        every level where its prefix differs from the previous word's.
        """
        non_empty = np.diff(offsets) > 0
        order = order[non_empty[order]]
        pos, end = offsets[:-1][order], offsets[1:][order]
        node_at = np.zeros(len(data), np.int32)
        nodes = np.zeros(len(pos), np.int64)
        levels = [1]
        end_positions = np.zeros(len(data) + 1, np.int32)
        while len(pos):
            transitions = 256 * nodes + data[pos]
            is_new_node = np.concatenate([[True], transitions[1:] != transitions[:-1]])
            node_at[pos] = nodes = levels[-1] - 1 + np.cumsum(is_new_node)
            end_positions[nodes] = pos
            levels.append(int(nodes[-1]) + 1)
            active = pos + 1 < end
            pos = pos[active] + 1
            end = end[active]
            nodes = nodes[active]
        self._levels = np.array(levels)
        self.terminals = np.zeros(len(non_empty), np.int32)
        self.terminals[non_empty] = node_at[offsets[1:][non_empty] - 1]
        return node_at, end_positions[: self.n_nodes]

    def _connect(
        self,
        data: np.ndarray,
        node_at: np.ndarray,
        end_positions: np.ndarray,
        finder: PieceFinder,
    ) -> None:
        """Build edges by walking from each node towards the root while a piece can still match."""
        transition_table = finder.table()
        targets = np.arange(1, self.n_nodes, dtype=np.int32)
        remaining = np.arange(len(self._levels) - 1, dtype=np.int32).repeat(
            np.diff(self._levels)
        )
        pos = end_positions[1:]
        states = np.zeros(len(targets), np.int32)
        edge_chunks = [(targets[:0],) * 3]
        while len(targets):
            states = transition_table[256 * states + data[pos]].astype(np.int32)
            pieces = finder.piece_at[states]
            matched = np.flatnonzero(pieces >= 0)
            sources = np.where(remaining[matched] > 0, node_at[pos[matched] - 1], 0)
            edge_chunks.append((targets[matched], sources, pieces[matched]))
            active = np.flatnonzero((states > 0) & (remaining > 0))
            targets, states = targets[active], states[active]
            pos = pos[active] - 1
            remaining = remaining[active] - 1
        targets, sources, pieces = map(np.concatenate, zip(*edge_chunks, strict=True))
        order = np.argsort(targets, kind="stable")
        self._targets, self._sources, self._pieces = (
            targets[order],
            sources[order],
            pieces[order],
        )
        self._edge_bounds = lengths_to_offsets(
            np.bincount(targets, minlength=self.n_nodes)
        )
