"""Segmentation lattices over a subword vocabulary, with forward-backward inference."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from tillvine.llm.words import offsets

# Longer pieces are excluded to keep the forward sums within the range of a double.
MAX_PIECE_BYTES = 24


def build_trie(pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return transition keys (``256 * parent + byte``) and piece ids (or -1) per non-root state."""
    prefixes = sorted(
        {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
    )
    state_ids = {prefix: i for i, prefix in enumerate(prefixes)}
    piece_ids = {piece: i for i, piece in enumerate(pieces)}
    transitions = np.array(
        [256 * state_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
    )
    return transitions, np.array([piece_ids.get(prefix, -1) for prefix in prefixes[1:]])


class _Edges(NamedTuple):
    """Lattice edges that end at one byte position, across all words at least that long."""

    word_count: int
    words: np.ndarray
    sources: np.ndarray
    pieces: np.ndarray


class Lattice:
    """Word segmentation graphs, with a node per byte boundary and an edge per matching piece.

    Words are the slices of ``data`` given by ``starts`` and ``lengths``, sorted longest first. They
    are processed together, one byte position at a time. Every single byte must be a piece.
    """

    def __init__(
        self,
        transitions: pd.Index,
        piece_ids: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        nodes = offsets(lengths + 1)
        self._node_count = nodes[-1]
        self._firsts = nodes[:-1]
        self._lasts = nodes[1:] - 1
        self._edges: list[_Edges] = []
        words = sources = states = np.zeros(0, np.int64)
        for position in range(lengths[0]):
            count = np.searchsorted(-lengths, -position)
            is_active = words < count
            words = np.concatenate([words[is_active], np.arange(count)])
            sources = np.concatenate(
                [sources[is_active], self._firsts[:count] + position]
            )
            states = np.concatenate([states[is_active], np.zeros(count, np.int64)])
            indices = transitions.get_indexer(
                256 * states + data[starts[words] + position]
            )
            matched = np.flatnonzero(indices >= 0)
            words = words[matched]
            sources = sources[matched]
            states = indices[matched] + 1
            pieces = piece_ids[states - 1]
            terminal = np.flatnonzero(pieces >= 0)
            self._edges.append(
                _Edges(count, words[terminal], sources[terminal], pieces[terminal])
            )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per language and word, marginalised over all segmentations."""
        return np.array(
            [self._forward(language)[self._lasts] for language in log_probs]
        )

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one language's expected piece counts, using ``weights`` as word frequencies."""
        forward = self._forward(log_probs)
        flow = np.zeros(self._node_count)
        counts = np.zeros(len(log_probs))
        flow[self._lasts] = weights
        for end, edges in reversed(list(enumerate(self._edges, start=1))):
            targets = self._firsts[edges.words] + end
            edge_probs = np.exp(
                forward[edges.sources] + log_probs[edges.pieces] - forward[targets]
            )
            np.add.at(flow, edges.sources, flow[targets] * edge_probs)
            np.add.at(counts, edges.pieces, flow[targets] * edge_probs)
        return counts

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all paths from a word's start to each node."""
        forward = np.zeros(self._node_count)
        previous = np.zeros(len(self._firsts))
        for end, edges in enumerate(self._edges, start=1):
            # Rescale by the previous node so that the terms neither overflow nor all underflow.
            terms = np.exp(
                forward[edges.sources] + log_probs[edges.pieces] - previous[edges.words]
            )
            previous = previous[: edges.word_count] + np.log(
                np.bincount(edges.words, terms)
            )
            forward[self._firsts[: edges.word_count] + end] = previous
        return forward


def iter_lattices(
    trie: tuple[np.ndarray, np.ndarray],
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    max_bytes: int = 2**18,
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Yield (word indices, lattice) in batches of about ``max_bytes``."""
    if not len(starts):
        return
    transitions = pd.Index(trie[0])
    order = np.argsort(-lengths, kind="stable")
    split_points = np.flatnonzero(np.diff(np.cumsum(lengths[order]) // max_bytes)) + 1
    for batch in np.split(order, split_points):
        yield batch, Lattice(transitions, trie[1], data, starts[batch], lengths[batch])
