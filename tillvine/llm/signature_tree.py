"""A signature tree for running a set similarity self-join within one tile."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillvine.llm.words import offsets

_FANOUT = 4
_BITS_PER_TOKEN = 128
_BITMAP_WORDS_PER_STEP = 2**19
_MAX_PAIRS_PER_STEP = 2048


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree level. Each node summarises the sets in its subtree.

    A set's tokens are either ``own`` (unique to it within the tile) or ``common``. Only common
    tokens get a bit, and ``hidden`` counts those lost to bit collisions within the set.
    """

    bitmaps: np.ndarray
    min_size: np.ndarray
    min_own: np.ndarray
    max_common: np.ndarray
    max_hidden: np.ndarray

    def parents(self) -> _Level:
        starts = np.arange(0, len(self.bitmaps), _FANOUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.min_size, starts),
            np.minimum.reduceat(self.min_own, starts),
            np.maximum.reduceat(self.max_common, starts),
            np.maximum.reduceat(self.max_hidden, starts),
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return whether the Jaccard upper bound of each node pair meets the threshold."""
        intersection = self.bitmaps[left] & self.bitmaps[right]
        shared_bits = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(
            shared_bits + np.minimum(self.max_hidden[left], self.max_hidden[right]),
            np.minimum(self.max_common[left], self.max_common[right]),
        )
        left_size = np.maximum(self.min_size[left], overlap + self.min_own[left])
        right_size = np.maximum(self.min_size[right], overlap + self.min_own[right])
        union = left_size + right_size - overlap
        return overlap * threshold.denominator >= union * threshold.numerator


class SignatureTree:
    """A tree of sets whose nodes store the OR of their sets' token bitmaps and size bounds.

    Set ``s`` has ``sizes[s]`` tokens. Those that may also occur in other sets are
    ``tokens[bounds[s]:bounds[s + 1]]``. Sets with the same entry in ``labels`` are not compared.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        bounds: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        _, codes, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_common = frequencies[codes] > 1
        set_ids = np.repeat(np.arange(len(sizes)), np.diff(bounds))[is_common]
        self._codes = (np.cumsum(frequencies > 1) - 1)[codes[is_common]]
        n_common = np.bincount(set_ids, minlength=len(sizes))
        self._bounds = offsets(n_common)
        self._sizes = sizes
        self.labels = labels.copy()
        self.node_pairs_tested = 0

        n_words = (
            1
            + min(self._codes.max(initial=0), _BITS_PER_TOKEN * int(n_common.mean()))
            // 64
        )
        bits = self._codes % (64 * n_words)
        bitmaps = np.zeros((len(sizes), n_words), np.uint64)
        masks = np.uint64(1) << (bits % 64).astype(np.uint64)
        np.bitwise_or.at(bitmaps, (set_ids, bits // 64), masks)
        n_collisions = n_common - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)

        # Similar sets tend to have the same smallest token, so this order keeps bitmaps sparse.
        min_codes = np.full(len(sizes), len(frequencies))
        np.minimum.at(min_codes, set_ids, self._codes)
        self._order = np.lexsort((sizes, min_codes))
        leaves = (bitmaps, sizes, sizes - n_common, n_common, n_collisions)
        self._levels = [_Level(*(values[self._order] for values in leaves))]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())

    def links(
        self, threshold: Fraction, merge: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (set index, set index, exact Jaccard similarity) for pairs meeting the threshold.

        With ``merge``, linked sets take the smaller of their labels. Subtrees that share one label
        are then pruned, so a cluster of near-duplicates costs about one link per set.
        """
        n_words = self._levels[0].bitmaps.shape[1]
        batch_size = min(_MAX_PAIRS_PER_STEP, 1 + _BITMAP_WORDS_PER_STEP // n_words)
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            labels_differ = self._labelled_apart(height, left, right)
            left = left[labels_differ]
            right = right[labels_differ]
            self.node_pairs_tested += len(left)
            is_candidate = self._levels[height].may_link(left, right, threshold)
            left = left[is_candidate]
            right = right[is_candidate]
            if height == 0:
                yield from self._verified(
                    self._order[left], self._order[right], threshold, merge
                )
                continue
            left, right = _child_pairs(
                left, right, len(self._levels[height - 1].bitmaps)
            )
            for start in range(0, len(left), batch_size):
                batch = slice(start, start + batch_size)
                stack.append((height - 1, left[batch], right[batch]))

    def _labelled_apart(
        self, height: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        labels = self.labels[self._order]
        starts = np.arange(0, len(labels), _FANOUT**height)
        low = np.minimum.reduceat(labels, starts)
        high = np.maximum.reduceat(labels, starts)
        return np.minimum(low[left], low[right]) < np.maximum(high[left], high[right])

    def _verified(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction, merge: bool
    ) -> Iterator[tuple[int, int, float]]:
        labels = self.labels
        for left_id, right_id in zip(left.tolist(), right.tolist()):
            if labels[left_id] == labels[right_id]:
                continue
            overlap = self._overlap(left_id, right_id)
            union = int(self._sizes[left_id] + self._sizes[right_id]) - overlap
            if overlap * threshold.denominator >= union * threshold.numerator:
                if merge:
                    min_label, max_label = sorted((labels[left_id], labels[right_id]))
                    labels[labels == max_label] = min_label
                yield left_id, right_id, overlap / union

    def _overlap(self, *pair: int) -> int:
        codes = (
            self._codes[self._bounds[index] : self._bounds[index + 1]] for index in pair
        )
        return len(np.intersect1d(*codes, assume_unique=True))


def _child_pairs(
    left: np.ndarray, right: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand node pairs into unordered child pairs. The child level has ``count`` nodes."""
    left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    left = (left[:, None] * _FANOUT + left_child).ravel()
    right = (right[:, None] * _FANOUT + right_child).ravel()
    is_valid = (left <= right) & (right < count)
    return left[is_valid], right[is_valid]
