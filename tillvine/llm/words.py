"""Vectorized tokenization of text batches, and 64-bit fingerprints of words and word n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as offsets into a byte buffer.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` begins at word ``bounds[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Words:
        """Split texts on ASCII whitespace. Every word in ``data`` has whitespace on both sides."""
        data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        starts = word_boundaries[0::2].copy()
        ends = word_boundaries[1::2].copy()
        text_starts = offsets(np.array([len(text) + 1 for text in texts], np.int64))
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def fingerprints(self) -> np.ndarray:
        """Return one fingerprint per word."""
        return span_fingerprints(self.data, self.starts, self.ends - self.starts)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts and lengths of the unique words, and each word's index into them."""
        unique_hashes, inverse = np.unique(self.fingerprints(), return_inverse=True)
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        return (
            self.starts[unique_indices],
            (self.ends - self.starts)[unique_indices],
            inverse,
        )


def lowercase_utf8(text: bytes) -> bytes:
    """Lowercase UTF-8 text, including non-ASCII characters."""
    return (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").lower().encode()
    )


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - offsets(counts)[group_ids]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def combine_fingerprints(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of fingerprints or small integers into a single fingerprint."""
    mixed = left * _STEP + np.asarray(right).astype(np.uint64, copy=False)
    mixed ^= mixed >> 30
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def span_fingerprints(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Fingerprint byte ranges of any length. ``data`` must end with seven bytes of padding."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(block_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return combine_fingerprints(combine_fingerprints(blocks, 1), remaining)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    span_idx, block_idx = expand_group_indices((lengths[long_spans] - 1) // 8)
    span_idx = long_spans[span_idx]
    offset = 8 * (block_idx + 1)
    np.add.at(
        hashes,
        span_idx,
        hash_blocks(starts[span_idx] + offset, lengths[span_idx] - offset),
    )
    return hashes


def window_fingerprints(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint every n-gram of ``length`` words by combining pairs of shorter n-grams."""
    hashes, width = word_hashes, 1
    while width < length:
        shift = min(width, length - width)
        hashes = combine_fingerprints(hashes[:-shift], hashes[shift:])
        width = width + shift
    return hashes
