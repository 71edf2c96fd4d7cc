"""Pack integer sequences into binary values, which are far cheaper to shuffle than rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from tillvine.llm.words import offsets


def pack_fixed(values: np.ndarray, bounds: np.ndarray, width: int) -> pa.Array:
    """Pack the low ``width`` bytes of 64-bit integers, one binary value per range in ``bounds``."""
    return _to_binary_array(
        values.view(np.uint8).reshape(-1, 8)[:, :width].ravel(), bounds * width
    )


def unpack_fixed(packed: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_fixed` into its values and bounds."""
    data, bounds = _from_binary_array(packed)
    values = np.zeros((len(data) // width, 8), np.uint8)
    values[:, :width] = data.reshape(-1, width)
    return values.view(np.uint64).ravel(), bounds // width


def pack_varint(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each range of ``rows`` as one binary value of big-endian varints.

    Each byte holds seven bits, so small integers take one byte. The high (continuation) bit is set
    on every byte of an integer except the last.
    """
    values = rows.astype(np.int64, copy=False).ravel().view(np.uint64)
    sizes = np.ones(len(values), np.int8)
    multibyte = [np.flatnonzero(values >= 128)]
    while len(multibyte[-1]):
        sizes[multibyte[-1]] += 1
        multibyte.append(
            multibyte[-1][values[multibyte[-1]] >> (7 * len(multibyte)) >= 128]
        )
    starts = offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    data[starts[1:] - 1] = values & 127
    for byte_pos, indices in enumerate(multibyte[:-1], start=1):
        data[starts[indices + 1] - 1 - byte_pos] = (
            values[indices] >> (7 * byte_pos)
        ) & 127 | 128
    return _to_binary_array(data, starts[bounds * math.prod(rows.shape[1:])])


def unpack_varint(packed: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of :func:`pack_varint` into a flat array of integers."""
    data, _ = _from_binary_array(packed)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.uint64)
    sizes = np.diff(ends, prepend=-1)
    indices, byte_pos = np.flatnonzero(sizes > 1), 1
    while len(indices):
        values[indices] |= (data[ends[indices] - byte_pos] & 127).astype(np.uint64) << (
            7 * byte_pos
        )
        byte_pos += 1
        indices = indices[sizes[indices] > byte_pos]
    return values.view(np.int64)


def _to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _from_binary_array(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    combined = packed.cast(pa.large_binary()).combine_chunks()
    _, bounds, data = combined.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(combined) + 1, 8 * combined.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
