"""Varint encoding (seven bits per byte) of non-negative integer rows, to reduce shuffle size."""

import numpy as np
import pyarrow as pa

from dockflow.llm.kernels.arrays import (
    ragged_to_binary,
    lengths_to_offsets,
    binary_to_ragged,
)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode each row of a ragged array as one binary value."""
    byte_widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_widths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(byte_widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return ragged_to_binary(data, byte_offsets[bounds])


def unpack(cells: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into a ragged array."""
    data, byte_offsets = binary_to_ragged(cells)
    last_positions = np.flatnonzero(data < 128)
    byte_widths = np.diff(last_positions, prepend=-1)
    values = data[last_positions].astype(np.int64)
    for lookback in range(1, byte_widths.max(initial=0)):
        pending = np.flatnonzero(byte_widths > lookback)
        values[pending] = (
            values[pending] << 7 | data[last_positions[pending] - lookback] & 127
        )
    return values, np.searchsorted(last_positions, byte_offsets)


def pack_sorted(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode rows that are sorted in ascending order, then `pack` them."""
    deltas = np.diff(values, prepend=0)
    row_starts = bounds[bounds < len(values)]
    deltas[row_starts] = values[row_starts]
    return pack(deltas, bounds)


def unpack_sorted(cells: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_sorted` into a ragged array."""
    deltas, bounds = unpack(cells)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )
