"""Utilities for ragged arrays and Arrow record batches.

A ragged array is a pair of flat ``values`` and ``offsets`` arrays, where row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``target_bytes`` of ``text`` to limit memory."""
    for batch in batches:
        _, offsets = binary_to_ragged(batch["text"])
        for start, end in pairwise(find_run_offsets(offsets[:-1] // target_bytes)):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group_start > 0:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def binary_to_ragged(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary column, which must not contain nulls."""
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, column.offset + len(column) + 1
    )[column.offset :]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return values, offsets.astype(np.int64) - offsets[0]


def ragged_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and offsets. Inverse of `binary_to_ragged`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to offsets (a prefix sum starting at zero)."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the given rows into a new ragged array."""
    starts = offsets[row_indices]
    lengths = offsets[row_indices + 1] - starts
    new_offsets = lengths_to_offsets(lengths)
    value_indices = np.repeat(starts - new_offsets[:-1], lengths)
    value_indices += np.arange(len(value_indices))
    return values[value_indices], new_offsets


def count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in ``keys``."""
    order = np.argsort(keys)
    run_lengths = np.diff(find_run_offsets(keys[order]))
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component.

    The undirected edges are the pairs ``(src[i], dst[i])``.
    """
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots := labels[labels], labels):
            labels = roots
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels
