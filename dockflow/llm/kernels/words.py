"""Vectorised tokenisation and 64-bit hashing of words, delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import xxhash

from dockflow.llm.kernels.arrays import binary_to_ragged

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def sliding_uint64_view(data: np.ndarray | bytes) -> np.ndarray:
    """Return a view of the little-endian uint64 that starts at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def find_word_spans(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in concatenated texts."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of word hashes per text. ``lower`` lowercases ASCII letters first."""
    data, text_offsets = binary_to_ragged(texts)
    starts, ends = find_word_spans(data, text_offsets)
    data = np.append(data, np.zeros(8, np.uint8))
    if lower:
        data |= ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
    uint64_view = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = lengths.view(np.uint64) * GOLDEN_RATIO_64
    pending = np.arange(len(starts))
    for offset in range(0, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for word_index in pending:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : ends[word_index]]
        )
    return hashes, np.searchsorted(starts, text_offsets)


def hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` words, ignoring text boundaries."""
    num_windows = max(len(word_hashes) - window_size + 1, 0)
    hashes = word_hashes[:num_windows].copy()
    for offset in range(1, window_size):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + num_windows]
    return mix64(hashes)


def find_window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start positions of the sliding windows that do not cross a text boundary."""
    text_ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.flatnonzero(
        np.arange(window_size, len(text_ends) + window_size) <= text_ends
    )
