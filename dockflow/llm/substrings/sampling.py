"""Samples the suffixes that an index needs in order to find every repeated window.

Each window is anchored at its minimizer, the position with the lowest hash (Roberts et al., 2004).
The anchor depends only on the window's bytes, so equal windows are anchored at the same offset and
the suffixes starting there share a prefix. Adjacent windows usually share an anchor: for 400-byte
windows, about one suffix in 185 is enough, and no repeat is missed.

Suffixes are sorted by their prefix, stored as ``head``. A suffix's *segment* is the text covered by
the windows anchored at it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from dockflow.llm.kernels import arrays
from dockflow.llm.kernels.words import GOLDEN_RATIO_64, sliding_uint64_view
from dockflow.llm.substrings.units import TextUnit, encode_units

HEAD_BYTES = 32

# ``digest``, ``start`` and ``length`` are the segment's hash, offset and size in bytes. ``lead`` is
# the anchor's offset within the segment.
SUFFIX_SCHEMA = "head binary, digest long, doc_id long, text_hash int, start int, length int, lead int"

_WINDOWS_PER_BATCH = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_LOW_PRIORITY_BIT = np.uint64(1 << 63)


def sample_suffixes(texts: DataFrame, window: int, unit: int) -> DataFrame:
    """Encode binary texts for a `TextUnit` and return their anchored suffixes (`SUFFIX_SCHEMA`)."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches):
            suffixes = [
                (row_index, *suffix)
                for row_index, text in enumerate(encode_units(batch["text"], unit))
                for chunk_start in range(0, len(text) - window + 1, _WINDOWS_PER_BATCH)
                for suffix in _generate_suffixes(text, chunk_start, window, unit)
            ]
            if not suffixes:
                continue
            row_indices, prefixes, digests, *location_columns = map(
                list, zip(*suffixes)
            )
            key_columns = (
                batch.select(["doc_id", "text_hash"]).take(row_indices).columns
            )
            digests = np.array(digests, np.uint64).view(np.int64)
            columns = [
                prefixes,
                digests,
                *key_columns,
                *np.array(location_columns, np.int32),
            ]
            yield pa.record_batch(columns, names=SUFFIX_SCHEMA.split()[::2])

    return texts.mapInArrow(sample_partition, SUFFIX_SCHEMA)


def find_window_anchors(
    text: bytes, window: int, unit: int = TextUnit.BYTE
) -> np.ndarray:
    """Return each window's anchor: the leftmost lowest-ranked position whose prefix fits inside it.

    Windows and prefixes are both aligned to unit boundaries.
    """
    num_positions = (len(text) - HEAD_BYTES) // unit + 1
    hashes = (sliding_uint64_view(text)[::unit] * GOLDEN_RATIO_64) >> np.uint64(1)
    ranks = hashes[:num_positions] & ~_POSITION_MASK | np.arange(
        num_positions, dtype=np.uint64
    )

    # Rank periodic text last, since it would otherwise produce an anchor at every repetition.
    short_hashes = (hashes >> np.uint64(47)).astype(np.uint16)
    next_hashes = np.ndarray(
        ((HEAD_BYTES - 8) // unit, num_positions),
        np.uint16,
        short_hashes,
        2,
        strides=(2, 2),
    )
    ranks[
        (next_hashes == short_hashes[:num_positions]).any(axis=0)
    ] |= _LOW_PRIORITY_BIT

    num_covered = 1
    num_candidates = (window - HEAD_BYTES) // unit + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        num_covered += step
    return (ranks & _POSITION_MASK).view(np.int64) * unit


def _generate_suffixes(
    text: bytes, chunk_start: int, window: int, unit: int
) -> Iterator[tuple]:
    """Yield ``(head, digest, start, length, lead)`` for the suffixes in one chunk of a text."""
    chunk = text[chunk_start : chunk_start + _WINDOWS_PER_BATCH + window - unit]
    anchors = find_window_anchors(chunk, window, unit)
    run_offsets = arrays.find_run_offsets(anchors)
    starts = (run_offsets[:-1] * unit).tolist()
    ends = ((run_offsets[1:] - 1) * unit + window).tolist()
    digests = [
        xxhash.xxh3_64_intdigest(chunk[start:end]) for start, end in zip(starts, ends)
    ]
    covered_end = 0
    for i, anchor in enumerate(anchors[run_offsets[:-1]].tolist()):
        # Periodic text produces a run of identical segments. Emit only enough to cover the run.
        is_inside_run = (
            0 < i < len(starts) - 1 and digests[i - 1] == digests[i] == digests[i + 1]
        )
        if is_inside_run and starts[i + 1] <= covered_end:
            continue
        start, covered_end = starts[i], ends[i]
        prefix = chunk[anchor : anchor + HEAD_BYTES]
        if unit == TextUnit.WORD:
            # Word hashes have no meaningful sort order, so the prefix can be reduced to one hash.
            prefix = xxhash.xxh3_64_digest(prefix)
        yield prefix, digests[
            i
        ], chunk_start + start, covered_end - start, anchor - start
