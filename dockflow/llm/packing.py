"""Packs tokenized documents into training windows by sum-of-squares bin packing (Csirik et al., 2006).

The packer keeps a histogram of open windows by fill level. Each piece is added at the level that
minimises the sum of the squared counts. This keeps gaps of every size available, so that most later
pieces fill one exactly.

Each partition is packed online, in input order. There is no shuffle, and a retried task starts from
scratch, since no window spans two tasks.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.documents import select_text_bytes
from dockflow.llm.kernels import arrays
from dockflow.llm.staging import stage
from dockflow.llm.tokenizing import BroadcastTokenizer

DEFAULT_SEQUENCE_LENGTH = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BATCH_BYTES = 4 << 20
_WINDOWS_PER_BATCH = 256
_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, stored as little-endian uint32."""

    doc_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """Number of tokens in the piece."""
        return len(self.ids) // _TOKEN_ID_DTYPE.itemsize

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        byte_offset = length * _TOKEN_ID_DTYPE.itemsize
        remainder = self._replace(start=self.start + length, ids=self.ids[byte_offset:])
        return self._replace(ids=self.ids[:byte_offset]), remainder


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and assign every token to exactly one sequence.

    A document longer than the window fills whole windows first. Shorter documents are split only
    to fill the windows still open at the end of a partition. Only the last of those windows can be
    partially filled.

    A task keeps its open windows in memory, at worst four bytes per token in its partition, plus
    about 15 times the size of the longest text.

    An empty text yields only ``end_id``. Duplicate rows are packed once per occurrence, as required
    for multi-epoch data mixes. Ties are broken by highest fill level, then by oldest window.

    Returns:
        One row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
        ``doc_tokens``, ``sequence_id`` (unique, not consecutive), ``offset`` in the sequence, and
        ``ids`` as little-endian uint32.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_into_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in arrays.rebatch_by_bytes(batches, _BATCH_BYTES):
            token_ids, offsets = tokenizer.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                _TOKEN_ID_DTYPE, copy=False
            )
            spans = pairwise((offsets + np.arange(len(offsets))).tolist())
            for doc_id, (doc_start, doc_end) in zip(batch["doc_id"].to_pylist(), spans):
                for start in range(0, doc_end - doc_start, window):
                    piece_ids = token_ids[doc_start:doc_end][start : start + window]
                    yield Piece(doc_id, doc_end - doc_start, start, piece_ids.tobytes())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = enumerate(fill_windows(tokenize_into_pieces(batches), window))
        return map(_to_record_batch, batched(windows, _WINDOWS_PER_BATCH))

    schema = ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS) + ", ids binary"
    pieces = (
        select_text_bytes(docs)
        .select("doc_id", "text")
        .mapInArrow(pack_partition, schema)
    )
    partition_offset = F.shiftleft(F.spark_partition_id().cast("long"), 32)
    return pieces.withColumn("sequence_id", partition_offset + F.col("sequence_id"))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to the window and piece ``lengths``.

    The pieces are materialised first. A partition recomputed after executor loss may receive its
    rows in a different order, making its new windows inconsistent with those already assembled.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = stage(pieces).groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        token_ids,
        window * _TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    lengths = F.col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", padded.alias("ids"), lengths)


def fill_windows(pieces: Iterable[Piece], window: int) -> Iterator[list[Piece]]:
    """Pack pieces of at most ``window`` tokens one by one, yielding each window once complete."""
    level_counts = np.zeros(window + 1)
    windows_by_level: dict[int, deque[list[Piece]]] = defaultdict(deque)
    for piece in pieces:
        level = select_fill_level(level_counts, piece.length)
        window_pieces = [piece]
        if level > 0:
            level_counts[level] -= 1
            window_pieces = windows_by_level[level].popleft() + window_pieces
        level += piece.length
        if level == window:
            yield window_pieces
            continue
        level_counts[level] += 1
        windows_by_level[level].append(window_pieces)
    yield from _flush_open_windows(windows_by_level, window)


def select_fill_level(level_counts: np.ndarray, length: int) -> int:
    """Return the fill level to add a piece to, or 0 for a new window.

    Empty and full windows are excluded from the sum of squares.
    """
    max_level = len(level_counts) - 1 - length
    eligible_counts = level_counts[: max_level + 1]
    cost_delta = np.where(eligible_counts > 0, 1 - 2 * eligible_counts, np.inf)
    cost_delta[0] = 0
    cost_delta[:max_level] += 1 + 2 * level_counts[length:-1]
    return max_level - int(cost_delta[::-1].argmin())


def _flush_open_windows(
    windows_by_level: dict[int, deque[list[Piece]]], window: int
) -> Iterator[list[Piece]]:
    """Close all open windows, filling the fullest with pieces from the emptiest."""
    pending = deque(
        window_pieces
        for level in sorted(windows_by_level)
        for window_pieces in windows_by_level[level]
    )
    while pending:
        window_pieces = pending.pop()
        free_space = window - sum(piece.length for piece in window_pieces)
        while free_space and pending:
            piece = pending[0].pop()
            if piece.length > free_space:
                piece, remainder = piece.split(free_space)
                pending[0].append(remainder)
            elif not pending[0]:
                pending.popleft()
            window_pieces.append(piece)
            free_space -= piece.length
        yield window_pieces


def _to_record_batch(windows: Iterable[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, window_pieces in windows:
        offset = 0
        for piece in window_pieces:
            metadata = (
                piece.doc_id,
                piece.start,
                piece.length,
                piece.doc_tokens,
                sequence_id,
                offset,
            )
            rows.append((*metadata, piece.ids))
            offset += piece.length
    return pa.record_batch(
        [list(column) for column in zip(*rows)], names=[*_NUMERIC_COLUMNS, "ids"]
    )
