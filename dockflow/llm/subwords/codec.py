"""Turns documents into SentencePiece ids, and ids back into texts.

Both are one pass over the rows, without a shuffle, and the model travels with the tasks. A task
works on a megabyte of text at a time, or on one longer text, and needs about 35 times that.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.documents import select_text_bytes
from dockflow.llm.kernels import arrays
from dockflow.llm.subwords.merging import CHUNK_SYMBOLS, BpeMerger, Ragged
from dockflow.llm.subwords.model import SPACE_MARKER, PieceType, Piece, PieceModel

_IDS_PER_BATCH = 1 << 19
_REPEATED_SPACES = re.compile("  +")
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Per row, its ``doc_id`` and the ``ids`` that the sentencepiece library gives its whole text.

    No begin or end id is added. A null or empty text has no ids, a character without a piece
    becomes the ids of its bytes, and a byte that is not UTF-8 is read as U+FFFD. Of pairs with
    equal scores the leftmost merges first. A piece that the model reserves, such as a chat marker,
    is never split or merged: the leftmost wins, then the longest. Repeated rows are each encoded.
    """
    encoder = PieceEncoder(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in arrays.rebatch_by_bytes(batches):
            ids, bounds = encoder.encode(slab["text"].to_pylist())
            lists = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
            yield pa.record_batch({"doc_id": slab["doc_id"], "ids": lists})

    return (
        select_text_bytes(docs)
        .select("doc_id", "text")
        .mapInArrow(encode, "doc_id long, ids array<int>")
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Per row, its ``doc_id`` and ``ids``, and the ``text`` that the library decodes those to.

    A null list is an empty one and gives the empty text. Control pieces give nothing, each byte
    that is no part of a character gives U+FFFD, and an id that is null or not in the vocabulary
    counts as the unknown piece.
    """
    decoder = PieceDecoder(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = arrays.lengths_to_offsets(batch["ids"].value_lengths().to_numpy())
            for first, end in pairwise(
                arrays.find_run_offsets(bounds[:-1] // _IDS_PER_BATCH)
            ):
                rows = batch.slice(first, end - first)
                ids = rows["ids"].flatten().fill_null(-1).to_numpy()
                texts = decoder.decode(ids, bounds[first : end + 1] - bounds[first])
                yield rows.append_column("text", pa.array(texts, pa.string()))

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    rows = encoded.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), ids
    )
    return rows.mapInArrow(decode, "doc_id long, ids array<int>, text string")


class PieceEncoder:
    """Encodes a few texts at once, inside a task."""

    def __init__(self, model: PieceModel, chunk_symbols: int = CHUNK_SYMBOLS) -> None:
        self._merger = BpeMerger(model, chunk_symbols)
        self._prefix = SPACE_MARKER if model.adds_prefix else ""
        self._squeezes = model.squeezes_spaces
        numbered = enumerate(model.pieces)
        self._reserved_ids = {
            p.text: n for n, p in numbered if p.kind == PieceType.USER_DEFINED
        }
        longest_first = sorted(self._reserved_ids, key=len, reverse=True)
        self._reserved = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        ids = {
            _parse_byte_piece(p): n
            for n, p in enumerate(model.pieces)
            if p.kind == PieceType.BYTE
        }
        self._byte_ids = np.array([ids[byte] for byte in range(256)], np.int32)

    def encode(self, texts: list[bytes]) -> Ragged:
        """The ragged array of each text's ids."""
        spelled = [self._spelled(_decode_utf8_lossy(text)) for text in texts]
        return (
            self._around_reserved(spelled)
            if self._reserved_ids
            else self._merged(spelled)
        )

    def _spelled(self, text: str) -> str:
        if self._squeezes:
            text = (
                _REPEATED_SPACES.sub(" ", text).lstrip(" ").rstrip(" " + SPACE_MARKER)
            )
        return text and self._prefix + text.replace(" ", SPACE_MARKER)

    def _around_reserved(self, spelled: list[str]) -> Ragged:
        """Merge the runs between reserved pieces like texts of their own, and put those between."""
        parts = [self._reserved.split(text) for text in spelled]
        ids, bounds = self._merged([run for runs in parts for run in runs[::2]])
        reserved = [self._reserved_ids[run] for runs in parts for run in runs[1::2]]
        earlier = arrays.lengths_to_offsets([len(runs) // 2 for runs in parts])
        first_runs = earlier + np.arange(len(earlier))
        return (
            np.insert(ids, np.delete(bounds, first_runs), reserved),
            bounds[first_runs] + earlier,
        )

    def _merged(self, spelled: list[str]) -> Ragged:
        bounds = arrays.lengths_to_offsets([len(text) for text in spelled])
        merged = self._merger.merge_texts(
            self._merger.symbols_of("".join(spelled)), bounds
        )
        return self._with_bytes_for_unknowns(*merged)

    def _with_bytes_for_unknowns(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Ragged:
        unknown = symbols >= self._merger.first_unknown
        codes = symbols[unknown] - self._merger.first_unknown
        widths = np.ones(len(symbols), np.uint8)
        widths[unknown] = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        ids = np.repeat(symbols, widths)
        data = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
        ids[np.repeat(unknown, widths)] = self._byte_ids[data]
        return ids, arrays.lengths_to_offsets(widths)[bounds]


class PieceDecoder:
    """Decodes a few rows of ids at once, inside a task."""

    def __init__(self, model: PieceModel) -> None:
        self._size = len(model.pieces)
        self._unknown = [piece.kind for piece in model.pieces].index(PieceType.UNKNOWN)
        self._visible = np.array(
            [piece.kind != PieceType.CONTROL for piece in model.pieces]
        )
        squeezed = [
            model.squeezes_spaces and piece.text == SPACE_MARKER
            for piece in model.pieces
        ]
        self._opens = self._visible & ~np.array(squeezed)
        # The second half of the table is for the pieces up to the one that opens its text.
        surfaces = [
            _piece_to_bytes(p, model, opening)
            for opening in (False, True)
            for p in model.pieces
        ]
        lengths = [len(surface) for surface in surfaces]
        self._surfaces = np.frombuffer(
            b"".join(surfaces), np.uint8
        ), arrays.lengths_to_offsets(lengths)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each row of a ragged array."""
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        is_visible = self._visible[ids]
        could_open = np.append(np.flatnonzero(self._opens[ids]), len(ids))
        openers = could_open[np.searchsorted(could_open, bounds[:-1])]
        ids[np.arange(len(ids)) <= np.repeat(openers, np.diff(bounds))] += self._size
        data, byte_bounds = arrays.take_rows(*self._surfaces, ids)
        # Bytes on both sides of a control piece do not make a character together.
        cuts = np.union1d(bounds, np.flatnonzero(~is_visible))
        runs = [
            _decode_utf8_lossy(data[start:end].tobytes())
            for start, end in pairwise(byte_bounds[cuts])
        ]
        return [
            "".join(runs[first:end])
            for first, end in pairwise(np.searchsorted(cuts, bounds))
        ]


def _piece_to_bytes(piece: Piece, model: PieceModel, opening: bool) -> bytes:
    if piece.kind == PieceType.BYTE:
        return bytes([_parse_byte_piece(piece)])
    if piece.kind in (PieceType.UNKNOWN, PieceType.CONTROL):
        return (
            model.unknown_surface.encode() if piece.kind == PieceType.UNKNOWN else b""
        )
    trimmed = opening and (model.adds_prefix or model.squeezes_spaces)
    text = piece.text.removeprefix(SPACE_MARKER) if trimmed else piece.text
    return text.replace(SPACE_MARKER, " ").encode()


def _parse_byte_piece(piece: Piece) -> int:
    return int(piece.text.strip("<>"), 16)


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
