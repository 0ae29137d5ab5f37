"""Parses the vocabulary and settings from a SentencePiece model file (a protobuf message)."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from pathlib import Path
from typing import NamedTuple

# The character that represents a space inside pieces.
SPACE_MARKER = "▁"

# Protobuf field numbers, one line per message: model, piece, trainer spec and normaliser spec.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

_BPE_MODEL_TYPE = 2
_WIRE_TYPE_WIDTHS = {1: 8, 5: 4}


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Pieces with higher scores are merged first."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback whose normalisation only affects spaces.

    Attributes:
        pieces: The vocabulary, indexed by token id.
        adds_prefix: Whether a space is prepended to each text on encoding and stripped on decoding.
        unknown_surface: The text that the unknown piece decodes to.
        squeezes_spaces: Whether repeated spaces are collapsed and leading and trailing ones trimmed.
    """

    pieces: tuple[Piece, ...]
    adds_prefix: bool = True
    unknown_surface: str = " ⁇ "
    squeezes_spaces: bool = False

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Load a model file. Unsupported features raise `ValueError` and are never approximated."""
        fields = list(_parse_fields(Path(path).read_bytes()))
        pieces = tuple(
            _parse_piece(message)
            for field_number, message in fields
            if field_number == _PIECES
        )
        trainer, normaliser, denormaliser = (
            dict(
                _parse_fields(
                    b"".join(
                        message
                        for field_number, message in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        collapses_spaces = bool(normaliser.get(_SQUEEZE_SPACES, True))
        user_defined_text = "".join(
            piece.text for piece in pieces if piece.kind == PieceType.USER_DEFINED
        )
        feature_checks = {
            "an algorithm other than byte pairs": trainer.get(_ALGORITHM)
            != _BPE_MODEL_TYPE,
            "no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "a character map": normaliser.get(_CHARACTER_MAP)
            or denormaliser.get(_CHARACTER_MAP),
            "spaces that are spared from squeezing": collapses_spaces
            and " " in user_defined_text,
            "unescaped spaces": not normaliser.get(_ESCAPE_SPACES, True),
            "unused pieces": any(piece.kind == PieceType.UNUSED for piece in pieces),
        }
        if unsupported := [
            feature for feature, is_present in feature_checks.items() if is_present
        ]:
            raise ValueError(
                f"{path} is not supported, as it has {', '.join(unsupported)}"
            )
        unknown_surface = trainer.get(_UNKNOWN_SURFACE, cls.unknown_surface.encode())
        return cls(
            pieces,
            bool(normaliser.get(_ADD_PREFIX, True)),
            unknown_surface.decode(),
            collapses_spaces,
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_parse_fields(message))
    [score] = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _WIRE_TYPE_WIDTHS.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    [byte] = stream.read(1)
    return byte if byte < 128 else byte - 128 + 128 * _read_varint(stream)
