"""Units for measuring repeats. The index operates on bytes, so each has a fixed-width encoding."""

from enum import IntEnum
from itertools import pairwise

import pyarrow as pa

from dockflow.llm.kernels.words import hash_words


class TextUnit(IntEnum):
    """A unit of text whose value is its encoded width in bytes. A word is encoded as its hash."""

    BYTE = 1
    WORD = 8


def encode_units(texts: pa.Array, unit: int) -> list[bytes]:
    """Encode each binary text as a sequence of the given `TextUnit`."""
    if unit == TextUnit.BYTE:
        return texts.to_pylist()
    word_hashes, offsets = hash_words(texts)
    return [word_hashes[start:end].tobytes() for start, end in pairwise(offsets)]
