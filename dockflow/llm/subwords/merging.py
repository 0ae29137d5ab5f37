"""Vectorised byte-pair encoding (BPE) merges over a flat symbol array holding many words.

Each pass uses a segmented minimum to find every word's best-ranked pair, breaking ties leftmost
first. Those pairs are merged together and the array is compacted, until no mergeable pair remains.

A word needs one pass per merge, so long words are merged in chunks and then re-merged across the
chunk boundaries. The result is exact: a symbol sequence is a word's encoding if and only if every
adjacent pair is the encoding of its own text (Berglund and van der Merwe, 2023).
"""

from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from dockflow.llm.kernels import arrays
from dockflow.llm.subwords.model import PieceType, PieceModel

CHUNK_SYMBOLS = 256

Ragged = tuple[np.ndarray, np.ndarray]

_SYMBOLS_PER_BATCH = 1 << 20
_PAIR_HASH_BITS = 20
_NO_SYMBOL = -1


class BpeMerger:
    """Applies a model's merges. A symbol is a piece id, or `first_unknown` plus a code point."""

    def __init__(self, model: PieceModel, chunk_symbols: int = CHUNK_SYMBOLS) -> None:
        self.first_unknown = len(model.pieces)
        self._chunk = chunk_symbols
        self._texts = [piece.text for piece in model.pieces]
        vocab = {
            piece.text: i
            for i, piece in enumerate(model.pieces)
            if piece.kind == PieceType.NORMAL
        }
        vocab |= {
            c: self.first_unknown + ord(c) for c in set("".join(vocab)) - vocab.keys()
        }
        char_symbols = {
            ord(text): symbol for text, symbol in vocab.items() if len(text) == 1
        }
        self._by_code = self.first_unknown + np.arange(
            max(char_symbols) + 1, dtype=np.int32
        )
        self._by_code[list(char_symbols)] = list(char_symbols.values())

        merges = sorted(
            (vocab[text[:split]] << 32 | vocab[text[split:]], symbol)
            for text, symbol in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        )
        # The final entry is a sentinel for pairs that cannot be merged. It ranks after all others.
        self._pairs, self._merged = np.array([*merges, (1 << 62, _NO_SYMBOL)]).T.copy()
        costs = [-model.pieces[symbol].score for _, symbol in merges]
        self._ranks = np.unique([*costs, np.inf], return_inverse=True)[1] << 32

        vocab_symbols = self.symbols_of("".join(vocab))
        is_within_piece = np.ones(len(vocab_symbols), bool)
        is_within_piece[np.cumsum([len(text) for text in vocab]) - 1] = False
        self._apart = np.ones(1 << _PAIR_HASH_BITS, bool)
        self._apart[_hash_adjacent_pairs(vocab_symbols)[is_within_piece[:-1]]] = False

    def symbols_of(self, text: str) -> np.ndarray:
        """Map each character of ``text`` to its symbol."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        table_symbols = self._by_code[np.minimum(code_points, len(self._by_code) - 1)]
        return np.where(
            code_points < len(self._by_code),
            table_symbols,
            code_points + self.first_unknown,
        )

    def merge_texts(self, symbols: np.ndarray, offsets: np.ndarray) -> Ragged:
        """Apply merges to a ragged array of texts, processing each distinct word only once.

        Words are split between characters that are never adjacent in any piece, so no merge is lost.
        """
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = self._apart[_hash_adjacent_pairs(symbols)]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(
            arrays.ragged_to_binary(symbols, word_offsets * symbols.itemsize)
        )
        data, byte_offsets = arrays.binary_to_ragged(words.dictionary)
        distinct_merged = self._merge_words(
            data.view(np.int32), byte_offsets // symbols.itemsize
        )
        merged, merged_offsets = arrays.take_rows(
            *distinct_merged, words.indices.to_numpy()
        )
        return merged, merged_offsets[np.searchsorted(word_offsets, offsets)]

    def _merge_words(self, symbols: np.ndarray, offsets: np.ndarray) -> Ragged:
        first_chunks = arrays.lengths_to_offsets(-(-np.diff(offsets) // self._chunk))
        base_offsets = np.repeat(
            offsets[:-1] - self._chunk * first_chunks[:-1], np.diff(first_chunks)
        )
        chunk_offsets = np.append(
            base_offsets + self._chunk * np.arange(len(base_offsets)), len(symbols)
        )
        merged = np.empty_like(symbols)
        for start, end in pairwise(
            arrays.find_run_offsets(chunk_offsets[:-1] // _SYMBOLS_PER_BATCH)
        ):
            batch_slice = slice(chunk_offsets[start], chunk_offsets[end])
            merged[batch_slice] = self._passes(
                symbols[batch_slice], np.diff(chunk_offsets[start : end + 1])
            )

        remerge = lru_cache(1024)(self._merge_again)
        for word_index in np.flatnonzero(np.diff(first_chunks) > 1):
            chunk_ranges = pairwise(
                chunk_offsets[
                    first_chunks[word_index] : first_chunks[word_index + 1] + 1
                ]
            )
            word_symbols = _merge_chunk_boundaries(
                (_drop_empty_symbols(merged[lo:hi]) for lo, hi in chunk_ranges), remerge
            )
            merged[offsets[word_index] : offsets[word_index + 1]] = _NO_SYMBOL
            merged[offsets[word_index] : offsets[word_index] + len(word_symbols)] = (
                word_symbols
            )
        positions = np.flatnonzero(merged != _NO_SYMBOL)
        return merged[positions], np.searchsorted(positions, offsets)

    def _passes(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge words of the given lengths, storing each symbol at its first character's index."""
        result = np.full(len(symbols) + 1, _NO_SYMBOL, np.int32)
        # Insert a separator after each word so that pairs cannot cross word boundaries.
        ends = np.cumsum(lengths)
        positions = np.insert(
            np.arange(len(symbols), dtype=np.int32), ends, len(symbols)
        )
        symbols = np.insert(symbols, ends, _NO_SYMBOL)
        lengths = lengths + 1
        pair_ids = self._look_up(symbols, np.roll(symbols, -1))
        starts = np.cumsum(lengths) - lengths
        while len(symbols):
            best_pairs = np.minimum.reduceat(
                self._ranks[pair_ids] | np.arange(len(pair_ids)), starts
            )
            has_merge = best_pairs < self._ranks[-1]
            merge_indices = best_pairs[has_merge] & 0xFFFFFFFF
            symbols[merge_indices] = self._merged[pair_ids[merge_indices]]

            keep_mask = np.repeat(has_merge, lengths)
            result[positions[~keep_mask]] = symbols[~keep_mask]
            keep_mask[merge_indices + 1] = False
            symbols = symbols[keep_mask]
            positions = positions[keep_mask]
            pair_ids = pair_ids[keep_mask]
            merge_indices -= starts[has_merge]
            lengths = lengths[has_merge] - 1
            starts = np.cumsum(lengths) - lengths
            stale_indices = np.concatenate(
                [starts + merge_indices - 1, starts + merge_indices]
            )
            pair_ids[stale_indices] = self._look_up(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
        return result[:-1]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in the merge table, or the sentinel's index if it is absent."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, indices, len(self._pairs) - 1
        )

    def _merge_again(self, *symbols: int) -> list[int]:
        vocab_size = self.first_unknown
        text = "".join(
            self._texts[s] if s < vocab_size else chr(s - vocab_size) for s in symbols
        )
        return _drop_empty_symbols(
            self._passes(self.symbols_of(text), np.array([len(text)]))
        )


def _merge_chunk_boundaries(
    chunks: Iterable[list[int]], remerge: Callable[..., list[int]]
) -> list[int]:
    """Re-merge around each chunk boundary, widening the context until its edges are unchanged."""
    result: list[int] = []
    for chunk in chunks:
        context_size = 2
        while True:
            tail = result[-context_size:]
            head = chunk[:context_size]
            remerged = remerge(*tail, *head)
            is_left_stable = context_size >= len(result) or remerged[0] == tail[0]
            is_right_stable = context_size >= len(chunk) or remerged[-1] == head[-1]
            if is_left_stable and is_right_stable:
                break
            context_size *= 4
        result[-context_size:] = remerged + chunk[context_size:]
    return result


def _drop_empty_symbols(symbols: np.ndarray) -> list[int]:
    return symbols[symbols != _NO_SYMBOL].tolist()


def _hash_adjacent_pairs(symbols: np.ndarray) -> np.ndarray:
    """Hash each adjacent symbol pair. A collision can only make a word longer than necessary."""
    unsigned = symbols.view(np.uint32)
    return (unsigned[:-1] * np.uint32(0x9E3779B1) + unsigned[1:]) % np.uint32(
        1 << _PAIR_HASH_BITS
    )
