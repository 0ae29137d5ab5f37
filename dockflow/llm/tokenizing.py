"""Batch text tokenization using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dockflow.llm.kernels import arrays

_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 64
_SEPARATOR = b" \0 "
_PROBE_TEXT = " It's  a\ttest,\r\nof 12 wörds. ".encode()

Ragged = tuple[np.ndarray, np.ndarray]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer:
    """Broadcasts a tokenizer so that executors do not need access to its file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"json": Path(path).read_text("utf-8")}
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode binary UTF-8 texts as token ids, without special tokens. Call inside a task."""
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["json"])
        return state["encoder"].encode(texts)


class CachingEncoder:
    """Wraps a tokenizer and caches token ids so that each distinct word is encoded only once.

    Caching requires a tokenizer that splits on whitespace and discards it. Other tokenizers fall
    back to encoding whole texts. The token ids are the same either way.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = _CACHE_BYTES) -> None:
        # Each task has one core, so the tokenizer's own threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(_PROBE_TEXT) == [
            *chain(*map(self._ids, _PROBE_TEXT.split()))
        ]
        self._separator = self._ids(_SEPARATOR)
        self._cache_bytes = cache_bytes
        self._words = pa.table(
            {"word": pa.array([], pa.binary()), "ids": _to_list_array(_to_ragged([]))}
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text as a ragged array."""
        if not self._by_word:
            return _to_ragged([self._ids(text) for text in texts.to_pylist()])
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        encoded = pc.dictionary_encode(words.flatten().view(pa.binary()))
        ids, offsets = arrays.take_rows(
            *self._look_up(encoded.dictionary), encoded.indices.to_numpy()
        )
        pa.default_memory_pool().release_unused()
        return ids, offsets[words.offsets.to_numpy()]

    def _look_up(self, words: pa.Array) -> Ragged:
        """Return the token ids of distinct words, caching new words until the cache is full."""
        positions = pc.index_in(self._words["word"], value_set=words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids = _to_list_array(
            self._ids_of_words(new_words.to_numpy(zero_copy_only=False))
        )
        all_ids = pa.concat_arrays(
            [*self._words["ids"].filter(positions.is_valid()).chunks, new_ids]
        )

        # Append new entries as chunks to avoid copying the cache.
        new_cache = pa.concat_tables(
            [self._words, pa.table({"word": new_words, "ids": new_ids})]
        )
        if len(misses) and new_cache.nbytes <= self._cache_bytes:
            self._words = new_cache
        ordered_ids = all_ids.take(np.argsort(np.append(hits, misses)))
        return ordered_ids.values.to_numpy(), ordered_ids.offsets.to_numpy()

    def _ids_of_words(self, words: Sequence[bytes]) -> Ragged:
        """Encode words in batches, which halves the cost, and split the ids at the separators."""
        batches = batched(words, _WORDS_PER_CALL)
        ids, _ = _to_ragged(
            [self._ids(_SEPARATOR.join(batch) + _SEPARATOR) for batch in batches]
        )
        word_ends = np.flatnonzero(np.isin(ids, self._separator))
        if len(self._separator) != 1 or len(word_ends) != len(words):
            return _to_ragged([self._ids(word) for word in words])
        return np.delete(ids, word_ends), np.append(
            0, word_ends - np.arange(len(word_ends))
        )

    def _ids(self, text: bytes) -> list[int]:
        decoded = [text.decode(errors="replace")]
        return self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)[
            0
        ].ids


def _to_ragged(rows: list[list[int]]) -> Ragged:
    values = np.fromiter(chain.from_iterable(rows), np.uint32)
    return values, arrays.lengths_to_offsets([len(row) for row in rows])


def _to_list_array(ragged: Ragged) -> pa.Array:
    values, offsets = ragged
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
