"""Extracts two views of a document, as small dense feature vectors with values from 0 to about 1.

The ``content`` view covers the text itself: hashed words and character bigrams, character classes,
word lengths and lexical diversity. The ``metadata`` view covers only properties of the page: its
source, size and line lengths. Replacing every byte of a text except its line feeds leaves that view
unchanged.
"""

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.documents import DOC_KEY, select_text_bytes
from dockflow.llm.kernels import arrays
from dockflow.llm.kernels.words import (
    mix64,
    hash_windows,
    find_window_starts,
    hash_words,
    find_word_spans,
)

_WORD_BINS = 64
_BIGRAM_BINS = 128
_TAG_BINS = 128
_LINE_BINS = 12
_DIVERSITY_NGRAM_SIZES = (1, 3)
_SHORT_WORD, _LONG_WORD = 3, 16

# Byte classes whose relative frequencies capture a text's writing style.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"#*$%&<>=_~^@",
    b"|/\\[]{}()",
)
_SPACING_MEASURES = _SIZE_MEASURES = 3

VIEW_DIMENSIONS = {
    "content": _WORD_BINS
    + _BIGRAM_BINS
    + len(_BYTE_CLASSES + _DIVERSITY_NGRAM_SIZES)
    + _SPACING_MEASURES,
    "metadata": _TAG_BINS + _SIZE_MEASURES + _LINE_BINS,
}

_STORAGE_DTYPE = np.dtype("<f2")


def extract_features(docs: DataFrame, tags: tuple[str, ...]) -> DataFrame:
    """Return each row's key, ``n_words`` and packed views. ``tags`` lists the categorical columns."""
    tag_exprs = [
        F.concat_ws("=", F.lit(tag), F.col(tag).cast("string")) for tag in tags
    ]

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bigram_to_bin = (
            mix64(np.arange(1 << 16, dtype=np.uint64)) % _BIGRAM_BINS
        ).astype(np.uint8)
        for batch in arrays.rebatch_by_bytes(batches):
            texts = batch["text"].to_pylist()
            word_hashes, offsets = hash_words(batch["text"])
            starts, ends = find_word_spans(*arrays.binary_to_ragged(batch["text"]))
            content = _compute_content_features(
                texts, word_hashes, offsets, bigram_to_bin
            )
            metadata = [
                _compute_metadata_features(*page)
                for page in zip(texts, batch["tags"].to_pylist())
            ]
            feature_cols = {
                "n_words": np.diff(offsets),
                "content": _pack_vectors(
                    np.column_stack(
                        [content, *_compute_spacing_features(ends - starts, offsets)]
                    )
                ),
                "metadata": _pack_vectors(np.array(metadata)),
            }
            yield pa.record_batch(
                {name: batch[name] for name in DOC_KEY} | feature_cols
            )

    tagged_texts = select_text_bytes(
        docs, F.array(*tag_exprs).cast("array<binary>").alias("tags")
    )
    schema = "doc_id long, text_hash int, n_words long, content binary, metadata binary"
    return tagged_texts.mapInArrow(featurise_batches, schema)


def to_feature_matrix(features: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    """Unpack one view of the extracted features into a matrix with one row per document."""
    values = arrays.binary_to_ragged(features[view])[0].view(_STORAGE_DTYPE)
    return values.reshape(-1, VIEW_DIMENSIONS[view]).astype(np.float32)


def _pack_vectors(vectors: np.ndarray) -> pa.Array:
    data = vectors.astype(_STORAGE_DTYPE).view(np.uint8)
    return arrays.ragged_to_binary(
        data.ravel(), np.arange(len(data) + 1) * data.shape[1]
    )


def _sqrt_normalise(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1))


def _compute_content_features(
    texts: list[bytes],
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    bigram_to_bin: np.ndarray,
) -> np.ndarray:
    def count_bigrams(text: bytes) -> np.ndarray:
        bigrams = np.ndarray(len(text), "<u2", text + b" ", strides=(1,))
        return np.bincount(bigram_to_bin[bigrams], minlength=_BIGRAM_BINS)

    def count_byte_classes(text: bytes) -> list[int]:
        byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        return [
            byte_counts[np.frombuffer(byte_class, np.uint8)].sum()
            for byte_class in _BYTE_CLASSES
        ]

    def compute_diversity(ngram_size: int) -> np.ndarray:
        starts = find_window_starts(offsets, ngram_size)
        ngram_docs = doc_indices[starts]
        occurrences = arrays.count_occurrences(
            hash_windows(word_hashes, ngram_size)[starts].view(np.int64) + ngram_docs
        )
        distinct_counts = np.bincount(ngram_docs, 1 / occurrences, len(texts))
        return (distinct_counts + 1) / (
            np.bincount(ngram_docs, minlength=len(texts)) + 1
        )

    doc_indices = arrays.offsets_to_row_indices(offsets)
    flat_indices = doc_indices * _WORD_BINS + (word_hashes % _WORD_BINS).view(np.int64)
    word_counts = np.bincount(flat_indices, minlength=len(texts) * _WORD_BINS).reshape(
        -1, _WORD_BINS
    )
    histograms = (
        np.array([count_fn(text) for text in texts])
        for count_fn in (count_bigrams, count_byte_classes)
    )
    normalised = map(_sqrt_normalise, [word_counts, *histograms])
    return np.column_stack(
        [*normalised, *map(compute_diversity, _DIVERSITY_NGRAM_SIZES)]
    )


def _compute_spacing_features(
    word_lengths: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Return the fractions of short and long words, and the probability that two are equally long."""
    flat_indices = (
        arrays.offsets_to_row_indices(offsets) * _LONG_WORD
        + np.minimum(word_lengths, _LONG_WORD)
        - 1
    )
    counts = np.bincount(
        flat_indices, minlength=(len(offsets) - 1) * _LONG_WORD
    ).reshape(-1, _LONG_WORD)
    fractions = _sqrt_normalise(counts) ** 2
    return [
        fractions[:, :_SHORT_WORD].sum(axis=1),
        fractions[:, -1],
        (fractions**2).sum(axis=1),
    ]


def _compute_metadata_features(text: bytes, tags: list[bytes]) -> np.ndarray:
    tag_counts = np.bincount(
        [zlib.crc32(tag) % _TAG_BINS for tag in tags], minlength=_TAG_BINS
    )
    line_lengths = np.array([len(line) for line in text.split(b"\n")])
    log_sizes = np.log1p([len(text), len(line_lengths), line_lengths.max()]) / 10
    length_histogram = np.bincount(
        np.minimum(np.frexp(line_lengths)[1], _LINE_BINS - 1), minlength=_LINE_BINS
    )
    return np.concatenate([tag_counts, log_sizes, _sqrt_normalise(length_histogram)])
