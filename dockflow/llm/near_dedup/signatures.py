"""Builds shingle sets and their MinHash signatures."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from dockflow.llm.kernels import arrays
from dockflow.llm.kernels.words import mix64, hash_windows, hash_words
from dockflow.llm.near_dedup.settings import SIGNATURE_LENGTH

# Multiplying by an odd number permutes the 32-bit integers.
_PERMUTATIONS = (
    mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32)[
        :, None
    ]
    | 1
)
_SHINGLES_PER_BATCH = 2048


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted hashes.

    A non-empty text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    word_hashes, offsets = hash_words(texts, lower=True)
    window_hashes = hash_windows(word_hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start < shingle_words:
            shingle_sets.append(
                hash_windows(word_hashes[start:end], max(end - start, 1))
            )
        else:
            shingles = np.sort(window_hashes[start : end - shingle_words + 1])
            shingle_sets.append(shingles[arrays.find_run_offsets(shingles)[:-1]])
    return shingle_sets


def compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's key, ``n_shingles``, shingle set ``digest`` and MinHash ``signature``."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            columns = {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": [_compute_minhash(shingles) for shingles in shingle_sets],
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, text_hash int, n_shingles long, digest binary, signature binary"
    )
    return texts.mapInArrow(compute_batch_signatures, schema)


def _compute_minhash(shingles: np.ndarray) -> bytes:
    min_hashes = np.full(SIGNATURE_LENGTH, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        batch = shingles[start : start + _SHINGLES_PER_BATCH].astype(np.uint32)
        min_hashes = np.minimum(min_hashes, (_PERMUTATIONS * batch).min(axis=1))
    return min_hashes.astype("<u2").tobytes()
