"""Stupid-backoff language-model scores (Brants et al., 2007), as joins on hash-partitioned tables.

::

    blocks    (block, texts)                     a few megabytes of documents each
    n-grams   (shard, block, keys, counts)       the exploded blocks, counted within each block
    counts    (shard, keys, counts)              n-grams GROUP BY key
    lookups   (shard, block, counts)             n-grams LEFT JOIN counts USING (key)
    scores    (doc_id, ...)                      lookups JOIN blocks, summed per document

One 64-bit hash of an n-gram determines its ``shard``, and a second, independent hash is its key
within that shard. All n-grams of one block and shard are shuffled as a single row. Shards are
counted and joined in several passes (``waves``), so that only a subset of the keys is on executor
disk at a time.

The number of shards grows with the corpus, and the most frequent n-gram adds only one entry per
block to its shard. When there are enough blocks for even this to overload a task, shards are salted
by block (the ``lane`` column), and each salt is counted and joined separately. Nothing is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from dockflow.llm.documents import select_text_bytes
from dockflow.llm.kernels import arrays, varints
from dockflow.llm.kernels.words import (
    mix64,
    hash_windows,
    find_window_starts,
    hash_words,
    find_word_spans,
)
from dockflow.llm.staging import stage

BLOCK_BYTES = 3 << 20
SHARD_NGRAMS = 2_000_000
WAVES = 2

_SCORES_SCHEMA = "doc_id long, n_words long, n_unseen long, log10_score double"


@dataclass(frozen=True)
class _DocumentBlocks:
    rows: DataFrame
    count: int
    words: int


@dataclass(frozen=True)
class _ModelSettings:
    order: int
    backoff: float
    shards: int
    waves: int
    lanes: int
    corpus_words: int
    includes_scored: bool


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
    shard_ngrams: int = SHARD_NGRAMS,
    waves: int = WAVES,
) -> DataFrame:
    """Score each document with an n-gram language model built from a corpus.

    A word scores ``count(context, word) / count(context)`` for the longest context it follows in
    the corpus, times ``backoff`` for each context word dropped. An out-of-vocabulary word scores
    ``backoff / words in the corpus``. Only A-Z are lowercased before words are compared.

    Args:
        corpus: Documents to count n-grams from. Defaults to ``docs`` with leave-one-out scoring,
            so that a document does not predict itself.
        order: Maximum number of words in an n-gram.
        block_bytes: Bytes of text that a task counts at once. Larger blocks reduce shuffle size but
            need about 60 times their size in memory, as does a text that is longer than a block.
        shard_ngrams: Target number of n-grams per partition of the count table.
        waves: Number of passes over the texts. More passes use less disk but repeat the hashing.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``n_unseen`` (out-of-vocabulary words),
        ``log10_score`` (summed over the words) and ``perplexity``. A text without words scores 0
        and has null perplexity. Duplicate rows are counted and scored as separate documents.
    """
    if min(order, waves) < 1 or not 0 < backoff <= 1:
        raise ValueError("order and waves must be at least 1, and backoff in (0, 1]")
    doc_blocks = _build_blocks(docs, block_bytes)
    corpus_blocks = doc_blocks if corpus is None else _build_blocks(corpus, block_bytes)
    n_shards = ceil(
        order * max(doc_blocks.words, corpus_blocks.words, 1) / shard_ngrams
    )
    n_salts = ceil(max(doc_blocks.count, corpus_blocks.count, 1) / shard_ngrams)
    model = _ModelSettings(
        order,
        backoff,
        n_shards,
        min(waves, n_shards),
        n_salts,
        corpus_blocks.words,
        corpus is None,
    )

    def look_up_wave_counts(wave: int) -> DataFrame:
        ngrams = _explode_ngrams(doc_blocks.rows, model, wave)
        corpus_ngrams = (
            ngrams
            if corpus is None
            else _explode_ngrams(corpus_blocks.rows, model, wave)
        )
        return stage(
            _join_counts(ngrams, _build_count_table(corpus_ngrams, model), model)
        )

    ngram_counts = reduce(DataFrame.union, map(look_up_wave_counts, range(model.waves)))
    scores = _sum_per_document(doc_blocks.rows, ngram_counts, model)
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _build_blocks(docs: DataFrame, block_bytes: int) -> _DocumentBlocks:
    """Group documents into blocks, materialised so that every later step sees the same blocks."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches, block_bytes):
            data, offsets = arrays.binary_to_ragged(batch["text"])
            block = {
                "doc_ids": [batch["doc_id"].to_numpy()],
                "bounds": [offsets],
                "texts": [zstandard.compress(data, level=1)],
                "words": [len(find_word_spans(data, offsets)[0])],
            }
            yield pa.record_batch(block)

    schema = "doc_ids array<long>, bounds array<long>, texts binary, words long"
    compressed = (
        select_text_bytes(docs)
        .select("doc_id", "text")
        .mapInArrow(compress_batches, schema)
    )
    blocks = stage(compressed.withColumn("block", F.monotonically_increasing_id()))
    return _DocumentBlocks(
        blocks, *blocks.agg(F.count("*"), F.zeroifnull(F.sum("words"))).first()
    )


def _hash_block_words(block: dict) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(zstandard.decompress(block["texts"]), np.uint8)
    return hash_words(
        arrays.ragged_to_binary(data, np.array(block["bounds"])), lower=True
    )


def _find_ngram_starts(offsets: np.ndarray, model: _ModelSettings) -> list[np.ndarray]:
    return [find_window_starts(offsets, n) for n in range(1, model.order + 1)]


def _hash_ngrams(word_hashes: np.ndarray, starts: list[np.ndarray]) -> np.ndarray:
    """Return the hashes of a block's n-grams, shortest n-grams first."""
    return np.concatenate(
        [
            hash_windows(word_hashes, n)[positions]
            for n, positions in enumerate(starts, 1)
        ]
    )


def _pack_keys(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.ragged_to_binary(keys, offsets * keys.itemsize)


def _unpack_keys(packed_keys: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.binary_to_ragged(packed_keys)
    return data.view(np.uint64), offsets // 8


def _explode_ngrams(blocks: DataFrame, model: _ModelSettings, wave: int) -> DataFrame:
    """Emit each block's distinct n-grams for a wave, sorted by their first hash and so by shard."""

    def explode_block(block: dict) -> pa.RecordBatch:
        word_hashes, offsets = _hash_block_words(block)
        starts = _find_ngram_starts(offsets, model)
        ngram_hashes = _hash_ngrams(word_hashes, starts)
        shards = ((ngram_hashes >> 32) * np.uint64(model.shards) >> 32).astype(np.int32)
        wave_indices = np.flatnonzero(shards % model.waves == wave)
        wave_indices = wave_indices[np.argsort(ngram_hashes[wave_indices])]
        run_offsets = arrays.find_run_offsets(ngram_hashes[wave_indices])
        distinct_indices = wave_indices[run_offsets[:-1]]
        shard_offsets = arrays.find_run_offsets(shards[distinct_indices])
        columns = {
            "shard": shards[distinct_indices[shard_offsets[:-1]]],
            "block": np.full(len(shard_offsets) - 1, block["block"]),
            "keys": _pack_keys(
                _hash_ngrams(mix64(word_hashes), starts)[distinct_indices],
                shard_offsets,
            ),
            "counts": varints.pack(np.diff(run_offsets), shard_offsets),
        }
        return pa.record_batch(columns)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield explode_block(*batch.slice(row, 1).to_pylist())

    return blocks.mapInArrow(
        explode_batches, "shard int, block long, keys binary, counts binary"
    )


def _group_by_salted_shard(ngrams: DataFrame, model: _ModelSettings) -> GroupedData:
    salt = F.pmod(F.hash("block"), F.lit(model.lanes))
    return ngrams.withColumn("lane", salt).groupBy("shard", "lane")


def _build_count_table(ngrams: DataFrame, model: _ModelSettings) -> DataFrame:
    if model.lanes > 1:
        ngrams = _sum_counts(_group_by_salted_shard(ngrams, model), least=1)
    # With leave-one-out scoring, an n-gram that occurs once affects no score and can be pruned.
    return _sum_counts(ngrams.groupBy("shard"), least=2 if model.includes_scored else 1)


def _sum_counts(groups: GroupedData, least: int) -> DataFrame:
    def sum_by_key(group: pa.Table) -> pa.Table:
        keys = _unpack_keys(group["keys"])[0]
        sort_order = np.argsort(keys)
        run_offsets = arrays.find_run_offsets(keys[sort_order])
        totals = arrays.row_sums(
            varints.unpack(group["counts"])[0][sort_order], run_offsets
        )
        frequent_indices = np.flatnonzero(totals >= least)
        row_offsets = np.array([0, len(frequent_indices)])
        columns = {
            "shard": group["shard"][:1],
            "keys": _pack_keys(
                keys[sort_order[run_offsets[frequent_indices]]], row_offsets
            ),
            "counts": varints.pack(totals[frequent_indices], row_offsets),
        }
        return pa.table(columns)

    return groups.applyInArrow(sum_by_key, "shard int, keys binary, counts binary")


def _join_counts(
    ngrams: DataFrame, counts: DataFrame, model: _ModelSettings
) -> DataFrame:
    """Look up each n-gram's corpus count. Keys are dropped, as each block can recompute their order."""

    def look_up_counts(ngram_rows: pa.Table, count_table: pa.Table) -> pa.Table:
        lookup_keys, offsets = _unpack_keys(ngram_rows["keys"])
        keys = np.append(_unpack_keys(count_table["keys"])[0], np.uint64(0))
        totals = np.append(varints.unpack(count_table["counts"])[0], 0)
        indices = np.searchsorted(keys[:-1], lookup_keys)
        packed_counts = varints.pack(
            np.where(keys[indices] == lookup_keys, totals[indices], 0), offsets
        )
        return ngram_rows.select(["shard", "block"]).append_column(
            "counts", packed_counts
        )

    if model.lanes > 1:
        replicated_counts = counts.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(model.lanes - 1)))
        )
        cogrouped = _group_by_salted_shard(ngrams, model).cogroup(
            replicated_counts.groupBy("shard", "lane")
        )
    else:
        cogrouped = ngrams.groupBy("shard").cogroup(counts.groupBy("shard"))
    return cogrouped.applyInArrow(
        look_up_counts, "shard int, block long, counts binary"
    )


def _sum_per_document(
    blocks: DataFrame, ngram_counts: DataFrame, model: _ModelSettings
) -> DataFrame:
    def score_block(block_row: pa.Table, count_rows: pa.Table) -> pa.Table:
        [block] = block_row.to_pylist()
        word_hashes, offsets = _hash_block_words(block)
        starts = _find_ngram_starts(offsets, model)
        ngram_indices = np.unique(
            _hash_ngrams(word_hashes, starts), return_inverse=True
        )[1]
        totals = varints.unpack(count_rows.sort_by("shard")["counts"])[0]
        scores, is_unseen = _score_words(ngram_indices, starts, totals, offsets, model)
        doc_scores = np.bincount(
            arrays.offsets_to_row_indices(offsets), np.log10(scores), len(offsets) - 1
        )
        columns = {
            "doc_id": block["doc_ids"],
            "n_words": np.diff(offsets),
            "n_unseen": arrays.row_sums(is_unseen, offsets),
            "log10_score": doc_scores.astype(np.float64),
        }
        return pa.table(columns)

    return (
        blocks.groupBy("block")
        .cogroup(ngram_counts.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def _score_words(
    ngram_indices: np.ndarray,
    starts: list,
    totals: np.ndarray,
    offsets: np.ndarray,
    model: _ModelSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's score and out-of-vocabulary flag. ``ngram_indices`` index into ``totals``."""
    doc_indices = arrays.offsets_to_row_indices(offsets)
    indices_by_order = np.split(
        ngram_indices, np.cumsum([len(positions) for positions in starts[:-1]])
    )

    def get_counts_by_start(n: int) -> np.ndarray:
        positions = starts[n - 1]
        indices = indices_by_order[n - 1]
        held_out_counts = 0
        if model.includes_scored:
            held_out_counts = arrays.count_occurrences(
                doc_indices[positions] * len(totals) + indices
            )
        counts = np.zeros(len(doc_indices), np.int64)
        counts[positions] = np.maximum(totals[indices] - held_out_counts, 0)
        return counts

    held_out_words = np.diff(offsets)[doc_indices] if model.includes_scored else 0
    context_counts = get_counts_by_start(1)
    is_unseen = context_counts == 0
    scores = np.maximum(context_counts, model.backoff) / np.maximum(
        model.corpus_words - held_out_words, 1
    )
    for n in range(2, model.order + 1):
        counts = get_counts_by_start(n)
        seen_starts = np.flatnonzero(counts)
        scores[starts[n - 1] + n - 1] *= model.backoff
        scores[seen_starts + n - 1] = counts[seen_starts] / context_counts[seen_starts]
        context_counts = counts
    return scores, is_unseen
