"""Removes all long repeated substrings from a corpus.

The texts are shuffled once, into buckets by document key. Later steps that need them, such as
comparing segments or removing spans, join against those buckets without shuffling the texts again.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.documents import DOC_KEY, select_text_bytes
from dockflow.llm.kernels import arrays
from dockflow.llm.staging import read_sharded, stage, write_sharded
from dockflow.llm.substrings.extension import MAX_GROUP, find_repeated_spans
from dockflow.llm.substrings.index import DEFAULT_WINDOW_BYTES, SuffixIndex
from dockflow.llm.substrings.units import TextUnit

# Target amount of text per corpus bucket and per index shard.
SHARD_BYTES = 256 << 20

_SPAN_LIST = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def deduplicate_substrings(
    docs: DataFrame,
    window: int = DEFAULT_WINDOW_BYTES,
    batches: int = 3,
    passage_words: int | None = None,
) -> DataFrame:
    """Index a whole corpus and remove its repeated substrings, as in `remove_indexed_repeats`.

    Args:
        batches: The number of batches to index the corpus in. This does not affect the result.
        passage_words: If set, add a ``passages`` column with the maximal spans covered by repeated
            sequences of this many words. This reports repeats that are too short to be removed or
            that differ in whitespace. These spans use zero-based word offsets.
    """
    texts, num_shards = _bucket_documents(docs)
    indexes = {"removed": SuffixIndex(num_shards, window)}
    if passage_words is not None:
        indexes["passages"] = SuffixIndex(num_shards, passage_words, TextUnit.WORD)
    populated_indexes = {
        name: index.add(texts, batches) for name, index in indexes.items()
    }
    return _cut(texts, populated_indexes, MAX_GROUP)


def remove_indexed_repeats(
    docs: DataFrame, index: SuffixIndex, max_group: int = MAX_GROUP
) -> DataFrame:
    """Remove every byte of the indexed documents that lies in a window occurring more than once.

    Texts are treated as UTF-8 bytes. Occurrences may be in the same document and may overlap, but a
    window never spans two documents. All occurrences are removed, so no tie-breaking is needed.
    Rows with the same id and text count as one document, not as repeats of each other. A task needs
    about 15 times the size of the longest text in memory.

    Returns:
        One row per document with its key, ``n_bytes``, the sorted maximal ``removed`` spans (end
        exclusive) and the ``remaining`` bytes. A span boundary can split a multi-byte character.
    """
    if index.unit != TextUnit.BYTE:
        raise ValueError("cutting needs an index of bytes")
    return _cut(_bucket_documents(docs)[0], {"removed": index}, max_group)


def _bucket_documents(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return deduplicated, bucketed documents and a bucket count that scales with corpus size."""
    spark = docs.sparkSession
    texts = select_text_bytes(docs)
    doc_stats = texts.groupBy(*DOC_KEY).agg(
        F.max(F.length("text")).alias("size"), F.count("*").alias("n")
    )
    total_bytes, has_duplicates = doc_stats.agg(
        F.zeroifnull(F.sum("size")), F.some(F.col("n") > 1)
    ).first()
    min_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_shards = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_shards = min(max(ceil(total_bytes / SHARD_BYTES), min_shards), max_shards)
    path = write_sharded(
        texts.dropDuplicates(DOC_KEY) if has_duplicates else texts, DOC_KEY, num_shards
    )
    return (
        read_sharded(
            spark, path, "doc_id long, text_hash int, text binary", DOC_KEY, num_shards
        ),
        num_shards,
    )


def _cut(
    texts: DataFrame, indexes: dict[str, SuffixIndex], max_group: int
) -> DataFrame:
    """Add a column of repeated spans per index, and strip the ``removed`` spans from each text."""
    annotated, span_columns = texts, list(indexes)
    for name, index in indexes.items():
        suffixes, unit = index.matching_suffixes(texts.sparkSession), int(index.unit)
        spans = stage(
            find_repeated_spans(suffixes, texts, index.window * unit, unit, max_group)
        )
        span = F.struct(
            *(F.expr(f"{bound} DIV {unit}").alias(bound) for bound in ("start", "end"))
        )
        sorted_spans = F.sort_array(F.collect_list(span)).alias(name)
        annotated = annotated.join(
            spans.groupBy(*DOC_KEY).agg(sorted_spans), DOC_KEY, "left"
        )

    def remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches):
            texts, spans = batch["text"].to_pylist(), {
                name: _merged(batch[name]) for name in span_columns
            }
            columns = {
                **{name: batch[name] for name in DOC_KEY},
                "n_bytes": [len(text) for text in texts],
                **{name: pa.array(spans[name], _SPAN_LIST) for name in span_columns},
                "remaining": list(map(_remove_spans, texts, spans["removed"])),
            }
            yield pa.record_batch(columns)

    span_fields = ", ".join(
        f"{name} array<struct<start long, end long>>" for name in span_columns
    )
    schema = (
        f"doc_id long, text_hash int, n_bytes long, {span_fields}, remaining binary"
    )
    return annotated.mapInArrow(remove_repeats, schema)


def _merged(span_lists: pa.Array) -> list[list[tuple[int, int]]]:
    starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
    offsets = arrays.lengths_to_offsets(
        span_lists.value_lengths().fill_null(0).to_numpy()
    )
    return [_merge(starts[lo:hi], ends[lo:hi]) for lo, hi in pairwise(offsets)]


def _merge(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    if len(starts) == 0:
        return []
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return list(zip(starts[[0, *(gaps + 1)]].tolist(), max_ends[[*gaps, -1]].tolist()))


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
    return b"".join(text[start:end] for (_, start), (end, _) in gaps)
