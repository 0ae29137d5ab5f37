"""Extends suffixes with a shared prefix (``head``) into the spans covered by repeated windows.

Most matches cover a whole segment (the text covered by an anchor's windows), so they are detected
by digest without reading any text. Text is fetched for only one representative of each distinct
segment per prefix, and is compared outwards from the anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.documents import DOC_KEY
from dockflow.llm.kernels import arrays
from dockflow.llm.staging import stage
from dockflow.llm.substrings.sampling import HEAD_BYTES
from dockflow.llm.substrings.units import encode_units
from dockflow.parallelism import join_on_skewed_key

# A prefix with more distinct segments than this is treated as skewed and split across tasks.
MAX_GROUP = 2048

_LOCATION_COLUMNS = [*DOC_KEY, "start", "length", "lead"]
_SPANS_SCHEMA = "doc_id long, text_hash int, start int, end int"


def find_repeated_spans(
    suffixes: DataFrame,
    texts: DataFrame,
    window: int,
    unit: int,
    max_group: int = MAX_GROUP,
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the windows occurring more than once.

    Spans and windows are measured in bytes of the text as encoded for ``unit``.
    """
    key_cols = F.xxhash64("head").alias("group"), F.xxhash64("head", "digest").alias(
        "stretch"
    )
    suffixes = stage(suffixes.select(*key_cols, *_LOCATION_COLUMNS))
    agg_exprs = F.count("*").alias("copies"), F.min(F.struct(*_LOCATION_COLUMNS)).alias(
        "first"
    )
    segments = stage(suffixes.groupBy("group", "stretch").agg(*agg_exprs))

    duplicates = suffixes.join(
        segments.where("copies > 1"), ["group", "stretch"], "left_semi"
    )
    full_matches = duplicates.select(
        *DOC_KEY, "start", (F.col("start") + F.col("length")).alias("end")
    )

    agg_exprs = F.count("*").alias("size"), F.min("copies").alias("rarest")
    unresolved_groups = (
        segments.groupBy("group").agg(*agg_exprs).where("size > 1 AND rarest = 1")
    )
    locations = join_on_skewed_key(segments, unresolved_groups, "group").select(
        "group", "size", "first.*"
    )
    candidates = stage(_with_span_text(locations, texts, unit))
    is_small_group = F.col("size") <= max_group
    regrouped = stage(_split_skewed_groups(candidates.where(~is_small_group), window))
    partial_matches = _compare_groups(
        candidates.unionByName(regrouped).where(is_small_group), window, unit
    )
    skewed = regrouped.where(~is_small_group).dropDuplicates([*DOC_KEY, "start"])
    return full_matches.unionByName(partial_matches).unionByName(
        _find_spans_by_digest(skewed, window, unit)
    )


def _with_span_text(locations: DataFrame, texts: DataFrame, unit: int) -> DataFrame:
    """Add each segment's ``text``, copying a document only once for all of its segments."""
    segment_list = F.collect_list(
        F.struct("group", "size", "start", "lead", "length")
    ).alias("wanted")

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches):
            row_indices = arrays.offsets_to_row_indices(
                batch["wanted"].offsets.to_numpy()
            )
            *fields, lengths = batch["wanted"].flatten().flatten()
            encoded_texts = encode_units(batch["text"], unit)
            spans = zip(
                row_indices.tolist(), fields[2].to_pylist(), lengths.to_pylist()
            )
            segments = [
                encoded_texts[row][start : start + length]
                for row, start, length in spans
            ]
            columns = [
                *batch.select(DOC_KEY).take(row_indices).columns,
                *fields,
                segments,
            ]
            yield pa.record_batch(columns, names=schema.split()[::2])

    schema = "doc_id long, text_hash int, group long, size long, start int, lead int, text binary"
    return texts.join(
        locations.groupBy(*DOC_KEY).agg(segment_list), DOC_KEY
    ).mapInArrow(extract_segments, schema)


def _split_skewed_groups(candidates: DataFrame, window: int) -> DataFrame:
    """Regroup the segments of skewed prefixes by half a window of text on each side of the anchor.

    Every window extends at least that far before or after its anchor, so segments with a common
    window still share a group. Segments that only share a line of boilerplate are separated.
    """
    left_bytes = (window - HEAD_BYTES) // 2
    right_bytes = window - left_bytes
    lead = F.col("lead")
    left_key = F.xxhash64(
        "group", F.substring("text", lead - left_bytes + 1, F.lit(left_bytes))
    )
    right_key = F.xxhash64(F.substring("text", lead + 1, F.lit(right_bytes)))
    group_keys = F.array(
        F.when(lead >= left_bytes, left_key),
        F.when(F.length("text") - lead >= right_bytes, right_key),
    )
    members = candidates.drop("size").withColumn(
        "group", F.explode(F.array_compact(group_keys))
    )
    group_sizes = (
        members.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    )
    return join_on_skewed_key(members, group_sizes, "group")


def _compare_groups(candidates: DataFrame, window: int, unit: int) -> DataFrame:
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "group"):
            group_ids = arrays.offsets_to_row_indices(
                arrays.find_run_offsets(batch["group"].to_numpy())
            )
            segments = list(zip(batch["text"].to_pylist(), batch["lead"].to_pylist()))
            left_contexts = _SortedContexts(
                [text[:lead][::-1] for text, lead in segments], group_ids, window
            )
            right_contexts = _SortedContexts(
                [text[lead:] for text, lead in segments], group_ids, window
            )
            left_extents, right_extents = _compute_match_extents(
                left_contexts, right_contexts, window, unit
            )
            anchors = batch["start"].to_numpy() + batch["lead"].to_numpy()
            columns = [
                *batch.select(DOC_KEY).columns,
                anchors - left_extents,
                anchors + right_extents,
            ]
            yield pa.record_batch(columns, names=[*DOC_KEY, "start", "end"]).filter(
                right_extents > 0
            )

    partitioned = (
        candidates.drop("size").repartition("group").sortWithinPartitions("group")
    )
    return partitioned.mapInArrow(compare_partition, _SPANS_SCHEMA)


class _SortedContexts:
    """Sorted contexts on one side of the anchors, with their longest common prefix (LCP) array."""

    def __init__(
        self, contexts: list[bytes], group_ids: np.ndarray, window: int
    ) -> None:
        sort_keys = list(zip(group_ids.tolist(), contexts))
        order = np.array(sorted(range(len(sort_keys)), key=sort_keys.__getitem__))
        padded = (
            np.array(contexts, f"S{window}")[order].view(np.uint8).reshape(-1, window)
        )
        lengths = np.array([len(context) for context in contexts])[order]
        mismatches = padded[1:] != padded[:-1]
        lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), window)
        lcp = np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1]))
        self._common = np.concatenate(
            [[-1], np.where(group_ids[1:] == group_ids[:-1], lcp, -1), [-1]]
        )
        self._ranks = np.argsort(order)
        self.longest_match = np.maximum(self._common[:-1], self._common[1:])[
            self._ranks
        ]

    def classes(self, row_indices: np.ndarray, depth: int) -> np.ndarray:
        """Return class ids that are equal for rows sharing a group and first ``depth`` bytes."""
        return np.cumsum(self._common < depth)[self._ranks[row_indices]]


def _compute_match_extents(
    left_contexts: _SortedContexts,
    right_contexts: _SortedContexts,
    window: int,
    unit: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeated windows extend left and right of each anchor, or 0 if it has none."""
    num_anchors = len(left_contexts.longest_match)
    left_extents, right_extents = np.zeros((2, num_anchors), np.int32)
    for left_bytes in range(0, window - HEAD_BYTES + 1, unit):
        right_bytes = window - left_bytes
        rows = np.flatnonzero(
            (left_contexts.longest_match >= left_bytes)
            & (right_contexts.longest_match >= right_bytes)
        )
        window_ids = left_contexts.classes(rows, left_bytes) * (
            num_anchors + 1
        ) + right_contexts.classes(rows, right_bytes)
        rows = rows[arrays.count_occurrences(window_ids) > 1]
        left_extents[rows] = left_bytes
        right_extents[rows] = np.maximum(right_extents[rows], right_bytes)
    return left_extents, right_extents


def _find_spans_by_digest(candidates: DataFrame, window: int, unit: int) -> DataFrame:
    """Find repeats in groups that remain skewed by counting window digests across all tasks."""
    offsets = F.explode(F.sequence(F.lit(0), F.length("text") - window, F.lit(unit)))
    window_text = F.substring("text", F.col("offset") + 1, F.lit(window))
    windows = candidates.withColumn("offset", offsets).select(
        *DOC_KEY,
        (F.col("start") + F.col("offset")).alias("start"),
        F.xxhash64(window_text).alias("digest"),
        F.hash(window_text).alias("check"),
    )
    join_key = F.struct("digest", "check").alias("name")
    duplicate_keys = (
        windows.groupBy("digest", "check").count().where("count > 1").select(join_key)
    )
    matches = windows.select(*DOC_KEY, "start", join_key).join(
        duplicate_keys, "name", "left_semi"
    )
    return matches.select(*DOC_KEY, "start", (F.col("start") + window).alias("end"))
