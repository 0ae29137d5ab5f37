"""Sort-based exact deduplication.

Normalised texts are range-partitioned using sampled boundaries. Spark's external sort makes equal
texts adjacent within a range, and each row's full content is compared with the previous row's, so
hash collisions cannot produce false duplicates.

A range boundary consists of a text prefix, a hash of the full text and a hash of the document id.
This avoids skew: texts with a common prefix, and even duplicates of one text, are spread over a
number of ranges proportional to their count. Duplicate groups that span a boundary are merged
using one row per range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.documents import DOC_KEY, WHITESPACE, select_texts
from dockflow.llm.staging import stage

_RANGES_PER_PARTITION = 8
_SAMPLES_PER_RANGE = 16
# Caps the boundaries embedded in the query plan at 10 MB, and their sample at 160 MB.
_MAX_RANGES = 250_000

# Sort key layout: text prefix, 8-byte content hash, 8-byte document id hash.
_PREFIX_BYTES = 24
_CONTENT_BYTES = _PREFIX_BYTES + 8
_KEY_BYTES = _CONTENT_BYTES + 8


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace characters from the text."""
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


def find_exact_copies(
    docs: DataFrame, normalised: Column | None = None, ranges: int | None = None
) -> DataFrame:
    """Group documents by normalised text and mark one row per group to keep.

    The row whose original text has the most code points is kept, with ties broken by smallest id.
    Null, empty and blank texts form a single group. Identical rows are treated like any other
    duplicates, so only one of them is marked ``kept``.

    Args:
        normalised: An expression over the non-null ``text``. Defaults to `remove_whitespace`.
        ranges: The number of ranges to sort. Defaults to a few per shuffle partition.

    Returns:
        One row per input row, with the document key, ``keep_id``, ``group_size``, ``kept`` and the
        ``text_sha256`` of the normalised text.
    """
    normalised = remove_whitespace(F.col("text")) if normalised is None else normalised
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = ranges or min(num_partitions * _RANGES_PER_PARTITION, _MAX_RANGES)

    texts = select_texts(docs)
    content = F.coalesce(normalised, F.lit("")).cast("binary").alias("content")
    rows = texts.select(*DOC_KEY, (-F.length("text")).alias("shortness"), content)
    runs = stage(
        _find_duplicate_runs(rows, _sample_range_boundaries(texts, content, ranges))
    )

    groups = runs.join(_merge_boundary_groups(runs), ["range", "run"], "left")
    survivor = F.coalesce("whole_best", "best")
    return groups.select(
        *DOC_KEY,
        survivor["doc_id"].alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        (F.col("leads") & (survivor == F.col("best"))).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def _sort_key() -> Column:
    hashes = [
        F.unhex(F.lpad(F.hex(F.xxhash64(name)), 16, "0"))
        for name in ("content", "doc_id")
    ]
    return F.concat(F.rpad("content", _PREFIX_BYTES, F.lit(b"\0")), *hashes)


def _sample_range_boundaries(
    texts: DataFrame, content: Column, ranges: int
) -> list[bytes]:
    fraction = min(ranges * _SAMPLES_PER_RANGE / max(texts.count(), 1), 1.0)
    sample = (
        texts.sample(fraction, seed=0).select("doc_id", content).select(_sort_key())
    )
    keys = sorted(bytes(key) for [key] in sample.collect())
    return (
        sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)})
        if keys
        else []
    )


def _find_duplicate_runs(rows: DataFrame, boundaries: list[bytes]) -> DataFrame:
    """Assign each row a ``range`` and a ``run`` of equal texts, with its ``size`` and ``best`` row.

    The first row of a run (``leads``) retains its ``content`` if the run may span multiple ranges.
    """
    packed_boundaries = F.lit(b"".join(boundaries))

    def get_boundary(index: Column, width: int) -> Column:
        return F.substring(
            packed_boundaries, (index - 1) * _KEY_BYTES + 1, F.lit(width)
        )

    def search_step(index: Column, step: Column) -> Column:
        probe = index + step
        can_advance = (probe <= len(boundaries)) & (
            get_boundary(probe, _KEY_BYTES) <= F.col("key")
        )
        return F.when(can_advance, probe).otherwise(index)

    steps = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]
    binary_search = F.aggregate(F.lit(steps), F.lit(0), search_step)
    range_bounds = [
        get_boundary(F.col("range") + side, _CONTENT_BYTES) for side in (0, 1)
    ]
    bucketed = (
        rows.withColumn("key", _sort_key())
        .withColumn("range", binary_search)
        .withColumn(
            "on_border", F.substring("key", 1, _CONTENT_BYTES).isin(*range_bounds)
        )
    )

    content_window = Window.partitionBy("range").orderBy(
        "content", "shortness", *DOC_KEY
    )
    is_run_start = ~F.col("content").eqNullSafe(F.lag("content").over(content_window))
    flagged = bucketed.withColumns(
        {"leads": is_run_start, "place": F.row_number().over(content_window)}
    )
    projected = flagged.select(
        *DOC_KEY,
        "range",
        "place",
        "leads",
        F.struct("shortness", *DOC_KEY).alias("candidate"),
        F.unhex(F.sha2("content", 256)).alias("sha256"),
        F.when(F.col("leads") & F.col("on_border"), F.col("content")).alias("content"),
    )
    position_window = Window.partitionBy("range").orderBy("place")
    run_window = Window.partitionBy("range", "run")
    return (
        projected.withColumn("run", F.count_if("leads").over(position_window))
        .withColumns(
            {
                "size": F.count("*").over(run_window),
                "best": F.min("candidate").over(run_window),
            }
        )
        .drop("place", "candidate")
    )


def _merge_boundary_groups(runs: DataFrame) -> DataFrame:
    """Aggregate duplicate groups across range boundaries.

    Each window partition contains at most one row per range.
    """
    content_window = Window.partitionBy("content")
    return runs.where(F.col("content").isNotNull()).select(
        "range",
        "run",
        F.sum("size").over(content_window).alias("whole_size"),
        F.min("best").over(content_window).alias("whole_best"),
    )
