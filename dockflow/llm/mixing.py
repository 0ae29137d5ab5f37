"""Mixes sources to target weights using weighted fair queueing (Demers et al., 1989).

Each source is a queue of its documents in shuffled order, repeated for a number of epochs. A
document's virtual finish time is the cumulative size of its queue, including the document itself,
divided by the source's target. Sorting by finish time interleaves the queues so that any contiguous
slice of the mix has the target proportions. The mix ends when the budget is exhausted.

Both running totals are distributed prefix sums over about sqrt(n) buckets (``cell``) for n rows, so
neither a skewed source nor the global ordering is processed by a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.documents import DOC_KEY, WORD, select_texts, join_documents
from dockflow.llm.staging import stage
from dockflow.operators.numbering import compute_cell_offsets


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`.

    Attributes:
        documents: One row per document, with its key, ``source``, ``size``, ``source_size`` and
            ``target``.
        schedule: One row per occurrence in the mix, with the document key, ``size``, zero-based
            ``epoch`` and ``position`` (the cumulative size of all preceding rows).
    """

    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with ``taken``, each document's total size in the mix over all epochs."""
        sampled_sizes = self.schedule.groupBy(*DOC_KEY).agg(
            F.sum("size").alias("taken")
        )
        return self.documents.join(sampled_sizes, DOC_KEY, "left").fillna({"taken": 0})

    def rows_of(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: the rows of ``docs``, repeated and ordered as scheduled."""
        return self._copies(docs).orderBy("position").select("document.*")

    def shards_of(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus sharded for parallel readers, shuffling texts once, not twice.

        Each partition holds the occurrences of a random subset of the documents in schedule order,
        so any contiguous slice of a partition is a representative sample. There is no ordering
        across partitions.
        """
        return self._copies(docs).sortWithinPartitions("position").select("document.*")

    def _copies(self, docs: DataFrame) -> DataFrame:
        return join_documents(
            self.schedule.select(*DOC_KEY, "position").hint("merge"), docs
        )


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Build a weight expression for `mix_sources` keyed by source name, which may be None."""
    source = F.col("source")
    cases = [
        F.when(source.eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(default))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Build a weight expression for `mix_sources` that assigns ``weights`` round-robin.

    Sources are sorted in code point order, with nulls last.
    """
    return F.get(
        F.lit([float(weight) for weight in weights]), _source_index() % len(weights)
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixResult:
    """Sample and order whole documents so that each ``source`` gets its weighted share of a budget.

    Null is treated as a separate source. Documents of size 0 and sources with a null or
    non-positive weight are excluded from the mix. Rows with the same id and text are deduplicated
    and assigned to the source that sorts first. Ties in finish time are broken by source, then id.
    The result is deterministic for a given input and seed, regardless of partitioning.

    Args:
        weight: An expression over ``source`` and ``source_size``, evaluated once per source.
        budget: The maximum total size of the mix. Defaults to the corpus size.
        max_epochs: The maximum number of times a document can appear. Any resulting shortfall in a
            source is redistributed among the other sources by weight.
        size: A document's size, such as a token count column. Defaults to the word count.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    doc_sizes = stage(
        _compute_document_sizes(
            docs, F.regexp_count("text", F.lit(WORD)) if size is None else size
        )
    )
    num_docs, corpus_size = doc_sizes.agg(F.count("*"), F.sum("size")).first()
    budget = (corpus_size or 0) if budget is None else budget
    sources = stage(
        _allocate_budget(doc_sizes, weight, budget, max_epochs)
    ).withColumnRenamed("source", "name")
    documents = doc_sizes.join(sources, F.col("source").eqNullSafe(F.col("name")))

    queues = stage(_compute_finish_times(documents, max_epochs, seed))
    # The mix grows linearly with virtual time and ends near 1. Log-scale buckets widen beyond that,
    # which limits the bucket count when the queues are much larger than the budget.
    bucketed = queues.withColumn("cell", F.floor(F.log1p("finish") * isqrt(num_docs)))
    ordered = _with_cumulative_size(bucketed, [], ["finish", "source_no", *DOC_KEY])
    schedule = ordered.where(F.col("before") + F.col("size") <= budget)
    return MixResult(
        documents.select(*DOC_KEY, "source", "size", "source_size", "target"),
        schedule.select(*DOC_KEY, "size", "epoch", F.col("before").alias("position")),
    )


def _source_index() -> Column:
    return F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1


def _compute_document_sizes(docs: DataFrame, size: Column) -> DataFrame:
    size = F.greatest(size.cast("long"), F.lit(0))
    rows = select_texts(docs, F.col("source").cast("string"), size.alias("size"))
    return rows.groupBy(*DOC_KEY).agg(
        F.min("source").alias("source"), F.max("size").alias("size")
    )


def _allocate_budget(
    doc_sizes: DataFrame, weight: Column, budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling. The global windows process only one row per source."""
    aggregates = F.sum("size").alias("source_size"), F.count("*").alias(
        "source_documents"
    )
    sources = (
        doc_sizes.groupBy("source")
        .agg(*aggregates)
        .withColumn("source_no", _source_index())
    )
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )

    # Sources are exhausted in order of capacity per unit weight. Each row's level is the remaining
    # budget per unit weight if all earlier sources are exhausted; the maximum is the true level.
    capacity = F.col("source_size") * max_epochs
    sort_keys = [F.try_divide(capacity, F.col("weight")), F.col("source_no")]
    usable_capacity = F.when(F.col("weight") > 0, capacity).otherwise(0)
    allocated = (
        F.sum(usable_capacity).over(Window.orderBy(*sort_keys)) - usable_capacity
    )
    remaining_weight = F.sum("weight").over(
        Window.orderBy(*(key.desc() for key in sort_keys))
    )
    levels = sources.withColumn(
        "level", F.try_divide(budget - allocated, remaining_weight)
    )
    share = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0)) * F.col(
        "weight"
    )
    return levels.withColumn("target", F.least(capacity, share)).drop("weight", "level")


def _compute_finish_times(
    documents: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    randomised = documents.where("size > 0 AND target > 0").withColumn(
        "draw", F.xxhash64("doc_id", F.lit(seed))
    )
    bucketed = randomised.withColumn(
        "cell", F.pmod("draw", F.ceil(F.sqrt("source_documents")))
    )
    queued = _with_cumulative_size(bucketed, ["source_no"], ["draw", *DOC_KEY])
    exploded = queued.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    cumulative_size = (
        F.col("epoch") * F.col("source_size") + F.col("before") + F.col("size")
    )
    finish_time = (cumulative_size / F.col("target")).alias("finish")
    return exploded.select(*DOC_KEY, "source_no", "size", "epoch", finish_time)


def _with_cumulative_size(
    df: DataFrame, group_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``size`` within each group.

    Rows are ordered by ``cell``, then by ``order_cols``.
    """
    cell_cols = [*group_cols, "cell"]
    offsets = compute_cell_offsets(
        df.groupBy(*cell_cols).agg(F.sum("size").alias("size")), group_cols, ["cell"]
    )
    cell_window = (
        Window.partitionBy(*cell_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_size = F.col("offset") + F.sum("size").over(cell_window) - F.col("size")
    return df.join(offsets, cell_cols).withColumn("before", preceding_size)
