"""Row numbering, running totals and lag/lead for groups that are too large for one task.

``row_number`` over a group sorts the whole group in one task. Here a group is split into ordered
sub-partitions called *cells*. Rows are numbered within their cell, and each cell's offset comes
from a prefix sum over the cell sizes.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDS_PER_RANGE = 4096

_MAX_RANGES = 4096
_COPIES_PER_ARRAY = 1 << 16


def id_range_bucket(rows: DataFrame, column: str) -> Column:
    """Return an expression that buckets ids into ascending ranges, for use as a cell level.

    Each range holds about `IDS_PER_RANGE` of the distinct ids in ``rows``, regardless of their
    distribution. Ranges only grow larger beyond 16 million ids.
    """
    ids = rows.select(column).distinct()
    num_ranges = min(ceil(ids.count() / IDS_PER_RANGE), _MAX_RANGES)
    if num_ranges <= 1:
        return F.lit(0)
    quantiles = F.percentile_approx(
        column, [n / num_ranges for n in range(1, num_ranges)], 20 * num_ranges
    )
    upper_bounds = F.lit(ids.agg(quantiles).first()[0])

    def bisect(bucket: Column, step: Column) -> Column:
        exceeds_bound = F.get(upper_bounds, bucket + step - 1) < F.col(column)
        return F.when(exceeds_bound, bucket + step).otherwise(bucket)

    steps = [1 << bit for bit in reversed(range(num_ranges.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), bisect)


def compute_cell_offsets(
    sizes: DataFrame, group_keys: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    """Compute each cell's ``offset``: the total ``size`` of the preceding cells in its group.

    Args:
        sizes: One row per cell, with the ``group_keys`` and ``levels`` columns and ``size``. It is
            scanned once per level, so it should be cheap to read.
        group_keys: Non-null columns that identify a group. Offsets restart at 0 in each group.
        levels: Non-null columns that order the cells, coarsest first. Each window partition holds
            only one level's values under a single value of its parent level.
    """
    *coarser_levels, finest_level = levels
    parent_keys = [*group_keys, *coarser_levels]
    preceding_window = (
        Window.partitionBy(*parent_keys)
        .orderBy(finest_level)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum("size").over(preceding_window), F.lit(0))
    offsets = sizes.select(*parent_keys, finest_level, offset.alias("offset"))
    if not coarser_levels:
        return offsets
    parent_sizes = sizes.groupBy(*parent_keys).agg(F.sum("size").alias("size"))
    parent_offsets = compute_cell_offsets(
        parent_sizes, group_keys, coarser_levels
    ).withColumnRenamed("offset", "base")
    total = F.col("base") + F.col("offset")
    return offsets.join(parent_offsets, parent_keys).select(
        *parent_keys, finest_level, total.alias("offset")
    )


def with_running_total(
    rows: DataFrame,
    name: str,
    size: Column,
    group_keys: Sequence[str],
    levels: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total of ``size`` within each group as the column ``name``.

    Rows are ordered by ``levels`` (see `compute_cell_offsets`), then by ``order`` within each cell.
    Without levels, the group is a single cell.
    """
    cell_keys = [*group_keys, *levels]
    running_window = (
        Window.partitionBy(*cell_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    if not levels:
        return rows.withColumn(name, F.sum(size).over(running_window))
    offsets = compute_cell_offsets(
        rows.groupBy(*cell_keys).agg(F.sum(size).alias("size")), group_keys, levels
    )
    total = F.col("offset") + F.sum(size).over(running_window)
    return rows.join(offsets, cell_keys).withColumn(name, total).drop("offset")


def with_lag_and_lead(
    rows: DataFrame,
    names: Sequence[str],
    group_keys: Sequence[str],
    levels: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``previous_<name>`` and ``next_<name>`` for non-null columns, null at group boundaries.

    Rows are ordered as in `with_running_total`. The group-wide window holds only one row per cell.
    """
    cell_keys = [*group_keys, *levels]
    shift_funcs = {"previous": F.lag, "next": F.lead}
    cell_window = Window.partitionBy(*cell_keys).orderBy(*order)
    shifted = {
        (side, name): shift_funcs[side](name).over(cell_window)
        for side in shift_funcs
        for name in names
    }
    if levels:
        row = F.struct(*dict.fromkeys([*order, *names]))
        boundary_rows = rows.groupBy(*cell_keys).agg(
            F.max(row).alias("previous"), F.min(row).alias("next")
        )
        group_window = Window.partitionBy(*group_keys).orderBy(*levels)
        adjacent_rows = boundary_rows.withColumns(
            {side: shift_funcs[side](side).over(group_window) for side in shift_funcs}
        )
        shifted = {
            key: F.coalesce(in_cell_value, F.col(".".join(key)))
            for key, in_cell_value in shifted.items()
        }
        rows = rows.join(adjacent_rows, cell_keys)
    return rows.withColumns(
        {"_".join(key): value for key, value in shifted.items()}
    ).drop(*shift_funcs)


def repeat_rows(rows: DataFrame, count_column: str, number: str) -> DataFrame:
    """Repeat each row ``count_column`` times, numbering the copies from 1 in column ``number``.

    The copies are generated in chunks to keep the size of each array bounded.
    """
    chunk_starts = F.sequence(F.lit(1), count_column, F.lit(_COPIES_PER_ARRAY))
    chunk = F.sequence(
        number, F.least(F.col(number) + _COPIES_PER_ARRAY - 1, count_column)
    )
    return rows.withColumn(number, F.explode(chunk_starts)).withColumn(
        number, F.explode(chunk)
    )
