"""Regression trees fitted per station, or per any other grouping key.

MLlib fits one tree per DataFrame, bins feature values and supports only squared error. Here Spark
aggregates the rows into a histogram of feature values and targets, and the trees are grown from it.

A tree is grown in a single task only when the calendar bounds its histogram size: a station has one
row per hour, and calendar features have at most 53 x 7 x 24 entries per distinct rental count. Any
other tree, such as a system-wide tree on rolling sums, is grown across tasks by `tree_levels`.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockflow.models.base import ModelSet, select_complete_rows
from dockflow.models.tree_growth import CRITERIA, Histogram, grow_tree
from dockflow.models.tree_levels import grow_by_level
from dockflow.operators.features import SEASONAL_FEATURES

MAX_DEPTH = 4
CRITERION = "absolute"


@dataclass(frozen=True)
class TreeModels(ModelSet):
    """Regression trees stored as one row per leaf.

    Columns are the keys, ``leaf``, each feature's ``_lo`` and ``_hi`` bounds, ``n`` and ``value``.
    ``depth`` is an upper bound on tree depth. If omitted, it is computed from the table.
    """

    depth: int | None = None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        target: str = "rent_count",
        keys: Sequence[str] = ("uid",),
        max_depth: int = MAX_DEPTH,
        criterion: str = CRITERION,
        before_each: str | None = None,
    ) -> "TreeModels":
        """Fit trees using ``absolute`` error (median leaves) or ``squared`` error (mean leaves).

        ``before_each`` names a period column for expanding-window training. It becomes an extra
        key, and each period's tree is fitted on all earlier periods.
        """
        nodes = grow_nodes(
            rows, features, target, keys, max_depth, criterion, before_each
        )
        keys = [*keys, before_each] if before_each else keys
        leaves = prune_to_depth(nodes.drop("criterion"), F.lit(max_depth))
        return cls(leaves, features, keys, max_depth)

    def _predict(self, rows: DataFrame, output: str) -> DataFrame:
        """Attach each row's tree as a single struct and traverse it in Spark-generated code."""
        df = rows.dropna(subset=list(self.features)).withColumn(
            "_node", F.lit(1).cast("long")
        )
        if self.keys:
            df = df.join(self._whole_trees(), list(self.keys))
        elif self.table.isEmpty():
            # A filter would be pushed down to the scan, preventing other consumers from reusing it.
            return rows.withColumn(output, F.lit(None).cast("double")).limit(0)
        else:
            df = df.withColumn("_tree", self._whole_trees().scalar())

        node = F.col("_node")
        split = F.try_element_at("_tree.splits", node)
        cases = (
            F.when(split["feature"] == i, F.col(name))
            for i, name in enumerate(self.features)
        )
        child = 2 * node + (F.coalesce(*cases) > split["threshold"]).cast("long")
        for _ in range(self._steps):
            df = df.withColumn("_node", F.coalesce(child, node))
        return df.select(
            *rows.columns, F.try_element_at("_tree.values", node).alias(output)
        )

    @cached_property
    def _steps(self) -> int:
        return self.depth or self.table.agg(F.max(F.length("leaf") - 1)).first()[0] or 0

    def _whole_trees(self) -> DataFrame:
        """Return one row per tree, with maps of ``splits`` and leaf ``values`` keyed by node ID.

        Node n has children 2n and 2n + 1. Each internal node's split is recovered from the one
        bound shared by the two adjacent leaves it separates.

        The keys are returned as aggregates to hide the output partitioning from the planner. A join
        then moves the trees instead of shuffling the input rows out of their tuned partitions.
        """

        def to_node_id(path: Column) -> Column:
            return F.conv(F.translate(path, "TLR", "101"), 2, 10).cast("long")

        def infer_split(feature_index: int, name: str) -> Column:
            threshold = F.col(f"{name}_hi")
            split = F.struct(
                F.lit(feature_index).alias("feature"), threshold.alias("threshold")
            )
            return F.when(threshold == F.lead(f"{name}_lo").over(leaf_window), split)

        leaf_window = Window.partitionBy(*self.keys).orderBy("leaf")
        splits = (infer_split(*feature) for feature in enumerate(self.features))
        leaves = self.table.withColumn("split", F.coalesce(*splits))
        split_node_id = to_node_id(F.regexp_replace("leaf", "LR*$", ""))
        entries = {
            "splits": F.when(
                F.col("split").isNotNull(), F.struct(split_node_id, "split")
            ),
            "values": F.struct(to_node_id(F.col("leaf")), "value"),
        }
        maps = (
            F.map_from_entries(F.collect_list(e)).alias(name)
            for name, e in entries.items()
        )
        keys = (F.first(key).alias(key) for key in self.keys)
        tree = F.struct(*keys, F.struct(*maps).alias("_tree")).alias("_keyed")
        return leaves.groupBy(*self.keys).agg(tree).select("_keyed.*")


def grow_nodes(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    keys: Sequence[str],
    max_depth: int,
    criterion: str | Sequence[str],
    before_each: str | None = None,
) -> DataFrame:
    """Return all tree nodes, using the `TreeModels` schema plus ``is_leaf`` and ``criterion``.

    If several criteria are given, one tree per criterion is grown from the same histogram.
    """
    criteria = [criterion] if isinstance(criterion, str) else list(criterion)
    if unknown := [name for name in criteria if name not in CRITERIA]:
        raise ValueError(f"the criterion must be one of {CRITERIA}, not {unknown[0]!r}")
    features, keys, period_cols = (
        list(features),
        list(keys),
        [before_each] if before_each else [],
    )
    columns = [*keys, *period_cols, *features, target]
    histograms = select_complete_rows(rows, columns).groupBy(*columns).count()
    if "uid" not in keys and not set(features) <= set(SEASONAL_FEATURES):
        if before_each:
            histograms = _expand_to_later_periods(histograms, keys, before_each)
        node_dfs = (
            grow_by_level(
                histograms, features, target, keys + period_cols, max_depth, name
            ).withColumn("criterion", F.lit(name))
            for name in criteria
        )
        return reduce(DataFrame.unionByName, node_dfs)

    bounds_ddl = ", ".join(
        f"`{name}_lo` double, `{name}_hi` double" for name in features
    )
    summary_ddl = "n long, value double, is_leaf boolean, criterion string"
    node_fields = StructType.fromDDL(f"leaf string, {bounds_ddl}, {summary_ddl}")
    schema = StructType([*histograms.select(*keys, *period_cols).schema, *node_fields])
    node_type = pa.struct(to_arrow_schema(schema))

    def generate_nodes(entries: pa.Table, *key) -> Iterator[tuple]:
        values = np.column_stack(
            [entries[name] for name in (*features, target)]
        ).astype(float)
        histogram = Histogram(
            values[:, :-1], values[:, -1], entries["count"].to_numpy()
        )
        for name in criteria:
            for path, low, high, n, value, is_leaf in grow_tree(
                histogram, max_depth, name
            ):
                bounds = np.column_stack([low, high]).ravel().tolist()
                yield *key, path, *bounds, n, value, is_leaf, name

    def fit_group(entries: pa.Table) -> pa.Table:
        key = [entries[name][0].as_py() for name in keys]
        if before_each:
            nodes = []
            for period in entries[before_each].unique().sort()[1:]:
                history = entries.filter(pc.less(entries[before_each], period))
                nodes += generate_nodes(history, *key, period.as_py())
        else:
            nodes = list(generate_nodes(entries, *key))
        # from_pandas=True converts the NaN of a missing bound to null.
        return pa.Table.from_struct_array(pa.array(nodes, node_type, from_pandas=True))

    return histograms.groupBy(*keys).applyInArrow(fit_group, schema)


def prune_to_depth(nodes: DataFrame, max_depth: Column) -> DataFrame:
    """Prune trees to ``max_depth``. Growth is greedy, so this matches fitting at that depth."""
    depth = F.length("leaf") - 1
    is_shallow_leaf = F.col("is_leaf") & (depth < max_depth)
    return nodes.where((depth == max_depth) | is_shallow_leaf).drop("is_leaf")


def _expand_to_later_periods(
    histograms: DataFrame, keys: list[str], period_col: str
) -> DataFrame:
    """Replicate each histogram entry for every later period in which its group has rows."""
    tree_key = F.struct(F.lit(0), *keys).alias("_tree")
    periods = histograms.groupBy(tree_key).agg(
        F.collect_set(period_col).alias("_periods")
    )
    later_periods = F.filter("_periods", lambda period: period > F.col(period_col))
    entries = histograms.select("*", tree_key).join(periods, "_tree")
    return entries.withColumn(period_col, F.explode(later_periods)).select(
        histograms.columns
    )
