"""Out-of-sample validation of the demand models: backtesting and tree hyperparameter search."""

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import explode_rows
from dockflow.functions.wallclock import wall_clock_literal
from dockflow.models.base import apply_model_sets
from dockflow.models.demand import DemandModels
from dockflow.models.linear import LinearModels
from dockflow.models.tree_growth import CRITERIA
from dockflow.models.trees import (
    CRITERION,
    MAX_DEPTH,
    TreeModels,
    grow_nodes,
    prune_to_depth,
)
from dockflow.operators.evaluation import STANDARD_METRICS, score_models
from dockflow.operators.features import (
    NEITHER,
    RECENT_FEATURES,
    SEASONAL_FEATURES,
    TEST,
    TRAIN,
)
from dockflow.operators.recommendations import compute_daily_totals
from dockflow.storage.scratch import cached, materialize, new_scratch_path


def validate_by_quarter(features: DataFrame) -> DataFrame:
    """Refit both models before every quarter and score that quarter's daily totals.

    Each row is aggregated once, into the histogram and moments for its station and quarter.
    Only those aggregates are accumulated across quarters.
    """
    with cached(features.withColumn("quarter_start", F.trunc("d", "quarter"))) as df:
        models = DemandModels(
            TreeModels.fit(df, SEASONAL_FEATURES, before_each="quarter_start"),
            LinearModels.fit(df, RECENT_FEATURES, before_each="quarter_start"),
        ).stored_at(new_scratch_path(features.sparkSession, "folds"))
        daily = materialize(
            compute_daily_totals(models.predict(df), by=["quarter_start"])
        )
    station_count = F.count_distinct("uid").alias("stations")
    return score_models(daily, ["quarter_start"], also=[station_count]).select(
        "quarter_start",
        "model",
        "stations",
        F.col("n").alias("station_days"),
        *STANDARD_METRICS,
    )


def select_best_tree_settings(train_df: DataFrame, holdout_start: datetime) -> dict:
    """Return the ``criterion`` and ``max_depth`` with the lowest daily MAE on the holdout period.

    Ties go to the lower depth, then to absolute error. Returns the defaults if no row is scored.
    """
    split = F.when(F.col("dt") < wall_clock_literal(holdout_start), TRAIN).otherwise(
        TEST
    )
    errors = compare_tree_settings(train_df.withColumn("split", split))
    errors = errors.where(F.col("split") == TEST)
    ranked = errors.orderBy(F.round("daily_mae", 6), "max_depth", "criterion")
    best = ranked.select("criterion", "max_depth").first()
    return best.asDict() if best else {"criterion": CRITERION, "max_depth": MAX_DEPTH}


def compare_tree_settings(
    features: DataFrame,
    depths: Sequence[int] = (2, 4, 6),
    criteria: Sequence[str] = CRITERIA,
) -> DataFrame:
    """Compute hourly and daily mean absolute error per ``criterion``, ``max_depth`` and ``split``.

    All criteria share one histogram. Trees are grown to the maximum depth and then pruned.
    Each setting adds a prediction column, which avoids duplicating or reshuffling the hourly rows.
    """
    train_df = features.where(F.col("split") == TRAIN)
    nodes = grow_nodes(
        train_df, SEASONAL_FEATURES, "rent_count", ["uid"], max(depths), criteria
    )
    nodes = nodes.withColumn("max_depth", F.explode(F.lit(list(depths))))
    leaves = materialize(prune_to_depth(nodes, F.col("max_depth")))

    def select_trees(criterion: str, depth: int) -> TreeModels:
        selected = leaves.where(
            (F.col("criterion") == criterion) & (F.col("max_depth") == depth)
        )
        return TreeModels(selected, SEASONAL_FEATURES, ["uid"], depth)

    settings = {
        "{}_{}".format(*setting): setting for setting in product(criteria, depths)
    }
    hourly = features.where(F.col("split") != NEITHER)
    scored = apply_model_sets(
        hourly.select("split", "uid", "d", "rent_count", *SEASONAL_FEATURES),
        {name: select_trees(*setting) for name, setting in settings.items()},
    )
    errors = {name: F.col("rent_count") - F.col(name) for name in settings}
    daily = scored.groupBy("split", "uid", "d").agg(
        F.count("*").alias("hours"),
        *(
            F.sum(F.abs(error)).alias(f"hourly_{name}")
            for name, error in errors.items()
        ),
        *(F.abs(F.sum(error)).alias(f"daily_{name}") for name, error in errors.items()),
    )
    trials = (
        {
            "criterion": F.lit(criterion),
            "max_depth": F.lit(depth),
            "hourly_errors": f"hourly_{name}",
            "daily_error": f"daily_{name}",
        }
        for name, (criterion, depth) in settings.items()
    )
    daily = daily.select("split", "hours", explode_rows(*trials))
    return daily.groupBy("criterion", "max_depth", "split").agg(
        (F.sum("hourly_errors") / F.sum("hours")).alias("hourly_mae"),
        F.avg("daily_error").alias("daily_mae"),
    )
