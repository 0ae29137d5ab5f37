"""Jobs downstream of the recommender: planning bike transfers and evaluating outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.wallclock import to_calendar_day
from dockflow.graph.transfers import LENDABLE_SHARE, MAX_METRES, plan_transfers
from dockflow.graph.trial import plan_trial
from dockflow.models.demand import DemandModels
from dockflow.operators.availability import availability_by_hour, compute_daily_supply
from dockflow.operators.deliveries import (
    evaluate_flags_against_stockouts,
    infer_deliveries,
    with_supply_status,
)
from dockflow.operators.experiment import estimate_delivery_effect
from dockflow.operators.features import build_test_features
from dockflow.operators.movements import Movements
from dockflow.operators.proximity import get_latest_positions
from dockflow.operators.recommendations import bikes_needed
from dockflow.plans.recommender import flag_days, recommend, recommend_from_snapshots
from dockflow.settings import SplitDates, Thresholds
from dockflow.storage.scratch import materialize
from dockflow.storage.table import overwrite_table


def write_transfer_plan(
    flagged: DataFrame,
    snapshots: DataFrame,
    path: str,
    max_metres: float = MAX_METRES,
    lendable_share: float = LENDABLE_SHARE,
) -> DataFrame:
    """Write the result of `plan_transfers` for the recommended days, partitioned by day."""
    supply = compute_daily_supply(availability_by_hour(snapshots))
    positions = get_latest_positions(snapshots)
    plan = plan_transfers(
        _select_shortages(flagged), supply, positions, max_metres, lendable_share
    )
    return overwrite_table(plan, path, F.col("d"))


def write_trial_plan(
    flagged: DataFrame, snapshots: DataFrame, path: str, **options
) -> DataFrame:
    """Run `plan_trial` with ``options`` on the recommended days and write one partition per day."""
    plan = plan_trial(
        _select_shortages(flagged), get_latest_positions(snapshots), **options
    )
    return overwrite_table(plan, path, F.col("d"))


def compare_deliveries(
    snapshots: DataFrame,
    output: str,
    dates: SplitDates = SplitDates(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Infer recommendations and deliveries from snapshots and return each day's supply status."""
    movements = Movements(snapshots)
    flagged = recommend(materialize(movements.rentals()), output, dates, thresholds)
    daily_status = with_supply_status(
        flagged, infer_deliveries(movements.staff_moves())
    )
    return daily_status.select(
        "uid", "d", "recommended", "deliveries", "delivered", "shortfall", "status"
    )


def validate_recommendations(
    snapshots: DataFrame,
    output: str,
    dates: SplitDates = SplitDates(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Generate recommendations from snapshots and evaluate them against observed stockouts."""
    flagged = recommend_from_snapshots(snapshots, output, dates, thresholds)
    return evaluate_flags_against_stockouts(
        flagged, compute_daily_supply(availability_by_hour(snapshots))
    )


def measure_supply_effect(
    history: DataFrame,
    snapshots: DataFrame,
    models: DemandModels,
    dates: SplitDates = SplitDates(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Run `estimate_delivery_effect` on the test days covered by the snapshots.

    Customer rentals and deliveries (groups of bikes that arrive together) on those days are
    inferred from the snapshots. Earlier days are filled in from ``history``.
    """
    movements = Movements(snapshots)
    customer_rentals = F.col("customers").alias("rent_count")
    observed = materialize(
        movements.rentals_by_cause().select("uid", "dt", customer_rentals)
    )
    merged_history = history.join(observed, ["uid", "dt"], "left_anti").unionByName(
        observed
    )
    covered_days = observed.select("uid", to_calendar_day("dt").alias("d")).distinct()
    flagged = flag_days(build_test_features(merged_history, dates), models, thresholds)
    deliveries = infer_deliveries(movements.staff_moves())
    return estimate_delivery_effect(
        flagged.join(covered_days, ["uid", "d"]), deliveries
    )


def _select_shortages(flagged: DataFrame) -> DataFrame:
    return flagged.where("recommendation = 1").withColumn(
        "bikes_to_supply", bikes_needed()
    )
