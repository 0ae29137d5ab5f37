"""Station queries over the snapshots: availability, change history, neighbours and data quality."""

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators.availability import (
    availability_by_hour,
    compute_daily_supply_and_demand,
    stockouts,
)
from dockflow.operators.features import with_lagged_sums
from dockflow.operators.movements import Movements
from dockflow.operators.presence import Presence
from dockflow.operators.proximity import get_latest_positions, find_neighbours_within
from dockflow.operators.rentals import count_station_rentals
from dockflow.operators.snapshots import summarize_quality_by_month
from dockflow.operators.stations import (
    get_docking_station_ids,
    find_observation_gaps,
    build_version_history,
)
from dockflow.operators.stock import lost_rentals, compute_morning_stock
from dockflow.plans.forecasts import forecast_stockouts
from dockflow.queries.inputs import snapshots
from dockflow.storage.scratch import new_scratch_path
from dockflow.storage.table import overwrite_table


def hourly_availability(spark: SparkSession, tables: str) -> DataFrame:
    """Return the available bikes and racks per station and hour."""
    return availability_by_hour(snapshots(spark, tables))


def availability_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute lagged sums of available bikes as supply features, dropping rows with nulls."""
    return with_lagged_sums(hourly_availability(spark, tables), "bikes").dropna()


def supply_and_demand_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily rentals and bike availability per station."""
    rentals = count_station_rentals(Presence.of(snapshots(spark, tables)))
    return compute_daily_supply_and_demand(hourly_availability(spark, tables), rentals)


def stockout_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the periods in which a station had no bikes, with the time it was refilled."""
    return stockouts(snapshots(spark, tables))


def stockout_risk_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast the day-ahead stockout probability for each station and test hour."""
    return forecast_stockouts(
        hourly_availability(spark, tables), new_scratch_path(spark, "stockouts")
    )


def full_station_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the periods in which a station had no free racks, with the time one was freed."""
    snapshots_df = snapshots(spark, tables)
    episodes = stockouts(snapshots_df, "free_racks").join(
        get_docking_station_ids(snapshots_df), "uid"
    )
    return episodes.withColumnsRenamed({"last_empty": "last_full", "refilled": "freed"})


def rentals_lost_to_stockouts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the rentals lost during stockout hours for each station-day."""
    rentals = count_station_rentals(Presence.of(snapshots(spark, tables)))
    return lost_rentals(hourly_availability(spark, tables), rentals)


def morning_stock_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the morning stock each station needs to avoid a stockout on 90% of days."""
    snapshots_df = snapshots(spark, tables)
    return compute_morning_stock(Movements(snapshots_df).customer_flow()).join(
        get_docking_station_ids(snapshots_df), "uid"
    )


def station_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each station's name and position."""
    return overwrite_table(
        build_version_history(snapshots(spark, tables)),
        new_scratch_path(spark, "station_versions"),
    )


def station_crawl_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find observation gaps per station, distinguishing crawler outages from missing stations."""
    return find_observation_gaps(snapshots(spark, tables))


def nearby_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stations within walking distance of each station, ranked by distance."""
    return find_neighbours_within(get_latest_positions(snapshots(spark, tables)))


def snapshot_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count duplicate, late-arriving and malformed snapshot records per month."""
    return summarize_quality_by_month(snapshots(spark, tables))
