"""Incrementally updates stored tables with late-arriving snapshots and new loads.

Each job is idempotent. It rewrites only the partitions affected by its input and commits them
atomically, so an interruption leaves either the old table or the new one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.wallclock import in_months, month_key
from dockflow.operators.availability import (
    combine_summaries,
    finalize_summaries,
    summarize_hours,
)
from dockflow.operators.rentals import infer_hourly_rentals
from dockflow.operators.stations import newest_records, get_latest_station_records
from dockflow.plans.history import hourly_table
from dockflow.storage.scratch import materialize
from dockflow.storage.table import StoredTable

_STATION_HOUR_KEY = ["uid", "dt"]


def refresh_rental_history(
    path: str, snapshots: DataFrame, new_snapshots: DataFrame
) -> list[str]:
    """Recompute the month partitions affected by ``new_snapshots`` and return those months.

    A late snapshot changes the counts of nearby hours, but never those of another month.

    Args:
        snapshots: All snapshots, including ``new_snapshots``.
    """
    history = hourly_table(snapshots.sparkSession, path)
    months = history.partitions_of(new_snapshots)
    if months:
        history.replace(
            infer_hourly_rentals(snapshots.where(in_months("dt", months))), months
        )
    return months


def merge_rental_history(path: str, rentals: DataFrame) -> DataFrame:
    """Upsert hourly rentals into the stored history, overwriting existing counts.

    Returns the full history, with each row's ``outcome``: ``inserted``, ``updated`` or ``kept``.
    """
    history = hourly_table(rentals.sparkSession, path)
    rentals = materialize(
        rentals.select(*_STATION_HOUR_KEY, F.col("rent_count").alias("new_count"))
    )
    if (
        duplicate := rentals.groupBy(*_STATION_HOUR_KEY)
        .count()
        .where(F.col("count") > 1)
        .first()
    ):
        raise ValueError(
            f"station {duplicate.uid} has more than one new count for {duplicate.dt}"
        )

    affected_months = history.partitions_of(rentals)
    unaffected_months = set(history.partitions()) - set(affected_months)
    outcome = (
        F.when(F.col("new_count").isNull(), "kept")
        .when(F.col("rent_count").isNull(), "inserted")
        .otherwise("updated")
    )
    merged_count = F.coalesce("new_count", "rent_count").alias("rent_count")
    joined = history.read(affected_months).join(rentals, _STATION_HOUR_KEY, "full")
    merged = materialize(
        joined.select(*_STATION_HOUR_KEY, merged_count, outcome.alias("outcome"))
    )
    history.replace(merged.drop("outcome"), affected_months)
    return merged.unionByName(
        history.read(unaffected_months).withColumn("outcome", F.lit("kept"))
    )


def upsert_availability(snapshots: DataFrame, path: str) -> DataFrame:
    """Merge pending loads into the hourly availability table and return the table.

    The table stores sums and counts, so late readings update the hourly aggregates exactly.
    """

    def summarize(load_df: DataFrame, load_month: str) -> DataFrame:
        return summarize_hours(load_df).withColumn("last_load", F.lit(load_month))

    table = hourly_table(snapshots.sparkSession, path)
    return finalize_summaries(
        _apply_loads(snapshots, table, summarize, combine_summaries)
    )


def upsert_station_registry(snapshots: DataFrame, path: str) -> DataFrame:
    """Merge pending loads into the table of current station records and return the table."""
    table = StoredTable(snapshots.sparkSession, path)
    records = _apply_loads(
        snapshots,
        table,
        lambda load_df, _: get_latest_station_records(load_df),
        newest_records,
    )
    return records.drop("loaded_at")


def _apply_loads(
    snapshots: DataFrame,
    table: StoredTable,
    summarize: Callable[[DataFrame, str], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge each pending load into ``table``, marking it as applied in the same commit.

    A load is a complete calendar month of ``loaded_at``.
    """
    load_months = {
        row[0] for row in snapshots.select(month_key("loaded_at")).distinct().collect()
    }
    for load_month in sorted(load_months - table.notes().keys()):
        load_df = snapshots.where(in_months("loaded_at", [load_month]))
        table.merge(
            summarize(load_df, load_month), combine, notes={load_month: "applied"}
        )
    if not table.exists():
        table.replace(summarize(snapshots, ""))
    return table.read()
