"""Separates customer rentals from staff rebalancing moves and double listings in the feed."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import explode_rows
from dockflow.functions.wallclock import floor_hour
from dockflow.operators.presence import Presence
from dockflow.operators.rentals import count_in_observed_hours, compute_hourly_balance
from dockflow.operators.rides import (
    MIN_BULK_BIKES,
    detect_bulk_moves,
    rides_from_spells,
)
from dockflow.operators.spells import build_docking_spells
from dockflow.parallelism import shuffle_by
from dockflow.storage.scratch import materialize


class Movements:
    """Materializes the docking spells once for jobs that need both rentals and rides."""

    def __init__(
        self, snapshots: DataFrame, min_bulk_bikes: int = MIN_BULK_BIKES
    ) -> None:
        self._presence = Presence.of(snapshots)
        self._spells = materialize(build_docking_spells(self._presence))
        self._min_bulk_bikes = min_bulk_bikes

    def rentals(self) -> DataFrame:
        """Return ``rent_count`` for each ``uid`` and hour ``dt`` in which it was observed."""
        return count_in_observed_hours(self._presence, self._departures())

    def staff_moves(self) -> DataFrame:
        """Return the staff moves found by `detect_bulk_moves`."""
        return detect_bulk_moves(self._rides, self._min_bulk_bikes)

    def moves_beside_rentals(self) -> DataFrame:
        """Return `staff_moves` with ``hour_rentals``, the origin's hourly count including them."""
        moves = self.staff_moves()
        rentals = (
            self._departures()
            .groupBy(F.col("uid").alias("from_uid"), floor_hour("dt").alias("hour"))
            .agg(F.count("*").alias("hour_rentals"))
        )
        joined = moves.withColumn("hour", floor_hour("started")).join(
            rentals, ["from_uid", "hour"]
        )
        return joined.select(*moves.columns, "hour_rentals")

    def rentals_by_cause(self) -> DataFrame:
        """Split each ``rent_count`` into ``double_listed``, ``staff_moved`` and ``customers``.

        A double listing is a transition to another station within one tick, or the departure of a
        bike that some station still lists. A staff move is the start of a ride in `staff_moves`.
        The remainder is a cleaner label for demand models.
        """
        events = self._with_staff_flag(
            self._departures().withColumn("leaving", F.lit(True))
        )
        is_double_listed = F.expr("next_dt = dt OR held_after")
        is_staff_move = F.col("by_staff")
        return count_in_observed_hours(
            self._presence,
            events,
            double_listed=is_double_listed,
            staff_moved=~is_double_listed & is_staff_move,
            customers=~is_double_listed & ~is_staff_move,
        )

    def customer_flow(self) -> DataFrame:
        """Apply `compute_hourly_balance` to customer rentals and returns only."""
        is_departure = F.col("next_tick").isNotNull() & ~F.col("held_after")
        is_arrival = F.col("previous_uid").isNotNull() & ~F.col("held_before")
        endpoints = explode_rows(
            {"dt": "first_dt", "real": is_arrival, "leaving": F.lit(False)},
            {"dt": "last_dt", "real": is_departure, "leaving": F.lit(True)},
        )
        events = (
            self._spells.where("lowest").select("uid", "bike", endpoints).where("real")
        )
        return compute_hourly_balance(
            self._presence, self._with_staff_flag(events).where("NOT by_staff")
        )

    @cached_property
    def _rides(self) -> DataFrame:
        by_bike = shuffle_by(self._spells, "month", "bike", size=self._spells.count())
        return materialize(rides_from_spells(by_bike))

    def _departures(self) -> DataFrame:
        return self._spells.where("next_uid <> uid").withColumnRenamed("last_dt", "dt")

    def _with_staff_flag(self, events: DataFrame) -> DataFrame:
        """Add ``by_staff``, true where ``bike``, ``dt`` and ``leaving`` match a staff move."""
        moves = self.staff_moves().drop("bikes")
        endpoints = explode_rows(
            {"dt": "started", "leaving": F.lit(True)},
            {"dt": "ended", "leaving": F.lit(False)},
        )
        staff_events = self._rides.join(moves, moves.columns).select("bike", endpoints)
        flagged = events.join(
            staff_events.withColumn("by_staff", F.lit(True)),
            staff_events.columns,
            "left",
        )
        return flagged.fillna({"by_staff": False})
