"""Scores hourly rentals as they arrive and maintains alerts for station-days that need bikes."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.wallclock import to_calendar_day
from dockflow.models.demand import DemandModels, ModelSettings
from dockflow.operators.features import (
    LOOKBACK,
    build_test_features,
    filter_test_period_with_lookback,
)
from dockflow.plans.recommender import flag_days
from dockflow.settings import SplitDates, Thresholds
from dockflow.storage.scratch import cached
from dockflow.storage.table import StoredTable
from dockflow.streaming.job import MicroBatch, StreamJob

# Push an IN filter on station IDs down to the scan if a batch has at most this many stations.
_MAX_NAMED_STATIONS = 100


class SupplyAlerts(StreamJob):
    """Upserts and deletes alerts using saved models, which are never retrained.

    An hourly count affects its station's predictions for that day and the following week. Only those
    station-days are rescored. If an hour is delivered twice, the count from the later batch is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models_folder: str,
        dates: SplitDates = SplitDates(),
        thresholds: Thresholds = Thresholds(),
        settings: ModelSettings = ModelSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self.models = DemandModels.load(spark, models_folder, settings=settings)
        self.dates = dates
        self.thresholds = thresholds
        self.alerts = StoredTable(spark, f"{folder}/alerts", F.col("d"))
        self._hours = StoredTable(spark, f"{folder}/hours", to_calendar_day("dt"))

    def process(self, batch: MicroBatch) -> None:
        incoming_df = filter_test_period_with_lookback(batch.rows, self.dates)
        batch.append(incoming_df.withColumn("batch", F.lit(batch.number)), self._hours)
        if not batch.is_new_to(self.alerts):
            return
        affected_days = _expand_days(
            self._hours.partitions_of(incoming_df), range(LOOKBACK.days + 1)
        )
        days = sorted(set(affected_days) & set(self._hours.partitions()))
        station_days_df = incoming_df.select(
            "uid", to_calendar_day("dt").alias("d")
        ).distinct()
        lookahead_days = F.explode(F.sequence("d", F.date_add("d", LOOKBACK.days)))
        with cached(
            station_days_df.withColumn("d", lookahead_days).distinct()
        ) as affected_keys_df:
            alerts_df = self._alerts_on(affected_keys_df, days)
            if self.alerts.exists():
                unchanged_df = self.alerts.read(days).join(
                    affected_keys_df, ["uid", "d"], "left_anti"
                )
                alerts_df = alerts_df.unionByName(unchanged_df)
            self.alerts.replace(alerts_df, days, batch.stamp)

    def result(self) -> DataFrame:
        """Return the flagged station-days with their rentals, predictions, unmet demand and ``pct``."""
        return self.alerts.read()

    def _alerts_on(self, affected_keys_df: DataFrame, days: list[str]) -> DataFrame:
        hourly_df = self._hours.read(_expand_days(days, range(-LOOKBACK.days, 1)))
        stations = (
            affected_keys_df.select("uid").distinct().take(_MAX_NAMED_STATIONS + 1)
        )
        if len(stations) <= _MAX_NAMED_STATIONS:
            hourly_df = hourly_df.where(
                F.col("uid").isin([station.uid for station in stations])
            )
        lookback_days = F.explode(F.sequence(F.date_sub("d", LOOKBACK.days), "d"))
        hourly_df = hourly_df.withColumn("d", to_calendar_day("dt")).join(
            affected_keys_df.withColumn("d", lookback_days), ["uid", "d"], "left_semi"
        )
        latest_count = F.max_by("rent_count", "batch").alias("rent_count")
        features_df = build_test_features(
            hourly_df.groupBy("uid", "dt").agg(latest_count), self.dates
        )
        scoring_df = features_df.join(affected_keys_df, ["uid", "d"], "left_semi")
        flagged_df = flag_days(scoring_df, self.models, self.thresholds)
        return flagged_df.where(F.col("recommendation") == 1).drop("recommendation")


def _expand_days(days: Iterable[str], offsets: range) -> list[str]:
    shifted_days = {
        date.fromisoformat(day) + timedelta(offset)
        for day in days
        for offset in offsets
    }
    return sorted(day.isoformat() for day in shifted_days)
