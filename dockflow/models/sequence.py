"""One recurrent network per station cluster, forecasting a day's 24 hours from the previous week.

The input is a sequence of seven days, each encoded as hourly rentals relative to the station's
baseline. The network predicts factors that correct a base forecast for the next day, which is the
baseline scaled to recent demand. This normalises large and small stations to one scale and tracks
level shifts even if the training period had none. Like the seasonal trees, it minimises absolute
error and so predicts medians, whose sums underestimate totals at low-volume stations.

Training is data-parallel. Spark hash-partitions each cluster's station-days into shards of bounded
size, each shard trains a copy of its cluster's weights, and the copies are averaged after every
epoch (McDonald et al., 2010). Larger clusters get more shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.wallclock import timestamp_at_hour, wall_clock_literal
from dockflow.models.recurrent_cell import RecurrentNetwork
from dockflow.parallelism import shuffle_by
from dockflow.sources.tables import create_local_dataframe
from dockflow.storage.scratch import materialize
from dockflow.storage.table import StoredTable, overwrite_table

LOOKBACK_DAYS = 7
HOURS_PER_DAY = 24

# Exponential decay weights for recent demand, with a half-life of one day.
_RECENCY_WEIGHTS = 0.5 ** np.arange(LOOKBACK_DAYS)[::-1]

# Features per input day: 24 hourly log ratios, the daily log ratio, the fraction of observed hours,
# weekend flags for that day and for the forecast day, and the log of the mean base forecast.
NETWORK = RecurrentNetwork(inputs=HOURS_PER_DAY + 5, hidden=12, outputs=HOURS_PER_DAY)


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Each pass is one epoch over all station-days."""

    passes: int = 3
    batch_size: int = 32
    learning_rate: float = 0.003
    days_per_shard: int = 5000


@dataclass(frozen=True)
class SequenceModels:
    """Weights per cluster, plus the `compute_station_baselines` output with ``cluster`` added."""

    stations: DataFrame
    weights: dict[int, np.ndarray]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        stations: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
    ) -> "SequenceModels":
        """Train on hourly rows with calendar columns."""
        sequences_df = materialize(
            _build_daily_sequences(train_df).join(stations, "uid")
        )
        day_counts = {
            row.cluster: row["count"]
            for row in sequences_df.groupBy("cluster").count().collect()
        }
        num_shards_col = F.lit(1)
        for cluster, count in day_counts.items():
            num_shards = math.ceil(count / settings.days_per_shard)
            num_shards_col = F.when(F.col("cluster") == cluster, num_shards).otherwise(
                num_shards_col
            )
        sharded_df = sequences_df.withColumn(
            "shard", F.pmod(F.xxhash64("uid", "d"), num_shards_col)
        )
        weights = dict.fromkeys(day_counts, NETWORK.initial_weights(seed=0))
        for epoch in range(settings.passes):
            weights = _train_epoch(sharded_df, weights, settings, epoch)
        return cls(stations, weights)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SequenceModels":
        """Load the models that `stored_at` saved to ``folder``."""
        networks = StoredTable(spark, f"{folder}/networks").read().collect()
        weights = {row.cluster: np.array(row.weights) for row in networks}
        return cls(StoredTable(spark, f"{folder}/stations").read(), weights)

    def stored_at(self, folder: str) -> "SequenceModels":
        """Save the weights (one row per cluster) and the stations table to ``folder``."""
        rows = [
            (cluster, weights.tolist()) for cluster, weights in self.weights.items()
        ]
        schema = "cluster long, weights array<double>"
        overwrite_table(
            create_local_dataframe(self.stations.sparkSession, rows, schema),
            f"{folder}/networks",
        )
        return SequenceModels(
            overwrite_table(self.stations, f"{folder}/stations"), self.weights
        )

    def predict(self, hourly_df: DataFrame, since: date) -> DataFrame:
        """Forecast the hourly rows of known stations from ``since`` on, using only earlier days.

        Returns ``uid``, ``dt``, ``rent_count``, ``cluster``, ``station_mean`` and ``prediction``.
        """
        weights = self.weights
        recent_df = hourly_df.where(
            F.col("dt") >= wall_clock_literal(since - timedelta(days=LOOKBACK_DAYS))
        )
        sequences_df = (
            _build_daily_sequences(recent_df)
            .where(F.col("d") >= since)
            .join(self.stations, "uid")
        )
        passthrough_cols = ["uid", "d", "cluster", "station_mean", "counts"]

        def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for cluster, days in batch.groupby("cluster"):
                    sequences, base_forecast = _encode_sequences(days)
                    predictions = (
                        NETWORK.factors(weights[cluster], sequences) * base_forecast
                    )
                    yield days[passthrough_cols].assign(predicted=list(predictions))

        schema = sequences_df.select(
            *passthrough_cols, F.col("counts").alias("predicted")
        ).schema
        exploded_df = sequences_df.mapInPandas(forecast, schema).select(
            "*", F.posexplode("counts")
        )
        return exploded_df.dropna(subset="col").select(
            "uid",
            timestamp_at_hour("d", "pos").alias("dt"),
            F.col("col").cast("bigint").alias("rent_count"),
            "cluster",
            "station_mean",
            F.get("predicted", "pos").alias("prediction"),
        )


def _build_daily_sequences(hourly_df: DataFrame) -> DataFrame:
    """Aggregate to station-days with 24 ``counts`` (null if unobserved) and the prior ``week``."""
    hourly_counts = (
        F.sum(F.when(F.col("hour") == hour, F.col("rent_count")))
        for hour in range(HOURS_PER_DAY)
    )
    daily_df = hourly_df.groupBy("uid", "d", "dayofweek").agg(
        F.array(*hourly_counts).cast("array<double>").alias("counts")
    )
    window = Window.partitionBy("uid").orderBy(F.unix_date("d"))
    null_counts = F.array_repeat(F.lit(None).cast("double"), HOURS_PER_DAY)
    lagged_counts = (
        F.coalesce(F.first("counts").over(window.rangeBetween(-lag, -lag)), null_counts)
        for lag in range(LOOKBACK_DAYS, 0, -1)
    )
    return daily_df.withColumn("week", F.concat(*lagged_counts))


def _encode_sequences(days: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the input sequences and the hourly base forecast for each target day."""
    week = (
        np.stack(days["week"]).astype(float).reshape(-1, LOOKBACK_DAYS, HOURS_PER_DAY)
    )
    is_weekend = (
        days["dayofweek"].to_numpy()[:, None] + np.arange(-LOOKBACK_DAYS, 1)
    ) % 7 >= 5
    profile = np.stack(days["usual"]).clip(min=0).reshape(-1, 2, HOURS_PER_DAY)
    baseline = np.where(is_weekend[:, :, None], profile[:, 1:], profile[:, :1])
    is_observed = ~np.isnan(week)
    actual = np.nan_to_num(week).clip(min=0)
    expected = baseline[:, :-1] * is_observed
    daily_actual = actual.sum(axis=2)
    daily_expected = expected.sum(axis=2)
    demand_ratio = (daily_actual @ _RECENCY_WEIGHTS + 1) / (
        daily_expected @ _RECENCY_WEIGHTS + 1
    )
    base_forecast = baseline[:, -1] * demand_ratio[:, None]
    daily_features = [
        np.log1p(daily_actual) - np.log1p(daily_expected),
        is_observed.mean(axis=2),
        is_weekend[:, :-1],
        np.repeat(is_weekend[:, -1:], LOOKBACK_DAYS, axis=1),
        np.repeat(
            np.log(base_forecast.mean(axis=1, keepdims=True) + 0.1),
            LOOKBACK_DAYS,
            axis=1,
        ),
    ]
    hourly_features = (np.log1p(actual) - np.log1p(expected)) / np.sqrt(HOURS_PER_DAY)
    return np.dstack([hourly_features, *daily_features]), base_forecast


def _train_epoch(
    sharded_df: DataFrame,
    weights: dict[int, np.ndarray],
    settings: TrainingSettings,
    epoch: int,
) -> dict[int, np.ndarray]:
    def train_shard(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        cluster, shard = key
        rng = np.random.default_rng([epoch, shard])
        trained_weights = _train_shard(
            weights[cluster], days.sort_values(["uid", "d"]), settings, rng
        )
        weights_pdf = pd.DataFrame(
            {"at": range(len(trained_weights)), "value": trained_weights}
        )
        return weights_pdf.assign(cluster=cluster, days=len(days))

    shards = shuffle_by(sharded_df, "cluster", "shard").groupBy("cluster", "shard")
    shard_weights_df = shards.applyInPandas(
        train_shard, "cluster long, days long, at long, value double"
    )
    weighted_mean = F.sum(F.col("value") * F.col("days")) / F.sum("days")
    averaged_weights = {
        cluster: np.empty_like(vector) for cluster, vector in weights.items()
    }
    for cluster, index, value in (
        shard_weights_df.groupBy("cluster", "at").agg(weighted_mean).collect()
    ):
        averaged_weights[cluster][index] = value
    return averaged_weights


def _train_shard(
    weights: np.ndarray,
    days: pd.DataFrame,
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run mini-batch RMSProp over one shuffled shard, masking unobserved hours out of the loss."""
    sequences, base_forecast = _encode_sequences(days)
    counts = np.stack(days["counts"]).astype(float)
    base_forecast = base_forecast * ~np.isnan(counts)
    counts = np.nan_to_num(counts).clip(min=0)
    mean_square = np.zeros_like(weights)
    num_batches = math.ceil(len(days) / settings.batch_size)
    for step, batch in enumerate(
        np.array_split(rng.permutation(len(days)), num_batches), 1
    ):
        gradient = NETWORK.gradient(
            weights, sequences[batch], counts[batch], base_forecast[batch]
        )
        mean_square += (gradient**2 - mean_square) / min(step, 20)
        weights = weights - settings.learning_rate * gradient / (
            np.sqrt(mean_square) + 1e-8
        )
    return weights
