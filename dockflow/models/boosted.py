"""Gradient-boosted models of hourly rentals, one per station cluster, trained with MLlib.

A cluster can contain most of the network, so training is distributed across executors instead of
running in a single task. Stations are represented by their baseline rentals, not by their ids.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.features import RECENT_FEATURES
from dockflow.operators.usage import profile_cell
from dockflow.parallelism import run_concurrently, estimate_num_tasks
from dockflow.storage.scratch import materialize
from dockflow.storage.table import StoredTable, overwrite_table

_FEATURES = (
    "usual",
    "usual_at_pace",
    "station_mean",
    *RECENT_FEATURES,
    "dayofweek",
    "hour",
)
# MLlib keeps each training row in memory as several objects.
_ROW_WEIGHT = 2


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters: number of trees, maximum depth and learning rate."""

    trees: int = 8
    max_depth: int = 4
    step_size: float = 0.3


@dataclass(frozen=True)
class BoostedModels:
    """One model per cluster, plus the `compute_station_baselines` output with ``cluster`` added."""

    stations: DataFrame
    models: dict[int, GBTRegressionModel]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        stations: DataFrame,
        settings: BoostingSettings = BoostingSettings(),
    ) -> "BoostedModels":
        """Train the models for all clusters concurrently on demand features."""
        df = _with_baselines(train_df, stations).select(
            "cluster", "rent_count", *_FEATURES
        )
        df = materialize(df)

        def train(cluster: int) -> GBTRegressionModel:
            regressor = GBTRegressor(
                labelCol="rent_count",
                maxIter=settings.trees,
                maxDepth=settings.max_depth,
                stepSize=settings.step_size,
                maxBins=128,
                minInstancesPerNode=5,
                seed=1,
            )
            return regressor.fit(
                _assemble_features(
                    _repartition_training_rows(_filter_by_cluster(df, cluster))
                )
            )

        clusters = _get_cluster_ids(stations)
        models = run_concurrently(
            df.sparkSession, *(partial(train, cluster) for cluster in clusters)
        )
        return cls(stations, dict(zip(clusters, models)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedModels":
        """Load the models that `stored_at` saved to ``folder``."""
        stations = StoredTable(spark, f"{folder}/stations").read()
        paths = {
            cluster: _model_path(folder, cluster)
            for cluster in _get_cluster_ids(stations)
        }
        return cls(
            stations,
            {cluster: GBTRegressionModel.load(path) for cluster, path in paths.items()},
        )

    def stored_at(self, folder: str) -> "BoostedModels":
        """Save the models to a new folder, writing the stations table last as a commit marker."""
        models = self.models.items()
        save_jobs = (
            partial(model.save, _model_path(folder, cluster))
            for cluster, model in models
        )
        run_concurrently(self.stations.sparkSession, *save_jobs)
        return BoostedModels(
            overwrite_table(self.stations, f"{folder}/stations"), self.models
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``cluster``, ``station_mean`` and ``prediction``, dropping unknown stations."""
        df = materialize(_with_baselines(features, self.stations))
        columns = [*features.columns, "cluster", "station_mean"]
        clipped = F.greatest("prediction", F.lit(0.0)).alias("prediction")
        prediction_dfs = (
            model.transform(_assemble_features(_filter_by_cluster(df, cluster))).select(
                *columns, clipped
            )
            for cluster, model in self.models.items()
        )
        empty_df = df.select(*columns, F.lit(0.0).alias("prediction")).limit(0)
        return reduce(DataFrame.unionByName, prediction_dfs, empty_df)


def _with_baselines(features: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the hourly baseline ``usual`` and a version scaled to the previous day's demand."""
    demand_ratio = (F.col("rent_count_48_24") + 1) / (24 * F.abs("station_mean") + 1)
    df = features.join(stations, "uid").withColumn(
        "usual", F.get("usual", profile_cell())
    )
    return df.withColumn("usual_at_pace", F.col("usual") * demand_ratio)


def _filter_by_cluster(df: DataFrame, cluster: int) -> DataFrame:
    return df.where(F.col("cluster") == cluster)


def _repartition_training_rows(df: DataFrame) -> DataFrame:
    """Repartition training data if its partitions are too large, as each tree level rescans it.

    MLlib zips rows with their residuals by position, so a recomputed partition must have the same
    row order.
    """
    num_tasks = estimate_num_tasks(_ROW_WEIGHT * df.count())
    if num_tasks <= df.rdd.getNumPartitions():
        return df
    return df.repartition(num_tasks, *df.columns).sortWithinPartitions(*df.columns)


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        df
    )


def _get_cluster_ids(stations: DataFrame) -> list[int]:
    return sorted(
        row.cluster for row in stations.select("cluster").distinct().collect()
    )


def _model_path(folder: str, cluster: int) -> str:
    return f"{folder}/cluster={cluster}"
