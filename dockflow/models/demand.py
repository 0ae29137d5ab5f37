"""The two demand models that the recommender compares, fitted on the hourly rental history."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.models.base import ModelSet, apply_model_sets
from dockflow.models.estimators import Estimator, EstimatorModels
from dockflow.models.linear import LinearModels
from dockflow.models.trees import TreeModels
from dockflow.operators.features import RECENT_FEATURES, SEASONAL_FEATURES
from dockflow.parallelism import run_concurrently
from dockflow.storage.table import StoredTable


@dataclass(frozen=True)
class ModelSpec:
    """Configuration for one of the two demand models.

    Attributes:
        estimator: `TreeModels`, `LinearModels`, or any class with ``fit`` and ``predict``. Only the
            first two can be fitted across all stations, which fallback models require.
        features: The demand feature columns used as input.
        options: Keyword arguments for the estimator, such as ``max_depth`` and ``criterion``.
    """

    estimator: type[ModelSet] | Callable[..., Estimator]
    features: Sequence[str]
    options: Mapping[str, Any] = field(default_factory=dict)

    def fit(self, rows: DataFrame, keys: Sequence[str]) -> ModelSet:
        """Fit one model per combination of ``keys``."""
        if self._is_built_in():
            return self.estimator.fit(rows, self.features, keys=keys, **self.options)
        return EstimatorModels.fit(
            rows, self.features, self.estimator, self.options, keys=keys
        )

    def load(self, spark: SparkSession, path: str, keys: Sequence[str]) -> ModelSet:
        """Load the models for this spec from ``path``."""
        model_cls = self.estimator if self._is_built_in() else EstimatorModels
        return model_cls(StoredTable(spark, path).read(), self.features, keys)

    def _is_built_in(self) -> bool:
        return self.estimator in (TreeModels, LinearModels)


def seasonal_tree_spec(**options) -> ModelSpec:
    """Return a spec for trees on calendar features. ``options`` are passed to `TreeModels.fit`."""
    return ModelSpec(TreeModels, SEASONAL_FEATURES, options)


@dataclass(frozen=True)
class ModelSettings:
    """Model configuration for the recommender.

    Attributes:
        seasonal: The model that produces the global prediction.
        recent: The model that produces the local prediction.
        fallback: Whether stations without training rows are scored by system-wide models.
    """

    seasonal: ModelSpec = seasonal_tree_spec()
    recent: ModelSpec = ModelSpec(LinearModels, RECENT_FEATURES)
    fallback: bool = False

    @property
    def features(self) -> list[str]:
        """The distinct feature columns used by either model."""
        return list(dict.fromkeys([*self.seasonal.features, *self.recent.features]))


@dataclass(frozen=True)
class DemandModels:
    """Seasonal models (global prediction) and recent-demand models (local prediction)."""

    seasonal: ModelSet
    recent: ModelSet

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        keys: Sequence[str] = ("uid",),
        settings: ModelSettings = ModelSettings(),
    ) -> "DemandModels":
        """Fit both model sets on feature rows, per station unless other keys are given."""
        return cls(
            settings.seasonal.fit(train_df, keys), settings.recent.fit(train_df, keys)
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = ("uid",),
        settings: ModelSettings = ModelSettings(),
    ) -> "DemandModels":
        """Load the models that `stored_at` saved to ``folder``."""
        return cls(
            settings.seasonal.load(spark, f"{folder}/seasonal", keys),
            settings.recent.load(spark, f"{folder}/recent", keys),
        )

    def stored_at(self, folder: str) -> "DemandModels":
        """Write both model tables to ``folder`` and return a copy backed by the stored tables."""
        seasonal, recent = run_concurrently(
            self.seasonal.table.sparkSession,
            lambda: self.seasonal.stored_at(f"{folder}/seasonal"),
            lambda: self.recent.stored_at(f"{folder}/recent"),
        )
        return DemandModels(seasonal, recent)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``global_prediction`` and ``local_prediction``; rows without models are dropped."""
        model_sets = {
            "global_prediction": self.seasonal,
            "local_prediction": self.recent,
        }
        return apply_model_sets(features, model_sets)

    def predict_or_fall_back(
        self, features: DataFrame, fallback_models: "DemandModels"
    ) -> DataFrame:
        """Score every row, setting ``fallback`` for stations that have no models of their own.

        Predictions are null only if the system-wide ``fallback_models`` had no training data.
        """
        unmatched_df = features.join(
            self.recent.table.select("uid"), "uid", "left_anti"
        )
        if not fallback_models.recent.table.isEmpty():
            unmatched_df = fallback_models.predict(unmatched_df)
        matched_df = self.predict(features).withColumn("fallback", F.lit(False))
        return matched_df.unionByName(
            unmatched_df.withColumn("fallback", F.lit(True)), allowMissingColumns=True
        )
