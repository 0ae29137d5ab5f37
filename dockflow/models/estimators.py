"""Per-station training and scoring for any estimator with ``fit`` and ``predict``.

An arbitrary estimator needs all of its rows in memory, so each station is one pandas group. For an
hourly table that is at most 8,784 rows per year. Fitted estimators are stored as pickles, so only
load them from trusted storage.
"""

import pickle
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dockflow.models.base import ModelSet, select_complete_rows


class Estimator(Protocol):
    """The required subset of the scikit-learn estimator interface."""

    def fit(self, features: pd.DataFrame, target: pd.Series, /) -> object:
        """Fit the estimator in place."""

    def predict(self, features: pd.DataFrame, /) -> ArrayLike:
        """Return one prediction per row."""


@dataclass(frozen=True)
class EstimatorModels(ModelSet):
    """Fitted estimators, one per row: the key columns and the pickled ``estimator``."""

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        estimator: Callable[..., Estimator],
        options: Mapping[str, Any] | None = None,
        target: str = "rent_count",
        keys: Sequence[str] = ("uid",),
    ) -> "EstimatorModels":
        """Fit a new ``estimator(**options)`` on the rows of each key."""
        if not keys:
            raise ValueError(
                "an estimator cannot be fitted on all rows together; give it keys"
            )
        features, keys, options = list(features), list(keys), dict(options or {})
        train_df = select_complete_rows(rows, [*keys, *features, target])

        def fit_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            model = estimator(**options)
            model.fit(group[features], group[target])
            return pd.DataFrame(
                [(*key, cloudpickle.dumps(model))], columns=[*keys, "estimator"]
            )

        schema = StructType(list(train_df.select(*keys).schema)).add(
            "estimator", "binary"
        )
        return cls(
            train_df.groupBy(*keys).applyInPandas(fit_group, schema), features, keys
        )

    def _predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        features = list(self.features)

        def score_group(group: pa.Table, models: pa.Table) -> pa.Table:
            if len(group) == 0 or len(models) == 0:
                return group.slice(0, 0).append_column(
                    output_col, pa.array([], pa.float64())
                )
            model = pickle.loads(models["estimator"][0].as_py())
            predictions = np.asarray(
                model.predict(group.select(features).to_pandas()), dtype=float
            )
            return group.append_column(output_col, pa.array(predictions))

        schema = StructType(list(rows.schema)).add(output_col, "double")
        # Re-alias the columns to avoid ambiguous references when both sides share lineage.
        models = self.table.toDF(*self.table.columns)
        cogrouped = rows.groupBy(*self.keys).cogroup(models.groupBy(*self.keys))
        return cogrouped.applyInArrow(score_group, schema)


class SmoothedMean:
    """Predicts the mean target per feature combination, shrunk towards the overall mean.

    Args:
        weight: The weight of the overall mean, as a pseudo-count added to each combination.
    """

    def __init__(self, weight: float = 1.0) -> None:
        self.weight = weight
        self.overall = np.nan
        self.means = pd.DataFrame()

    def fit(self, features: pd.DataFrame, target: pd.Series) -> "SmoothedMean":
        """Compute the smoothed mean of each observed feature combination."""
        self.overall = target.mean()
        groups = target.groupby([features[name] for name in features])
        smoothed = (groups.sum() + self.weight * self.overall) / (
            groups.size() + self.weight
        )
        self.means = smoothed.rename("_mean").reset_index()
        return self

    def predict(self, features: pd.DataFrame) -> pd.Series:
        """Look up each row's smoothed mean, using the overall mean for unseen combinations."""
        return features.merge(self.means, how="left")["_mean"].fillna(self.overall)
