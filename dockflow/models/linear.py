"""Least-squares models with an intercept, one per station.

Spark aggregates each station's means and covariances, so raw rows are never collected in memory.
This leaves one small linear system per station, and these are solved in Arrow batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.numeric import snap_to_zero
from dockflow.models.base import ModelSet, select_complete_rows

# Relative standard deviations and correlation eigenvalues below these are floating-point noise.
_CONSTANT_FEATURE_TOLERANCE = 1e-12
_EIGENVALUE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModels(ModelSet):
    """Linear models, one per row: the keys, ``n``, ``intercept`` and ``coef_<feature>`` columns."""

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        target: str = "rent_count",
        keys: Sequence[str] = ("uid",),
        before_each: str | None = None,
    ) -> "LinearModels":
        """Fit without regularisation, using the minimum-norm solution if the fit is not unique.

        ``before_each`` names a period column for expanding-window training. It becomes an extra
        key, and each period's model is fitted on all earlier periods.
        """
        keys = [*keys, before_each] if before_each else keys
        variables = [*features, target]
        pairs = combinations_with_replacement(variables, 2)
        moments = (
            select_complete_rows(rows, [*keys, *variables])
            .groupBy(*keys)
            .agg(
                F.count("*").alias("n"),
                F.array(*map(F.avg, variables)).alias("means"),
                F.array(*(F.covar_pop(*pair) for pair in pairs)).alias("covariances"),
            )
            .where(F.col("n") > 0)
        )
        if before_each:
            moments = _pool_prior_moments(moments, keys, len(variables))
        solve_udf = F.pandas_udf(_solve_batch, "array<double>")
        solved_df = moments.withColumn("terms", solve_udf("means", "covariances"))
        term_names = ["intercept", *(f"coef_{name}" for name in features)]
        terms = (
            snap_to_zero(F.col("terms")[i]).alias(name)
            for i, name in enumerate(term_names)
        )
        return cls(solved_df.select(*keys, "n", *terms), features, keys)

    def _predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        if self.keys:
            models = self.table.select(*self.keys, F.struct("*").alias("_model"))
            matched_df, model = rows.join(models, list(self.keys)), F.col("_model")
        elif (model := self.table.first()) is not None:
            matched_df = rows
        else:
            return rows.withColumn(output_col, F.lit(None).cast("double")).limit(0)
        terms = (F.col(name) * model[f"coef_{name}"] for name in self.features)
        prediction = snap_to_zero(sum(terms, F.lit(model["intercept"])))
        return matched_df.select(*rows.columns, prediction.alias(output_col))


def _pool_prior_moments(
    moments: DataFrame, keys: Sequence[str], num_variables: int
) -> DataFrame:
    """Replace the moments of each period (the last key) with those pooled over earlier periods."""
    *partition_keys, period = keys
    prior_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def pooled_mean(value: Column) -> Column:
        return F.sum(F.col("n") * value).over(prior_window) / F.sum("n").over(
            prior_window
        )

    # Centre on the first period's means so that a constant's variance stays exactly zero.
    shifts = [F.col("means")[i] - F.col("origin")[i] for i in range(num_variables)]
    means = (F.col("origin")[i] + pooled_mean(shift) for i, shift in enumerate(shifts))
    covariances = (
        pooled_mean(F.col("covariances")[i] + x * y) - pooled_mean(x) * pooled_mean(y)
        for i, (x, y) in enumerate(combinations_with_replacement(shifts, 2))
    )
    origin = F.coalesce(F.first("means").over(prior_window), "means")
    prior_moments = moments.withColumn("origin", origin).select(
        *keys,
        F.sum("n").over(prior_window).alias("n"),
        F.array(*means).alias("means"),
        F.array(*covariances).alias("covariances"),
    )
    return prior_moments.where(F.col("n") > 0)


def _solve_batch(means: pd.Series, covariances: pd.Series) -> pd.Series:
    """Solve for intercept and slopes given the means and the covariance matrix's upper triangle."""
    mean = np.stack(means)
    num_variables = mean.shape[1]
    row_idx, col_idx = np.triu_indices(num_variables)
    covariance = np.empty((len(mean), num_variables, num_variables))
    covariance[:, row_idx, col_idx] = covariance[:, col_idx, row_idx] = np.stack(
        covariances
    )
    slopes = _solve_min_norm(
        covariance[:, :-1, :-1], covariance[:, :-1, -1:], mean[:, :-1]
    )
    intercept = mean[:, -1] - (slopes * mean[:, :-1]).sum(axis=1)
    return pd.Series(list(np.column_stack([intercept, slopes])))


def _solve_min_norm(
    cov_xx: np.ndarray, cov_xy: np.ndarray, mean: np.ndarray
) -> np.ndarray:
    """Return the minimum-norm solutions of a batch of normal equations.

    Rank is determined from the correlation matrix, so it is insensitive to feature scale. The null
    space is then projected out in the original feature units.
    """
    std = np.sqrt(np.diagonal(cov_xx, axis1=1, axis2=2).clip(min=0))
    has_variance = (std > _CONSTANT_FEATURE_TOLERANCE * np.abs(mean))[:, :, None]
    inv_std = has_variance / np.where(has_variance, std[:, :, None], 1.0)
    # A constant feature has an inv_std of zero, so it is uncorrelated and gets a zero slope.
    diagonal = np.eye(mean.shape[1], dtype=bool)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.where(diagonal, 1.0, inv_std * cov_xx * inv_std.mT)
    )
    is_nonzero = (eigenvalues > _EIGENVALUE_TOLERANCE)[:, None, :]
    inv_eigenvalues = is_nonzero / np.where(is_nonzero, eigenvalues[:, None, :], 1.0)
    directions = inv_std * eigenvectors
    slopes = (directions * inv_eigenvalues) @ directions.mT @ cov_xy
    null_space = directions * ~is_nonzero
    return (
        slopes
        - null_space
        @ np.linalg.pinv(null_space, rtol=_CONSTANT_FEATURE_TOLERANCE)
        @ slopes
    )[:, :, 0]
