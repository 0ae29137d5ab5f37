"""Regression evaluation metrics.

A metric is any function that maps the actual and predicted columns to a single aggregate
expression, so callers can supply custom metrics.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Metric = Callable[[Column, Column], Column]

_VARIANCE_EPSILON = 1e-12


def explained_variance(actual: Column, predicted: Column) -> Column:
    """Return the explained variance score, which does not penalize a constant bias.
    If the actual values are constant, the score is 1 when the residuals are also constant, else 0.
    """
    residual_variance = F.var_pop(actual - predicted)
    return F.when(
        F.min(actual) == F.max(actual),
        (residual_variance < _VARIANCE_EPSILON).cast("double"),
    ).otherwise(1 - F.try_divide(residual_variance, F.var_pop(actual)))


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute residual."""
    return F.avg(F.abs(actual - predicted))


def bias(actual: Column, predicted: Column) -> Column:
    """Return the mean residual, which is positive when the model underpredicts."""
    return F.avg(actual - predicted)
