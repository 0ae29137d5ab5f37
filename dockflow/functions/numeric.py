"""Floating-point helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions.columns import ColumnOrName, as_column

EPSILON = 1e-9


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(value) < math.inf


def snap_to_zero(value: ColumnOrName) -> Column:
    """Replace values within ``EPSILON`` of zero with 0 to remove floating-point error."""
    value = as_column(value)
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide, returning signed infinity for a zero denominator and null for 0/0.

    Null is used instead of NaN because Spark treats NaN as greater than any other number.
    """
    return (
        F.when(denominator != 0, F.try_divide(numerator, denominator))
        .when((denominator == 0) & (numerator > 0), math.inf)
        .when((denominator == 0) & (numerator < 0), -math.inf)
    )
