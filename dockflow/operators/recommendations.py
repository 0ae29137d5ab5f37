"""Identify the station-days that need more bikes from hourly demand predictions.

True demand cannot be observed, since an empty station has no rentals. The *global* prediction
estimates a station's seasonal demand, while the *local* prediction is based on its recent days.
A global prediction well above the local one is treated as unmet demand.
"""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.numeric import ratio, snap_to_zero
from dockflow.operators.numbering import id_range_bucket, with_running_total
from dockflow.settings import Thresholds
from dockflow.storage.scratch import materialize

PREDICTION_COLUMNS = ("global_prediction", "local_prediction")
DAILY_COLUMNS = ("rent_count", *PREDICTION_COLUMNS)


def compute_daily_totals(
    hourly_df: DataFrame, columns: Sequence[str] = DAILY_COLUMNS, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``hours`` and sum ``columns``, grouped by ``uid``, day ``d`` and any keys in ``by``.

    Adds ``unmet_demand`` (global minus local) if ``columns`` includes both predictions.
    """
    dtypes = dict(hourly_df.dtypes)

    def sum_column(name: str) -> Column:
        total = F.coalesce(F.sum(name), F.lit(0))
        return (snap_to_zero(total) if dtypes[name] == "double" else total).alias(name)

    daily_df = hourly_df.groupBy("uid", "d", *by).agg(
        F.count("*").alias("hours"), *map(sum_column, columns)
    )
    if not set(PREDICTION_COLUMNS) <= set(columns):
        return daily_df
    unmet_demand = F.col("global_prediction") - F.col("local_prediction")
    return daily_df.withColumn("unmet_demand", snap_to_zero(unmet_demand))


def rounded_unmet_demand() -> Column:
    """Round ``unmet_demand`` to six decimals so floating-point error cannot affect comparisons."""
    return F.round("unmet_demand", 6)


def bikes_needed() -> Column:
    """Return the number of bikes needed to cover a day's unmet demand, rounded up."""
    return F.ceil(rounded_unmet_demand())


def flag_shortages(
    daily_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add ``pct`` (bikes needed divided by seasonal demand) and a 0/1 ``recommendation`` flag."""
    seasonal_demand = F.ceil(F.round("global_prediction", 6))
    with_pct_df = daily_df.withColumn("pct", ratio(bikes_needed(), seasonal_demand))
    is_shortage = _exceeds_thresholds(thresholds.count, thresholds.pct)
    return with_pct_df.withColumn("recommendation", is_shortage.cast("int"))


def build_delivery_list(flagged_df: DataFrame) -> DataFrame:
    """Return the recommended station-days with ``bikes_to_supply`` and a per-day ``priority``."""
    shortages_df = flagged_df.where(F.col("recommendation") == 1)
    shortages_df = materialize(shortages_df.select("d", "uid", "unmet_demand", "pct"))
    bucket_cols = {
        "rank": -bikes_needed(),
        "range": id_range_bucket(shortages_df, "uid"),
    }
    shortages_df = shortages_df.withColumns(bucket_cols)
    return with_running_total(
        shortages_df, "priority", F.lit(1), ["d"], [*bucket_cols], ["uid"]
    ).select(
        "d",
        "uid",
        F.col("priority").cast("int"),
        "unmet_demand",
        "pct",
        bikes_needed().alias("bikes_to_supply"),
    )


def sweep_thresholds(
    flagged_df: DataFrame,
    count_thresholds: Sequence[int] = (2, 5, 10, 25, 50),
    pct_thresholds: Sequence[float] = (0.05, 0.1, 0.3, 0.5),
) -> DataFrame:
    """Count the deliveries and bikes required by each threshold combination in a single pass."""
    threshold_pairs = [
        F.struct(
            F.lit(count).alias("count_threshold"),
            F.lit(float(pct)).alias("pct_threshold"),
        )
        for count, pct in product(count_thresholds, pct_thresholds)
    ]
    threshold_grid = F.inline(F.array(*threshold_pairs))
    matches_df = (
        flagged_df.where(
            _exceeds_thresholds(min(count_thresholds), min(pct_thresholds))
        )
        .select("uid", "d", "unmet_demand", "pct", threshold_grid)
        .where(_exceeds_thresholds(F.col("count_threshold"), F.col("pct_threshold")))
    )
    grid_df = flagged_df.sparkSession.range(1).select(threshold_grid)
    return (
        matches_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy("count_threshold", "pct_threshold")
        .agg(
            F.count("uid").alias("station_days"),
            F.count_distinct("uid").alias("stations"),
            F.count_distinct("d").alias("days"),
            F.coalesce(F.sum(bikes_needed()), F.lit(0)).alias("bikes"),
        )
    )


def find_peak_unmet_demand_day(daily_df: DataFrame) -> tuple[int, date] | None:
    """Return the station and day with the highest unmet demand, or None if the input is empty."""
    peak_row = (
        daily_df.orderBy(rounded_unmet_demand().desc(), "uid", "d")
        .select("uid", "d")
        .first()
    )
    return peak_row and (peak_row.uid, peak_row.d)


def get_station_day_series(
    hourly_df: DataFrame,
    uid: int | None,
    day: date | None,
    columns: Sequence[str] = DAILY_COLUMNS,
) -> DataFrame:
    """Return the hourly time series of ``columns`` for one station and day, for charting."""
    station_day_df = hourly_df.where(
        (F.col("uid") == F.lit(uid)) & (F.col("d") == F.lit(day))
    )
    position = F.row_number().over(Window.partitionBy("uid", "d").orderBy("dt"))
    return station_day_df.select("uid", "dt", position.alias("position"), *columns)


def _exceeds_thresholds(
    count_threshold: float | Column, pct_threshold: float | Column
) -> Column:
    return F.coalesce(
        (rounded_unmet_demand() > count_threshold) & (F.col("pct") > pct_threshold),
        F.lit(False),
    )
