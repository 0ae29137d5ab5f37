"""Supply metrics derived from observed bike flow and stock, without a fitted model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.wallclock import to_calendar_day, is_weekend
from dockflow.operators.usage import profile_cell


def compute_morning_stock(flow_df: DataFrame, service_level: float = 0.9) -> DataFrame:
    """Compute the start-of-day stock each station needs, separately for weekdays and weekends.

    A day's need is the largest deficit in its running balance of customer returns minus rentals.
    ``usual_need`` is the median across days, ``target_stock`` the ``service_level`` quantile and
    ``worst_need`` the maximum.
    """
    daily_need = F.greatest(-F.min("day_balance"), F.lit(0)).alias("need")
    daily_df = flow_df.groupBy("uid", to_calendar_day("dt").alias("d")).agg(daily_need)
    coverage = F.cume_dist().over(Window.partitionBy("uid", "weekend").orderBy("need"))
    ranked_df = daily_df.withColumn("weekend", is_weekend("d")).withColumn(
        "covered", coverage
    )
    quantiles = {"usual_need": 0.5, "target_stock": service_level, "worst_need": 1.0}
    quantile_aggs = (
        F.min(F.when(F.col("covered") >= quantile, F.col("need"))).alias(name)
        for name, quantile in quantiles.items()
    )
    return ranked_df.groupBy("uid", "weekend").agg(
        F.count("*").alias("days"), *quantile_aggs
    )


def lost_rentals(availability_df: DataFrame, rentals_df: DataFrame) -> DataFrame:
    """Estimate the rentals lost on each station-day with ``empty_hours``.

    Each empty hour is compared with a baseline: the station's mean rentals for the same hour and
    day type (weekday or weekend) when bikes were available. ``lost_rentals`` is null if none of
    the day's empty hours has a baseline.
    """
    is_empty = F.col("bikes") == 0
    avg_in_stock_rentals = F.avg(F.when(F.col("bikes") > 0, F.col("rent_count")))
    shortfall = avg_in_stock_rentals.over(
        Window.partitionBy("uid", profile_cell())
    ) - F.col("rent_count")
    clipped_shortfall = F.when(F.col("shortfall") < 0, 0.0).otherwise(
        F.col("shortfall")
    )
    return (
        availability_df.join(rentals_df, ["uid", "dt"])
        .withColumn("shortfall", shortfall)
        .groupBy("uid", to_calendar_day("dt").alias("d"))
        .agg(
            F.count_if(is_empty).alias("empty_hours"),
            F.sum("rent_count").alias("rentals"),
            F.sum(F.when(is_empty, clipped_shortfall)).alias("lost_rentals"),
        )
        .where(F.col("empty_hours") > 0)
    )
