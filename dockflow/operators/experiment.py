"""Estimates the rental uplift from supplying the recommended bikes, by difference in differences.

A station-day's *surplus* is its rentals minus the local prediction, a baseline from the preceding
days. Subtracting the mean surplus of that date's unsupplied stations controls for weather and
holidays. Each station's supplied days are then compared with its own unsupplied days that had the
same flag, which controls for station size and for mean reversion after a drop in demand.

With a log of randomly assigned deliveries this measures their causal effect. Deliveries chosen by
staff are confounded with demand, so for those the estimate is observational and tends to be high.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.statistics import t_critical_95
from dockflow.operators.deliveries import with_supply_status
from dockflow.sources.tables import create_local_dataframe
from dockflow.storage.scratch import materialize

SUPPLIED_STATUSES = ("full", "partial", "unrequested")


def estimate_delivery_effect(
    flagged_days: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Estimate the extra rentals per supplied day at the average station, by supply ``status``.

    Args:
        flagged_days: Station-days from `flag_shortages`, limited to those with known deliveries.
        deliveries: ``uid``, the target day ``d``, and the number of bikes ``delivered``.

    Returns:
        One row each for ``full`` and ``partial`` supply of the recommended bikes, and one for
        ``unrequested`` supply, which should have little effect and so indicates the residual bias.
        ``stations`` counts the stations with both ``supplied_days`` and ``control_days``.
        ``extra_rentals`` comes with a standard error across stations, a 95% Student's t confidence
        interval and a per-bike value; each is null if there are too few stations.
    """
    surplus = F.col("rent_count") - F.col("local_prediction")
    station_days = with_supply_status(flagged_days, deliveries).where(
        "status <> 'unscored'"
    )
    station_days = materialize(station_days.withColumn("surplus", surplus))

    date_effects = (
        station_days.where("delivered = 0")
        .groupBy("d")
        .agg(F.avg("surplus").alias("common"))
    )
    groups = station_days.join(date_effects, "d").groupBy(
        "uid", "recommendation", "status"
    )
    groups = groups.agg(
        F.count("*").alias("days"),
        F.avg("delivered").alias("delivered"),
        F.avg("recommended").alias("recommended"),
        F.avg(F.col("surplus") - F.col("common")).alias("own"),
    )
    unsupplied_stats = F.max(F.when(F.col("delivered") == 0, F.struct("days", "own")))
    control = unsupplied_stats.over(Window.partitionBy("uid", "recommendation"))
    treated = groups.withColumn("control", control).where(
        "delivered > 0 AND control IS NOT NULL"
    )

    difference = F.col("own") - F.col("control.own")
    effects = treated.groupBy("status").agg(
        F.count("*").alias("stations"),
        F.sum("days").alias("supplied_days"),
        F.sum("control.days").alias("control_days"),
        F.avg("recommended").alias("mean_recommended"),
        F.avg("delivered").alias("mean_delivered"),
        F.avg(difference).alias("extra_rentals"),
        (F.stddev(difference) / F.sqrt(F.count("*"))).alias("standard_error"),
    )
    statuses = create_local_dataframe(
        station_days.sparkSession, zip(SUPPLIED_STATUSES), "status string"
    )
    report = statuses.join(effects, "status", "left")
    margin = t_critical_95(F.col("stations") - 1) * F.col("standard_error")
    return report.fillna(0, ["stations", "supplied_days", "control_days"]).withColumns(
        {
            "lower_95": F.col("extra_rentals") - margin,
            "upper_95": F.col("extra_rentals") + margin,
            "extra_per_bike": F.try_divide("extra_rentals", "mean_delivered"),
        }
    )
