"""Evaluates recommendations against observed bike deliveries and stockouts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.wallclock import to_calendar_day
from dockflow.operators.recommendations import bikes_needed, rounded_unmet_demand
from dockflow.schemas import FREE_FLOATING_UID

# Bikes arriving at or after this hour are too late for that day and count towards the next.
CUT_OFF_HOUR = 12

_STATION_DAY_KEY = ["uid", "d"]


def infer_deliveries(moves: DataFrame, cut_off_hour: int = CUT_OFF_HOUR) -> DataFrame:
    """Count ``deliveries`` and their bikes per ``uid`` and service day from `detect_bulk_moves`."""
    service_day = F.date_add(
        to_calendar_day("ended"), (F.hour("ended") >= cut_off_hour).cast("int")
    )
    return moves.groupBy(F.col("to_uid").alias("uid"), service_day.alias("d")).agg(
        F.count("*").alias("deliveries"), F.sum("bikes").alias("delivered")
    )


def with_supply_status(flagged: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Full outer join the station-days from `flag_shortages` with the bikes ``delivered``.

    Adds the bikes ``recommended`` (null for a day that was not scored), the ``shortfall`` and the
    ``status``: unscored, not_needed, unrequested, missed, partial or full. Free-floating bikes are
    excluded.
    """
    recommendations = flagged.withColumn(
        "recommended", F.col("recommendation") * bikes_needed()
    )
    daily = recommendations.join(deliveries, _STATION_DAY_KEY, "full").where(
        F.col("uid") != FREE_FLOATING_UID
    )
    daily = daily.fillna(0, deliveries.drop(*_STATION_DAY_KEY).columns)
    recommended = F.col("recommended")
    delivered = F.col("delivered")
    status = (
        F.when(recommended.isNull(), "unscored")
        .when((recommended == 0) & (delivered == 0), "not_needed")
        .when(recommended == 0, "unrequested")
        .when(delivered == 0, "missed")
        .when(delivered < recommended, "partial")
        .otherwise("full")
    )
    shortfall = recommended - F.least(recommended, delivered)
    return daily.withColumns({"shortfall": shortfall, "status": status})


def evaluate_flags_against_stockouts(
    flagged: DataFrame, supply: DataFrame
) -> DataFrame:
    """Measure, per station, how well flags and unmet demand identify days with a stockout hour.

    ``auc`` is the fraction of (stockout day, stocked day) pairs in which the stockout day has
    higher unmet demand, with ties counting half. It is computed from ranks to avoid a self-join.

    Args:
        flagged: Station-days from `flag_shortages`.
        supply: Station-days from `compute_daily_supply`. Only those with ``known_hours`` are used.
    """
    observed = supply.where(
        (F.col("known_hours") > 0) & (F.col("uid") != FREE_FLOATING_UID)
    )
    daily = flagged.join(observed, _STATION_DAY_KEY)
    is_stockout = F.col("empty_hours") > 0
    is_flagged = F.col("recommendation") == 1
    cumulative_negatives = F.count_if(~is_stockout).over(
        Window.partitionBy("uid").orderBy(rounded_unmet_demand())
    )
    tied_negatives = F.count_if(~is_stockout).over(
        Window.partitionBy("uid", rounded_unmet_demand())
    )
    ranked = daily.repartition("uid").withColumn(
        "wins", cumulative_negatives - tied_negatives / 2
    )
    hits = F.count_if(is_stockout & is_flagged)
    num_pairs = F.count_if(is_stockout) * F.count_if(~is_stockout)
    return ranked.groupBy("uid").agg(
        F.count("*").alias("days"),
        hits.alias("hits"),
        F.count_if(~is_stockout & is_flagged).alias("false_alarms"),
        F.count_if(is_stockout & ~is_flagged).alias("misses"),
        F.try_divide(hits, F.count_if(is_flagged)).alias("precision"),
        F.try_divide(hits, F.count_if(is_stockout)).alias("recall"),
        F.try_divide(F.sum(F.when(is_stockout, F.col("wins"))), num_pairs).alias("auc"),
    )
