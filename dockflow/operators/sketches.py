"""Approximate aggregations using sketches of fixed size per station, regardless of traffic."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.wallclock import month_key
from dockflow.operators.snapshots import (
    explode_tokens,
    select_valid_listings,
    with_bike_ids,
)

ALL_MONTHS = "all"

# 2^13 registers give a standard error of about 1.2 percent.
_HLL_LOG_REGISTERS = 13
# Rank error is at most 1/2000 of a station's ride count.
_QUANTILE_ACCURACY = 2000
# Count error is below 1 percent of a station's ride count.
_TRACKED_DESTINATIONS = 384


def build_monthly_bike_sketches(snapshots_df: DataFrame) -> DataFrame:
    """Count ``sightings`` and build a HyperLogLog ``sketch`` of bikes per ``uid`` and month.

    The month is stored in ``period``. A parked bike is listed again at every fetch, so tokens are
    pre-aggregated and only the distinct ones are parsed and hashed.
    """
    listings_df = select_valid_listings(snapshots_df).withColumn(
        "period", month_key("dt")
    )
    tokens_df = listings_df.select("uid", "period", explode_tokens())
    tokens_df = tokens_df.groupBy("uid", "period", "token").count()
    return (
        with_bike_ids(tokens_df)
        .groupBy("uid", "period")
        .agg(
            F.sum("count").alias("sightings"),
            F.hll_sketch_agg("bike", _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_distinct_bikes(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct ``bikes`` per station from sketches, for each month and `ALL_MONTHS`."""
    all_months_df = sketches_df.groupBy("uid").agg(
        F.lit(ALL_MONTHS).alias("period"),
        F.sum("sightings").alias("sightings"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    distinct_bikes = F.hll_sketch_estimate("sketch").alias("bikes")
    return sketches_df.unionByName(all_months_df).select(
        "uid", "period", "sightings", distinct_bikes
    )


def estimate_duration_percentiles(
    rides_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count ``rides`` and estimate duration percentiles in seconds (e.g. ``p90``) per ``from_uid``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summary_df = rides_df.groupBy("from_uid").agg(
        F.count("*").alias("rides"),
        F.percentile_approx("seconds", quantiles, _QUANTILE_ACCURACY).alias("seconds"),
    )
    percentile_cols = (
        F.col("seconds")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    )
    return summary_df.select("from_uid", "rides", *percentile_cols)


def find_frequent_destinations(
    rides_df: DataFrame, min_share: float = 0.09
) -> DataFrame:
    """Find destinations that account for approximately ``min_share`` or more of a station's rides.

    Uses a frequent-items sketch per origin instead of an exact count per route. The error is below
    1 percent of ``origin_rides``, so the default includes every share of at least 10 percent and
    excludes every share below 8 percent.
    """
    k = math.floor(1 / min_share) + 1
    top_k = F.call_function(
        "approx_top_k", F.col("to_uid"), F.lit(k), F.lit(max(k, _TRACKED_DESTINATIONS))
    )
    origins_df = rides_df.groupBy("from_uid").agg(
        F.count("*").alias("origin_rides"), top_k.alias("top")
    )
    return (
        origins_df.select(
            "from_uid", "origin_rides", F.inline("top").alias("to_uid", "rides")
        )
        .where(F.col("rides") >= F.col("origin_rides") * min_share)
        .select("from_uid", "to_uid", "origin_rides", "rides")
    )
