"""Fleet metrics: size, utilization, double-listed bikes and each bike's last sighting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import explode_rows
from dockflow.functions.text import parse_id, split_tokens
from dockflow.functions.wallclock import month_key
from dockflow.operators.presence import Presence
from dockflow.operators.snapshots import (
    explode_tokens,
    select_valid_listings,
    with_bike_ids,
)
from dockflow.operators.spells import build_docking_spells


def find_double_listings(presence: Presence) -> DataFrame:
    """Return each ``bike`` and ``dt`` listed by several stations, with their count and uids.

    If some bikes are hot keys, the uids are first sorted and concatenated per station range. The
    final merge still runs in one task per key, because the result holds them in a single value.
    """

    def aggregate_stations(listings: DataFrame, *extra_keys: Column) -> DataFrame:
        uids = F.array_join(
            F.sort_array(F.collect_list(F.struct("uid", "uids")))["uids"], ","
        )
        return listings.groupBy("bike", "dt", *extra_keys).agg(
            F.min("uid").alias("uid"),
            F.sum("stations").alias("stations"),
            uids.alias("uids"),
        )

    initial_columns = {
        "dt": F.col("first_dt"),
        "stations": F.lit(1),
        "uids": F.col("uid").cast("string"),
    }
    listings = (
        build_docking_spells(presence).where("contested").withColumns(initial_columns)
    )
    if presence.crowded is not None:
        listings = aggregate_stations(listings, presence.station_range)
    return aggregate_stations(listings).select(
        "bike", "dt", F.col("stations").cast("int"), "uids"
    )


def count_fleet_by_tick(presence: Presence) -> DataFrame:
    """Count the monthly ``fleet`` and the ``docked``, ``undocked`` and ``under_way`` bikes per tick.

    A bike is under way if it is undocked between its first and last sighting of the month. Each
    spell and each bike's service period emits +1 at its start and -1 after its end, so the running
    totals need only one row per tick.
    """
    spells = build_docking_spells(presence).where("lowest")
    bike_window = Window.partitionBy("month", "bike").orderBy("first_dt")
    spells = spells.withColumns(
        {
            "enters": F.lag("first_dt").over(bike_window).isNull().cast("int"),
            "retires": F.lead("first_dt").over(bike_window).isNull().cast("int"),
        }
    )
    one, zero = F.lit(1), F.lit(0)
    delta_rows = explode_rows(
        {"dt": "first_dt", "docked": one, "entered": "enters", "retired": zero},
        {"dt": "next_tick", "docked": -one, "entered": zero, "retired": "retires"},
    )
    tick_deltas = (
        spells.select(delta_rows)
        .where(F.col("dt").isNotNull())
        .unionByName(presence.ticks.select("dt"), allowMissingColumns=True)
        .groupBy("dt")
        .agg(*(F.sum(name).alias(name) for name in ("docked", "entered", "retired")))
        .fillna(0)
    )
    month_window = Window.partitionBy(month_key("dt"))
    fleet = F.sum("entered").over(month_window)
    docked = F.sum("docked").over(month_window.orderBy("dt"))
    in_service = F.sum(F.col("entered") - F.col("retired")).over(
        month_window.orderBy("dt")
    )
    return tick_deltas.select(
        "dt",
        fleet.alias("fleet"),
        docked.alias("docked"),
        (fleet - docked).alias("undocked"),
        (in_service - docked).alias("under_way"),
    )


def count_distinct_keys_by_month(snapshots: DataFrame) -> DataFrame:
    """Count the distinct ticks, bikes and stations, and the new bikes and stations, per month.

    Each row's timestamp and station are prepended to its tokens, so one scan covers all three.
    """
    tick_kind, station_kind, bike_kind = range(3)
    prefix_keys = F.array(F.col("dt").cast("string"), F.col("uid").cast("string"))
    exploded_keys = F.posexplode(F.concat(prefix_keys, split_tokens("bike_numbers")))
    kind = F.col("kind")
    normalized_key = F.when(
        kind == bike_kind, parse_id("col").cast("string")
    ).otherwise(F.col("col"))
    key_window = Window.partitionBy("kind", "key").orderBy("month")
    monthly_keys = (
        select_valid_listings(snapshots)
        .withColumn("month", month_key("dt"))
        .select("month", exploded_keys)
        .select("month", F.least("pos", F.lit(bike_kind)).alias("kind"), "col")
        .distinct()
        .select("month", "kind", normalized_key.alias("key"))
        .withColumn("before", F.lag("month").over(key_window))
        .where(~F.col("before").eqNullSafe(F.col("month")))
        .withColumn("new", F.col("before").isNull())
    )
    count_conditions = {
        "ticks": kind == tick_kind,
        "bikes": kind == bike_kind,
        "stations": kind == station_kind,
        "new_bikes": (kind == bike_kind) & F.col("new"),
        "new_stations": (kind == station_kind) & F.col("new"),
    }
    return monthly_keys.groupBy("month").agg(
        *(
            F.count(F.when(condition, F.col("key"))).alias(name)
            for name, condition in count_conditions.items()
        )
    )


def get_last_sightings(snapshots: DataFrame) -> DataFrame:
    """Return ``bike``, ``uid``, ``first_seen`` and ``last_seen`` for each station listing a bike,
    as input for `combine_last_sightings`. Tokens are deduplicated before they are parsed.
    """
    spans = (
        select_valid_listings(snapshots)
        .select("uid", "dt", explode_tokens())
        .groupBy("token", "uid")
        .agg(F.min("dt").alias("first_seen"), F.max("dt").alias("last_seen"))
    )
    return with_bike_ids(spans).select("bike", "uid", "first_seen", "last_seen")


def combine_last_sightings(spans: DataFrame) -> DataFrame:
    """Return each bike's first and last sighting and its last station (lowest uid on a tie)."""
    latest_then_lowest = F.struct("last_seen", F.bitwise_not("uid"))
    return spans.groupBy("bike").agg(
        F.max_by("uid", latest_then_lowest).alias("uid"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
