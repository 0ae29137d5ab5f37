"""Station dimension operators: latest records, version history and observation gaps.

Each operator deduplicates to one row per station and fetch and then processes each month
separately, so only the remaining rows are sorted over a station's full history.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.wallclock import gap_exceeds, month_key, seconds_between
from dockflow.operators.numbering import compute_cell_offsets
from dockflow.schemas import FREE_FLOATING_PLACE_TYPE, UNDOCKED_UID
from dockflow.storage.scratch import materialize

RECORD_COLUMNS = ("lat", "lng", "name", "number", "place_type")


def filter_located_stations(snapshots_df: DataFrame) -> DataFrame:
    """Keep rows with a uid and coordinates other than (0, 0), excluding free-floating bikes."""
    has_zero_coordinates = (F.col("lat") == 0) & (F.col("lng") == 0)
    is_free_floating = F.col("place_type").eqNullSafe(FREE_FLOATING_PLACE_TYPE)
    has_required_fields = (
        F.col("uid").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
    )
    return snapshots_df.where(
        has_required_fields & ~has_zero_coordinates & ~is_free_floating
    )


def get_docking_station_ids(snapshots_df: DataFrame) -> DataFrame:
    """Return each station ``uid`` that was never listed as a free-floating bike."""
    ever_free_floating = F.some(
        F.col("place_type").eqNullSafe(FREE_FLOATING_PLACE_TYPE)
    )
    uids_df = (
        snapshots_df.where(F.col("uid") != UNDOCKED_UID)
        .groupBy("uid")
        .agg(ever_free_floating.alias("loose"))
    )
    return uids_df.where(~F.col("loose")).select("uid")


def get_latest_station_records(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest record for each station, in the schema that `newest_records` merges."""
    valid_df = snapshots_df.where(F.col("uid").isNotNull())
    return newest_records(
        valid_df.withColumns({"first_seen": F.col("dt"), "last_seen": F.col("dt")})
    )


def newest_records(records: DataFrame) -> DataFrame:
    """Deduplicate records by ``uid``, keeping the latest by fetch time rather than load time.

    The merge is idempotent and order-independent, so loads can be applied in any order.
    """
    latest_record = F.max(F.struct("last_seen", "loaded_at", *RECORD_COLUMNS)).alias(
        "newest"
    )
    latest_df = records.groupBy("uid").agg(
        latest_record, F.min("first_seen").alias("first_seen")
    )
    attribute_cols = (f"newest.{name}" for name in RECORD_COLUMNS)
    return latest_df.select(
        "uid", *attribute_cols, "first_seen", "newest.last_seen", "newest.loaded_at"
    )


def build_version_history(snapshots_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name and position, based on fetch time."""
    last_loaded_state = F.max(F.struct("loaded_at", "lat", "lng", "name")).dropFields(
        "loaded_at"
    )
    named_stations_df = filter_located_stations(snapshots_df).where(
        F.col("name").isNotNull()
    )
    states_df = named_stations_df.groupBy("uid", "dt").agg(
        last_loaded_state.alias("state")
    )
    station_window = Window.partitionBy("uid").orderBy("dt")
    for window in (
        Window.partitionBy("uid", month_key("dt")).orderBy("dt"),
        station_window,
    ):
        has_changed = ~F.col("state").eqNullSafe(F.lag("state").over(window))
        states_df = states_df.withColumn("changed", has_changed).where("changed")
    return states_df.select(
        "uid",
        F.row_number().over(station_window).alias("version"),
        "state.name",
        "state.lat",
        "state.lng",
        F.col("dt").alias("valid_from"),
        F.lead("dt").over(station_window).alias("valid_to"),
    )


def find_observation_gaps(
    snapshots_df: DataFrame, threshold: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Find the intervals longer than ``threshold`` in which a station was not listed.

    ``missed_fetches`` counts the fetches during the gap. Zero indicates a crawler outage;
    otherwise the station was missing from the feed.
    """
    observations_df = (
        snapshots_df.where(F.col("uid").isNotNull()).select("uid", "dt").distinct()
    )
    station_month_window = Window.partitionBy("uid", month_key("dt")).orderBy("dt")
    intervals_df = observations_df.withColumns(
        {
            "before": F.lag("dt").over(station_month_window),
            "after": F.lead("dt").over(station_month_window),
        }
    )
    is_month_boundary = F.col("before").isNull() | F.col("after").isNull()
    next_seen = F.coalesce(
        "after", F.lead("dt").over(Window.partitionBy("uid").orderBy("dt"))
    )
    gaps_df = (
        intervals_df.where(is_month_boundary | gap_exceeds("dt", "after", threshold))
        .select("uid", F.col("dt").alias("last_seen"), next_seen.alias("next_seen"))
        .where(gap_exceeds("last_seen", "next_seen", threshold))
    )

    fetches_df = materialize(snapshots_df.select("dt").distinct())
    fetches_df = fetches_df.withColumns({"month": month_key("dt"), "size": F.lit(1)})
    fetch_offsets_df = compute_cell_offsets(fetches_df, [], ["month", "dt"]).select(
        "dt", "offset"
    )
    return (
        gaps_df.join(fetch_offsets_df.toDF("last_seen", "last_fetch"), "last_seen")
        .join(fetch_offsets_df.toDF("next_seen", "next_fetch"), "next_seen")
        .select(
            "uid",
            "last_seen",
            "next_seen",
            seconds_between("last_seen", "next_seen").alias("seconds"),
            (F.col("next_fetch") - F.col("last_fetch") - 1).alias("missed_fetches"),
        )
    )
