"""Dense timelines with the location of every bike at every tick.

Both tables inherently scale with ticks times bikes, since they contain all listings plus the gaps
between them. They are intended for inspection, and no other operator depends on them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.bits import has_slot, slot_mask, clear_slots
from dockflow.functions.text import parse_id
from dockflow.functions.wallclock import month_key
from dockflow.operators.numbering import (
    compute_cell_offsets,
    repeat_rows,
    with_lag_and_lead,
    with_running_total,
)
from dockflow.operators.presence import Presence
from dockflow.operators.snapshots import (
    select_bike_lists,
    explode_tokens,
    explode_bikes,
)
from dockflow.parallelism import ROWS_PER_TASK, shuffle_by
from dockflow.schemas import UNDOCKED_UID
from dockflow.storage.scratch import materialize

# Placeholders sort after all bikes, whose IDs have at most 18 digits.
_PLACEHOLDER_RANK = 10**18


def build_token_locations(snapshots_df: DataFrame) -> DataFrame:
    """Return the station of each raw token seen in a month at every fetch of that month.

    No cleaning is applied: invalid tokens, duplicates and the null token of empty stations are all
    kept. ``uid`` is `UNDOCKED_UID` when no known station lists the token.
    """
    presence = Presence(select_bike_lists(snapshots_df))
    listed_df = presence.lists.withColumn("month", month_key("dt")).select(
        "*", explode_tokens()
    )
    unlisted_df = _find_absences(presence, presence.tokens, "token")
    return listed_df.unionByName(unlisted_df, allowMissingColumns=True).select(
        "month",
        "dt",
        "token",
        parse_id("token").alias("bike"),
        F.coalesce("uid", F.lit(UNDOCKED_UID)).alias("uid"),
    )


def build_ordered_positions(presence: Presence) -> DataFrame:
    """Return every bike sighting and absence with its ``seq`` in the month and its ``next_uid``.

    Each month is ordered by bike, time and station, with the placeholders for empty stations last.
    Sorting is local to a *cell*: one block of one bike, or the placeholders of one tick. Duplicate
    rows are collapsed before the sort and restored at the end. Positions are shuffled to their
    cell as slot bitmasks and only then expanded into rows.
    """
    compact_df = materialize(_build_compact_positions(presence))
    num_positions = compact_df.agg(F.sum(F.bit_count("slots"))).first()[0] or 0
    ticks_df = presence.as_lookup(presence.ticks.select("block", "slot", "dt"))
    with_ticks_df = shuffle_by(compact_df, "rank", "cell", size=num_positions).join(
        ticks_df, "block"
    )
    positions_df = with_ticks_df.where(has_slot("slots", "slot")).select(
        "rank", "cell", "dt", "uid", "copies"
    )

    ordered_df = _order_within_cells(positions_df, presence)
    expanded_df = repeat_rows(
        ordered_df.join(_build_timeline_cells(presence), ["rank", "cell"]),
        "copies",
        "copy",
    )
    remaining_copies = F.col("copies") - F.col("copy")
    next_uid = F.when(remaining_copies > 0, F.col("uid")).otherwise(
        F.coalesce("next_uid", "uid_after")
    )
    return expanded_df.withColumn(
        "bike", F.nullif(F.col("rank"), F.lit(_PLACEHOLDER_RANK))
    ).select(
        "month",
        (F.col("offset") + F.col("upto") - remaining_copies).alias("seq"),
        "bike",
        "dt",
        "uid",
        F.when(F.col("bike").isNotNull(), next_uid).alias("next_uid"),
    )


def _build_compact_positions(presence: Presence) -> DataFrame:
    """Encode positions as ``slots`` bitmasks by ``block``, ``rank``, ``cell``, ``uid`` and ``copies``.

    Identical positions may be split across several rows.
    """
    salted_key = ["block", "uid", "lane"]
    distinct_lists_df = (
        _group_lists_by_station(presence)
        .groupBy(*salted_key, "slot", "dt", "bike_numbers")
        .count()
    )
    rank = F.coalesce("bike", F.lit(_PLACEHOLDER_RANK)).alias("rank")
    cell = (
        F.when(F.col("bike").isNotNull(), F.col("block"))
        .otherwise(F.col("dt"))
        .alias("cell")
    )
    listed_df = (
        explode_bikes(distinct_lists_df)
        .groupBy(*salted_key, rank, cell, "slot")
        .agg(F.sum("count").alias("copies"))
        .groupBy(*salted_key, "rank", "cell", "copies")
        .agg(F.bit_or(slot_mask("slot")).alias("slots"))
        .select("block", "rank", "cell", "uid", "copies", "slots")
    )
    blocks_df = presence.as_lookup(presence.blocks)
    unlisted_df = _expand_to_all_blocks(presence, presence.bikes, "bike").join(
        blocks_df, "block"
    )
    return listed_df.union(
        unlisted_df.select(
            "block", "bike", "block", F.lit(UNDOCKED_UID), F.lit(1), _unlisted_slots()
        )
    )


def _group_lists_by_station(presence: Presence) -> DataFrame:
    """Repartition the bike lists by ``block`` and ``uid``, adding the ``slot`` of each tick.

    A station with too many sightings in a block for one task is salted with a ``lane`` column.
    There are fewer of these hot keys than tasks, so they are broadcast.
    """
    station_counts_df = presence.tokens.groupBy("block", "uid").agg(
        F.sum("listings").alias("sightings")
    )
    num_salts = F.ceil(F.col("sightings") / ROWS_PER_TASK).alias("lanes")
    hot_keys_df = F.broadcast(
        materialize(
            station_counts_df.select("block", "uid", num_salts).where("lanes > 1")
        )
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64("dt", "bike_numbers"), "lanes"))
    ticks_df = presence.as_lookup(presence.ticks.select("dt", "block", "slot"))
    bike_lists_df = presence.lists.join(ticks_df, "dt").join(
        hot_keys_df, ["block", "uid"], "left"
    )
    num_sightings = presence.tokens.agg(F.sum("listings")).first()[0] or 0
    return shuffle_by(
        bike_lists_df.withColumn("lane", salt),
        "block",
        "uid",
        "lane",
        size=num_sightings,
    )


def _unlisted_slots() -> Column:
    """Return a bitmask of the block's slots, 1 through ``size``, that are not set in ``listed``."""
    return clear_slots(slot_mask(F.col("size") + 1) - 2, "listed")


def _order_within_cells(positions_df: DataFrame, presence: Presence) -> DataFrame:
    """Add ``upto``, the running total of ``copies``, and ``next_uid`` within each cell.

    Cells for skewed bikes (`Presence.crowded`) and for placeholders grow with the number of
    stations, so they are further bucketed by tick and station range.
    """
    cell_key = ["rank", "cell"]
    order_cols = ["dt", "uid"]

    def add_window_columns(df: DataFrame, *bucket_cols: str) -> DataFrame:
        running_total_df = with_running_total(
            df, "upto", F.col("copies"), cell_key, bucket_cols, order_cols
        )
        return with_lag_and_lead(
            running_total_df, ["uid"], cell_key, bucket_cols, order_cols
        )

    if presence.station_range is None:
        return add_window_columns(positions_df)
    is_skewed = F.col("rank") == _PLACEHOLDER_RANK
    if presence.crowded is not None:
        skewed_keys_df = presence.crowded.select("bike", "block", F.lit(True)).toDF(
            *cell_key, "crowded"
        )
        positions_df = positions_df.join(skewed_keys_df, cell_key, "left")
        is_skewed |= F.col("crowded").isNotNull()
    skewed_df = materialize(
        positions_df.where(is_skewed).withColumn("range", presence.station_range)
    )
    ordered_skewed_df = add_window_columns(skewed_df, "dt", "range").drop("range")
    return add_window_columns(positions_df.where(~is_skewed)).unionByName(
        ordered_skewed_df
    )


def _build_timeline_cells(presence: Presence) -> DataFrame:
    """Compute each cell's ``offset`` within its month from the compacted sightings.

    ``uid_after`` is the first uid in the bike's next cell.
    """
    first_uid = F.min(F.when(has_slot("listed", F.lit(1)), F.col("uid")))
    bike_cells_df = _expand_to_all_blocks(
        presence,
        presence.bikes,
        "bike",
        F.coalesce(F.sum("listings"), F.lit(0)).alias("listings"),
        F.coalesce(first_uid, F.lit(UNDOCKED_UID)).alias("uid"),
    ).join(presence.as_lookup(presence.blocks), "block")
    cell_size = F.col("listings") + F.bit_count(_unlisted_slots())
    placeholders_df = (
        presence.lists.where(F.col("bike_numbers").isNull()).groupBy("dt").count()
    )
    cells_df = bike_cells_df.select("month", "bike", "block", cell_size, "uid").union(
        placeholders_df.select(
            month_key("dt"), F.lit(_PLACEHOLDER_RANK), "dt", "count", F.lit(None)
        )
    )

    bike_window = Window.partitionBy("month", "rank").orderBy("cell")
    cells_df = cells_df.toDF("month", "rank", "cell", "size", "uid")
    window_cols = {
        "upto": F.sum("size").over(bike_window),
        "uid_after": F.lead("uid").over(bike_window),
    }
    cells_df = materialize(cells_df.withColumns(window_cols))
    # Compute bike offsets through two levels of ID range buckets, each with at most 2^20 members.
    bucket_cols = {"high": F.shiftright("rank", 40), "middle": F.shiftright("rank", 20)}
    bike_sizes_df = (
        cells_df.groupBy("month", "rank")
        .agg(F.sum("size").alias("size"))
        .withColumns(bucket_cols)
    )
    with_offsets_df = cells_df.join(
        compute_cell_offsets(bike_sizes_df, ["month"], [*bucket_cols, "rank"]),
        ["month", "rank"],
    )
    cell_offset = F.col("offset") + F.col("upto") - F.col("size")
    return with_offsets_df.select(
        "month", "rank", "cell", cell_offset.alias("offset"), "uid_after"
    )


def _expand_to_all_blocks(
    presence: Presence, listed_df: DataFrame, key_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return a row for each ``token`` or ``bike`` seen in a month and every ``block`` of that month,
    with a bitmask of the slots in which any station ``listed`` it, plus any extra aggregates.
    """
    month_blocks_df = presence.blocks.groupBy("month").agg(
        F.collect_list("block").alias("blocks")
    )
    zero_masks_df = (
        listed_df.select(month_key("block").alias("month"), key_col)
        .distinct()
        .join(presence.as_lookup(month_blocks_df), "month")
        .select(key_col, F.explode("blocks").alias("block"), F.lit(0).alias("listed"))
    )
    combined_df = listed_df.unionByName(zero_masks_df, allowMissingColumns=True)
    return combined_df.groupBy(key_col, "block").agg(
        F.bit_or("listed").alias("listed"), *extra_aggs
    )


def _find_absences(presence: Presence, listed_df: DataFrame, key_col: str) -> DataFrame:
    """Return ``month``, ``key_col``, ``block`` and ``dt`` for each tick where a key is unlisted."""
    key_ticks_df = _expand_to_all_blocks(presence, listed_df, key_col).join(
        presence.as_lookup(presence.ticks), "block"
    )
    return key_ticks_df.where(~has_slot("listed", "slot")).select(
        "month", key_col, "block", "dt"
    )
