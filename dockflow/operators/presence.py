"""A bitmap index of which station listed which bike at which tick.

A *tick* is a distinct fetch time. Tracking bikes across ticks is the most expensive step in the
library, as there is a sighting for every docked bike at every tick, and nearly all of them show no
change. The ticks of a month are therefore split into *blocks* of up to 60, each tick gets a *slot*
in its block, and all sightings of one bike at one station in one block are packed into a single
bigint bitmask before the shuffle. This also deduplicates repeated rows.

Each block overlaps its neighbours by the preceding tick (slot 0) and the following tick (the slot
after its last). Every transition between consecutive ticks can thus be evaluated within one block,
and no task needs more than one block of any bike or station, however often it is listed.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData, Observation, Window
from pyspark.sql import functions as F

from dockflow.functions.bits import slot_mask
from dockflow.functions.text import parse_id
from dockflow.functions.wallclock import floor_hour, month_key
from dockflow.operators import numbering
from dockflow.operators.snapshots import explode_tokens, select_valid_listings
from dockflow.storage.scratch import checkpoint, materialize

TICKS_PER_BLOCK = 60

# The tick count scales with time, not with network size. This limit covers over seven years of
# ten-minute fetches, or about 20 MB of slots; above it, a shuffle join is used instead.
MAX_BROADCAST_BLOCKS = 6500

_WITNESSES_OF_A_CROWD = 64


class Presence:
    """Bike lists, their tick blocks, and the sightings aggregated into per-block bitmasks.

    The lists are scanned twice, regardless of later queries: eagerly to find the ticks, and on
    first access to `tokens` to aggregate the sightings.

    Attributes:
        lists: ``uid``, ``dt`` and ``bike_numbers`` as text.
        blocks: ``month``, ``block`` (its first tick), ``size`` (its number of ticks) and
            ``times`` (the tick of every slot, null where there is no adjacent tick).
    """

    # The key columns of the batch that a block belongs to.
    batch: tuple[str, ...] = ("month",)

    def __init__(self, lists: DataFrame, across_months: bool = False) -> None:
        self.lists = lists
        self.blocks = checkpoint(self._cut_blocks(across_months))
        self._folding = Observation()
        self._broadcast = self.blocks.count() <= MAX_BROADCAST_BLOCKS

    @classmethod
    def of(cls, snapshots: DataFrame, across_months: bool = False) -> "Presence":
        """Index the station listings. Months are independent unless ``across_months`` is set."""
        return cls(select_valid_listings(snapshots), across_months)

    def as_lookup(self, table: DataFrame) -> DataFrame:
        """Broadcast a lookup table with at most one row per slot, if it is small enough."""
        return F.broadcast(table) if self._broadcast else table

    @cached_property
    def slots(self) -> DataFrame:
        """``month``, ``block``, ``slot`` and ``dt`` of each block's ``own`` and overlap ticks."""
        slots = self.blocks.select("*", F.posexplode("times").alias("slot", "dt"))
        is_own_tick = F.expr("slot BETWEEN 1 AND size").alias("own")
        return slots.where("dt IS NOT NULL").select(
            *self.batch, "block", "slot", "dt", is_own_tick
        )

    @cached_property
    def ticks(self) -> DataFrame:
        """``month``, ``block``, ``slot`` and ``dt`` of every tick, excluding the overlap slots."""
        return self.slots.where("own").drop("own")

    @cached_property
    def tokens(self) -> DataFrame:
        """One row per ``block``, ``uid`` and raw ``token``, with the parsed ``bike`` (if valid),
        the ``listed`` slot bitmask, and the number of ``listings`` at the block's own ticks.

        Identical lists are aggregated first, which collapses duplicate rows and idle stations. The
        remaining lists are co-located by block and station before exploding, so that the far more
        numerous tokens are aggregated within a task. The rebalance hint splits skewed stations.
        """
        distinct_lists = self._equal_lists().agg(
            F.bit_or(slot_mask("slot")).alias("listed"),
            F.count_if("own").alias("listings"),
        )
        token_masks = (
            distinct_lists.hint("rebalance", "block", "uid")
            .select("block", "uid", "listed", "listings", explode_tokens())
            .groupBy("block", "uid", "token")
            .agg(
                F.bit_or("listed").alias("listed"), F.sum("listings").alias("listings")
            )
        )
        token_masks = token_masks.observe(
            self._folding, F.approx_count_distinct("uid").alias("stations")
        )
        return materialize(token_masks.withColumn("bike", parse_id("token")))

    @cached_property
    def bikes(self) -> DataFrame:
        """The `tokens` that parse as bike ids. An id written in two formats has a row for each."""
        return self.tokens.where("bike IS NOT NULL")

    @cached_property
    def observed_slots(self) -> DataFrame:
        """Per ``block`` and ``uid``, a bitmask of the ``slots`` where the station was observed."""
        return self.tokens.groupBy("block", "uid").agg(
            F.bit_or("listed").alias("slots")
        )

    @cached_property
    def station_range(self) -> Column | None:
        """The range bucket of each ``uid``, or None if all stations fit in one task."""
        tokens = self.tokens
        fits_one_task = self._folding.get["stations"] <= numbering.IDS_PER_RANGE
        return None if fits_one_task else numbering.id_range_bucket(tokens, "uid")

    @cached_property
    def crowded(self) -> DataFrame | None:
        """Hot ``block`` and ``bike`` keys, listed by over `IDS_PER_RANGE` stations, or None if none.

        A placeholder id such as 0 can appear in most lists. Hot keys only affect the execution
        strategy, not the result, so they are estimated from a sample of the stations.
        """
        if self.station_range is None:
            return None
        sample_stride = max(numbering.IDS_PER_RANGE // _WITNESSES_OF_A_CROWD, 1)
        sample_counts = (
            self.bikes.where(F.xxhash64("uid") % sample_stride == 0)
            .groupBy("block", "bike")
            .count()
        )
        hot_keys = materialize(
            sample_counts.where(
                F.col("count") * sample_stride > numbering.IDS_PER_RANGE
            )
        )
        return None if hot_keys.isEmpty() else hot_keys.drop("count")

    def hours_with(self, slot_masks: DataFrame, *keep: str) -> DataFrame:
        """Expand ``block``, ``uid`` and a ``slots`` bitmask into ``uid`` and matching hours ``dt``."""
        hours = self.ticks.groupBy("block", *keep, floor_hour("dt").alias("dt"))
        hours = hours.agg(F.bit_or(slot_mask("slot")).alias("in_hour"))
        matches = slot_masks.join(self.as_lookup(hours), "block").where(
            "slots & in_hour <> 0"
        )
        return matches.select("uid", "dt", *keep)

    def _cut_blocks(self, across_months: bool) -> DataFrame:
        ticks = self.lists.select("dt").distinct().withColumn("month", month_key("dt"))
        # Across months the window is unpartitioned, but it only sorts blocks (about 900 per year).
        return split_into_blocks(ticks, self.batch, () if across_months else self.batch)

    def _equal_lists(self) -> GroupedData:
        slotted_lists = self.lists.join(self.as_lookup(self.slots), "dt")
        return slotted_lists.groupBy("block", "uid", "bike_numbers")


def split_into_blocks(
    ticks: DataFrame, group_keys: Sequence[str], overlap_keys: Sequence[str]
) -> DataFrame:
    """Split ticks into blocks per ``group_keys``. Adjacent blocks overlap within ``overlap_keys``."""
    position = F.row_number().over(Window.partitionBy(*group_keys).orderBy("dt")) - 1
    blocks = (
        ticks.withColumn("number", F.floor(position / TICKS_PER_BLOCK))
        .groupBy(*group_keys, "number")
        .agg(
            F.min("dt").alias("block"), F.sort_array(F.collect_list("dt")).alias("own")
        )
    )
    block_window = Window.partitionBy(*overlap_keys).orderBy("block")
    previous_tick = F.lag(F.element_at("own", -1)).over(block_window)
    next_tick = F.lead("block").over(block_window)
    times = F.concat(F.array(previous_tick), "own", F.array(next_tick))
    return blocks.select(
        *group_keys, "block", F.size("own").alias("size"), times.alias("times")
    )
