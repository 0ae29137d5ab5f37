"""An incremental suffix index based on the logarithmic method (Bentley and Saxe, 1980).

The index consists of levels of geometrically decreasing size. Each new batch gets its own suffix
arrays and is merge-scanned against every level. It then becomes a level itself, and levels of
similar size are compacted, so a suffix is rewritten only a logarithmic number of times.

All levels are sharded identically by a hash of the suffix prefix (``head``), with one sorted file
per shard. Scans and compactions are therefore merge joins of two files, and only the new batch is
ever shuffled. Suffixes with the same prefix are already recorded as matches, so they are stored as
a single row with a count and a hot prefix cannot skew a shard.
"""

import json
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.documents import select_text_bytes
from dockflow.llm.staging import read_sharded, stage, write_sharded, write_staged
from dockflow.llm.substrings.sampling import HEAD_BYTES, SUFFIX_SCHEMA, sample_suffixes
from dockflow.llm.substrings.units import TextUnit
from dockflow.storage.folders import Folder, glob_literal

DEFAULT_WINDOW_BYTES = 400

# Two levels are merged unless the older one is more than this many times larger.
_GROWTH_FACTOR = 1.5

# Columns stored per prefix besides ``count``. They describe a real suffix only when ``count`` is 1.
_SUFFIX_DETAIL_COLUMNS = ("digest", "doc_id", "text_hash", "start", "length", "lead")


class IndexLevel(NamedTuple):
    """A sharded table of ``size`` distinct prefixes."""

    path: str
    size: int


@dataclass(frozen=True)
class SuffixIndex:
    """Immutable index metadata that references the underlying tables.

    Adding a batch never modifies an existing table, so the index stays valid if the job fails.
    Adding the same batch twice does not change the results, so a failed job is safe to retry.

    Attributes:
        shards: The number of sorted files per level, and therefore of tasks per scan.
        window: The minimum length of the repeats to find.
        unit: The `TextUnit` of ``window``. Whitespace is ignored when the unit is words.
        levels: The index levels, largest first.
        matches: One table per batch, holding the new and existing suffixes found to share a prefix.
        folder: Where the index is persisted for later jobs; see `kept_at`. If unset, its tables are
            staged as intermediate results in the shared folder.
    """

    shards: int
    window: int = DEFAULT_WINDOW_BYTES
    unit: int = TextUnit.BYTE
    levels: tuple[IndexLevel, ...] = ()
    matches: tuple[str, ...] = ()
    folder: str | None = None

    def __post_init__(self) -> None:
        min_window = HEAD_BYTES // self.unit
        max_window = (1 << 16) // self.unit
        if not min_window <= self.window <= max_window:
            raise ValueError(f"window must be between {min_window} and {max_window}")

    @classmethod
    def kept_at(
        cls, spark: SparkSession, folder: str, shards: int, **settings: int
    ) -> "SuffixIndex":
        """Load the index in ``folder`` as of its last committed batch, or start an empty one."""
        index_dir, num_batches = Folder(spark, folder), 0
        empty_index = cls(shards, folder=index_dir.uri, **settings)
        while index_dir.has(_state_file_path(num_batches + 1)):
            num_batches += 1
        if num_batches == 0:
            return empty_index
        stored = cls(**json.loads(index_dir.read_text(_state_file_path(num_batches))))
        if (stored.shards, stored.window, stored.unit) != (
            shards,
            empty_index.window,
            empty_index.unit,
        ):
            layout = (
                f"shards={stored.shards}, window={stored.window} and unit={stored.unit}"
            )
            raise ValueError(f"{folder} has {layout}")
        levels = tuple(map(IndexLevel._make, stored.levels))
        return replace(empty_index, levels=levels, matches=tuple(stored.matches))

    def add(self, docs: DataFrame, batches: int = 1) -> "SuffixIndex":
        """Return a new index that includes ``docs``, added in batches by hash of the document id.

        The new documents are read once. Previously indexed texts are not read.
        """
        if batches < 1:
            raise ValueError("batches must be at least 1")
        suffixes = stage(
            sample_suffixes(select_text_bytes(docs), self.window * self.unit, self.unit)
        )
        batch_id_col = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
        suffix_batches = (
            suffixes.where(batch_id_col == batch_id) for batch_id in range(batches)
        )
        return reduce(SuffixIndex._with_batch, suffix_batches, self)

    def _with_batch(self, suffixes: DataFrame) -> "SuffixIndex":
        spark = suffixes.sparkSession
        detail_aggs = (F.min(name).alias(name) for name in _SUFFIX_DETAIL_COLUMNS)
        new_level = self._write(
            suffixes.groupBy("head").agg(*detail_aggs, F.count("*").alias("count"))
        )

        # Joining on the hash shuffles both sides, which lets Spark split a skewed prefix.
        join_key = F.xxhash64("head").alias("key")
        duplicate_keys = (
            self._read(spark, new_level).where("count > 1").select(join_key)
        )
        batch_matches = (
            suffixes.select("*", join_key)
            .join(duplicate_keys, "key", "left_semi")
            .drop("key")
        )
        level_matches = (
            self.merge_scan(spark, new_level, level) for level in self.levels
        )
        matches_path = write_staged(
            reduce(DataFrame.unionByName, level_matches, batch_matches), self.folder
        )

        levels = list(self.levels)
        while levels and levels[-1].size <= _GROWTH_FACTOR * new_level.size:
            new_level = self._merge(spark, new_level, levels.pop())
        updated_index = replace(
            self, levels=(*levels, new_level), matches=(*self.matches, matches_path)
        )
        if self.folder:
            state = json.dumps(asdict(updated_index))
            Folder(spark, self.folder).publish_text(
                _state_file_path(len(updated_index.matches)), state
            )
        return updated_index

    def matching_suffixes(self, spark: SparkSession) -> DataFrame:
        """Return the distinct suffixes that share a prefix. Requires at least one indexed batch."""
        return (
            spark.read.schema(SUFFIX_SCHEMA)
            .parquet(*map(glob_literal, self.matches))
            .distinct()
        )

    def merge_scan(
        self, spark: SparkSession, new_level: IndexLevel, old_level: IndexLevel
    ) -> DataFrame:
        """Return the suffixes whose prefix is unique in their level but also found in the other."""
        sides = F.array(*(F.struct(f"{side}.*") for side in ("new", "old")))
        matched = self._side_by_side(spark, new_level, old_level, "inner").select(
            F.inline(sides)
        )
        return matched.where("count = 1").drop("count")

    def _merge(
        self, spark: SparkSession, new_level: IndexLevel, old_level: IndexLevel
    ) -> IndexLevel:
        coalesced_cols = (
            F.coalesce(f"new.{name}", f"old.{name}").alias(name)
            for name in ("head", *_SUFFIX_DETAIL_COLUMNS)
        )
        total_count = (F.zeroifnull("new.count") + F.zeroifnull("old.count")).alias(
            "count"
        )
        merged = self._side_by_side(spark, new_level, old_level, "full").select(
            *coalesced_cols, total_count
        )
        return self._write(merged, placed=True)

    def _side_by_side(
        self,
        spark: SparkSession,
        new_level: IndexLevel,
        old_level: IndexLevel,
        how: str,
    ) -> DataFrame:
        old_df = self._read(spark, old_level).hint("merge").alias("old")
        return (
            self._read(spark, new_level)
            .alias("new")
            .join(old_df, F.expr("new.head = old.head"), how)
        )

    def _read(self, spark: SparkSession, level: IndexLevel) -> DataFrame:
        schema = f"{SUFFIX_SCHEMA}, count long"
        return read_sharded(spark, level.path, schema, ["head"], self.shards)

    def _write(self, level_df: DataFrame, placed: bool = False) -> IndexLevel:
        path = write_sharded(level_df, ["head"], self.shards, self.folder, placed)
        return IndexLevel(
            path, self._read(level_df.sparkSession, IndexLevel(path, 0)).count()
        )


def _state_file_path(num_batches: int) -> str:
    return f"batches/{num_batches}.json"
