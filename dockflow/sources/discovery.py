"""Incremental file discovery that avoids comparing every file name on each poll.

Files are grouped by folder and month. A *file group* is keyed by its common path prefix, such as
``sector0003/201906``, and its *fingerprint* is a hash of its file paths. Each poll aggregates the
paths into fingerprints within the listing tasks. Individual files are listed only for groups whose
fingerprint differs from the stored one.

Modification times are not used, so late-arriving files are found regardless of their timestamps.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.text import file_month
from dockflow.sources.files import resolve_route, repartition_folders, list_files
from dockflow.sources.tables import create_local_dataframe
from dockflow.storage.table import StoredTable


class FolderWatcher:
    """Watches ``source`` for files with a given suffix, storing fingerprints at ``state``."""

    def __init__(
        self, spark: SparkSession, source: str, suffix: str, state: str
    ) -> None:
        self.route = resolve_route(spark, source)
        self._suffix = suffix
        self._known = StoredTable(spark, state, file_month("path"))

    def changed_files(self) -> DataFrame | None:
        """List all files in changed groups, including old files, or return None if none changed.

        The first poll always returns a listing, even if it is empty.
        """
        root_df = create_local_dataframe(self.route.spark, [("",)], "path string")
        partials = list_files(
            self.route, root_df, self._suffix, fold=_summarize_file_groups
        )
        groups = partials.groupBy("path").agg(
            F.bit_xor("fingerprint").alias("fingerprint")
        )
        is_first_poll = not self._known.exists()
        if not is_first_poll:
            groups = groups.join(
                self._known.read(), ["path", "fingerprint"], "left_anti"
            )
        if not (num_changed := groups.count()) and not is_first_poll:
            return None

        folders = groups.select(
            F.regexp_replace("path", r"/?[^/]*\z", "").alias("path")
        )
        files = list_files(
            self.route,
            repartition_folders(folders.distinct(), num_changed),
            self._suffix,
            False,
        )
        changed_keys = groups.select(F.col("path").alias("shelf"))
        return files.join(
            changed_keys, _file_group_key() == F.col("shelf"), "left_semi"
        )

    def remember(self, files: DataFrame) -> None:
        """Upsert the fingerprints of a `changed_files` result. Call after processing its files."""
        groups = _summarize_file_groups(files).select("path", "fingerprint")
        months = self._known.partitions_of(groups)
        if self._known.exists():
            groups = groups.union(
                self._known.read(months).join(groups, "path", "left_anti")
            )
        self._known.replace(groups, months)


def _file_group_key() -> Column:
    return F.concat(F.regexp_replace("path", r"[^/]*\z", ""), file_month("path"))


def _summarize_file_groups(entries: DataFrame) -> DataFrame:
    """Aggregate a listing to one row per file group. Unlisted folders keep their own rows."""
    is_folder = F.col("length").isNull()
    group_key = F.when(is_folder, F.col("path")).otherwise(_file_group_key())
    aggs = F.sum("length").alias("length"), F.bit_xor(F.xxhash64("path")).alias(
        "fingerprint"
    )
    return entries.groupBy(group_key.alias("path"), is_folder.alias("is_folder")).agg(
        *aggs
    )
