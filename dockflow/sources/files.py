"""File listings as DataFrames of paths that tasks can open, including hidden and empty files.

There are two storage backends, or *routes*. `HadoopRoute` works on any store Spark supports, using
Spark's configuration. `DirectRoute` has no limit on file count or size, and is used for the URI
schemes listed in `DIRECT_SCHEMES_SETTING`, such as ``file,hdfs``. The default is ``file``.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dockflow.sources.direct_route import FOLDERS_PER_TASK, DirectRoute
from dockflow.sources.hadoop_route import HadoopRoute
from dockflow.sources.routes import Opener, Route, FileSizeStats
from dockflow.sources.tables import create_local_dataframe
from dockflow.storage.folders import Folder
from dockflow.storage.scratch import materialize

DIRECT_SCHEMES_SETTING = "spark.dockflow.directSchemes"


@dataclass(frozen=True)
class FileScan:
    """Files read through ``route``, with a ``listing`` of ``path``, ``length`` and ``modified``."""

    route: Route
    listing: DataFrame

    @classmethod
    def of(
        cls, spark: SparkSession, folder: str, suffix: str, part: str = ""
    ) -> "FileScan":
        """Recursively list files with ``suffix`` in a folder, or only at its subpath ``part``."""
        route = resolve_route(spark, folder)
        return cls(
            route,
            list_files(
                route, create_local_dataframe(spark, [(part,)], "path string"), suffix
            ),
        )

    def where(self, condition: Column) -> "FileScan":
        """Filter the listing by a condition. Excluded files are never opened."""
        return replace(self, listing=self.listing.where(condition))

    @cached_property
    def sizes(self) -> FileSizeStats:
        """The file count and the total and maximum file sizes."""
        aggs = F.count("*"), F.sum("length"), F.max("length")
        return FileSizeStats(*(value or 0 for value in self.listing.agg(*aggs).first()))

    def for_tasks(self) -> tuple[DataFrame, Opener]:
        """Return the listing in partitions balanced by file size, and an opener for its rows."""
        return self.route.for_tasks(self.listing, self.sizes), self.route.opener()


def resolve_route(spark: SparkSession, folder: str) -> Route:
    """Select the route for a folder based on its URI scheme and the session configuration."""
    root = Folder(spark, folder).uri
    direct_schemes = (
        spark.conf.get(DIRECT_SCHEMES_SETTING, "file").replace(",", " ").split()
    )
    return (DirectRoute if root.partition(":")[0] in direct_schemes else HadoopRoute)(
        spark, root
    )


def list_files(
    route: Route,
    paths: DataFrame,
    suffix: str,
    recursive: bool = True,
    fold: Callable[[DataFrame], DataFrame] = lambda entries: entries,
) -> DataFrame:
    """List the files under each ``path`` in ``paths``, materialized as a stable snapshot.

    Args:
        fold: Aggregates each batch of the listing before it is materialized. It must preserve
            ``path`` and the null ``length`` of folders that have not been listed yet.
    """
    listings = []
    pending = [paths]
    is_folder = F.col("length").isNull()
    while pending:
        for batch in route.entries(pending.pop(), suffix, recursive):
            metrics = Observation()
            entries = materialize(
                fold(batch).observe(metrics, F.count_if(is_folder).alias("n"))
            )
            listings.append(entries.where(~is_folder))
            if num_folders := metrics.get["n"]:
                pending.append(
                    repartition_folders(entries.where(is_folder), num_folders)
                )
    return reduce(DataFrame.union, listings)


def repartition_folders(folders: DataFrame, num_folders: int) -> DataFrame:
    """Select ``path`` and repartition for parallel listing. ``num_folders`` may be an estimate."""
    cores = folders.sparkSession.sparkContext.defaultParallelism
    return folders.select("path").repartition(
        max(min(num_folders, cores), 1) + num_folders // FOLDERS_PER_TASK
    )


def restore_files(files: DataFrame, folder: str) -> None:
    """Write rows of ``path`` and ``content`` as files under a folder.

    Each file is renamed to its final path only once complete, so task retries are safe and a stream
    watching the folder never sees a partial file. Paths must be unique.
    """
    Folder(files.sparkSession, folder).create()
    resolve_route(files.sparkSession, folder).write(files)
