"""Parses pages and archives as they arrive, appending snapshots and errors partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.text import file_month
from dockflow.operators.pages import (
    STAGE_OK,
    extract_page_errors,
    extract_page_snapshots,
    validate_pages,
)
from dockflow.plans.ingest import (
    MonthlyBatches,
    extract_archive_errors,
    extract_archive_snapshots,
    parse_members,
)
from dockflow.settings import FeedConfig
from dockflow.sources.archives import ARCHIVE_SUFFIX, unzip_files
from dockflow.sources.discovery import FolderWatcher
from dockflow.sources.files import FileScan
from dockflow.storage.scratch import cached
from dockflow.storage.table import StoredTable
from dockflow.streaming.job import MicroBatch, StreamJob


class PageIngest(StreamJob):
    """Ingests a stream of crawled pages. Invalid pages go to ``errors`` without failing the query."""

    def __init__(
        self, spark: SparkSession, folder: str, feed_config: FeedConfig = FeedConfig()
    ) -> None:
        super().__init__(spark, folder)
        self.feed = feed_config
        month = F.col("batch_month")
        self.snapshots = StoredTable(
            spark, f"{folder}/snapshots", month, rebalance=False
        )
        self.errors = StoredTable(spark, f"{folder}/errors", month)

    def process(self, batch: MicroBatch) -> None:
        keep_cols = ["page_id", "batch_month"]
        with cached(
            validate_pages(batch.rows.select(*keep_cols, "fname", "html"), self.feed)
        ) as pages_df:
            batch.append(extract_page_snapshots(pages_df, keep_cols), self.snapshots)
            batch.append(extract_page_errors(pages_df, keep_cols), self.errors)

    def result(self) -> DataFrame:
        """Return the snapshots, keyed by ``page_id`` and ``position``."""
        snapshots_df = self.snapshots.read()
        key_cols = ["page_id", "position"]
        return snapshots_df.select(*key_cols, *snapshots_df.drop(*key_cols).columns)


class ArchiveIngest(StreamJob):
    """Watches the crawler's folder and ingests each archive exactly once.

    The output has the same layout as the batch ingest, plus a ``ledger`` of ingested archives, and
    must not be written by other jobs. An archive must get its ``.zip`` name only once it is complete.

    Spark's file source would list the folder on the driver and track every file name there.
    Instead, a `FolderWatcher` detects which folders and months have changed, and only their archives
    are looked up in the matching ledger partitions. A poll that finds no changes skips the ledger.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: str,
        feed_config: FeedConfig = FeedConfig(),
    ) -> None:
        super().__init__(spark, folder)
        self.source = source
        self.feed = feed_config
        self.batches = MonthlyBatches(spark, folder)
        self.ledger = StoredTable(spark, f"{folder}/ledger", F.col("month"))
        self._arrivals = StoredTable(spark, f"{folder}/arrivals")
        self._watch = FolderWatcher(
            spark, source, ARCHIVE_SUFFIX, f"{folder}/fingerprints"
        )

    def polls(self) -> DataFrame:
        """Return the stream to pass to `start`. Each micro-batch polls the folder once."""
        return (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )

    def process(self, batch: MicroBatch) -> None:
        # Persist the file list so that a retried batch sees the same files.
        if batch.is_new_to(self._arrivals):
            if (changed_files_df := self._watch.changed_files()) is None:
                return
            self._arrivals.replace(
                self._marked_if_new(changed_files_df), notes=batch.stamp
            )
        changed_files_df = self._arrivals.read()
        members_df = unzip_files(
            FileScan(self._watch.route, changed_files_df.where("is_new"))
        )
        pages_df = parse_members(members_df, self.feed)
        batch.append(extract_archive_snapshots(pages_df), self.batches.snapshots)
        batch.append(extract_archive_errors(pages_df), self.batches.errors)
        batch.append(_build_ledger_entries(pages_df), self.ledger)
        self._watch.remember(changed_files_df)

    def result(self) -> DataFrame:
        """Return each ingested archive's ``path``, ``month``, ``snapshot_rows`` and ``error_rows``."""
        return self.ledger.read()

    def _marked_if_new(self, files_df: DataFrame) -> DataFrame:
        if not self.ledger.exists():
            return files_df.withColumn("is_new", F.lit(True))
        months = self.ledger.partitions_of(
            files_df.withColumn("month", file_month("path"))
        )
        ingested_df = self.ledger.read(months).select(
            "path", F.lit(False).alias("is_new")
        )
        return files_df.join(ingested_df, "path", "left").fillna({"is_new": True})


def _build_ledger_entries(pages_df: DataFrame) -> DataFrame:
    return pages_df.groupBy(F.col("archive").alias("path"), "month").agg(
        F.coalesce(F.sum(F.array_size("places")), F.lit(0)).alias("snapshot_rows"),
        F.count_if(F.col("stage") != STAGE_OK).alias("error_rows"),
    )
