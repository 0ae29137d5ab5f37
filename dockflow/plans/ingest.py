"""Ingests a folder of daily archives into monthly snapshot files and error logs."""

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.text import file_month
from dockflow.operators.pages import (
    extract_page_errors,
    extract_page_snapshots,
    validate_archive_pages,
    validate_pages,
)
from dockflow.session import small_arrow_batches
from dockflow.settings import FeedConfig
from dockflow.sources.archives import filter_by_months, scan_archives, unzip_files
from dockflow.sources.files import FileScan
from dockflow.sources.tables import create_local_dataframe
from dockflow.storage.formats import GZIP_CSV, PLAIN_CSV
from dockflow.storage.scratch import cached, materialize, scratch_job
from dockflow.storage.table import StoredTable, overwrite_table

log = logging.getLogger(__name__)


class MonthlyBatches:
    """Output tables ``snapshots`` (gzip CSV) and ``errors`` (plain CSV), partitioned by month."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        month = F.col("month")
        self.snapshots = StoredTable(
            spark, f"{folder}/snapshots", month, GZIP_CSV, rebalance=False
        )
        self.errors = StoredTable(spark, f"{folder}/errors", month, PLAIN_CSV)

    def ingest(
        self,
        source: str,
        feed: FeedConfig = FeedConfig(),
        months: Sequence[str] | None = None,
        resume: bool = False,
        months_per_step: int = 6,
    ) -> None:
        """Ingest the archives under ``source``, overwriting their month partitions.

        Invalid archives and pages are logged and never fail the run.

        Args:
            months: The ``YYYYMM`` batches to ingest. Defaults to all months that have archives.
            resume: Skip months completed by an earlier run, unless their archives have since been
                added to, removed or replaced.
            months_per_step: Months per Spark job, which limits the work lost to an interruption.
        """
        archives = scan_archives(self._spark, source)
        fingerprints = compute_monthly_fingerprints(
            archives if months is None else filter_by_months(archives, months)
        )
        ingested_fingerprints = {
            month: metadata["archives"]
            for month, metadata in self.finished().items()
            if resume
        }
        pending_months = sorted(
            month
            for month in fingerprints
            if ingested_fingerprints.get(month) != fingerprints[month]
        )
        run_id = 1 + max(
            (metadata["run"] for metadata in self.snapshots.notes().values()), default=0
        )
        # A first run with no archives still creates empty, readable tables.
        steps = (
            batched(pending_months, months_per_step)
            if pending_months or self.errors.exists()
            else [()]
        )
        for step_months in steps:
            log.info("run %d is ingesting %s", run_id, ", ".join(step_months))
            step_metadata = {
                month: {"run": run_id, "archives": fingerprints[month]}
                for month in step_months
            }
            pages = parse_members(
                unzip_files(filter_by_months(archives, step_months)), feed
            )
            self.snapshots.replace(
                extract_archive_snapshots(pages), step_months, step_metadata
            )
            self.errors.replace(
                extract_archive_errors(pages), step_months, step_metadata
            )

    def finished(self) -> dict[str, dict]:
        """Return metadata for months whose ``run`` and ``archives`` match in both tables."""
        snapshot_metadata = self.snapshots.notes()
        error_metadata = self.errors.notes()
        return {
            month: metadata
            for month, metadata in snapshot_metadata.items()
            if error_metadata.get(month) == metadata
        }

    def summary(self) -> DataFrame:
        """Return the run id (``finished_by``) and stored row counts of each completed ``month``."""
        month_runs = [
            (month, metadata["run"]) for month, metadata in self.finished().items()
        ]
        summary_df = create_local_dataframe(
            self._spark, month_runs, "month string, finished_by int"
        )
        for name, table in {
            "snapshot_rows": self.snapshots,
            "error_rows": self.errors,
        }.items():
            counts = table.read().groupBy("month").agg(F.count("*").alias(name))
            summary_df = summary_df.join(counts, "month", "left")
        return summary_df.fillna(0)


def ingest(
    spark: SparkSession,
    source: str,
    output: str,
    feed: FeedConfig = FeedConfig(),
    **options,
) -> MonthlyBatches:
    """Ingest ``source`` archives into ``output``, passing options to `MonthlyBatches.ingest`."""
    batches = MonthlyBatches(spark, output)
    with scratch_job(spark, "ingest"):
        batches.ingest(source, feed, **options)
    return batches


def parse_members(members: DataFrame, feed: FeedConfig = FeedConfig()) -> DataFrame:
    """Validate and materialize unzipped pages, taking ``month`` from the archive's file name."""
    pages = validate_archive_pages(members, feed).withColumn(
        "month", file_month("archive")
    )
    with small_arrow_batches(members.sparkSession):
        return materialize(pages)


def extract_archive_snapshots(pages: DataFrame) -> DataFrame:
    """Extract rows for the monthly snapshot files. If all keys are kept, ``place`` is JSON."""
    snapshots = extract_page_snapshots(pages, ["month"]).drop("position")
    map_columns = [
        name for name, data_type in snapshots.dtypes if data_type.startswith("map")
    ]
    return snapshots.withColumns({name: F.to_json(name) for name in map_columns})


def extract_archive_errors(pages: DataFrame) -> DataFrame:
    """Extract rows for the monthly error logs. ``member`` disambiguates same-named pages."""
    return extract_page_errors(pages, ["month", "archive", "member"])


def parse_page_table(
    pages: DataFrame,
    output: str,
    keep_columns: Sequence[str],
    feed: FeedConfig = FeedConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Parse a table of pages once, then write and return its snapshots and error log."""
    parsed = validate_pages(pages.select(*keep_columns, "fname", "html"), feed)
    with small_arrow_batches(pages.sparkSession), cached(parsed) as validated:
        return (
            overwrite_table(
                extract_page_snapshots(validated, keep_columns), f"{output}/snapshots"
            ),
            overwrite_table(
                extract_page_errors(validated, keep_columns), f"{output}/errors"
            ),
        )


def compute_monthly_fingerprints(archives: FileScan) -> dict[str, int]:
    """Map each month to a hash of its archives' paths, sizes and modification times."""
    fingerprint = F.bit_xor(F.xxhash64("path", "length", "modified"))
    return dict(archives.listing.groupBy(file_month("path")).agg(fingerprint).collect())
