"""Reprocess pages from the ingest error logs after new repair rules are added to the feed config."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.pages import STAGE_OK
from dockflow.plans.ingest import (
    MonthlyBatches,
    extract_archive_errors,
    extract_archive_snapshots,
    compute_monthly_fingerprints,
    parse_members,
)
from dockflow.settings import FeedConfig
from dockflow.sources.archives import scan_archives, unzip_files
from dockflow.storage.table import StoredTable

log = logging.getLogger(__name__)


def replay_logged_pages(
    spark: SparkSession, source: str, output: str, feed: FeedConfig
) -> DataFrame:
    """Reparse only the failed pages and move the recovered ones from the error log to the snapshots.

    Months whose archives have changed since ingestion are skipped; resume the ingest to process
    them. Months in which no page's outcome changes are not rewritten.

    The updated error logs are staged before the recovered rows are appended to the snapshots, and
    published afterwards. If the job is interrupted between the append and the publish, the next
    replay publishes the staged logs first, so no page is appended twice.

    Returns:
        One row per ``month`` with the ``retried`` and ``recovered`` page counts, the number of
        ``recovered_rows``, and the ``snapshot_rows`` and ``error_rows`` totals after the replay.
    """
    batches = MonthlyBatches(spark, output)
    staged_logs = StoredTable(spark, f"{output}/replayed_errors", F.col("month"))
    _publish_logs(batches, staged_logs)

    archives, metadata = scan_archives(spark, source), batches.finished()
    fingerprints = compute_monthly_fingerprints(archives)
    months = [
        month
        for month, meta in metadata.items()
        if meta["archives"] == fingerprints.get(month)
    ]
    if stale_months := sorted(metadata.keys() - months):
        log.warning(
            "resume the ingest for %s, whose archives have changed",
            ", ".join(stale_months),
        )
    errors_df = batches.errors.read(months)
    is_page_error = F.col("member").isNotNull()
    errors_by_archive = errors_df.where(is_page_error).groupBy(
        F.col("archive").alias("path")
    )
    listing_df = archives.listing.join(
        errors_by_archive.agg(F.collect_list("member").alias("members")), "path"
    )
    pages_df = parse_members(unzip_files(replace(archives, listing=listing_df)), feed)

    join_keys = ["archive", "member", "stage", "error"]
    if changed_months := staged_logs.partitions_of(
        pages_df.join(errors_df, join_keys, "left_anti")
    ):
        metadata = {
            m: metadata[m] | {"replays": metadata[m].get("replays", 0) + 1}
            for m in changed_months
        }
        remaining_errors_df = errors_df.where(~is_page_error).unionByName(
            extract_archive_errors(pages_df)
        )
        staged_logs.replace(
            remaining_errors_df.where(F.col("month").isin(changed_months)),
            changed_months,
            metadata,
        )
        batches.snapshots.append(extract_archive_snapshots(pages_df), metadata)
        _publish_logs(batches, staged_logs)

    counts_df = pages_df.groupBy("month").agg(
        F.count("*").alias("retried"),
        F.count_if(F.col("stage") == STAGE_OK).alias("recovered"),
        F.sum(F.array_size("places")).alias("recovered_rows"),
    )
    return counts_df.join(
        batches.summary().drop("finished_by"), "month", "right"
    ).fillna(0)


def _publish_logs(batches: MonthlyBatches, staged_logs: StoredTable) -> None:
    """Publish pending staged error logs for months whose snapshot append has been committed."""
    snapshot_meta = batches.snapshots.notes()
    error_meta = batches.errors.notes()
    pending = {
        m: meta
        for m, meta in staged_logs.notes().items()
        if snapshot_meta[m] == meta != error_meta[m]
    }
    if pending:
        batches.errors.replace(staged_logs.read(pending), pending, pending)
