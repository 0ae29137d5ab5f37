"""Replays historical data through a streaming job, for backfills or testing.

Rows are written to a watched folder in batches, in arrival order. The job processes the available
data and stops after each batch, then resumes from its checkpoint for the next.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.wallclock import wall_clock_literal
from dockflow.sources.files import restore_files
from dockflow.sources.tables import stream_table
from dockflow.streaming.ingest import ArchiveIngest
from dockflow.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay_table(
    job: StreamJob,
    table_name: str,
    history_df: DataFrame,
    arrival: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream rows of the named table through a job. Missing columns are read as null."""
    input_dir = f"{job.folder}/inbox"
    for batch_df in split_by_arrival(history_df, arrival, num_batches):
        batch_df.write.mode("append").parquet(input_dir)
        job.drain(stream_table(job.spark, input_dir, table_name))
    return job.result()


def replay_archives(
    job: ArchiveIngest, files_df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Write files to the job's source folder in batches, ingest each, and return the job's result."""
    for batch_df in split_by_arrival(files_df, "arrived_at", num_batches):
        restore_files(batch_df, job.source)
        job.drain(job.polls())
    return job.result()


def split_by_arrival(
    history_df: DataFrame, arrival: str, num_batches: int
) -> list[DataFrame]:
    """Split rows by arrival time into at most ``num_batches`` batches of roughly equal size."""
    arrival_time = F.col(arrival)
    quantiles = F.percentile_approx(
        arrival_time, [i / num_batches for i in range(num_batches)], 100
    )
    cutoffs = sorted(set(history_df.agg(quantiles).first()[0] or []))[1:]
    before_cutoffs = [
        F.lit(False),
        *(arrival_time < wall_clock_literal(cutoff) for cutoff in cutoffs),
        F.lit(True),
    ]
    return [
        history_df.where(~before_start & before_end)
        for before_start, before_end in pairwise(before_cutoffs)
    ]
