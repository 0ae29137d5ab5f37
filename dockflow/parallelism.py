"""Parallelism helpers for cases where Spark's defaults leave cores idle or make tasks too large."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

# Target number of narrow rows per sort or aggregation task. Spark sizes tasks by compressed bytes,
# but the feed's rows are 10-100x larger in memory.
ROWS_PER_TASK = 500_000


def estimate_num_tasks(size: int) -> int:
    """Return the number of tasks needed to process ``size`` narrow rows."""
    return ceil(size / ROWS_PER_TASK)


def count_rows(rows: DataFrame) -> tuple[int, int]:
    """Return the total row count and the row count of the largest partition, in a single pass."""
    partition_counts = rows.groupBy(F.spark_partition_id()).count()
    size, largest = partition_counts.agg(F.sum("count"), F.max("count")).first()
    return size or 0, largest or 0


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan ahead of expensive per-row work, but only if it has too few splits.

    Crawled text compresses so well that a single split can take minutes to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 < num_cores else df
    )


def shuffle_by(
    rows: DataFrame, *keys: str, size: int = 0, largest: int = 0
) -> DataFrame:
    """Repartition narrow rows by key ahead of expensive per-key work.

    Adaptive query execution (AQE) coalesces small partitions. If the session has no more shuffle
    partitions than cores, coalescing can only leave cores idle, so use one partition per core.

    Args:
        size: Total narrow rows to process, counting a row once per sort or aggregation. If this
            is too many for one task per core, the number of tasks is increased.
        largest: Row count of the largest input partition, as returned by `count_rows`. A split
            of highly compressed files can contain far more rows than a task should hold.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if (num_waves := ceil(estimate_num_tasks(size) / num_cores)) > 1:
        num_tasks = num_waves * num_cores
        return _pre_shuffle(rows, keys, num_tasks, size, largest).repartition(
            num_tasks, *keys
        )
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        rows.repartition(num_cores, *keys)
        if num_partitions <= num_cores
        else rows.repartition(*keys)
    )


def _pre_shuffle(
    rows: DataFrame, keys: Sequence[str], num_tasks: int, size: int, largest: int
) -> DataFrame:
    """Split large partitions into hash buckets before a shuffle into ``num_tasks`` partitions.

    Up to the bypass merge threshold, a task streams its shuffle output straight to disk. Above
    it, the task buffers all its rows in memory first. The bucket count equals that threshold, and
    the extra shuffle is added only if it more than halves the rows a task has to buffer.
    """
    num_buckets = int(
        rows.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if num_tasks <= num_buckets or largest * num_buckets <= 2 * size:
        return rows
    # Put the bucket id in its own column so the optimizer does not collapse the two shuffles.
    bucketed = rows.withColumn("_lane", F.pmod(F.hash(*keys), F.lit(num_buckets)))
    return bucketed.repartitionById(num_buckets, "_lane").drop("_lane")


def join_on_skewed_key(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows with a skewed integer key to a lookup table aggregated by that key.

    AQE splits a skewed partition only if both sides come directly from a shuffle, but a freshly
    computed aggregate would reuse its existing partitioning. Joining on the key's bitwise
    complement matches the same rows and forces another shuffle of the aggregate.
    """
    join_key = F.bitwise_not(key).alias("_complement")
    lookup = lookup.select("*", join_key).drop(key)
    return (
        rows.select("*", join_key).join(lookup, "_complement", how).drop("_complement")
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
