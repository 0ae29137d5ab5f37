"""Scratch storage for intermediate results, kept in a shared folder to survive executor loss.

Results are grouped by job. Each job writes a marker file when it ends, which identifies the folders
that are safe to expire::

    <shared folder>/dockflow/<job>/<purpose>-<id>/part-0000.parquet
    <shared folder>/dockflow/<job>/ended.json
"""

import atexit
import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from dockflow.storage.folders import Folder, glob_literal

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OPEN = "open"
FINISHED = "finished"
FAILED = "failed"
EXITED = "exited"

# Spark propagates a thread's local properties to the threads and streaming queries it starts.
_JOB_PROPERTY = "dockflow.scratchJob"
_JOBS = "dockflow"
_END_NOTE = "ended.json"

# Scratch folders used by this application's active jobs, keyed by job and then by path.
_in_use: dict[str, dict[str, Folder]] = {}


class JobScratch(NamedTuple):
    """The location, size and state of one job's scratch folder."""

    folder: str
    bytes: int
    state: str = OPEN
    ended_at: str | None = None

    @property
    def can_expire(self) -> bool:
        """Whether the folder is safe to delete. A killed job's folder stays in the open state."""
        return self.state != OPEN


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``.

    Only local sessions may leave it unset, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockflow-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_job(spark: SparkSession, name: str) -> Iterator[None]:
    """Scope a block's intermediate results to one folder, which can expire when the block exits.

    Anything needed afterwards must be stored elsewhere. Results created outside such a block are
    scoped to the application and can expire once it exits.
    """
    sc = spark.sparkContext
    job_id = f"{name}-{uuid4().hex}"
    parent_job_id = sc.getLocalProperty(_JOB_PROPERTY)
    state = FAILED
    sc.setLocalProperty(_JOB_PROPERTY, job_id)
    try:
        yield
        state = FINISHED
    finally:
        sc.setLocalProperty(_JOB_PROPERTY, parent_job_id)
        _write_end_marker(job_id, state)


def list_scratch_folders(
    spark: SparkSession, folder: str | None = None
) -> list[JobScratch]:
    """List the job scratch folders under ``folder``, by default this session's scratch root."""
    root = Folder(spark, folder or get_scratch_root(spark))

    def describe_job(path: str) -> JobScratch:
        marker_path = f"{path}/{_END_NOTE}"
        marker = (
            json.loads(root.read_text(marker_path)) if root.has(marker_path) else {}
        )
        return JobScratch(f"{root.uri}/{path}", root.bytes_in(path), **marker)

    job_ids = root.names_in(_JOBS) if root.has(_JOBS) else []
    return [describe_job(f"{_JOBS}/{job_id}") for job_id in job_ids]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the current job's scratch folder."""
    sc = spark.sparkContext
    job_id = sc.getLocalProperty(_JOB_PROPERTY) or sc.applicationId
    path = f"{get_scratch_root(spark)}/{_JOBS}/{job_id}"
    job_folders = _in_use.setdefault(job_id, {})
    if path not in job_folders:
        job_folders[path] = Folder(spark, path)
    return f"{path}/{purpose}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a small, frequently reused DataFrame to truncate its lineage."""
    spark = rows.sparkSession
    folder = get_scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner
    accurate size statistics, which matters for large results and inside loops.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "intermediate")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(glob_literal(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across writes in the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_end_marker(job_id: str, state: str) -> None:
    marker = {
        "state": state,
        "ended_at": datetime.now(UTC).isoformat(timespec="seconds"),
    }
    for folder in _in_use.pop(job_id, {}).values():
        if folder.has("") and not folder.has(_END_NOTE):
            folder.publish_text(_END_NOTE, json.dumps(marker))


@atexit.register
def _write_exit_markers() -> None:
    # If the JVM has already shut down, the folders stay in the open state.
    with suppress(Py4JError, ConnectionError):
        for job_id in list(_in_use):
            _write_end_marker(job_id, EXITED)
