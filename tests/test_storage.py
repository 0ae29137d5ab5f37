"""Test that table writes are atomic and intermediate results go to the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dockflow.parallelism import run_concurrently
from dockflow.storage import scratch
from dockflow.storage.folders import Folder
from dockflow.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    list_scratch_folders,
    scratch_job,
    get_scratch_root,
)
from dockflow.storage.table import StoredTable, read_or_compute
from tests.helpers import assert_same_rows, make_df


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "key string, value int", values)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/a table [1]", partition_by=F.col("key"))


def with_failing_column(df):
    failing_col = F.when(df.value < 2, 1).otherwise(F.raise_error("stop"))
    return df.repartition(2).withColumn("value", failing_col)


def test_replace_overwrites_only_target_partitions_even_with_no_rows(table, rows):
    table.replace(rows(("a", 1), ("b/=%:", 2), ("c", 3)))
    before_df = table.read()
    untouched = table.folders(["c"])
    replaced = table.folders(["a", "b/=%:"])
    table.replace(rows(("a", 4)), ["a", "b/=%:"])
    assert_same_rows(table.read(), [("a", 4), ("c", 3)])
    assert_same_rows(table.read(["b/=%:", "unknown"]), [])
    assert table.folders(["c"]) == untouched
    assert table.superseded_folders() == replaced
    assert before_df.count() == 3


def test_replace_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="outside"):
        table.replace(rows(("a", 1)), ["b"])
    assert not table.exists()


def test_appends_merges_and_metadata_accumulate(table, rows):
    for load_id in range(5):
        table.append(
            rows(("a", 1), ("b", 1)), {"last": load_id, f"load {load_id}": "applied"}
        )
    table.merge(rows(("a", 2), ("c", 2)), lambda combined_df: combined_df.distinct())
    assert_same_rows(table.read(), [("a", 1), ("a", 2), ("c", 2)] + [("b", 1)] * 5)
    assert table.notes()["last"] == 4 and len(table.notes()) == 6


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 7)))
    with pytest.raises(Exception, match="stop"):
        table.replace(with_failing_column(rows(("a", 1), ("b", 2))), notes={"run": 2})
    assert_same_rows(table.read(), [("a", 7)])
    assert table.notes() == {}


def test_uncommitted_table_is_treated_as_missing(table, rows, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "publish_text", lambda *_: None)
        table.replace(rows(("a", 1)))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert_same_rows(read_or_compute(table, lambda: rows(("a", 2))), [("a", 2)])


def test_stored_result_is_reused_until_recomputed(table, rows):
    read_or_compute(table, lambda: rows(("a", 1)))
    assert_same_rows(read_or_compute(table, pytest.fail), [("a", 1)])
    assert_same_rows(
        read_or_compute(table, lambda: rows(("b", 2)), recompute=True), [("b", 2)]
    )


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "first"


def test_materialize_writes_to_session_shared_folder(session, tmp_path):
    assert materialize(session.range(3)).count() == 3
    assert list(Path(tmp_path).rglob("*.parquet"))


def test_scratch_folder_can_expire_after_job_ends(session, tmp_path, monkeypatch):
    def get_job_states() -> dict[str, tuple]:
        jobs = list_scratch_folders(session)
        assert all(
            job.bytes > 0 and bool(job.ended_at) == job.can_expire for job in jobs
        )
        return {
            Path(job.folder).name.split("-")[0]: (job.state, job.can_expire)
            for job in jobs
        }

    monkeypatch.setattr(scratch, "_in_use", {})
    with scratch_job(session, "idle"):
        pass
    with scratch_job(session, "outer"):
        with pytest.raises(ZeroDivisionError), scratch_job(session, "inner"):
            materialize(session.range(1)).count() / 0
        run_concurrently(session, lambda: materialize(session.range(2)))
        assert get_job_states() == {"inner": ("failed", True), "outer": ("open", False)}
    materialize(session.range(3))
    ended_states = {"inner": ("failed", True), "outer": ("finished", True)}
    assert get_job_states() == ended_states | {"local": ("open", False)}
    scratch._write_exit_markers()
    assert get_job_states() == ended_states | {"local": ("exited", True)}
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 3


def test_scratch_root_requires_shared_folder_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
