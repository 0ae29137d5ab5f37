"""Tests for file access, bin packing and discovery. All files are synthetic, even truncated ones."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dockflow.plans.ingest import ingest
from dockflow.plans.monthly import load_batch, load_folder
from dockflow.plans.replay import replay_logged_pages
from dockflow.queries import crawl, stores
from dockflow.settings import FeedConfig
from dockflow.sources import direct_route, hadoop_route
from dockflow.sources.archives import scan_archives, unzip_files
from dockflow.sources.direct_route import DirectRoute
from dockflow.sources.discovery import FolderWatcher
from dockflow.sources.files import (
    DIRECT_SCHEMES_SETTING,
    FileScan,
    restore_files,
    resolve_route,
)
from dockflow.sources.hadoop_route import HadoopRoute
from dockflow.sources.routes import StorageError
from dockflow.storage.folders import Folder
from dockflow.storage.scratch import SHARED_FOLDER_SETTING, list_scratch_folders
from dockflow.streaming.ingest import ArchiveIngest
from tests.helpers import (
    EDGE_CASE_PATHS,
    assert_same_rows,
    make_day_archive,
    make_df,
    gzip_text,
    page,
    rows_of,
    write_files,
    make_zip,
)

# Hadoop file systems do not allow colons in file names.
EDGE_CASE_HADOOP_PATHS = [name for name in EDGE_CASE_PATHS if ":" not in name]
EDGE_CASE_HADOOP_PATHS += ["a=1/b [2] 50%/20190630 {x,y}*", "é 50%/_20190630 [1]#"]

FILES_SCHEMA = "path string, content binary"


def test_hadoop_mount_ingest_matches_local_ingest(
    spark, tmp_path, mounted, monkeypatch
):
    monkeypatch.setattr(hadoop_route, "FILES_PER_PORTION", 3)
    malformed_page = page([{"uid": 2}]).replace("2}", "2,}")
    contents = {
        f"{name}.zip": make_day_archive("20190630", "1")
        for name in EDGE_CASE_HADOOP_PATHS
    }
    contents |= {
        "20190701.zip": b"",
        "20190702.zip": make_zip([("20190702_080000.html", malformed_page)]),
    }
    local = ingest(spark, write_files(tmp_path / "in", contents), f"{tmp_path}/local")
    remote = ingest(spark, f"{mounted}/in", f"{mounted}/out")
    assert remote.snapshots.read().count() == len(EDGE_CASE_HADOOP_PATHS)
    assert_same_rows(remote.snapshots.read(), local.snapshots.read())
    assert_same_rows(
        remote.errors.read().select("archive"), [("20190701.zip",), ("20190702.zip",)]
    )

    replay_logged_pages(
        spark, f"{mounted}/in", f"{mounted}/out", FeedConfig(repairs=((",}", "}"),))
    )
    assert_same_rows(remote.snapshots.read(["201907"]).select("uid"), [(2,)])


def test_loads_monthly_files_from_hadoop_mount(spark, tmp_path, mounted):
    valid_files = {
        f"{name}.csv.gz": gzip_text("name,uid\nx,1\n")
        for name in EDGE_CASE_HADOOP_PATHS
    }
    corrupt_files = {"empty.csv.gz": b"", "_cut.csv.gz": gzip_text("uid\n1\n")[:-5]}
    write_files(tmp_path, valid_files | corrupt_files | {"201906.log": b"no data"})
    result = load_folder(spark, mounted)
    assert_same_rows(
        result.snapshots.select("path", "uid"), [(path, 1) for path in valid_files]
    )
    assert_same_rows(result.unreadable.select("path"), zip(corrupt_files))
    single_file_df = load_batch(spark, mounted, "s/_20190630.csv.gz").snapshots
    assert rows_of(single_file_df.select("path")) == [("s/_20190630.csv.gz",)]
    assert load_batch(spark, mounted, year=2001, month=1).snapshots.isEmpty()


def test_job_fails_when_hadoop_cannot_read_file(
    session, tmp_path, mounted, monkeypatch
):
    for option in ("ignoreCorruptFiles", "ignoreMissingFiles"):
        session.conf.set(f"spark.sql.files.{option}", "true")
    valid_archive = make_day_archive("20190630", "1")
    write_files(
        tmp_path,
        {"a/20190630_12:00.zip": valid_archive, "b/20190630.zip": valid_archive},
    )
    with pytest.raises(Exception, match="12:00"):
        unzip_files(scan_archives(session, f"{mounted}/a")).collect()

    scan = scan_archives(session, f"{mounted}/b")
    write_files(tmp_path, {"b/20190630.zip": b""})
    with pytest.raises(StorageError, match="only 0 of 1"):
        unzip_files(scan)
    monkeypatch.setattr(hadoop_route, "LARGEST_FILE", 10)
    with pytest.raises(StorageError, match="b/20190630.zip is too large"):
        unzip_files(scan)


def test_hadoop_mount_writes_preserve_exact_bytes(spark, tmp_path, mounted):
    endings = [b"\0", b"\n", b"\r\n", b" ", b"\x80", b"\xff"]
    contents = {
        f"bytes/{n}": bytes(range(256)) * n + end for n, end in enumerate(endings)
    }
    contents |= {name: name.encode() + b"\0" for name in EDGE_CASE_HADOOP_PATHS} | {
        "a/empty": b""
    }
    restore_files(
        make_df(spark, FILES_SCHEMA, contents.items()).repartition(3), f"{mounted}/out"
    )
    restore_files(make_df(spark, FILES_SCHEMA, []), f"{mounted}/out")

    # Skip the .crc checksum that Hadoop writes next to each local file.
    output_dir = tmp_path / "out"
    written_files = [
        file
        for file in output_dir.rglob("*")
        if file.is_file() and file.suffix != ".crc"
    ]
    assert {
        str(file.relative_to(output_dir)): file.read_bytes() for file in written_files
    } == contents
    assert not any(output_dir.glob("*.drafts"))


@pytest.mark.parametrize(
    "paths, complaint",
    [(["../a"], "outside the target"), (["a", "a"], "not written as one file")],
)
def test_invalid_paths_write_no_files_to_mount(
    spark, tmp_path, mounted, paths, complaint
):
    with pytest.raises((ValueError, StorageError), match=complaint):
        restore_files(
            make_df(spark, FILES_SCHEMA, [(path, b"xy") for path in paths]),
            f"{mounted}/out",
        )
    assert list(tmp_path.rglob("*")) == [tmp_path / "out"]


def test_listing_excludes_staging_files_on_every_route(spark, tmp_path, mounted):
    with Folder(spark, mounted).workspace() as staging_dir:
        write_files(
            tmp_path, {f"{staging_dir}/0/half.txt": b"", ".drafts/whole.txt": b""}
        )
        for folder in (str(tmp_path), mounted):
            listing = FileScan.of(spark, folder, ".txt").listing
            assert rows_of(listing.select("path")) == [(".drafts/whole.txt",)]


@pytest.mark.parametrize("query", [crawl.ingest_archives, stores.load_monthly_files])
def test_queries_run_with_shared_folder_on_mount(
    spark, session, mounted, odd_tables, query
):
    session.conf.set(SHARED_FOLDER_SETTING, f"{mounted}/shared")
    assert_same_rows(query(session, odd_tables), query(spark, odd_tables))


def test_session_config_selects_route(session, tmp_path, mounted):
    def get_route_types() -> list[type]:
        return [
            type(resolve_route(session, folder)) for folder in (str(tmp_path), mounted)
        ]

    assert get_route_types() == [DirectRoute, HadoopRoute]
    session.conf.set(DIRECT_SCHEMES_SETTING, "hdfs, viewfs")
    assert get_route_types() == [HadoopRoute, DirectRoute]


@pytest.mark.parametrize("files_per_lane", [10**6, 2500])
def test_partitions_are_balanced_by_bytes(spark, tmp_path, monkeypatch, files_per_lane):
    monkeypatch.setattr(direct_route, "FILES_PER_LANE", files_per_lane)
    lengths = (
        [30 << 20] * 6 + [100_000 + 37 * n % 50_000 for n in range(4000)] + [0] * 50
    )
    listing = make_df(
        spark, "path string, length bigint", zip(map(str, range(10**4)), lengths)
    )
    files, _ = FileScan(resolve_route(spark, str(tmp_path)), listing).for_tasks()
    rows = files.select(F.spark_partition_id(), "path", "length").collect()
    partition_bytes = Counter()
    for partition_id, _, length in rows:
        partition_bytes[partition_id] += length
    assert_same_rows([row[1:] for row in rows], listing)
    mean_size = sum(lengths) / len(partition_bytes)
    # At the boundary between large and small files, a partition can overshoot by half a large file.
    *other_sizes, max_size = sorted(partition_bytes.values())
    assert len(partition_bytes) > 20 and max_size < mean_size + max(lengths) / 2
    assert all(0.8 < size / mean_size < 1.2 for size in other_sizes)


@pytest.mark.parametrize("through_hadoop", [False, True])
def test_lists_only_changed_file_groups(
    spark, tmp_path, mounted, monkeypatch, through_hadoop
):
    monkeypatch.setattr(direct_route, "FOLDERS_PER_TASK", 1)
    monkeypatch.setattr(hadoop_route, "FILES_PER_PORTION", 3)
    source = f"{mounted if through_hadoop else tmp_path}/in"
    watcher = FolderWatcher(spark, source, ".zip", f"{tmp_path}/state")

    def write_and_poll(*new_paths: str) -> set[str] | None:
        write_files(tmp_path / "in", dict.fromkeys(new_paths, b""))
        if (files := watcher.changed_files()) is None:
            return None
        watcher.remember(files)
        return {row.path for row in files.collect()}

    # The folder a/201906 has the same name as the monthly group of the files next to it.
    initial_paths = {
        "a/20190601.zip",
        "a/20190602.zip",
        "a/20190701.zip",
        "a/201906/x.zip",
        "20190601.zip",
    }
    assert write_and_poll(*initial_paths) == initial_paths
    assert write_and_poll("a/20190603.zip.tmp") is None
    assert write_and_poll("a/20190702.zip", "b/c/1.zip") == {
        "a/20190701.zip",
        "a/20190702.zip",
        "b/c/1.zip",
    }
    assert write_and_poll() is None


def test_idle_poll_stores_no_file_names_and_skips_ledger_read(
    session, tmp_path, monkeypatch
):
    days = [f"2019{month:02}{day:02}" for month in (6, 7) for day in range(1, 11)]
    contents = {
        f"{sector}/{day}.zip": make_day_archive(day, "1")
        for sector in "ab"
        for day in days
    }
    job = ArchiveIngest(
        session, f"{tmp_path}/out", write_files(tmp_path / "in", contents)
    )
    assert job.drain(job.polls()).count() == len(contents)

    read_ledger, months_read = job.ledger.read, []
    monkeypatch.setattr(
        job.ledger, "read", lambda keys: months_read.append(keys) or read_ledger(keys)
    )
    existing_files = set(tmp_path.rglob("*.parquet"))
    job.start(job.polls()).awaitTermination()
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 4
    assert months_read == []

    write_files(
        tmp_path / "in", {"b/20190630.zip": make_day_archive("20190630", "1", "2")}
    )
    os.utime(tmp_path / "in/b/20190630.zip", (0, 0))
    job.start(job.polls()).awaitTermination()
    assert months_read == [["201906"]]
    expected = [*((path, 1) for path in contents), ("b/20190630.zip", 2)]
    assert_same_rows(read_ledger().select("path", "snapshot_rows"), expected)
    assert [folder.can_expire for folder in list_scratch_folders(session)] == [True] * 3
