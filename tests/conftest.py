"""Shared fixtures: a Spark session, the sample tables, and small edge-case tables."""

import os
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

import pytest
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from dockflow.session import build_session
from dockflow.storage.folders import Folder
from dockflow.storage.scratch import SHARED_FOLDER_SETTING
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes unintended conversions of wall-clock timestamps.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def session(spark, tmp_path):
    """Return a session with isolated config and ``tmp_path/shared`` as its shared folder."""
    isolated_session = spark.newSession()
    isolated_session.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    isolated_session.conf.set(SHARED_FOLDER_SETTING, f"{tmp_path}/shared")
    return isolated_session


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Return a ViewFS URI for ``tmp_path`` that resolves only through Spark's Hadoop config."""
    mount_table = f"test{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./m", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/m"


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def largest_window(monkeypatch):
    """Return a function giving the max window partition size for columns added during the test."""
    captured_dfs = []
    original_with_columns = ClassicDataFrame.withColumns

    def spy_with_columns(df, *columns):
        captured_dfs.append(original_with_columns(df, *columns))
        return captured_dfs[-1]

    def get_max_partition_size() -> int:
        sizes = [0]
        for df in captured_dfs:
            plan = df._jdf.queryExecution().analyzed()
            spark = df.sparkSession
            while plan.nodeName() == "Project":
                plan = plan.child()
            if plan.nodeName() == "Window":
                input_jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
                    spark._jsparkSession, plan.child()
                )
                partition_keys = plan.partitionSpec()
                grouped = ClassicDataFrame(input_jdf, spark).groupBy(
                    *(
                        partition_keys.apply(i).name()
                        for i in range(partition_keys.size())
                    )
                )
                sizes.append(grouped.count().agg({"count": "max"}).first()[0] or 0)
        return max(sizes)

    monkeypatch.setattr(ClassicDataFrame, "withColumns", spy_with_columns)
    monkeypatch.setattr(
        ClassicDataFrame,
        "withColumn",
        lambda df, name, col: spy_with_columns(df, {name: col}),
    )
    return get_max_partition_size


@pytest.fixture
def stop_at_write(monkeypatch):
    """Return a context manager that fails the job just before its n-th table commit."""
    original_publish = Folder.publish_text

    @contextmanager
    def inject_failure(fail_at: int):
        write_counter = count(1)

        def publish_or_fail(*args):
            if next(write_counter) >= fail_at:
                raise RuntimeError("stopped by the test")
            original_publish(*args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "publish_text", publish_or_fail)
            yield

    return inject_failure
