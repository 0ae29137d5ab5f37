"""Batch and streaming readers for the input tables. Batch inputs are named ``<name>.parquet``."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from dockflow.schemas import TABLE_SCHEMAS

# Maximum input size per micro-batch when a stream processes a backlog.
MAX_BATCH_BYTES = 256 << 30


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream Parquet files from a folder, using the declared schema of the named table."""
    return create_stream_reader(spark).schema(TABLE_SCHEMAS[name]).parquet(folder)


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that limits micro-batches to `MAX_BATCH_BYTES`.

    By default Spark skips files modified more than a week before the newest file it has seen. Files
    here can arrive weeks after they were written, so ``maxFileAge`` is effectively disabled.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge="36500d"
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows that has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
