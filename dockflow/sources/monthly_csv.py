"""Reads monthly ``YYYYMM.csv.gz`` snapshot files whose columns and column order vary by file.

Spark's CSV reader binds columns by position across files and keeps the leading rows of a truncated
file. Each file is therefore decoded in the task that opens it; gzip is not splittable anyway. The
file is decompressed once, in sections aligned to record boundaries. Arrow parses well-formed
sections, and Python's slower CSV reader is the fallback for those with ragged records.

Corruption may only be detected at the end of a file. Records from large files are streamed as they
are parsed, so every file ends with a marker row that either confirms or invalidates its records.
"""

import csv
import gzip
import io
import logging
import re
import sys
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockflow.schemas import SNAPSHOT_COLUMNS
from dockflow.sources.files import FileScan
from dockflow.sources.routes import rows_of
from dockflow.storage.scratch import materialize

log = logging.getLogger(__name__)

MONTHLY_SUFFIX = ".csv.gz"

_BLOCK_BYTES = 4 << 20
_RECORDS_PER_BATCH = 2000
_DECODE_IN_MEMORY_BYTES = 8 << 20

# Only marker rows set ``sent`` (the file's emitted record count) and, on failure, ``error``.
_LABELS = "path string, sent long, error string"
_DAMAGE = (OSError, EOFError, ValueError, csv.Error, zlib.error)

# A quote opens a quoted value only at the start of a field. Anywhere else it is a literal.
_QUOTING = rb'(?<![^,\r\n])"(?:[^"]++|"")*+"|(?<=[^,\r\n])"'
_RECORD = rb'(?:[^"\r\n]++|%b)*+[\r\n]' % _QUOTING
_RECORDS = re.compile(rb"(?:%b)*+" % _RECORD)
_NO_OPEN_QUOTE = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTING)
_HEADER = re.compile(rb"[\r\n]*+" + _RECORD)


def monthly_file_name(year: int, month: int) -> str:
    """Return the snapshot file name for a month."""
    if not 1 <= month <= 12:
        raise ValueError(f"{month} is not a month")
    return f"{year:04d}{month:02d}{MONTHLY_SUFFIX}"


def read_monthly_files(
    files: FileScan, columns: Sequence[str] = SNAPSHOT_COLUMNS, once: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the records (``path`` plus ``columns``) and the failed files (``path``, ``error``).

    Columns are resolved against each file's header: missing columns are null, extra columns are
    dropped, and the first of any duplicate names is used. Ragged records are padded or truncated.
    Values are strings, and invalid UTF-8 becomes null. A file that cannot be read completely
    contributes no records.

    Args:
        once: Whether the caller reads the result only once. If so, the decoded rows are not
            materialized, unless a file is large enough to be streamed and later invalidated.
    """
    decoded = _decode_files(files, columns)
    num_partial = 0
    is_marker = F.col("sent").isNotNull()
    is_failed = F.col("error").isNotNull()
    is_partial = is_failed & (F.col("sent") > 0)
    if not (once and _fits_in_memory(files.sizes.largest)):
        metrics = Observation()
        sample_error = F.min(
            F.when(is_failed, F.concat_ws(": ", "path", "error"))
        ).alias("example")
        counts = F.count_if(is_failed).alias("skipped"), F.count_if(is_partial).alias(
            "withdrawn"
        )
        decoded = materialize(decoded.observe(metrics, sample_error, *counts))
        num_partial = metrics.get["withdrawn"]
        if metrics.get["skipped"]:
            log.warning(
                "skipped %(skipped)d unreadable files, such as %(example)s", metrics.get
            )

    records = decoded.where(~is_marker)
    if num_partial:
        partial_files = materialize(decoded.where(is_partial).select("path"))
        records = records.join(partial_files, "path", "left_anti")
    return records.select("path", *columns), decoded.where(is_failed).select(
        "path", "error"
    )


def _decode_files(files: FileScan, columns: Sequence[str]) -> DataFrame:
    """Decode each file into its records, followed by a marker row."""
    listing, open_file = files.for_tasks()
    fields = pa.schema(dict.fromkeys(columns, pa.binary()))
    spark_schema = StructType.fromDDL(
        ", ".join([_LABELS, *(f"`{name}` binary" for name in columns)])
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def add_metadata(
        batch: pa.RecordBatch, *values: str | int | None
    ) -> pa.RecordBatch:
        scalars = (
            pa.scalar(value, field.type) for value, field in zip(values, arrow_schema)
        )
        metadata_columns = [pa.repeat(scalar, len(batch)) for scalar in scalars]
        return pa.record_batch([*metadata_columns, *batch.columns], arrow_schema)

    def decode_file(row: dict) -> Iterator[pa.RecordBatch]:
        num_emitted, error = 0, None
        try:
            with open_file(row) as file:
                batches = _read_record_batches(file, fields)
                for batch in (
                    list(batches) if _fits_in_memory(row["length"]) else batches
                ):
                    num_emitted += len(batch)
                    yield add_metadata(batch, row["path"], None, None)
        except _DAMAGE as exc:
            error = str(exc)
            log.warning("skipping %s: %s", row["path"], error)
        yield add_metadata(
            pa.RecordBatch.from_pylist([{}], fields), row["path"], num_emitted, error
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            yield from decode_file(row)

    string_columns = {
        name: F.try_validate_utf8(F.col(name).cast("string")) for name in columns
    }
    return listing.mapInArrow(decode_batches, spark_schema).withColumns(string_columns)


def _fits_in_memory(length: int) -> bool:
    return length <= _DECODE_IN_MEMORY_BYTES


def _read_record_batches(file: BinaryIO, fields: pa.Schema) -> Iterator[pa.RecordBatch]:
    for section in _split_csv_sections(gzip.open(file)):
        try:
            batches = _parse_well_formed_records(section, fields)
        except pa.ArrowInvalid:
            batches = _any_records(section, fields)
        yield from batches


def _split_csv_sections(stream: BinaryIO) -> Iterator[bytes]:
    """Split CSV at record boundaries into roughly block-sized sections, each with the header."""
    header = b""
    buffer = stream.read(len(BOM_UTF8)).removeprefix(BOM_UTF8)
    while True:
        # Double the buffer while a record is incomplete, so long records take linear time.
        read_size = max(_BLOCK_BYTES, len(buffer))
        buffer += (block := stream.read(read_size))
        if len(block) < read_size:
            yield header + buffer
            return
        if not header and (header_match := _HEADER.match(buffer)):
            header = header_match[0]
            buffer = buffer[header_match.end() :]
        if header and (end := _find_last_record_end(buffer)):
            yield header + buffer[:end]
            buffer = buffer[end:]


def _find_last_record_end(data: bytes) -> int:
    """Return the end offset of the last complete record, trying the last newline as a fast path."""
    end = data.rfind(b"\n") + 1
    return (
        end
        if end and _NO_OPEN_QUOTE.fullmatch(data, 0, end)
        else _RECORDS.match(data).end()
    )


def _parse_well_formed_records(
    section: bytes, fields: pa.Schema
) -> list[pa.RecordBatch]:
    return arrow_csv.read_csv(
        pa.BufferReader(section),
        arrow_csv.ReadOptions(
            use_threads=False, block_size=min(len(section) + 1, 1 << 30)
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=fields,
            include_columns=fields.names,
            include_missing_columns=True,
            null_values=[""],
            strings_can_be_null=True,
        ),
    ).to_batches()


def _any_records(section: bytes, fields: pa.Schema) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    lines = io.TextIOWrapper(
        io.BytesIO(section), "utf-8-sig", "surrogateescape", newline=""
    )
    records = filter(None, csv.reader(lines))
    if (header := next(records, None)) is None:
        raise ValueError("the file has no header")
    name_by_index = {
        header.index(name): name for name in fields.names if name in header
    }

    def to_row(record: list[str]) -> dict[str, bytes]:
        values = (
            (name_by_index[i], value)
            for i, value in enumerate(record)
            if value and i in name_by_index
        )
        return {name: value.encode(errors="surrogateescape") for name, value in values}

    for batch in batched(records, _RECORDS_PER_BATCH):
        yield pa.RecordBatch.from_pylist([to_row(record) for record in batch], fields)
