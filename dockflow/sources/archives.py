"""Read daily ZIP archives of crawled pages into a DataFrame with one row per page."""

import zipfile
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockflow.functions.text import file_month
from dockflow.session import ARROW_BATCH_BYTES
from dockflow.sources.files import FileScan
from dockflow.sources.routes import Opener, StorageError, open_content, rows_of

ARCHIVE_SUFFIX = ".zip"

# Above this size, unzipping and parsing an archive in a single task would create a straggler.
LARGE_ARCHIVE_BYTES = 32 << 20

_MEMBER_SCHEMA = (
    "archive string, readable boolean, member int, fname string, page binary"
)

_Member = tuple[str, bool, int | None, str | None, bytes | None]


def scan_archives(spark: SparkSession, folder: str) -> FileScan:
    """Recursively scan a folder for ZIP archives."""
    return FileScan.of(spark, folder, ARCHIVE_SUFFIX)


def filter_by_months(archives: FileScan, months: Sequence[str]) -> FileScan:
    """Keep the archives whose file names start with one of the given months."""
    return archives.where(file_month("path").isin(list(months)))


def unzip_pages(archives: DataFrame, open_file: Opener = open_content) -> DataFrame:
    """Extract each ``path`` into ``archive``, ``readable``, ``member``, ``fname`` and ``html``.

    ``member`` is the entry's zero-based index in its archive. If the input has a ``members``
    column, only the listed entries are extracted.

    ``html`` is null for a member that is corrupt or not valid UTF-8. An empty archive produces
    one row with a null ``fname``, as does one that cannot be opened (``readable`` is false).
    """
    member_type = pa.struct(to_arrow_schema(StructType.fromDDL(_MEMBER_SCHEMA)))

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield pages in batches of a few megabytes to avoid extracting whole archives at once."""
        buffer, buffered_bytes = [], 0
        for row in rows_of(batches):
            with open_file(row) as file:
                for member in _read_members(row["path"], file, row.get("members")):
                    buffer.append(member)
                    buffered_bytes += len(row["path"]) + len(member[-1] or b"")
                    if buffered_bytes >= ARROW_BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(buffer, member_type)
                        )
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, member_type))

    html = F.try_validate_utf8(F.col("page").cast("string"))
    return (
        archives.mapInArrow(unzip, _MEMBER_SCHEMA).withColumn("html", html).drop("page")
    )


def unzip_files(archives: FileScan) -> DataFrame:
    """Run `unzip_pages` on a scan, shuffling only the pages of large archives to reduce skew."""
    if archives.sizes.largest <= LARGE_ARCHIVE_BYTES:
        return unzip_pages(*archives.for_tasks())
    is_large = F.col("length") > LARGE_ARCHIVE_BYTES
    rebalanced_pages = unzip_pages(*archives.where(is_large).for_tasks()).hint(
        "rebalance"
    )
    return unzip_pages(*archives.where(~is_large).for_tasks()).unionByName(
        rebalanced_pages
    )


def _read_members(
    path: str, file: BinaryIO, member_indices: list[int] | None
) -> Iterator[_Member]:
    archive = _read_or_none(zipfile.ZipFile, file)
    entries = archive.infolist() if archive else []
    if not entries:
        yield path, archive is not None, None, None, None
    for index in (
        range(len(entries)) if member_indices is None else sorted(member_indices)
    ):
        entry = entries[index]
        yield path, True, index, entry.filename, _read_or_none(archive.read, entry)


def _read_or_none(read_fn, source):
    """Return ``read_fn(source)``, or None for corrupt data, which raises many exception types."""
    try:
        return read_fn(source)
    except (MemoryError, StorageError):
        raise
    except Exception:
        return None
