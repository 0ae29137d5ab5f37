"""Builders for small test inputs and row comparison helpers. All values are synthetic."""

import gzip
import io
import json
import math
import zipfile
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dockflow.schemas import TABLE_SCHEMAS

at = datetime.fromisoformat

# Paths (without extension) that Hadoop treats as hidden or cannot open.
EDGE_CASE_PATHS = [
    "_old/20190630",
    ".x/y/20190630",
    "s/_20190630",
    "s/.20190630",
    "s/20190630_12:00",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    types = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_snapshot(
    uid: int | None, dt: str, bike_numbers: str | None = None, **overrides
) -> dict:
    """Build a snapshot row whose ``loaded_at`` defaults to ``dt``."""
    return {
        "uid": uid,
        "dt": at(dt),
        "loaded_at": at(dt),
        "bike_numbers": bike_numbers,
        **overrides,
    }


def page(places: list | str, region: str = "Test City") -> str:
    """Build a crawled HTML page from a single region's places or from a raw payload string."""
    regions = [{"region_info": {"name": region}, "places": places}]
    payload = places if isinstance(places, str) else json.dumps(regions)
    return f"<html><script>\nvar PLACES_DB = '{payload}';\n</script></html>\n"


def make_zip(members: Iterable[tuple[str, str | bytes]]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_day_archive(day: str, *bike_lists: str) -> bytes:
    """Build a ZIP archive with one single-station page per bike list."""
    return make_zip(
        (
            f"{day}_08{tick}000.html",
            page([{"uid": 1, "bikes": 1, "bike_numbers": bike_list}]),
        )
        for tick, bike_list in enumerate(bike_lists)
    )


def gzip_text(text: str) -> bytes:
    return gzip.compress(text.encode())


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def sql(statement: str, tables: str | None = None, **views: pa.Table) -> pa.Table:
    """Run DuckDB SQL over a folder of Parquet tables. ``views`` override tables by name."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS.keys() - views.keys() if tables else ():
            connection.execute(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
        for name, table in views.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def rows_of(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in result
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual = Counter(rows_of(actual))
    expected = Counter(rows_of(expected))
    extra = sorted((actual - expected).elements(), key=_row_sort_key)
    missing = sorted((expected - actual).elements(), key=_row_sort_key)
    assert len(extra) == len(missing), f"unexpected {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        matches = (
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"got {actual_row}, expected {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value + 0:.5e}" for value in row if isinstance(value, float)]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
