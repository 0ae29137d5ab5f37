"""Test reading a gzip CSV file in sections. All files, including malformed ones, are synthetic."""

import csv
import gzip
import io
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dockflow.sources import monthly_csv

FIELDS = pa.schema(dict.fromkeys(["uid", "name"], pa.binary()))
HEADERS = [
    b"uid\n",
    b"uid,name\r\n",
    b"\n\rname,uid,name\r",
    b'\xef\xbb\xbf"two\nlines",uid,"name"\n',
]
CSV_FRAGMENTS = [
    b"a",
    b"7",
    b",",
    b",",
    b'"',
    b'""',
    b"\n",
    b"\n",
    b"\r",
    b"\\",
    b"\xff",
    b"\xef\xbb\xbf",
]


def parse_in_sections(csv_bytes: bytes, block_bytes: int) -> list[dict]:
    with patch.object(monthly_csv, "_BLOCK_BYTES", block_bytes):
        batches = monthly_csv._read_record_batches(
            io.BytesIO(gzip.compress(csv_bytes)), FIELDS
        )
        return [row for batch in batches for row in batch.to_pylist()]


def parse_whole_file(csv_bytes: bytes) -> list[dict]:
    lines = io.StringIO(csv_bytes.decode("utf-8-sig", "surrogateescape"), newline="")
    header, *records = filter(None, csv.reader(lines))
    rows = [dict(reversed([*zip(header, record)])) for record in records]
    return [
        {
            name: row.get(name, "").encode(errors="surrogateescape") or None
            for name in FIELDS.names
        }
        for row in rows
    ]


@settings(max_examples=2000, deadline=None)
@given(
    st.sampled_from(HEADERS),
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=80),
    st.integers(1, 40),
)
def test_parsed_records_are_independent_of_block_size(header, fragments, block_bytes):
    csv_bytes = header + b"".join(fragments)
    assert parse_in_sections(csv_bytes, block_bytes) == parse_whole_file(csv_bytes)


def test_only_section_with_ragged_record_uses_fallback_parser():
    records = [b'%d,"a, ""b""\nc"\n' % uid for uid in range(2000)]
    records[1000] = b"1000,ragged,extra\n"
    records[1500] = b"1500,%b\n" % (b"longer than a block " * 500)
    csv_bytes = b"uid,name\n" + b"".join(records)
    with patch.object(
        monthly_csv, "_any_records", wraps=monthly_csv._any_records
    ) as fallback_spy:
        assert parse_in_sections(csv_bytes, 1000) == parse_whole_file(csv_bytes)
    [call] = fallback_spy.call_args_list
    assert len(call.args[0]) < 1100
