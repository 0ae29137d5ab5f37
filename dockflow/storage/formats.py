"""File formats for stored tables."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options used for both reading and writing it."""

    name: str
    options: dict[str, str] = field(default_factory=dict)


# CSV options that round-trip every character: quotes are doubled, backslashes are literal,
# whitespace is preserved and quoted fields may span lines. Multiline CSV is not splittable, so the
# number of records per file is capped.
_LOSSLESS_CSV = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "maxRecordsPerFile": "2000000",
}

PARQUET = FileFormat("parquet")
PLAIN_CSV = FileFormat("csv", _LOSSLESS_CSV)
GZIP_CSV = FileFormat("csv", {**_LOSSLESS_CSV, "compression": "gzip"})
