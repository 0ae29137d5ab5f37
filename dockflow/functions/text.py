"""Strict parsers for the feed's raw text. Invalid values become null.

A plain cast is both too lenient and too strict: it accepts ``1d`` and ``NaN`` as doubles and
rejects ``12.0`` as an integer.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions.columns import ColumnOrName, as_column
from dockflow.functions.numeric import is_finite

_ID_PATTERN = r" *([0-9]{1,18})(?:\.0)? *"
_FULL_ID_PATTERN = rf"\A{_ID_PATTERN}\z"
_ID_IN_LIST_PATTERN = rf"(?:\A|,){_ID_PATTERN}(?:,|\z)"
_COMMA_BEFORE_INVALID_ID_PATTERN = rf",(?!{_ID_PATTERN}(?:,|\z))"
_FULL_NUMBER_PATTERN = (
    r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)


def parse_id(text: ColumnOrName) -> Column:
    """Parse an id of 1-18 digits as a bigint, allowing a ``.0`` suffix and surrounding spaces."""
    text = as_column(text)
    return F.when(
        text.rlike(_FULL_ID_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def extract_id_digits(text: ColumnOrName) -> Column:
    """Return the id's digits as a single-element array, or an empty array for an invalid id."""
    return F.regexp_extract_all(text, F.lit(_FULL_ID_PATTERN), 1)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal as a double, allowing a sign, an exponent and surrounding spaces."""
    text = as_column(text)
    value = text.try_cast("double")
    return F.when(text.rlike(_FULL_NUMBER_PATTERN) & is_finite(value), value)


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(as_column(text), F.lit(""))


def split_tokens(text: ColumnOrName) -> Column:
    """Split a comma-separated list into raw tokens. Null or empty input gives an empty array."""
    return F.coalesce(
        F.split(null_if_empty(text), ","), F.array().cast("array<string>")
    )


def has_id_token(text: ColumnOrName) -> Column:
    """Return whether a comma-separated list contains a valid id, without splitting the list."""
    return as_column(text).rlike(_ID_IN_LIST_PATTERN)


def count_tokens(text: ColumnOrName, only_junk: bool = False) -> Column:
    """Count the tokens in a comma-separated list, or only the invalid ids if ``only_junk``."""
    delimited = F.concat(F.lit(","), null_if_empty(text))
    pattern = _COMMA_BEFORE_INVALID_ID_PATTERN if only_junk else ","
    return F.coalesce(F.regexp_count(delimited, F.lit(pattern)), F.lit(0))


def file_name(path: ColumnOrName) -> Column:
    """Return the basename of a path."""
    return F.substring_index(path, "/", -1)


def file_month(path: ColumnOrName) -> Column:
    """Return a file's monthly batch key, taken from the first six characters of its name."""
    return F.substring(file_name(path), 1, 6)
