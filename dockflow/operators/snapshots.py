"""Type conversion, filtering and data quality checks for snapshot rows.

Snapshots are either raw, with counts and bike lists as strings, or typed. Every operator accepts
both forms.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.numeric import is_finite
from dockflow.functions.text import (
    count_tokens,
    has_id_token,
    extract_id_digits,
    null_if_empty,
    parse_id,
    parse_number,
    split_tokens,
)
from dockflow.functions.wallclock import gap_exceeds, month_key, parse_wall_clock
from dockflow.schemas import SNAPSHOT_COLUMNS, UNDOCKED_UID

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

_COUNT_COLUMNS = ("bikes", "bike_racks", "free_racks")
_NUMBER_COLUMNS = ("lat", "lng", *_COUNT_COLUMNS)
_COLUMN_PARSERS = {
    "uid": parse_id,
    **dict.fromkeys(_NUMBER_COLUMNS, parse_number),
    "bike_numbers": split_tokens,
    "dt": parse_wall_clock,
}


def with_types(snapshots: DataFrame, leave: Sequence[str] = ()) -> DataFrame:
    """Parse the snapshot columns that are still strings, except those in ``leave``.

    Invalid values become null without affecting the rest of the row.
    """
    typed_cols = {}
    for name, data_type in snapshots.drop(*leave).dtypes:
        if data_type == "string" and name in _COLUMN_PARSERS:
            typed_cols[name] = _COLUMN_PARSERS[name](name)
        elif data_type == "double" and name in _NUMBER_COLUMNS:
            typed_cols[name] = F.when(is_finite(name), F.col(name))
    return snapshots.withColumns(typed_cols)


def is_late() -> Column:
    """Check whether a row was loaded more than `LATE_ARRIVAL_THRESHOLD` after it was fetched."""
    return gap_exceeds("dt", "loaded_at", LATE_ARRIVAL_THRESHOLD)


def select_bike_lists(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``uid``, ``dt``, any extra columns and ``bike_numbers`` as a comma-separated string.

    ``bike_numbers`` is null for an empty station. A string is the most compact representation of
    the list, which keeps scans and shuffles small.
    """
    bike_numbers = F.col("bike_numbers")
    if dict(snapshots.dtypes)["bike_numbers"] != "string":
        bike_numbers = F.array_join(bike_numbers, ",")
    timestamped_df = snapshots.where(F.col("dt").isNotNull())
    return timestamped_df.select(
        "uid", "dt", *extra_columns, null_if_empty(bike_numbers).alias("bike_numbers")
    )


def select_valid_listings(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the `select_bike_lists` rows whose station is empty or lists a valid bike ID.

    A list containing only invalid tokens is uninformative, so its row is treated as unobserved.
    """
    is_valid = F.col("bike_numbers").isNull() | has_id_token("bike_numbers")
    return select_bike_lists(snapshots, *extra_columns).where(
        (F.col("uid") != UNDOCKED_UID) & is_valid
    )


def explode_tokens() -> Column:
    """Explode `select_bike_lists` output to one row per ``token``, null for an empty station."""
    return F.explode_outer(F.split("bike_numbers", ",")).alias("token")


def with_bike_ids(tokens_df: DataFrame) -> DataFrame:
    """Replace ``token`` with the numeric ``bike`` ID, dropping rows with invalid or null tokens.

    Intended to run after an aggregation by token. It uses a generator because the optimizer would
    push a filter down below that aggregation and parse every individual sighting.
    """
    digits_df = tokens_df.withColumn(
        "bike", F.explode(extract_id_digits("token"))
    ).drop("token")
    return digits_df.withColumn("bike", F.col("bike").cast("bigint"))


def sightings(snapshots: DataFrame) -> DataFrame:
    """Return ``uid``, ``dt`` and ``bike`` per listed bike, with a null bike for an empty station."""
    return explode_bikes(select_valid_listings(snapshots))


def explode_bikes(bike_lists_df: DataFrame) -> DataFrame:
    """Explode ``bike_numbers`` to one row per ``bike``. A null list yields a null bike."""
    tokens_df = bike_lists_df.select("*", explode_tokens())
    is_null_or_valid = F.col("token").isNull() | has_id_token("token")
    bike_id = F.substring_index("token", ".", 1).try_cast("bigint")
    return (
        tokens_df.where(is_null_or_valid)
        .withColumn("bike", bike_id)
        .drop("bike_numbers", "token")
    )


def summarize_quality_by_month(snapshots: DataFrame) -> DataFrame:
    """Count duplicate, late and malformed rows per month in raw snapshots.

    Rows are deduplicated first, so each distinct row is checked once and weighted by its count.
    """
    deduplicated_df = snapshots.groupBy(*SNAPSHOT_COLUMNS).agg(
        F.count("*").alias("copies"), F.count_if(is_late()).alias("late")
    )
    token_counts = {
        "tokens": count_tokens("bike_numbers"),
        "junk": count_tokens("bike_numbers", only_junk=True),
    }
    typed_df = with_types(deduplicated_df.withColumns(token_counts))

    def weighted_sum(value: Column) -> Column:
        return F.sum(F.coalesce(value.cast("bigint"), F.lit(0)) * F.col("copies"))

    num_valid_counts = F.size(F.array_compact(F.array(*_COUNT_COLUMNS)))
    return typed_df.groupBy(month_key("dt").alias("month")).agg(
        F.sum("copies").alias("total_rows"),
        weighted_sum(F.col("uid").isNull()).alias("null_uids"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.sum("late").alias("late_rows"),
        weighted_sum(num_valid_counts < len(_COUNT_COLUMNS)).alias("bad_counts"),
        weighted_sum(F.col("junk")).alias("junk_tokens"),
        weighted_sum(F.col("bikes") != F.col("tokens") - F.col("junk")).alias(
            "mismatches"
        ),
    )
