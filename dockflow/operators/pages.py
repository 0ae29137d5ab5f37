"""Parses crawled pages into station snapshots and an error log, without a shuffle.

A pages DataFrame has the columns ``fname`` and ``html``. Any other columns, such as an id or a
batch, are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from dockflow.functions.payload import apply_repairs, count_repairs, extract_payload
from dockflow.functions.text import null_if_empty, parse_id, parse_number
from dockflow.functions.wallclock import fetch_time
from dockflow.settings import FeedConfig
from dockflow.sources.feed_json import decode_regions

STAGE_OK = "ok"

_FIELD_PARSERS = {"uid": parse_id, "lat": parse_number, "lng": parse_number}


def extract_payloads(pages: DataFrame, feed: FeedConfig = FeedConfig()) -> DataFrame:
    """Replace ``html`` with the repaired ``payload`` and the number of ``repairs`` applied."""
    raw_payloads = pages.withColumn(
        "payload", extract_payload("html", feed.variable)
    ).drop("html")
    return raw_payloads.withColumns(
        {
            "payload": apply_repairs("payload", feed.repairs),
            "repairs": count_repairs("payload", feed.repairs),
        }
    )


def validate_pages(pages: DataFrame, feed: FeedConfig = FeedConfig()) -> DataFrame:
    """Parse every page, keeping one row per page whether it is valid or not.

    Adds ``dt`` (the timestamp in the file name), ``stage`` (``ok``, or the first step that failed),
    ``error`` and ``places`` (those in the feed's region, null unless the page is valid).
    """
    payloads = extract_payloads(
        pages.withColumn("undecoded", F.col("html").isNull()), feed
    )
    decoded = decode_regions(payloads.drop("repairs"), feed.fields, feed.region)
    first_error = (
        F.when(
            F.col("undecoded"),
            _error_struct("decode", "the page is damaged or not UTF-8"),
        )
        .when(
            F.col("json_error").isNotNull(),
            _error_struct("process_json", F.col("json_error")),
        )
        .when(
            F.col("regions").isNull(),
            _error_struct("extract_json", f"no line sets {feed.variable}"),
        )
        .when(
            F.col("dt").isNull(),
            _error_struct("timestamp", "the page name holds no valid time"),
        )
    )
    validated_pages = decoded.withColumn("dt", fetch_time("fname")).withColumn(
        "fault", first_error
    )
    return validated_pages.select(
        *pages.drop("html").columns,
        "dt",
        F.coalesce("fault.stage", F.lit(STAGE_OK)).alias("stage"),
        F.col("fault.error").alias("error"),
        F.when(F.col("fault").isNull(), F.get("regions", 0)["places"]).alias("places"),
    )


def validate_archive_pages(
    members: DataFrame, feed: FeedConfig = FeedConfig()
) -> DataFrame:
    """Apply `validate_pages` to extracted archive members, adding the stage ``open_archive``.

    Every archive keeps at least one row: a readable but empty archive is ok and has no places.
    """
    is_unreadable = ~F.col("readable")
    is_empty = F.col("fname").isNull()
    status_columns = {
        "stage": F.when(is_unreadable, "open_archive")
        .when(is_empty, STAGE_OK)
        .otherwise(F.col("stage")),
        "error": F.when(is_unreadable, "not a readable ZIP file").when(
            ~is_empty, F.col("error")
        ),
    }
    return validate_pages(members, feed).withColumns(status_columns).drop("readable")


def extract_page_errors(
    validated_pages: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the ``extra_columns``, ``fname``, ``stage`` and ``error`` of each failed page."""
    return validated_pages.where(F.col("stage") != STAGE_OK).select(
        *extra_columns, "fname", "stage", "error"
    )


def extract_page_snapshots(
    validated_pages: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode valid pages to one row per place: ``extra_columns``, ``position``, fields and ``dt``.

    The id and coordinates are parsed. Counts and lists stay raw, so that nothing is lost before
    they are stored. If the feed keeps all keys, they are returned as the map column ``place``.
    """
    places = validated_pages.select(
        *extra_columns, F.posexplode("places").alias("position", "place"), "dt"
    )
    place_type = places.schema["place"].dataType
    if isinstance(place_type, MapType):
        return places
    fields = [
        _FIELD_PARSERS.get(name, null_if_empty)(F.col("place")[name]).alias(name)
        for name in place_type.names
    ]
    return places.select(*extra_columns, "position", *fields, "dt")


def _error_struct(stage: str, error: str | Column) -> Column:
    return F.struct(F.lit(stage).alias("stage"), F.lit(error).alias("error"))
