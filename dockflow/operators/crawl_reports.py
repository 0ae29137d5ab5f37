"""Data quality reports on crawler output: archive months, daily coverage, schema drift, regions."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.text import file_month, file_name, parse_id, parse_number
from dockflow.functions.wallclock import fetch_time, floor_hour
from dockflow.operators.pages import (
    STAGE_OK,
    extract_payloads,
    extract_page_snapshots,
    validate_pages,
)
from dockflow.settings import FeedConfig
from dockflow.sources.feed_json import decode_regions
from dockflow.storage.scratch import materialize

MINUTES_PER_DAY = 24 * 60


def list_archive_months(paths: DataFrame) -> DataFrame:
    """Count archives per ``month`` parsed from ``path``, with each month's ordinal ``position``."""
    months = paths.groupBy(file_month("path").alias("month")).agg(
        F.count("*").alias("archives")
    )
    position = F.row_number().over(Window.orderBy("month"))
    return months.select("month", position.alias("position"), "archives")


def compute_daily_coverage(
    validated: DataFrame, minutes_per_fetch: int = 10
) -> DataFrame:
    """Compare each archive's valid pages with the fetches expected for its day.

    ``validated`` comes from `validate_archive_pages`. Valid pages from a different day are counted
    as ``stray_pages``.
    """
    is_valid = (F.col("stage") == STAGE_OK) & F.col("fname").isNotNull()
    is_same_day = F.substring("fname", 1, 8) == F.substring(file_name("archive"), 1, 8)
    slot = F.floor((F.hour("dt") * 60 + F.minute("dt")) / minutes_per_fetch)
    covered_slots = F.size(F.collect_set(F.when(is_valid & is_same_day, slot)))
    return validated.groupBy(F.col("archive").alias("path")).agg(
        F.every(F.col("stage") != "open_archive").alias("readable"),
        F.count("fname").alias("members"),
        F.count_if(is_valid).alias("good_pages"),
        (MINUTES_PER_DAY // minutes_per_fetch - covered_slots).alias("missing_slots"),
        F.count_if(is_valid & ~is_same_day).alias("stray_pages"),
    )


def explode_place_fields(
    pages: DataFrame, key: str, feed: FeedConfig = FeedConfig()
) -> DataFrame:
    """Return one row per place field: the page's ``key``, ``position``, ``field`` and ``value``."""
    places = extract_page_snapshots(
        validate_pages(pages, replace(feed, fields=())), [key]
    )
    return places.select(key, "position", F.explode("place").alias("field", "value"))


def detect_schema_drift(pages: DataFrame, feed: FeedConfig = FeedConfig()) -> DataFrame:
    """Count places with each field per ``batch_month``, and flag fields present in all months."""
    places = extract_page_snapshots(
        validate_pages(pages, replace(feed, fields=())), ["batch_month"]
    )
    # Append a sentinel entry with a null key to count the places in the same pass.
    sentinel = F.struct(
        *(F.lit(None).cast("string").alias(name) for name in ("key", "value"))
    )
    counts = (
        places.select(
            "batch_month", F.inline(F.array_append(F.map_entries("place"), sentinel))
        )
        .groupBy("batch_month", F.col("key").alias("field"))
        .agg(F.count("*").alias("present"), F.count("value").alias("filled"))
    )
    counts = materialize(counts)
    months = counts.where(F.col("field").isNull()).select("batch_month", "present")
    report_cols = {
        "share": F.col("present") / F.col("places"),
        "expected": F.col("field").isin(*feed.fields),
        "in_all_months": F.count("*").over(Window.partitionBy("field"))
        == months.count(),
    }
    fields = counts.dropna(subset="field").join(
        months.toDF("batch_month", "places"), "batch_month"
    )
    return fields.withColumns(report_cols).drop("places")


def summarize_regions_by_hour(
    pages: DataFrame, feed: FeedConfig = FeedConfig()
) -> DataFrame:
    """Aggregate pages, listings, distinct stations and mean bikes per region and hour."""
    payloads = extract_payloads(pages, feed).select(
        fetch_time("fname").alias("dt"), "payload"
    )
    regions = decode_regions(payloads.where(F.col("dt").isNotNull()), ["uid", "bikes"])
    places = regions.select(floor_hour("dt").alias("dt"), F.inline("regions")).select(
        F.col("name").alias("region"),
        "dt",
        F.posexplode_outer("places").alias("position", "place"),
    )
    return places.groupBy("region", "dt").agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("pages"),
        F.count("position").alias("listings"),
        F.count_distinct(parse_id("place.uid")).alias("stations"),
        F.avg(parse_number("place.bikes")).alias("mean_bikes"),
    )
