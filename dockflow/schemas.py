"""Input table schemas and the sentinel values used in the data."""

# Sentinel uid for a bike that is not docked at any station.
UNDOCKED_UID = -1

# The uid and place type that the feed uses for bikes left outside any station.
FREE_FLOATING_UID = 1000
FREE_FLOATING_PLACE_TYPE = "12"

# Place fields present in every version of the feed.
PLACE_FIELDS = (
    "uid",
    "lat",
    "lng",
    "name",
    "number",
    "bikes",
    "bike_racks",
    "free_racks",
    "place_type",
    "bike_numbers",
)

# A snapshot is the state of one place at one fetch time.
SNAPSHOT_COLUMNS = (*PLACE_FIELDS, "dt")

_BINARY_FILES_SCHEMA = "path string, content binary, arrived_at timestamp_ntz"

TABLE_SCHEMAS = {
    "station_snapshots": (
        "uid bigint, lat double, lng double, name string, number string, bikes string, "
        "bike_racks string, free_racks string, place_type string, bike_numbers string, "
        "dt timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "crawl_archives": _BINARY_FILES_SCHEMA,
    "crawl_pages": (
        "page_id bigint, sector string, batch_month string, fname string, html string, "
        "arrived_at timestamp_ntz"
    ),
    "monthly_files": _BINARY_FILES_SCHEMA,
    "rental_hours": "uid bigint, dt timestamp_ntz, rent_count bigint",
    "weather_forecasts": (
        "forecast_day date, issued_at timestamp_ntz, temp_c double, rain_mm double"
    ),
}
