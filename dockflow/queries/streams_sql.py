"""DuckDB SQL equivalents of the final output of the jobs in `dockflow.queries.streams`."""

from dockflow.queries.bikes_sql import BIKE_SIGHTINGS, HOURLY_RENTALS
from dockflow.queries.crawl_sql import PAGE_SNAPSHOTS_BY_BATCH
from dockflow.queries.shared_sql import as_number
from dockflow.queries.stations_sql import HOURLY_AVAILABILITY
from dockflow.queries.supply_sql import SUPPLY_RECOMMENDATIONS

STREAM_PAGE_INGEST = PAGE_SNAPSHOTS_BY_BATCH

STREAM_DISTINCT_SNAPSHOTS = (
    "SELECT DISTINCT * EXCLUDE (loaded_at) FROM station_snapshots"
)

STREAM_HOURLY_AVAILABILITY = HOURLY_AVAILABILITY

STREAM_HOURLY_RENTALS = f"SELECT * FROM ({HOURLY_RENTALS}) WHERE uid <> -1"

STREAM_BIKE_LAST_SEEN = f"""
SELECT bike, first(uid ORDER BY dt DESC, uid) AS uid, min(dt) AS first_seen, max(dt) AS last_seen,
       max(dt) + INTERVAL 24 HOUR < max(max(dt)) OVER () AS missing
FROM ({BIKE_SIGHTINGS}) WHERE bike IS NOT NULL GROUP BY bike"""

STREAM_EMPTY_SESSIONS = f"""
WITH readings AS (
  SELECT *, dt >= lag(dt) OVER (PARTITION BY uid ORDER BY dt) + INTERVAL 25 MINUTE AS apart
  FROM (SELECT DISTINCT uid, dt FROM station_snapshots
        WHERE uid IS NOT NULL AND {as_number("bikes")} = 0))
SELECT uid, min(dt) AS started, max(dt) AS ended, count(*) AS readings
FROM (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY uid ORDER BY dt) AS run FROM readings)
GROUP BY uid, run HAVING count(*) >= 3"""

STREAM_SUPPLY_ALERTS = f"""
SELECT * EXCLUDE (recommendation) FROM ({SUPPLY_RECOMMENDATIONS}) WHERE recommendation = 1"""
