"""DuckDB SQL equivalents of the `dockflow.queries.stores` queries that have no file inputs."""

from dockflow.queries.bikes_sql import HOURLY_RENTALS
from dockflow.queries.shared_sql import as_number
from dockflow.queries.stations_sql import AVAILABILITY_WITH_LOADS

EXPORT_MONTHLY_SNAPSHOTS = f"""
SELECT strftime(dt, '%Y%m') AS month, uid, CASE WHEN isfinite(lat) THEN lat END AS lat,
       CASE WHEN isfinite(lng) THEN lng END AS lng, nullif(name, '') AS name,
       nullif(number, '') AS number, {as_number("bikes")} AS bikes,
       {as_number("bike_racks")} AS bike_racks, {as_number("free_racks")} AS free_racks,
       nullif(place_type, '') AS place_type,
       coalesce(string_split(nullif(bike_numbers, ''), ','), []) AS bike_numbers,
       date_trunc('second', dt) AS dt
FROM station_snapshots"""

RENTAL_HISTORY_MERGE = f"""
SELECT uid, dt, coalesce(fresh.rent_count, earlier.rent_count) AS rent_count,
       CASE WHEN fresh.rent_count IS NULL THEN 'kept'
            WHEN earlier.rent_count IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM rental_hours earlier FULL JOIN ({HOURLY_RENTALS}) fresh USING (uid, dt)"""

AVAILABILITY_UPSERT = AVAILABILITY_WITH_LOADS

STATION_REGISTRY_UPSERT = """
SELECT uid, lat, lng, name, number, place_type, min(dt) OVER (PARTITION BY uid) AS first_seen,
       dt AS last_seen
FROM station_snapshots WHERE uid IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY uid ORDER BY dt DESC, loaded_at DESC, lat DESC NULLS LAST, lng DESC NULLS LAST,
  name DESC NULLS LAST, number DESC NULLS LAST, place_type DESC NULLS LAST) = 1"""
