"""DuckDB reference SQL for `dockflow.queries.network`."""

from dockflow.queries.bikes_sql import HOURLY_RENTALS, POSITIONS, RENTAL_EVENTS
from dockflow.queries.shared_sql import seconds

_MIN_UID_SIGHTINGS_SQL = f"""
SELECT * FROM (
  SELECT batch, bike, dt, tick, min(uid) AS uid, max(tick) OVER (PARTITION BY batch) AS last_tick
  FROM ({POSITIONS}) GROUP BY batch, bike, dt, tick)
WHERE uid <> -1"""

BIKE_RIDES = f"""
SELECT *, {seconds("started", "ended")} AS seconds FROM (
  SELECT bike, dt AS started, lead(dt) OVER w AS ended, uid AS from_uid, lead(uid) OVER w AS to_uid
  FROM ({_MIN_UID_SIGHTINGS_SQL}) WINDOW w AS (PARTITION BY batch, bike ORDER BY dt)
  QUALIFY to_uid <> from_uid OR lead(tick) OVER w > tick + 1)"""

BIKE_STAYS = f"""
SELECT bike, min(dt) AS first_dt, max(dt) AS last_dt, uid, count(*) AS ticks,
       CASE WHEN max(tick) = max(last_tick) THEN 'open'
            WHEN max(tick) < max(last_listed) THEN 'ride' ELSE 'vanished' END AS ending
FROM (SELECT *, tick - row_number() OVER (PARTITION BY batch, bike, uid ORDER BY dt) AS island,
                max(tick) OVER (PARTITION BY batch, bike) AS last_listed
      FROM ({_MIN_UID_SIGHTINGS_SQL}))
GROUP BY batch, bike, uid, island"""

RIDE_GRAPH_EDGES = f"""
SELECT from_uid, to_uid, count(*) AS rides, count(DISTINCT bike) AS bikes,
       avg(seconds) AS mean_seconds, count(*) / sum(count(*)) OVER (PARTITION BY from_uid) AS share
FROM ({BIKE_RIDES}) GROUP BY from_uid, to_uid"""

BULK_MOVES = f"""
SELECT moves.*, rent_count AS hour_rentals
FROM (SELECT from_uid, to_uid, started, ended, count(*) AS bikes FROM ({BIKE_RIDES})
      WHERE from_uid <> to_uid GROUP BY ALL HAVING count(*) >= 5) moves
JOIN ({HOURLY_RENTALS}) ON uid = from_uid AND dt = date_trunc('hour', started)"""

DOCKING_STATIONS = """
SELECT uid FROM station_snapshots WHERE uid <> -1
GROUP BY uid HAVING count(*) FILTER (place_type = '12') = 0"""

_STAFF_RIDES_SQL = f"""
FROM ({BIKE_RIDES}) WHERE from_uid <> to_uid
QUALIFY count(*) OVER (PARTITION BY from_uid, to_uid, started, ended) >= 5"""

# Count a departure or arrival only if no station lists the bike at both consecutive ticks.
_BIKE_TRANSITIONS_SQL = f"""
SELECT bike, dt, list_min(stations) AS lowest_uid,
       NOT list_has_any(stations, lead(stations) OVER w) AS leaves,
       NOT list_has_any(stations, lag(stations) OVER w) AS arrives
FROM (SELECT batch, bike, dt, list(uid) AS stations FROM ({POSITIONS}) GROUP BY ALL)
WINDOW w AS (PARTITION BY batch, bike ORDER BY dt)"""

CUSTOMER_FLOW = f"""
WITH carried AS MATERIALIZED ({_STAFF_RIDES_SQL})
SELECT lowest_uid AS uid, date_trunc('hour', dt) AS dt,
       count(*) FILTER (arrives AND (bike, dt) NOT IN (SELECT (bike, ended) FROM carried))
       - count(*) FILTER (leaves AND (bike, dt) NOT IN (SELECT (bike, started) FROM carried))
         AS net_flow
FROM ({_BIKE_TRANSITIONS_SQL}) WHERE lowest_uid <> -1 GROUP BY 1, 2"""

HOURLY_CUSTOMER_RENTALS = f"""
WITH moved AS (SELECT bike, started AS dt, true AS by_staff FROM ({_STAFF_RIDES_SQL})),
causes AS (
  SELECT uid, date_trunc('hour', dt) AS hour,
         CASE WHEN next_dt = dt OR NOT leaves THEN 'double' WHEN by_staff THEN 'staff'
              ELSE 'rider' END AS cause
  FROM ({RENTAL_EVENTS}) JOIN ({_BIKE_TRANSITIONS_SQL}) USING (bike, dt) LEFT JOIN moved USING (bike, dt))
SELECT h.uid, dt, rent_count, count(*) FILTER (cause = 'double') AS double_listed,
       count(*) FILTER (cause = 'staff') AS staff_moved,
       count(*) FILTER (cause = 'rider') AS customers
FROM ({HOURLY_RENTALS}) h LEFT JOIN causes ON h.uid = causes.uid AND dt = hour
WHERE h.uid <> -1 GROUP BY ALL"""

SERVICE_AREAS = f"""
WITH RECURSIVE docks AS ({DOCKING_STATIONS}),
busy AS MATERIALIZED (
  SELECT from_uid, to_uid FROM ({RIDE_GRAPH_EDGES})
  WHERE rides >= 10 AND from_uid IN (FROM docks) AND to_uid IN (FROM docks)),
links AS MATERIALIZED (FROM busy INTERSECT SELECT to_uid, from_uid FROM busy),
reach AS (
  SELECT uid, uid AS other FROM docks
  UNION SELECT uid, to_uid FROM reach JOIN links ON other = from_uid)
SELECT uid, min(other) AS area, count(*) AS stations FROM reach GROUP BY uid"""
