"""DuckDB reference SQL for `dockflow.queries.bikes`, using the full grid of ticks and bikes."""

from dockflow.queries.shared_sql import as_id

_TOKENS_SQL = """
SELECT strftime(dt, '%Y%m') AS month, uid, dt,
       unnest(coalesce(string_split(nullif(bike_numbers, ''), ','), [NULL])) AS token
FROM station_snapshots"""

BIKE_SIGHTINGS = f"""
SELECT uid, dt, {as_id("token")} AS bike FROM ({_TOKENS_SQL})
WHERE uid <> -1 AND (token IS NULL OR bike IS NOT NULL)"""


def _positions_sql(batch_expr: str) -> str:
    return f"""
WITH seen AS MATERIALIZED (SELECT DISTINCT {batch_expr} AS batch, * FROM ({BIKE_SIGHTINGS})),
ticks AS (
  SELECT *, row_number() OVER (PARTITION BY batch ORDER BY dt) AS tick
  FROM (SELECT DISTINCT batch, dt FROM seen)),
grid AS (
  SELECT batch, bike, dt, tick, coalesce(seen.uid, -1) AS uid
  FROM ticks JOIN (SELECT DISTINCT batch, bike FROM seen WHERE bike IS NOT NULL) USING (batch)
  LEFT JOIN seen USING (batch, dt, bike))
SELECT *, lag(uid) OVER w AS previous_uid, lead(uid) OVER w AS next_uid, lead(dt) OVER w AS next_dt
FROM grid WINDOW w AS (PARTITION BY batch, bike ORDER BY dt, uid)"""


def _hourly_counts_sql(positions_query: str) -> str:
    return f"""
SELECT uid, date_trunc('hour', dt) AS dt,
       count(*) FILTER (uid <> -1 AND next_uid <> uid) AS rent_count,
       count(*) FILTER (uid <> -1 AND previous_uid <> uid) AS return_count
FROM (SELECT uid, dt, previous_uid, next_uid FROM ({positions_query})
      UNION ALL SELECT uid, dt, NULL, NULL FROM ({BIKE_SIGHTINGS}) WHERE bike IS NULL)
GROUP BY 1, 2"""


POSITIONS = _positions_sql("strftime(dt, '%Y%m')")

HOURLY_RENTALS = f"SELECT uid, dt, rent_count FROM ({_hourly_counts_sql(POSITIONS)})"

HOURLY_RENTALS_CONTINUOUS = f"""
SELECT uid, dt, whole.rent_count, whole.rent_count - monthly.rent_count AS recovered
FROM ({_hourly_counts_sql(_positions_sql("'all'"))}) whole JOIN ({HOURLY_RENTALS}) monthly USING (uid, dt)
WHERE uid <> -1"""

HOURLY_NET_FLOW = f"""
SELECT *, return_count - rent_count AS net_flow,
       sum(return_count - rent_count) OVER (PARTITION BY uid, dt::DATE ORDER BY dt)::BIGINT
         AS day_balance
FROM ({_hourly_counts_sql(POSITIONS)}) WHERE uid <> -1"""

RENTAL_EVENTS = f"""
SELECT bike, dt, uid, next_uid, next_dt FROM ({POSITIONS}) WHERE uid <> -1 AND next_uid <> uid"""

BIKE_STATION_PAIRS = f"""
WITH listed AS MATERIALIZED ({_TOKENS_SQL})
SELECT ticks.month, ticks.dt, tokens.token, {as_id("tokens.token")} AS bike,
       coalesce(listed.uid, -1) AS uid
FROM (SELECT DISTINCT month, dt FROM listed) ticks
JOIN (SELECT DISTINCT month, token FROM listed) tokens ON ticks.month = tokens.month
LEFT JOIN listed ON listed.dt = ticks.dt AND listed.token IS NOT DISTINCT FROM tokens.token"""

BIKE_TIMELINE = f"""
SELECT month, row_number() OVER w AS seq, bike, dt, uid,
       CASE WHEN lead(bike) OVER w = bike THEN lead(uid) OVER w END AS next_uid
FROM (SELECT strftime(dt, '%Y%m') AS month, bike, dt, uid FROM ({BIKE_SIGHTINGS})
      UNION ALL SELECT batch, bike, dt, uid FROM ({POSITIONS}) WHERE uid = -1)
WINDOW w AS (PARTITION BY month ORDER BY bike NULLS LAST, dt, uid)"""

DOUBLE_LISTED_BIKES = f"""
SELECT bike, dt, count(*)::INT AS stations, string_agg(uid::VARCHAR, ',' ORDER BY uid) AS uids
FROM (SELECT DISTINCT * FROM ({BIKE_SIGHTINGS}) WHERE bike IS NOT NULL)
GROUP BY bike, dt HAVING count(*) > 1"""

FLEET_IN_USE = f"""
SELECT dt, count(DISTINCT bike) AS fleet, count(DISTINCT bike) FILTER (uid <> -1) AS docked,
       count(*) FILTER (uid = -1) AS undocked,
       count(*) FILTER (uid = -1 AND dt BETWEEN first_listed AND last_listed) AS under_way
FROM (SELECT *, min(dt) FILTER (uid <> -1) OVER w AS first_listed,
                max(dt) FILTER (uid <> -1) OVER w AS last_listed
      FROM ({POSITIONS}) WINDOW w AS (PARTITION BY batch, bike))
GROUP BY dt"""

MONTHLY_DISTINCT_KEYS = f"""
SELECT month, count(DISTINCT dt) AS ticks, count(DISTINCT bike) AS bikes,
       count(DISTINCT uid) AS stations,
       count(DISTINCT bike) FILTER (month = bike_since) AS new_bikes,
       count(DISTINCT uid) FILTER (month = station_since) AS new_stations
FROM (SELECT *, min(month) OVER (PARTITION BY bike) AS bike_since,
                min(month) OVER (PARTITION BY uid) AS station_since
      FROM (SELECT strftime(dt, '%Y%m') AS month, * FROM ({BIKE_SIGHTINGS})))
GROUP BY month"""
