"""DuckDB SQL equivalents of the queries in `dockflow.queries.stations`."""

from dockflow.queries.bikes_sql import HOURLY_RENTALS
from dockflow.queries.network_sql import CUSTOMER_FLOW, DOCKING_STATIONS
from dockflow.queries.shared_sql import as_id, as_number, seconds

AVAILABILITY_WITH_LOADS = f"""
SELECT uid, date_trunc('hour', fetched) AS dt,
       first(racks ORDER BY fetched, racks) FILTER (racks IS NOT NULL) AS bike_racks,
       round_even(avg(present), 0) + 0 AS bikes,
       count(*) AS readings, max(strftime(loaded_at, '%Y%m')) AS last_load
FROM (SELECT uid, dt AS fetched, loaded_at, {as_number("bike_racks")} AS racks,
             {as_number("bikes")} AS present
      FROM station_snapshots WHERE uid IS NOT NULL)
GROUP BY 1, 2"""

HOURLY_AVAILABILITY = (
    f"SELECT uid, dt, bike_racks, bikes FROM ({AVAILABILITY_WITH_LOADS})"
)

_BIKE_SUMS = ", ".join(
    f"""coalesce(sum(bikes) OVER (PARTITION BY uid ORDER BY dt RANGE BETWEEN
        INTERVAL {start_lag - 1} HOUR PRECEDING AND INTERVAL {end_lag} HOUR PRECEDING), 0)
        AS bikes_{start_lag}_{end_lag}"""
    for start_lag, end_lag in ((48, 24), (25, 24), (168, 144))
)

AVAILABILITY_FEATURES = f"""
SELECT * FROM (SELECT *, {_BIKE_SUMS} FROM ({HOURLY_AVAILABILITY}))
WHERE bikes IS NOT NULL AND bike_racks IS NOT NULL"""

SUPPLY_AND_DEMAND_BY_DAY = f"""
SELECT uid, dt::DATE AS d, sum(rent_count)::BIGINT AS rentals, count(bikes)::INT AS known_hours,
       (count(*) FILTER (bikes = 0))::INT AS empty_hours, avg(bikes) AS mean_bikes,
       max(bikes) FILTER (hour(dt) = 6) AS morning_bikes,
       sum(rent_count) / nullif(avg(bikes), 0) AS rentals_per_bike
FROM ({HOURLY_AVAILABILITY}) LEFT JOIN ({HOURLY_RENTALS}) USING (uid, dt)
WHERE uid <> -1 GROUP BY 1, 2"""


def _zero_episodes_sql(column: str) -> str:
    return f"""
WITH readings AS (
  SELECT uid, dt, max({as_number(column)}) AS present FROM station_snapshots
  WHERE uid IS NOT NULL GROUP BY ALL HAVING present IS NOT NULL),
marked AS (
  SELECT *, min(dt) FILTER (present <> 0) OVER (
    PARTITION BY uid, date_trunc('month', dt) ORDER BY dt DESC) AS refilled
  FROM readings)
SELECT uid, min(dt) AS started, max(dt) AS last_empty, count(*) AS readings, refilled,
       {seconds("min(dt)", "refilled")} AS seconds
FROM marked WHERE present = 0 GROUP BY uid, date_trunc('month', dt), refilled"""


STOCKOUT_EPISODES = _zero_episodes_sql("bikes")

FULL_STATION_EPISODES = f"""
SELECT uid, started, last_empty AS last_full, readings, refilled AS freed, seconds
FROM ({_zero_episodes_sql("free_racks")}) WHERE uid IN ({DOCKING_STATIONS})"""

RENTALS_LOST_TO_STOCKOUTS = f"""
WITH hours AS MATERIALIZED (
  SELECT *, isodow(dt) > 5 AS weekend, hour(dt) AS hour
  FROM ({HOURLY_AVAILABILITY}) JOIN ({HOURLY_RENTALS}) USING (uid, dt) WHERE uid <> -1),
stocked AS (
  SELECT uid, weekend, hour, avg(rent_count) AS usual FROM hours WHERE bikes > 0 GROUP BY ALL)
SELECT uid, dt::DATE AS d, count(*) FILTER (bikes = 0) AS empty_hours,
       sum(rent_count)::BIGINT AS rentals,
       sum(greatest(usual - rent_count, 0)) FILTER (bikes = 0 AND usual IS NOT NULL) AS lost_rentals
FROM hours LEFT JOIN stocked USING (uid, weekend, hour) GROUP BY 1, 2 HAVING empty_hours > 0"""

MORNING_STOCK_TARGETS = f"""
WITH balances AS (
  SELECT *, sum(coalesce(net_flow, 0)) OVER (PARTITION BY uid, dt::DATE ORDER BY dt) AS day_balance
  FROM ({HOURLY_RENTALS}) LEFT JOIN ({CUSTOMER_FLOW}) USING (uid, dt)
  WHERE uid IN ({DOCKING_STATIONS}))
SELECT uid, isodow(d) > 5 AS weekend, count(*) AS days, quantile_disc(need, 0.5) AS usual_need,
       quantile_disc(need, 0.9) AS target_stock, max(need) AS worst_need
FROM (SELECT uid, dt::DATE AS d, greatest(-min(day_balance), 0)::BIGINT AS need
      FROM balances GROUP BY 1, 2)
GROUP BY 1, 2"""

_GEOLOCATED_SNAPSHOTS = """
SELECT * FROM station_snapshots
WHERE uid IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL AND NOT (lat = 0 AND lng = 0)
  AND place_type IS DISTINCT FROM '12'"""

STATION_VERSIONS = f"""
WITH kept AS (
  SELECT uid, dt, name, lat, lng FROM ({_GEOLOCATED_SNAPSHOTS}) WHERE name IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY uid, dt ORDER BY loaded_at DESC, lat DESC, lng DESC, name DESC) = 1),
changes AS (
  SELECT * FROM kept
  QUALIFY (name, lat, lng) IS DISTINCT FROM
          lag((name, lat, lng)) OVER (PARTITION BY uid ORDER BY dt))
SELECT uid, (row_number() OVER w)::INT AS version, name, lat, lng, dt AS valid_from,
       lead(dt) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY uid ORDER BY dt)"""

STATION_CRAWL_GAPS = f"""
WITH steps AS (
  SELECT uid, dt AS last_seen, lead(dt) OVER (PARTITION BY uid ORDER BY dt) AS next_seen
  FROM (SELECT DISTINCT uid, dt FROM station_snapshots WHERE uid IS NOT NULL))
SELECT *, {seconds("last_seen", "next_seen")} AS seconds,
       (SELECT count(*) FROM (SELECT DISTINCT dt FROM station_snapshots)
        WHERE dt > last_seen AND dt < next_seen) AS missed_fetches
FROM steps WHERE next_seen > last_seen + INTERVAL 15 MINUTE"""

NEARBY_STATIONS = f"""
WITH places AS (
  SELECT uid, radians(lat) AS phi, radians(lng) AS lam FROM ({_GEOLOCATED_SNAPSHOTS})
  WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY dt DESC, lat DESC, lng DESC) = 1),
distances AS (
  SELECT a.uid, b.uid AS neighbour, 2 * 6371000 * asin(sqrt(least(1,
    sin((b.phi - a.phi) / 2) ^ 2 + cos(a.phi) * cos(b.phi) * sin((b.lam - a.lam) / 2) ^ 2)))
    AS metres
  FROM places a JOIN places b ON a.uid <> b.uid)
SELECT *, (row_number() OVER (PARTITION BY uid ORDER BY round(metres, 3), neighbour))::INT
  AS position
FROM distances WHERE metres <= 500"""

SNAPSHOT_QUALITY_REPORT = f"""
WITH examined AS (
  SELECT *, coalesce(string_split(nullif(bike_numbers, ''), ','), []) AS tokens,
         len(list_filter(tokens, lambda token: {as_id("token")} IS NOT NULL)) AS valid
  FROM station_snapshots)
SELECT strftime(dt, '%Y%m') AS month, count(*) AS total_rows,
       count(*) FILTER (uid IS NULL) AS null_uids,
       count(*) - count(DISTINCT (uid, lat, lng, name, number, bikes, bike_racks, free_racks,
                                  place_type, bike_numbers, dt)) AS repeats,
       count(*) FILTER (loaded_at > dt + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER ({as_number("bikes")} IS NULL OR {as_number("bike_racks")} IS NULL
                        OR {as_number("free_racks")} IS NULL) AS bad_counts,
       sum(len(tokens) - valid)::BIGINT AS junk_tokens,
       count(*) FILTER ({as_number("bikes")} <> valid) AS mismatches
FROM examined GROUP BY 1"""
