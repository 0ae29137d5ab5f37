"""DuckDB SQL equivalents of the queries in `dockflow.queries.supply`."""

from dockflow.queries.bikes_sql import HOURLY_RENTALS
from dockflow.queries.demand_sql import (
    DAILY_PREDICTIONS,
    DAILY_SUMS,
    HOURLY_PREDICTIONS,
    demand_features_sql,
    predictions_sql,
)
from dockflow.queries.network_sql import BULK_MOVES
from dockflow.queries.stations_sql import SUPPLY_AND_DEMAND_BY_DAY

RECOMMENDATION_FLAG = """
CASE WHEN ceil(global_prediction) <> 0
       THEN ceil(round(unmet_demand, 6)) / ceil(global_prediction) + 0
     WHEN ceil(round(unmet_demand, 6)) <> 0 THEN sign(unmet_demand) * 'infinity'::DOUBLE END AS pct,
coalesce(round(unmet_demand, 6) > 25 AND pct > 0.3, false)::INT AS recommendation"""

SUPPLY_RECOMMENDATIONS = f"""
SELECT * EXCLUDE (split, hours), {RECOMMENDATION_FLAG} FROM ({DAILY_PREDICTIONS}) WHERE split = 'test'"""

SNAPSHOTS_TO_RECOMMENDATIONS = f"""
WITH rental_hours AS MATERIALIZED ({HOURLY_RENTALS}) {SUPPLY_RECOMMENDATIONS}"""

SHORTAGE_STATION_DAYS = f"""
SELECT d, uid,
       (row_number() OVER (PARTITION BY d ORDER BY bikes_to_supply DESC, uid))::INT AS priority,
       unmet_demand, pct, bikes_to_supply
FROM (SELECT *, ceil(round(unmet_demand, 6))::BIGINT AS bikes_to_supply
      FROM ({SUPPLY_RECOMMENDATIONS}) WHERE recommendation = 1)"""

THRESHOLD_SWEEP = f"""
SELECT count_threshold, pct_threshold, count(uid) AS station_days, count(DISTINCT uid) AS stations,
       count(DISTINCT d) AS days, coalesce(sum(ceil(round(unmet_demand, 6))), 0)::BIGINT AS bikes
FROM (SELECT *, unnest([0.05, 0.1, 0.3, 0.5]::DOUBLE[]) AS pct_threshold
      FROM (SELECT unnest([2, 5, 10, 25, 50]) AS count_threshold))
LEFT JOIN ({SUPPLY_RECOMMENDATIONS})
ON round(unmet_demand, 6) > count_threshold AND pct > pct_threshold
GROUP BY 1, 2"""

STATION_DAY_SERIES = f"""
SELECT h.uid, dt, (row_number() OVER (ORDER BY dt))::INT AS position, rent_count,
       global_prediction, local_prediction
FROM ({HOURLY_PREDICTIONS}) h
JOIN (SELECT uid, d FROM ({SUPPLY_RECOMMENDATIONS})
      ORDER BY round(unmet_demand, 6) DESC, uid, d LIMIT 1) neediest
ON h.uid = neediest.uid AND dt::DATE = d"""

_WITH_FORECAST_HOURS = """
SELECT uid, dt, rent_count, false AS coming FROM rental_hours
UNION ALL
SELECT uid, max(dt)::DATE + INTERVAL 1 DAY + to_hours(unnest(range(24))), 0, true
FROM rental_hours WHERE dt >= TIMESTAMP '2020-01-01' GROUP BY uid"""

NEXT_DAY_SUPPLY_FORECAST = f"""
SELECT *, {RECOMMENDATION_FLAG} FROM (
  SELECT uid, d, {DAILY_SUMS} FROM ({predictions_sql(demand_features_sql(_WITH_FORECAST_HOURS))}) h
  WHERE coming GROUP BY uid, d)"""

DELIVERED_VS_RECOMMENDED = f"""
WITH asked AS (
  SELECT uid, d, if(recommendation = 1, ceil(round(unmet_demand, 6)), 0)::BIGINT AS recommended
  FROM ({SNAPSHOTS_TO_RECOMMENDATIONS})),
days AS (
  SELECT uid, d, recommended, count(bikes) AS deliveries,
         coalesce(sum(bikes), 0)::BIGINT AS delivered
  FROM asked FULL JOIN (
    SELECT to_uid AS uid, (ended + INTERVAL 12 HOUR)::DATE AS d, bikes FROM ({BULK_MOVES}))
  USING (uid, d) GROUP BY ALL)
SELECT *, if(recommended < delivered, 0, recommended - delivered) AS shortfall,
       CASE WHEN recommended IS NULL THEN 'unscored'
            WHEN recommended = 0 THEN if(delivered = 0, 'not_needed', 'unrequested')
            WHEN delivered = 0 THEN 'missed' WHEN shortfall > 0 THEN 'partial' ELSE 'full' END
         AS status
FROM days WHERE uid <> 1000"""

RECOMMENDATION_VALIDATION = f"""
WITH used AS MATERIALIZED (
  SELECT uid, recommendation = 1 AS flagged, empty_hours > 0 AS dry, round(unmet_demand, 6) AS unmet
  FROM ({SNAPSHOTS_TO_RECOMMENDATIONS}) JOIN ({SUPPLY_AND_DEMAND_BY_DAY}) USING (uid, d)
  WHERE known_hours > 0 AND uid <> 1000),
counted AS (
  SELECT uid, count(*) AS days, count(*) FILTER (flagged AND dry) AS hits,
         count(*) FILTER (flagged AND NOT dry) AS false_alarms,
         count(*) FILTER (dry AND NOT flagged) AS misses
  FROM used GROUP BY uid),
paired AS (
  SELECT uid, avg((sign(a.unmet - b.unmet) + 1) / 2) AS auc
  FROM used a JOIN used b USING (uid) WHERE a.dry AND NOT b.dry GROUP BY uid)
SELECT counted.*, hits / nullif(hits + false_alarms, 0) AS "precision",
       hits / nullif(hits + misses, 0) AS recall, auc
FROM counted LEFT JOIN paired USING (uid)"""
