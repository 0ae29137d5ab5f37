"""DuckDB reference SQL for `dockflow.queries.demand`, including model fitting."""

from dockflow.queries.shared_sql import snap_to_zero

_HOURS_SQL = "SELECT uid, dt, rent_count FROM rental_hours WHERE uid <> -1"

_SPLIT_SQL = """
CASE WHEN dt < TIMESTAMP '2020-01-01' THEN 'train'
     WHEN dt > TIMESTAMP '2020-06-15' AND dt < TIMESTAMP '2021-01-01' THEN 'test'
     ELSE 'neither' END"""


def _trailing_sum_sql(window_hours: int) -> str:
    return f"""sum(rent_count) OVER (PARTITION BY uid ORDER BY epoch_us(dt)
               RANGE {window_hours * 3_600_000_000 - 1} PRECEDING)"""


def demand_features_sql(rentals_query: str) -> str:
    """Return SQL that adds the demand features to a query of hourly rentals."""
    return f"""
SELECT *, dt::DATE AS d, month(dt)::INT AS month, (isodow(dt) - 1)::INT AS dayofweek,
       hour(dt)::INT AS hour, week(dt)::INT AS weeknum,
       ({_trailing_sum_sql(48)} - {_trailing_sum_sql(24)})::DOUBLE AS rent_count_48_24,
       ({_trailing_sum_sql(25)} - {_trailing_sum_sql(24)})::DOUBLE AS rent_count_25_24,
       ({_trailing_sum_sql(168)} - {_trailing_sum_sql(144)})::DOUBLE AS rent_count_168_144
FROM ({rentals_query})"""


DEMAND_FEATURES = demand_features_sql(_HOURS_SQL)

_SPLIT_FEATURES_SQL = f"SELECT *, {_SPLIT_SQL} AS split FROM ({DEMAND_FEATURES})"
_TRAINING_SQL = f"SELECT * FROM ({_SPLIT_FEATURES_SQL}) WHERE split = 'train'"

TRAILING_RENTAL_SUMS = f"""
SELECT *, {_trailing_sum_sql(24)}::BIGINT AS last_24h, {_trailing_sum_sql(168)}::BIGINT AS last_168h
FROM ({_HOURS_SQL})"""

RENTAL_HISTORY_GAP_FILL = f"""
WITH known AS ({_HOURS_SQL}),
missing AS (
  SELECT uid, unnest(range(date_trunc('hour', dt) + INTERVAL 1 HOUR, next, INTERVAL 1 HOUR)) AS dt
  FROM (SELECT *, lead(dt) OVER (PARTITION BY uid ORDER BY dt) AS next FROM known)
  WHERE next <= dt + INTERVAL 48 HOUR)
SELECT uid, dt, false AS filled, NULL::INT AS donors, rent_count::DOUBLE AS rentals FROM known
UNION ALL
SELECT m.uid, m.dt, true, count(rent_count)::INT, avg(rent_count)
FROM (SELECT *, dt - to_days(unnest(range(1, 29))::INT) AS earlier FROM missing) m
LEFT JOIN known k ON k.uid = m.uid AND k.dt = earlier AND (isodow(k.dt) > 5) = (isodow(m.dt) > 5)
GROUP BY m.uid, m.dt"""

TRAIN_TEST_SPLIT = f"""
SELECT uid, split, count(*) AS hours, sum(rent_count)::BIGINT AS rentals, min(dt) AS first_dt,
       max(dt) AS last_dt, bool_or(split = 'train') OVER (PARTITION BY uid) AS has_model
FROM ({_SPLIT_FEATURES_SQL}) GROUP BY uid, split"""

AVERAGE_DAILY_RENTALS = f"""
SELECT uid, year(d)::INT AS year, count(*) AS days, sum(total)::BIGINT AS rentals,
       avg(total) AS mean_daily, median(total::DOUBLE) AS median_daily, max(total) AS max_daily,
       first(d ORDER BY total DESC, d) AS busiest_day
FROM (SELECT uid, dt::DATE AS d, sum(rent_count)::BIGINT AS total FROM ({_HOURS_SQL}) GROUP BY 1, 2)
GROUP BY 1, 2"""


def usage_profiles_sql(rentals_query: str) -> str:
    """Return SQL that computes usage profiles from a query of hourly rentals."""
    return f"""
WITH cells AS (
  SELECT uid, cell >= 24 AS weekend, (cell % 24)::INT AS hour
  FROM (SELECT uid, unnest(range(48)) AS cell FROM (SELECT DISTINCT uid FROM ({rentals_query})))),
means AS (
  SELECT uid, weekend, hour, count(rent_count) AS observed,
         coalesce(avg(rent_count), 0) AS mean_rentals
  FROM cells LEFT JOIN (SELECT *, isodow(dt) > 5 AS weekend, hour(dt) AS hour FROM ({rentals_query}))
  USING (uid, weekend, hour) GROUP BY ALL)
SELECT *, mean_rentals / nullif(sum(mean_rentals) OVER (PARTITION BY uid), 0) AS share FROM means"""


STATION_USAGE_PROFILES = usage_profiles_sql(_HOURS_SQL)

_TREE_FEATURES = ("weeknum", "dayofweek", "hour")


def _tree_level_sql(depth: int) -> str:
    """Return CTEs that try every threshold and split each node on the lowest absolute error."""
    bounds_sql = ", ".join(
        f"""CASE WHEN feature = {index} AND x[{index}] > cut THEN cut ELSE {name}_lo END AS {name}_lo,
            CASE WHEN feature = {index} AND x[{index}] <= cut THEN cut ELSE {name}_hi END AS {name}_hi"""
        for index, name in enumerate(_TREE_FEATURES, 1)
    )
    return f"""
cuts{depth} AS (
  SELECT uid, leaf, feature,
         (seen + lead(seen) OVER (PARTITION BY uid, leaf, feature ORDER BY seen)) / 2 AS cut
  FROM (SELECT DISTINCT uid, leaf, unnest([1, 2, 3]) AS feature, unnest(x) AS seen
        FROM level{depth})
  SEMI JOIN (SELECT uid, leaf FROM level{depth} GROUP BY ALL HAVING min(y) < max(y))
  USING (uid, leaf) QUALIFY cut IS NOT NULL),
sides{depth} AS (
  SELECT uid, leaf, feature, cut, x[feature] <= cut AS goes_left, y
  FROM level{depth} JOIN cuts{depth} USING (uid, leaf)),
best{depth} AS (
  SELECT uid, leaf, feature, cut FROM sides{depth}
  JOIN (SELECT * EXCLUDE (y), median(y) AS middle FROM sides{depth} GROUP BY ALL)
  USING (uid, leaf, feature, cut, goes_left) GROUP BY uid, leaf, feature, cut
  QUALIFY row_number() OVER (
    PARTITION BY uid, leaf ORDER BY sum(abs(y - middle)), feature, cut) = 1),
level{depth + 1} AS MATERIALIZED (
  SELECT uid, x, y, {bounds_sql},
         leaf || CASE WHEN cut IS NULL THEN '' WHEN x[feature] <= cut THEN 'L' ELSE 'R' END AS leaf
  FROM level{depth} LEFT JOIN best{depth} USING (uid, leaf))"""


_BOUND_COLUMNS = [f"{name}_{side}" for name in _TREE_FEATURES for side in ("lo", "hi")]

SEASONAL_TREE_MODELS = f"""
WITH level0 AS MATERIALIZED (
  SELECT uid, [weeknum, dayofweek, hour] AS x, rent_count::DOUBLE AS y, 'T' AS leaf,
         {", ".join(f"NULL::DOUBLE AS {bound}" for bound in _BOUND_COLUMNS)}
  FROM ({_TRAINING_SQL})),
{",".join(map(_tree_level_sql, range(4)))}
SELECT uid, leaf, {", ".join(_BOUND_COLUMNS)}, count(*) AS n, median(y) AS value
FROM level4 GROUP BY ALL"""

_MOMENTS_SQL = ", ".join(
    f"count(*) * sum({p} * {q}) - sum({p}) * sum({q}) AS {p}_{q}"
    for p, q in ("aa", "ab", "ac", "bb", "bc", "cc", "ay", "by", "cy")
)

# Solve the normal equations in exact integer arithmetic. The pseudo-inverse of a symmetric 3 x 3
# matrix follows from the highest non-zero coefficient (e3, e2 or e1) of its characteristic polynomial.
_SLOPES_SQL = ", ".join(f"""CASE WHEN e3 <> 0 THEN ({p}2 - e1 * {p}1 + e2 * {p}_y) / e3
             WHEN e2 <> 0 THEN (e1 * {p}_y - {p}1) / e2
             WHEN e1 <> 0 THEN {p}_y / e1 ELSE 0 END AS slope_{p}""" for p in "abc")

RECENT_LINEAR_MODELS = f"""
WITH moments AS (
  SELECT uid, count(*) AS n, avg(a) AS mean_a, avg(b) AS mean_b, avg(c) AS mean_c,
         avg(y) AS mean_y, {_MOMENTS_SQL}
  FROM (SELECT uid, rent_count_48_24::BIGINT AS a, rent_count_25_24::BIGINT AS b,
               rent_count_168_144::BIGINT AS c, rent_count AS y FROM ({_TRAINING_SQL}))
  GROUP BY uid),
powers AS (
  SELECT *, a_a + b_b + c_c AS e1,
    a_a * b_b + a_a * c_c + b_b * c_c - a_b * a_b - a_c * a_c - b_c * b_c AS e2,
    a_a * (b_b * c_c - b_c * b_c) - a_b * (a_b * c_c - b_c * a_c) + a_c * (a_b * b_c - b_b * a_c)
      AS e3,
    a_a * a_y + a_b * b_y + a_c * c_y AS a1, a_b * a_y + b_b * b_y + b_c * c_y AS b1,
    a_c * a_y + b_c * b_y + c_c * c_y AS c1, a_a * a1 + a_b * b1 + a_c * c1 AS a2,
    a_b * a1 + b_b * b1 + b_c * c1 AS b2, a_c * a1 + b_c * b1 + c_c * c1 AS c2
  FROM moments)
SELECT uid, n,
       {snap_to_zero("mean_y - slope_a * mean_a - slope_b * mean_b - slope_c * mean_c")} AS intercept,
       {snap_to_zero("slope_a")} AS coef_48_24, {snap_to_zero("slope_b")} AS coef_25_24,
       {snap_to_zero("slope_c")} AS coef_168_144
FROM (SELECT *, {_SLOPES_SQL} FROM powers)"""

_LEAF_CONDITION_SQL = " AND ".join(
    f"coalesce({name} > {name}_lo, true) AND coalesce({name} <= {name}_hi, true)"
    for name in _TREE_FEATURES
)

_LINEAR_PREDICTION_SQL = """intercept + coef_48_24 * rent_count_48_24 + coef_25_24 * rent_count_25_24
              + coef_168_144 * rent_count_168_144"""


def predictions_sql(features: str) -> str:
    """Return SQL that adds both models' predictions to a query of feature rows."""
    return f"""
SELECT f.*, value AS global_prediction, {snap_to_zero(_LINEAR_PREDICTION_SQL)} AS local_prediction
FROM ({features}) f JOIN ({RECENT_LINEAR_MODELS}) USING (uid)
JOIN ({SEASONAL_TREE_MODELS}) USING (uid) WHERE {_LEAF_CONDITION_SQL}"""


HOURLY_PREDICTIONS = f"""
SELECT uid, dt, split, rent_count, global_prediction, local_prediction
FROM ({predictions_sql(_SPLIT_FEATURES_SQL)}) WHERE split <> 'neither'"""

DAILY_SUMS = f"""
{snap_to_zero("sum(h.global_prediction)")} AS global_prediction,
{snap_to_zero("sum(h.local_prediction)")} AS local_prediction,
{snap_to_zero("sum(h.global_prediction) - sum(h.local_prediction)")} AS unmet_demand"""

DAILY_PREDICTIONS = f"""
SELECT uid, dt::DATE AS d, split, count(*) AS hours, sum(rent_count)::BIGINT AS rent_count,
       {DAILY_SUMS}
FROM ({HOURLY_PREDICTIONS}) h GROUP BY 1, 2, 3"""

_RESIDUALS_SQL = """rent_count, unnest(['global', 'local']) AS model,
                rent_count - unnest([global_prediction, local_prediction]) AS residual"""

_ABSOLUTE_ERROR_SQL = snap_to_zero("avg(abs(residual))")

_EXPLAINED_VARIANCE_SQL = snap_to_zero("""
CASE WHEN min(rent_count) = max(rent_count) THEN (var_pop(residual) < 1e-12)::DOUBLE
     ELSE 1 - var_pop(residual) / var_pop(rent_count) END""")

PREDICTION_QUALITY_REPORT = f"""
SELECT grain, split, model, unnest(['explained_variance', 'mean_absolute_error']) AS metric,
       count(*) AS n, unnest([{_EXPLAINED_VARIANCE_SQL}, {_ABSOLUTE_ERROR_SQL}]) AS value
FROM (SELECT 'hourly' AS grain, split, {_RESIDUALS_SQL} FROM ({HOURLY_PREDICTIONS})
      UNION ALL SELECT 'daily', split, {_RESIDUALS_SQL} FROM ({DAILY_PREDICTIONS}))
GROUP BY grain, split, model"""

STATION_QUALITY_SCORES = f"""
SELECT uid, split, model, count(*) AS days, {snap_to_zero("avg(residual)")} AS bias,
       {_ABSOLUTE_ERROR_SQL} AS mean_absolute_error, {_EXPLAINED_VARIANCE_SQL} AS explained_variance
FROM (SELECT uid, split, {_RESIDUALS_SQL} FROM ({DAILY_PREDICTIONS})) GROUP BY uid, split, model"""

CUSTOM_ESTIMATOR_PER_STATION = f"""
SELECT uid, dt, rent_count, (coalesce(total, 0) + 2 * overall) / (coalesce(n, 0) + 2) AS pred
FROM ({_SPLIT_FEATURES_SQL})
JOIN (SELECT uid, avg(rent_count) AS overall FROM ({_TRAINING_SQL}) GROUP BY uid) USING (uid)
LEFT JOIN (SELECT uid, dayofweek, hour, sum(rent_count) AS total, count(*) AS n
           FROM ({_TRAINING_SQL}) GROUP BY ALL) USING (uid, dayofweek, hour)
WHERE split = 'test'"""

YEAR_OVER_YEAR_DEMAND = f"""
WITH cells AS (
  SELECT a.uid, strftime(a.dt, '%Y%m') AS month, count(*) AS pairs, sum(a.rent_count) AS later,
         sum(b.rent_count) AS earlier
  FROM ({_HOURS_SQL}) a JOIN ({_HOURS_SQL}) b ON a.uid = b.uid AND b.dt = a.dt - INTERVAL 364 DAY
  GROUP BY 1, 2, isodow(a.dt) > 5, hour(a.dt)),
months AS (
  SELECT uid, month, sum(pairs)::BIGINT AS hours, sum(later)::BIGINT AS rentals,
         sum(earlier)::BIGINT AS rentals_before, rentals / nullif(rentals_before, 0) AS ratio
  FROM cells GROUP BY uid, month)
SELECT months.*,
       {snap_to_zero("sum(abs(later / nullif(rentals, 0) - earlier / nullif(rentals_before, 0))) / 2")}
         AS pattern_shift
FROM months JOIN cells USING (uid, month) GROUP BY ALL"""
