"""DuckDB reference SQL for the queries in `dockflow.queries.crawl` that do not read archives."""

from dockflow.queries.shared_sql import as_id, as_number
from dockflow.schemas import PLACE_FIELDS

_PAYLOADS_SQL = r"""
SELECT * EXCLUDE (found), replace(found, 'Ombrelle\''a', 'Ombrellea') AS payload,
       coalesce(len(string_split(found, 'Ombrelle\''a')) - 1, 0)::INT AS repairs
FROM (SELECT *, regexp_extract_all(html, '(?m)^.*var PLACES_DB = ''(.*)'';', 1)[1] AS found
      FROM crawl_pages)"""

PAGE_PAYLOADS = f"SELECT page_id, payload, repairs FROM ({_PAYLOADS_SQL})"

_TIMESTAMPED_PAGES_SQL = f"""
SELECT *, CASE WHEN regexp_matches(fname, '(?s)^[0-9]{{8}}.([01][0-9]|2[0-3])([0-5][0-9]){{2}}')
               THEN try_strptime(fname[1:8] || fname[10:15], '%Y%m%d%H%M%S') END AS dt
FROM ({_PAYLOADS_SQL})"""

_REGIONS_SQL = f"""
WITH listed AS (
  SELECT page_id, batch_month, dt, unnest(regions) AS region,
         generate_subscripts(regions, 1) AS nth
  FROM (SELECT *, json_extract(TRY_CAST(payload AS JSON), '$[*]') AS regions FROM ({_TIMESTAMPED_PAGES_SQL}))),
firsts AS (
  SELECT *, region ->> '$.region_info.name' AS name FROM listed
  QUALIFY bool_and(name IS NOT NULL) OVER (PARTITION BY page_id)
      AND row_number() OVER (PARTITION BY page_id, name ORDER BY nth) = 1)
SELECT page_id, batch_month, dt, name, json_extract(region, '$.places[*]') AS places FROM firsts
WHERE json_type(region, '$.places') = 'ARRAY'
  AND len(list_filter(json_type(region, '$.places[*]'), lambda kind: kind <> 'OBJECT')) = 0"""

_TARGET_REGION_SQL = f"SELECT * FROM ({_REGIONS_SQL}) WHERE name = 'Test City'"

PAGE_OUTCOMES = f"""
SELECT page_id,
       CASE WHEN html IS NULL THEN 'decode' WHEN payload IS NULL THEN 'extract_json'
            WHEN own.name IS NULL THEN 'process_json' WHEN page.dt IS NULL THEN 'timestamp'
            ELSE 'ok' END AS stage,
       page.dt, CASE WHEN stage = 'ok' THEN len(own.places)::INT END AS places
FROM ({_TIMESTAMPED_PAGES_SQL}) page LEFT JOIN ({_TARGET_REGION_SQL}) own USING (page_id)"""

_PLACES_SQL = f"""
SELECT page_id, (generate_subscripts(places, 1) - 1)::INT AS position, batch_month, dt,
       unnest(places) AS place
FROM ({_TARGET_REGION_SQL}) WHERE dt IS NOT NULL"""

_TEXT_FIELDS_SQL = ", ".join(
    f"nullif(place ->> '{name}', '') AS {name}" for name in PLACE_FIELDS[3:]
)

PAGE_SNAPSHOTS_BY_BATCH = f"""
SELECT page_id, position, batch_month, {as_id("(place ->> 'uid')")} AS uid,
       {as_number("(place ->> 'lat')")} AS lat, {as_number("(place ->> 'lng')")} AS lng,
       {_TEXT_FIELDS_SQL}, dt
FROM ({_PLACES_SQL})"""

PARSE_PAGES = f"SELECT * EXCLUDE (batch_month) FROM ({PAGE_SNAPSHOTS_BY_BATCH})"

_FIELDS_SQL = f"""
SELECT *, place ->> field AS value
FROM (SELECT *, unnest(json_keys(place)) AS field FROM ({_PLACES_SQL}))"""

FEED_SCHEMA_DRIFT = f"""
WITH months AS (SELECT batch_month, count(*) AS total FROM ({_PLACES_SQL}) GROUP BY batch_month)
SELECT batch_month, field, count(*) AS present, count(value) AS filled,
       count(*) / total AS share, field IN {PLACE_FIELDS} AS expected,
       count(*) OVER (PARTITION BY field) = (SELECT count(*) FROM months) AS in_all_months
FROM ({_FIELDS_SQL}) JOIN months USING (batch_month) GROUP BY batch_month, field, total"""

ALL_REGIONS_HOURLY = f"""
SELECT name AS region, date_trunc('hour', dt) AS dt, count(DISTINCT page_id) AS pages,
       count(place) AS listings, count(DISTINCT {as_id("(place ->> 'uid')")}) AS stations,
       avg({as_number("(place ->> 'bikes')")}) AS mean_bikes
FROM (SELECT *, unnest(list_append(places, NULL)) AS place FROM ({_REGIONS_SQL}) WHERE dt IS NOT NULL)
GROUP BY 1, 2"""
