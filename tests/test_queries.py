"""Check every catalog query against an independent reference, on sample and edge-case tables.

A test selects its query with the ``query`` mark and receives the output through the ``result``
fixture. Spark is mostly idle on small tables, so the selected queries run concurrently.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from importlib import import_module
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from dockflow.models.sequence import TrainingSettings
from dockflow.plans.forecasts import forecast_with_sequences
from dockflow.queries import (
    bikes_sql,
    demand_sql,
    inputs,
    network_sql,
    stations_sql,
    supply_sql,
)
from dockflow.queries.catalog import get_all_queries
from dockflow.schemas import TABLE_SCHEMAS
from tests import brute_force
from tests.exact_transport import assert_near_optimal
from tests.helpers import make_arrow_table, assert_same_rows, rows_of, sql

QUERIES = get_all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
CHECKED_QUERIES = set()


def query(*names):
    CHECKED_QUERIES.update(names)
    return pytest.mark.parametrize("name", names)


@pytest.fixture(scope="module")
def running(request, spark, sample_tables, odd_tables):
    table_dirs = {"sample_tables": sample_tables, "odd_tables": odd_tables}
    tests = request.session.items
    selected_params = [
        test.callspec.params for test in tests if "result" in test.fixturenames
    ]
    runs = dict.fromkeys(
        (params["name"], table_dirs[params["tables"]]) for params in selected_params
    )
    pool = ThreadPoolExecutor(5)
    yield {
        run: pool.submit(lambda name, path: QUERIES[name](spark, path).toArrow(), *run)
        for run in runs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def result(running, name, tables):
    return running[name, tables].result()


def records(pdf: pd.DataFrame, *columns: str) -> list[tuple]:
    return rows_of(pa.Table.from_pandas(pdf[list(columns)], preserve_index=False))


def get_column_types(table: pa.Table) -> list[tuple]:
    return [column[:2] for column in rows_of(sql("DESCRIBE given", given=table))]


def split_features(tables):
    features = sql(demand_sql.DEMAND_FEATURES, tables).to_pandas()
    test_mask = (features["dt"] > "2020-06-15") & (features["dt"] < "2021-01-01")
    return features[features["dt"] < "2020-01-01"], features[test_mask]


def archives(tables):
    return brute_force.read_binary_files(tables, "crawl_archives", ".zip")


def read_monthly_records(tables):
    files = brute_force.read_binary_files(tables, "monthly_files", ".csv.gz")
    return [
        (path, row)
        for path in files
        for row in brute_force.parse_monthly_records(files[path])
    ]


def to_snapshot_table(rows):
    return make_arrow_table(TABLE_SCHEMAS["station_snapshots"], rows)


@query(*STATEMENTS)
def test_matches_reference_sql(result, name, tables):
    expected = sql(STATEMENTS[name], tables)
    assert get_column_types(result) == get_column_types(expected)
    assert len(expected) > 0
    except_all = partial(sql, "FROM one EXCEPT ALL FROM other")
    assert_same_rows(
        except_all(one=result, other=expected), except_all(one=expected, other=result)
    )


@query("places_all_fields")
def test_all_fields_preserve_raw_text(result, tables):
    pages = rows_of(
        sql("SELECT page_id, fname, coalesce(html, '') FROM crawl_pages", tables)
    )
    expected = [
        (page_id, position, field, value)
        for page_id, fname, html in pages
        for position, place in enumerate(brute_force.parse_page(fname, html)[2])
        for field, value in place.items()
    ]
    assert_same_rows(result, expected)


@query("archive_months")
def test_archive_months(result, tables):
    months = sorted(Counter(map(brute_force.month_of, archives(tables))).items())
    assert_same_rows(
        result, [(month, i, count) for i, (month, count) in enumerate(months, 1)]
    )


@query("archive_completeness")
def test_archive_completeness(result, tables):
    expected = []
    for path, content in archives(tables).items():
        members = brute_force.parse_archive(content)
        readable = all(stage != "open_archive" for _, stage, _, _ in members)
        parsed = [(name, dt) for name, stage, dt, _ in members if stage == "ok"]
        same_day_times = [
            dt for name, dt in parsed if name[:8] == path.rsplit("/")[-1][:8]
        ]
        missing_slots = 144 - len({(dt.hour, dt.minute // 10) for dt in same_day_times})
        counts = (
            len(members) * readable,
            len(parsed),
            missing_slots,
            len(parsed) - len(same_day_times),
        )
        expected.append((path, readable, *counts))
    assert_same_rows(result, expected)


@query("ingest_archives")
def test_ingested_snapshots(result, tables):
    assert_same_rows(result, brute_force.ingest(archives(tables))[0])


@query("ingest_error_log")
def test_ingest_errors(result, tables):
    assert_same_rows(
        result.drop_columns("error"), brute_force.ingest(archives(tables))[1]
    )
    assert all(result["error"].to_pylist())


@query("stream_archive_ingest")
def test_archive_ingest_log(result, tables):
    expected = [
        (
            path,
            brute_force.month_of(path),
            *map(len, brute_force.ingest({path: content})),
        )
        for path, content in archives(tables).items()
    ]
    assert_same_rows(result, expected)


@query("archives_to_station_hours")
def test_station_hours_from_archives(result, tables):
    snapshots = to_snapshot_table(
        row[1:] for row in brute_force.ingest(archives(tables))[0]
    )
    statement = f"""
        FROM ({stations_sql.HOURLY_AVAILABILITY}) LEFT JOIN ({bikes_sql.HOURLY_RENTALS})
        USING (uid, dt) WHERE uid <> -1"""
    assert_same_rows(result, sql(statement, station_snapshots=snapshots))


@query("load_monthly_files")
def test_load_all_monthly_files(result, tables):
    typed_rows = [
        (path, brute_force.cast_record(row))
        for path, row in read_monthly_records(tables)
    ]
    assert_same_rows(
        result, [(brute_force.month_of(path), *row) for path, row in typed_rows]
    )


@query("load_one_month")
def test_load_single_month(result, tables):
    august = [
        record
        for record in read_monthly_records(tables)
        if record[0].endswith("/201908.csv.gz")
    ]
    assert august
    assert_same_rows(
        result, [(path, *brute_force.cast_record(row)) for path, row in august]
    )


@query("rental_history", "availability_history")
def test_histories_from_monthly_files(result, name, tables):
    is_rental_history = name == "rental_history"
    statement = (
        bikes_sql.HOURLY_RENTALS
        if is_rental_history
        else stations_sql.HOURLY_AVAILABILITY
    )
    snapshots = to_snapshot_table(
        row for _, row in read_monthly_records(tables) if row["dt"]
    )
    assert_same_rows(result, sql(statement, station_snapshots=snapshots))


@query("approx_distinct_bikes")
def test_distinct_bike_estimates(result, tables):
    statement = f"""
        SELECT uid, period, count(*), count(DISTINCT bike)
        FROM (SELECT *, unnest([strftime(dt, '%Y%m'), 'all']) AS period
              FROM ({bikes_sql.BIKE_SIGHTINGS}) WHERE bike IS NOT NULL) GROUP BY ALL"""
    exact_rows = sorted(rows_of(sql(statement, tables)))
    for estimate, exact in zip(sorted(rows_of(result)), exact_rows, strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3] == pytest.approx(exact[3], rel=0.05, abs=2)


@query("approx_ride_durations")
def test_duration_percentiles(result, tables):
    durations = (
        sql(network_sql.BIKE_RIDES, tables).to_pandas().groupby("from_uid")["seconds"]
    )
    assert len(result) == durations.ngroups
    for uid, rides, *estimates in rows_of(result):
        seconds = np.sort(durations.get_group(uid))
        assert rides == len(seconds)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(seconds == estimate) + 1
            assert abs(ranks - quantile * rides).min() <= 0.01 * rides + 1


@query("approx_frequent_routes")
def test_frequent_routes(result, tables):
    edges = (
        sql(network_sql.RIDE_GRAPH_EDGES, tables)
        .to_pandas()
        .set_index(["from_uid", "to_uid"])
    )
    actual = {row[:2]: row[2:] for row in rows_of(result)}
    assert set(edges.index[edges["share"] >= 0.1]) <= actual.keys()
    for route, (origin_rides, rides) in actual.items():
        assert edges["share"][route] >= 0.08
        assert origin_rides == edges["rides"][route[0]].sum()
        assert abs(rides - edges["rides"][route]) <= 0.02 * origin_rides


@query("station_rank")
def test_station_rank(result, tables):
    edges = [row[:3] for row in rows_of(sql(network_sql.RIDE_GRAPH_EDGES, tables))]

    def count_rides(endpoint, uid):
        return sum(
            edge[2] for edge in edges if edge[endpoint] == uid and edge[0] != edge[1]
        )

    scores = brute_force.page_rank(edges).items()
    assert_same_rows(
        result,
        [
            (uid, score, count_rides(1, uid), count_rides(0, uid))
            for uid, score in scores
        ],
    )


@query("ride_communities")
def test_ride_communities(result, tables):
    labels = {uid: label for uid, label, *_ in rows_of(result)}
    areas = {
        uid: area for uid, area, _ in rows_of(sql(network_sql.SERVICE_AREAS, tables))
    }
    routes = rows_of(sql(network_sql.RIDE_GRAPH_EDGES, tables))
    edges = [
        (src, dst, rides)
        for src, dst, rides, *_ in routes
        if src != dst and {src, dst} <= areas.keys()
    ]
    assert labels.keys() == areas.keys()
    assert (
        brute_force.modularity(edges, labels)
        >= brute_force.modularity(edges, areas) - 1e-9
    )
    for uid, label, size, rides, internal_share in rows_of(result):
        members = {node for node in labels if labels[node] == label}
        incident_edges = [edge for edge in edges if uid in edge[:2]]
        internal_rides = sum(
            edge[2] for edge in incident_edges if set(edge[:2]) <= members
        )
        assert (label, size, rides) == (
            min(members),
            len(members),
            sum(edge[2] for edge in incident_edges),
        )
        assert internal_share == (
            pytest.approx(internal_rides / rides) if rides else None
        )


@query("station_usage_clusters")
def test_usage_clusters_converge(result, tables):
    training_sql = "FROM rental_hours WHERE uid <> -1 AND dt < '2020-01-01'"
    profiles = sql(demand_sql.usage_profiles_sql(training_sql), tables).to_pandas()
    rentals = sql(training_sql, tables).to_pandas().groupby("uid")["rent_count"].sum()
    actual = result.to_pandas().set_index("uid").sort_index()
    assert actual["rentals"].to_dict() == rentals[rentals >= 100].to_dict()

    vectors = profiles.pivot(index="uid", columns=["weekend", "hour"], values="share")
    centroids = vectors.loc[actual.index].groupby(actual["cluster"]).mean()
    assert len(centroids) == 4
    for uid, cluster, distance in actual[["cluster", "distance"]].itertuples():
        distances = np.sqrt(((centroids - vectors.loc[uid]) ** 2).sum(axis=1))
        assert cluster == actual.index[actual["cluster"] == cluster].min()
        assert distance == pytest.approx(distances[cluster], abs=1e-12)
        assert distance <= distances.min() + 1e-6


@query("fallback_predictions")
def test_fallback_predictions(result, tables):
    train, test = split_features(tables)
    models = {
        "tree": brute_force.tree_predictions,
        "line": brute_force.linear_predictions,
    }
    cold_start = test[~test["uid"].isin(train["uid"])]
    assert len(cold_start) > 0
    pooled = cold_start.assign(
        fallback=True, **{name: fit(train, cold_start) for name, fit in models.items()}
    )
    per_station = brute_force.predict_per_station(train, test, **models).assign(
        fallback=False
    )
    columns = "uid", "dt", "rent_count", "fallback", "tree", "line"
    assert_same_rows(result, records(pd.concat([per_station, pooled]), *columns))


@query("rolling_origin_validation")
def test_validation_by_quarter(result, tables):
    features = sql(demand_sql.DEMAND_FEATURES, tables).to_pandas()
    models = {
        "global": brute_force.tree_predictions,
        "local": brute_force.linear_predictions,
    }
    expected = []
    for start, fold in features.groupby(features["dt"].dt.to_period("Q").dt.start_time):
        scored = brute_force.predict_per_station(
            features[features["dt"] < start], fold, **models
        )
        for model in models if len(scored) else ():
            daily = scored.groupby(["uid", "d"])[["rent_count", model]].sum()
            residual = daily["rent_count"] - daily[model]
            residual_var = residual.var(ddof=0)
            total_var = daily["rent_count"].var(ddof=0)
            explained_var = (
                1 - residual_var / total_var
                if total_var
                else float(residual_var < 1e-12)
            )
            counts = scored["uid"].nunique(), len(daily)
            expected.append(
                (start.date(), model, *counts, residual.abs().mean(), explained_var)
            )
    assert_same_rows(result, expected)


@query("tree_tuning")
def test_tree_tuning(result, tables):
    train, test = split_features(tables)
    features = pd.concat([train.assign(split="train"), test.assign(split="test")])
    expected = []
    for criterion in ("absolute", "squared"):
        for depth in (2, 4, 6):
            tree_model = partial(
                brute_force.tree_predictions, depth=depth, criterion=criterion
            )
            scored = brute_force.predict_per_station(train, features, tree=tree_model)
            scored["error"] = scored["rent_count"] - scored["tree"]
            for split, group in scored.groupby("split"):
                daily_errors = group.groupby(["uid", "d"])["error"].sum()
                maes = group["error"].abs().mean(), daily_errors.abs().mean()
                expected.append((criterion, depth, split, *maes))
    assert_same_rows(result, expected)


@query("weather_demand_models")
def test_weather_models(result, tables):
    statement = """
        SELECT forecast_day AS d, temp_c, rain_mm FROM weather_forecasts
        WHERE isfinite(temp_c) AND isfinite(rain_mm) AND issued_at < forecast_day
        QUALIFY row_number() OVER (
          PARTITION BY d ORDER BY issued_at DESC, temp_c DESC, rain_mm DESC) = 1"""
    weather = sql(statement, tables).to_pandas()
    train, test = (split.merge(weather, on="d") for split in split_features(tables))
    feature_cols = [*brute_force.LAG_FEATURES, "temp_c", "rain_mm"]
    linear_model = partial(brute_force.linear_predictions, features=feature_cols)
    by_day = brute_force.predict_per_station(train, test, line=linear_model).groupby(
        ["uid", *weather.columns]
    )
    expected = by_day[["rent_count", "line"]].sum().reset_index()
    assert_same_rows(result, records(expected, *expected.columns), tolerance=1e-7)


@query("cluster_boosted_forecast", "cluster_sequence_forecast")
def test_cluster_forecasts_beat_station_mean_baseline_on_holdout(result, tables):
    train, test = split_features(tables)
    expected = brute_force.predict_per_station(
        train, test, mean=lambda history, _: history.rent_count.mean()
    )
    key_cols = ["uid", "dt", "rent_count"]
    assert_same_rows(result.select(key_cols), records(expected, *key_cols))

    actual = result.to_pandas()
    is_low_volume = actual["uid"].map(train.groupby("uid")["rent_count"].sum()) < 100
    assert ((actual["cluster"] == -1) == is_low_volume).all()
    assert actual["prediction"].between(0, np.inf, inclusive="left").all()
    baseline_mae = (expected["rent_count"] - expected["mean"]).abs().mean()
    assert (actual["rent_count"] - actual["prediction"]).abs().mean() < baseline_mae


def test_trained_network_beats_untrained_network(spark, sample_tables, tmp_path):
    def compute_holdout_mae(settings: TrainingSettings) -> float:
        rentals_df = inputs.history(spark, sample_tables)
        forecast = forecast_with_sequences(
            rentals_df, str(tmp_path), settings=settings
        ).toPandas()
        return (forecast["rent_count"] - forecast["prediction"]).abs().mean()

    assert compute_holdout_mae(TrainingSettings()) < compute_holdout_mae(
        TrainingSettings(passes=0)
    )


@query("tuned_supply_recommendations")
def test_tuned_recommendations(result, tables):
    def make_tree(depth: int, criterion: str):
        return partial(brute_force.tree_predictions, depth=depth, criterion=criterion)

    def compute_holdout_mae(params: tuple) -> float:
        fit_mask = train["dt"] < "2019-07-01"
        scored = brute_force.predict_per_station(
            train[fit_mask], train[~fit_mask], tree=make_tree(*params)
        )
        errors = scored["rent_count"] - scored.get("tree", 0)
        return round(errors.groupby([scored["uid"], scored["d"]]).sum().abs().mean(), 6)

    train, test = split_features(tables)
    best_mae, best_params = min(
        (compute_holdout_mae(p), p) for p in product((2, 4, 6), ("absolute", "squared"))
    )
    depth, criterion = (4, "absolute") if np.isnan(best_mae) else best_params
    models = {
        "tree": make_tree(depth, criterion),
        "line": brute_force.linear_predictions,
    }
    cold_start = test[~test["uid"].isin(train["uid"])]
    pooled = cold_start.assign(
        fallback=True, **{name: fit(train, cold_start) for name, fit in models.items()}
    )
    per_station = brute_force.predict_per_station(train, test, **models).assign(
        fallback=False
    )
    hourly = pd.concat([per_station, pooled]).assign(criterion=criterion, depth=depth)
    key_cols = ["uid", "d", "criterion", "depth", "fallback"]
    daily = hourly.groupby(key_cols)[["rent_count", *models]].sum()
    assert_same_rows(
        result.select(range(8)), records(daily.reset_index(), *key_cols, *daily.columns)
    )


@query("supply_transfer_plan")
def test_transfer_plan_is_near_optimal(result, tables):
    statement = f"""
        WITH short AS MATERIALIZED ({supply_sql.SHORTAGE_STATION_DAYS})
        SELECT d, neighbour, uid, metres, spare, bikes_to_supply FROM short
        JOIN ({stations_sql.NEARBY_STATIONS.replace("<= 500", "<= 2000")}) USING (uid)
        JOIN (SELECT uid AS neighbour, floor(avg(morning_bikes) / 2) AS spare
              FROM ({stations_sql.SUPPLY_AND_DEMAND_BY_DAY}) GROUP BY uid) USING (neighbour)
        WHERE spare > 0 AND 1000 NOT IN (uid, neighbour)
          AND (d, neighbour) NOT IN (SELECT (d, uid) FROM short)"""
    candidates = {row[:3]: row[3:] for row in rows_of(sql(statement, tables))}
    plan = {row[:3]: row[3] for row in rows_of(result)}
    assert [row[4] for row in rows_of(result)] == pytest.approx(
        [candidates[key][0] for key in plan]
    )
    for day in {key[0] for key in candidates}:
        day_slices = (
            {key[1:]: v for key, v in routes.items() if key[0] == day}
            for routes in (plan, candidates)
        )
        assert_near_optimal(*day_slices)


@query("morning_run_backtest")
def test_morning_backtest_uses_point_in_time_data(result, tables):
    def get_rentals_as_of(loaded_before: str) -> pa.Table:
        snapshots = sql(
            f"FROM station_snapshots WHERE loaded_at < '{loaded_before}'", tables
        )
        return sql(bikes_sql.HOURLY_RENTALS, station_snapshots=snapshots)

    training = get_rentals_as_of("2020-06-15")
    full_history = get_rentals_as_of("9999-01-01")
    statement = f"SELECT uid, d FROM ({supply_sql.SUPPLY_RECOMMENDATIONS})"
    station_days = sql(statement, rental_hours=full_history)

    def score_day(day, history: pa.Table) -> dict[int, tuple]:
        hours_sql = f"""
            SELECT *, false AS coming FROM history UNION ALL
            SELECT uid, d + to_hours(unnest(range(24))), 0, true FROM days WHERE d = '{day}'"""
        statement = f"""
            SELECT uid, (SELECT count(*) FROM history WHERE uid = h.uid AND dt::DATE = h.d - 1),
                   {demand_sql.DAILY_SUMS}
            FROM ({demand_sql.predictions_sql(demand_sql.demand_features_sql(hours_sql))}) h
            WHERE coming GROUP BY uid, d"""
        flagged_sql = f"SELECT * EXCLUDE pct FROM (SELECT *, {supply_sql.RECOMMENDATION_FLAG} FROM ({statement}))"
        rows = rows_of(
            sql(flagged_sql, rental_hours=training, history=history, days=station_days)
        )
        return {row[0]: row[1:] for row in rows}

    expected = []
    for day in station_days["d"].unique().to_pylist():
        as_of, final = score_day(day, get_rentals_as_of(f"{day} 06:00:00")), score_day(
            day, full_history
        )
        expected += [
            (uid, day, *values, *final[uid][-2:]) for uid, values in as_of.items()
        ]
    assert_same_rows(result, expected, tolerance=1e-6)
    assert any(abs(row[5] - row[7]) > 1e-3 for row in expected)


@query("stockout_risk_forecast")
def test_stockout_risk_beats_station_base_rate(result, tables):
    statement = f"""
        SELECT uid, dt, bikes = 0,
               avg((bikes = 0)::INT) FILTER (dt < '2020-01-01') OVER (PARTITION BY uid) AS baseline
        FROM ({stations_sql.HOURLY_AVAILABILITY}) WHERE bikes IS NOT NULL AND uid NOT IN (-1, 1000)
        QUALIFY baseline IS NOT NULL AND dt > '2020-06-15' AND dt < '2021-01-01'"""
    assert_same_rows(result.drop_columns("risk"), sql(statement, tables))
    hourly = result.to_pandas()
    assert hourly["risk"].between(0, 1).all()
    brier_scores = (
        hourly[["risk", "baseline"]].sub(hourly["is_empty"] * 1.0, axis=0) ** 2
    ).mean()
    assert len(hourly) < 2000 or brier_scores["risk"] < brier_scores["baseline"]


@query("supply_experiment_plan")
def test_experiment_plan_clusters_neighbours_and_balances_arms(result, tables):
    statement = (
        f"SELECT d, uid, bikes_to_supply FROM ({supply_sql.SHORTAGE_STATION_DAYS})"
    )
    plan = result.to_pandas()
    nearby_pairs = rows_of(sql(stations_sql.NEARBY_STATIONS, tables))
    expected = sql(f"{statement} WHERE uid <> 1000", tables)
    assert_same_rows(records(plan, "d", "uid", "bikes_to_supply"), expected)
    multipliers = plan["arm"].map({"control": 0, "recommended": 1, "extra": 2})
    assert (plan["bikes"] == multipliers * plan["bikes_to_supply"]).all()
    for _, day_plan in plan.groupby("d"):
        component_ids = dict(zip(day_plan["uid"], day_plan["uid"]))
        for _, (uid, neighbour, *_) in product(component_ids, nearby_pairs):
            if uid in component_ids and neighbour in component_ids:
                component_ids[uid] = min(component_ids[uid], component_ids[neighbour])
        assert dict(zip(day_plan["uid"], day_plan["unit"])) == component_ids
        arm_sizes = Counter(
            arm for _, arm in set(zip(day_plan["unit"], day_plan["arm"]))
        )
        num_units = day_plan["unit"].nunique()
        assert sorted([*arm_sizes.values(), 0, 0])[-3:] == [
            (num_units + n) // 3 for n in range(3)
        ]


@query("replay_failed_pages")
def test_replayed_pages(result, tables):
    def count_by_month(**options) -> list[Counter]:
        snapshots, errors = brute_force.ingest(archives(tables), **options)
        page_errors = [row for row in errors if row[2] is not None]
        return [
            Counter(row[0] for row in rows) for rows in (snapshots, errors, page_errors)
        ]

    (rows_before, _, failed), (rows_after, errors, still_failed) = (
        count_by_month(),
        count_by_month(mend_apostrophes=True),
    )
    expected = [
        (
            m,
            failed[m],
            failed[m] - still_failed[m],
            rows_after[m] - rows_before[m],
            rows_after[m],
            errors[m],
        )
        for m in set(map(brute_force.month_of, archives(tables)))
    ]
    assert_same_rows(result, expected)


@query("supply_experiment_effect")
def test_supply_effect_is_reported_by_status(result, tables):
    rows = result.to_pylist()
    assert sorted(row["status"] for row in rows) == ["full", "partial", "unrequested"]
    assert any(row["supplied_days"] for row in rows)
    for row in rows:
        assert (row["extra_rentals"] is None) == (row["supplied_days"] == 0)


def test_every_query_has_a_test():
    assert CHECKED_QUERIES == QUERIES.keys()
