"""Brute-force Python references for non-SQL logic: file parsing, trees, least squares and graphs."""

import csv
import gzip
import io
import json
import math
import re
import zipfile
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from dockflow.schemas import PLACE_FIELDS

SEASONAL_FEATURES = ["weeknum", "dayofweek", "hour"]
LAG_FEATURES = ["rent_count_48_24", "rent_count_25_24", "rent_count_168_144"]


def parse_id(text):
    match = re.fullmatch(r" *([0-9]{1,18})(\.0)? *", text or "")
    return match and int(match[1])


def parse_number(text):
    try:
        value = float(text) if re.fullmatch(r"[-+0-9.eE ]+", text or "") else math.nan
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def parse_timestamp(text, pattern):
    match = re.match(pattern, text or "", re.ASCII | re.DOTALL)
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def read_binary_files(tables_dir, name, suffix):
    files = pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
    return {
        file["path"]: file["content"] for file in files if file["path"].endswith(suffix)
    }


def month_of(path):
    return path.rsplit("/")[-1][:6]


def parse_page(name, html, mend_apostrophes=False):
    """Return a page's parse stage, timestamp, and places as dicts of strings."""
    payloads = re.findall(r"(?m)^.*var PLACES_DB = '(.*)';", html)
    if not payloads:
        return "extract_json", None, []
    try:
        repaired = payloads[0].replace("Ombrelle\\'a", "Ombrellea")
        if mend_apostrophes:
            repaired = re.sub(
                r"\\(.)", lambda m: "'" if m[1] == "'" else m[0], repaired
            )
        regions = (
            json.loads(repaired, parse_int="<<{}>>".format, parse_float="<<{}>>".format)
            + []
        )
        region_names = [region["region_info"]["name"] + "" for region in regions]
        places = [
            {**place}
            for place in regions[region_names.index("Test City")]["places"] + []
        ]
    except (ValueError, TypeError, KeyError):
        return "process_json", None, []
    dt = parse_timestamp(name, r"(\d{4})(\d\d)(\d\d).(\d\d)(\d\d)(\d\d)")
    if dt is None:
        return "timestamp", None, []
    return (
        "ok",
        dt,
        [
            {key: strip_literal_markers(value) for key, value in place.items()}
            for place in places
        ],
    )


def strip_literal_markers(value):
    if not isinstance(value, str | None):
        value = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return value and re.sub('"?<<(.*?)>>"?', r"\1", value)


def parse_archive(content, **options):
    """Return ``(fname, stage, dt, places)`` for each archive member."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return [(None, "open_archive", None, [])]
    members = []
    for entry in archive.infolist():
        try:
            result = parse_page(entry.filename, archive.read(entry).decode(), **options)
        except (UnicodeDecodeError, zipfile.BadZipFile):
            result = "decode", None, []
        members.append((entry.filename, *result))
    return members


def ingest(archives, **options):
    """Return the snapshot rows and error rows (without messages) for a dict of archives."""
    snapshots, errors = [], []
    for path, content in archives.items():
        for name, stage, dt, places in parse_archive(content, **options):
            if stage != "ok":
                errors.append((month_of(path), path, name, stage))
            for place in places:
                uid, lat, lng, *string_values = (
                    place.get(field) or None for field in PLACE_FIELDS
                )
                coordinates = parse_number(lat), parse_number(lng)
                snapshots.append(
                    (month_of(path), parse_id(uid), *coordinates, *string_values, dt)
                )
    return snapshots, errors


def parse_monthly_records(content):
    """Parse a gzipped monthly CSV file into records that match the raw snapshot schema."""
    try:
        text = gzip.decompress(content).decode("utf-8-sig")
    except (OSError, EOFError):
        return []
    return [
        {name: record.get(name) or None for name in PLACE_FIELDS}
        | {name: parse_number(record.get(name)) for name in ("lat", "lng")}
        | {"uid": parse_id(record.get("uid"))}
        | {
            "dt": parse_timestamp(
                record.get("dt"), r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)\Z"
            )
        }
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]


def cast_record(record):
    counts = {
        name: parse_number(record[name])
        for name in ("bikes", "bike_racks", "free_racks")
    }
    tokens = record["bike_numbers"].split(",") if record["bike_numbers"] else []
    return tuple((record | counts | {"bike_numbers": tokens}).values())


def tree_predictions(
    train, rows, depth=4, criterion="absolute", features=tuple(SEASONAL_FEATURES)
):
    """Fit a regression tree on ``train`` by exhaustive split search and predict ``rows``."""
    leaf_estimator, power = (np.median, 1) if criterion == "absolute" else (np.mean, 2)

    def cost(y):
        return (abs(y - leaf_estimator(y)) ** power).sum()

    def predict(x, y, x_test, depth):
        splits = [
            (cost(y[left_mask]) + cost(y[~left_mask]), feature_idx, threshold)
            for feature_idx in range(x.shape[1] if depth and y.min() < y.max() else 0)
            for values in [np.unique(x[:, feature_idx])]
            for threshold in (values[:-1] + values[1:]) / 2
            for left_mask in [x[:, feature_idx] <= threshold]
        ]
        predictions = np.full(len(x_test), float(leaf_estimator(y)))
        if splits:
            cost_limit = min(splits)[0] * (1 + 1e-9)
            _, feature_idx, threshold = next(
                split for split in splits if split[0] <= cost_limit
            )
            for compare in (np.less_equal, np.greater):
                train_mask = compare(x[:, feature_idx], threshold)
                test_mask = compare(x_test[:, feature_idx], threshold)
                predictions[test_mask] = predict(
                    x[train_mask], y[train_mask], x_test[test_mask], depth - 1
                )
        return predictions

    x = train[list(features)].to_numpy()
    y = train["rent_count"].to_numpy()
    return predict(x, y, rows[list(features)].to_numpy(), depth)


def linear_predictions(train, rows, features=tuple(LAG_FEATURES)):
    x = train[list(features)].to_numpy(float)
    y = train["rent_count"].to_numpy(float)
    x_centered = np.where(np.ptp(x, axis=0) > 0, x - x.mean(axis=0), 0)
    coefficients = np.linalg.lstsq(x_centered, y - y.mean(), rcond=1e-9)[0]
    return (
        y.mean()
        + (rows[list(features)].to_numpy(float) - x.mean(axis=0)) @ coefficients
    )


def predict_per_station(train, rows, **models):
    """Add one prediction column per model to ``rows``, dropping stations with no training data."""
    predictions = [
        station_rows.assign(
            **{
                name: model(station_train, station_rows)
                for name, model in models.items()
            }
        )
        for uid, station_train in train.groupby("uid")
        for station_rows in [rows[rows["uid"] == uid]]
        if len(station_rows)
    ]
    return pd.concat(predictions) if predictions else rows.iloc[:0]


def page_rank(edges, damping=0.85):
    """Compute exact PageRank for ``(source, target, weight)`` edges by solving the dense system."""
    edges = [edge for edge in edges if edge[0] != edge[1]]
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system_matrix = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        system_matrix, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return dict(zip(nodes, scores.tolist()))


def modularity(edges, community_by_node):
    total_weight = sum(weight for _, _, weight in edges)
    volumes = dict.fromkeys(community_by_node.values(), 0)
    for source, target, weight in edges:
        volumes[community_by_node[source]] += weight
        volumes[community_by_node[target]] += weight
    internal_weight = sum(
        weight for u, v, weight in edges if community_by_node[u] == community_by_node[v]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )
