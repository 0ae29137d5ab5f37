"""Small input tables with far more data quality issues than production data.

All data is synthetic, including the deliberately corrupted pages and files.
"""

import csv
import io
import json
import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from dockflow.schemas import PLACE_FIELDS, SNAPSHOT_COLUMNS, TABLE_SCHEMAS
from tests.helpers import make_arrow_table, at, gzip_text, page, make_zip

NAMES = [
    'Plac "A", 2',
    " padded ",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "#1 🚲",
    "",
    None,
]
COUNTS = ["0", "0", "0", " 0", "-0", "0.0", "3", "4", "12.0", "1e1", "-1", ".5"]
MALFORMED_COUNTS = ["5+", "?", "1d", "NaN", "1e999", "7\n", "", None]
MALFORMED_TOKENS = ["?", "", "1d", "-4", "7.5", "1234567890123456789", "\t8"]
BIKE_IDS = [0, *range(11, 25), 2**20, 2**41, 999_999_999_999_999_999]
STATION_UIDS = [-7, 1, 2, 3, 4, 5, 1000]

TARGET_REGION_JSON = (
    '{"region_info":{"name":"Test City"},"places":[{"uid":1,"bikes":2}]}'
)
MALFORMED_PAGES = [
    "",
    "<html>no payload</html>",
    f"var PLACES_DB = '[{TARGET_REGION_JSON}]'\n;",
    f"var places_db = '[{TARGET_REGION_JSON}]';",
    page(""),
    page("[]"),
    page(TARGET_REGION_JSON),
    page(f"[{TARGET_REGION_JSON}"),
    page(f"[{TARGET_REGION_JSON}] x"),
    page(f"[{TARGET_REGION_JSON}]'; var OTHER = '1"),
    page(f"[{TARGET_REGION_JSON},7]"),
    page(f'[{TARGET_REGION_JSON},{{"region_info":{{"name":null}}}}]'),
    page('[{"region_info":{"name":"Test City"}},' + TARGET_REGION_JSON + "]"),
    page('[{"region_info":{"name":"Test City"},"places":[{"name":"d\\\'x"}]}]'),
    page([1]),
    page([{"uid": 5}], region="test city"),
]
EDGE_CASE_PAGES = [
    page([]),
    page([{}]),
    page(f"[{TARGET_REGION_JSON},{TARGET_REGION_JSON}]").replace("\n", "\r\n"),
    page(f"broken'; var PLACES_DB = '[{TARGET_REGION_JSON}]"),
    page(f"[{TARGET_REGION_JSON}]") + page("second line"),
    "var PLACES_DB = 'open\n"
    + page(f' [ {TARGET_REGION_JSON} , {{"region_info":{{"name":"B"}},"places":3}} ] '),
    page(
        f"[{TARGET_REGION_JSON}]".replace(
            '"bikes":2', '"name":"Ombrelle\\\'a\u2028Ombrelle\\\'a"'
        )
    ),
    page(
        [{"uid": " 7.0 ", "UID": 8, "bikes": True, "note": {"z": [1, None], "a": "b"}}]
    ),
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = Random(7)
    snapshots = _make_snapshots(rng)
    tables = {
        "station_snapshots": snapshots,
        "crawl_pages": _make_pages(rng, snapshots),
        "crawl_archives": _make_archives(rng, snapshots),
        "monthly_files": _make_monthly_files(rng, snapshots),
        "rental_hours": _make_rental_hours(rng),
        "weather_forecasts": _make_weather(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )


def _make_fetch_times(rng: Random) -> list:
    """Generate runs of fetch times across month ends and a DST gap, one longer than two blocks."""
    runs = [
        ("2019-09-30 03:00", 190),
        ("2020-03-29 01:00", 16),
        ("2020-09-30 14:00", 85),
    ]
    fetch_times = [
        at(start)
        + timedelta(minutes=10 * step, microseconds=rng.choice([0, 1, 2_500_000]))
        for start, num_steps in runs
        for step in range(num_steps)
        if rng.random() > 0.04
    ]
    return [*fetch_times, at("2020-10-05 12:00"), at("2020-12-01 00:00")]


def _make_snapshots(rng: Random) -> list[dict]:
    station_by_bike = {bike: rng.choice(STATION_UIDS) for bike in BIKE_IDS}
    rows = []
    for fetch_index, dt in enumerate(_make_fetch_times(rng)):
        for bike in BIKE_IDS:
            if rng.random() < (0.005 if bike % 3 == 0 else 0.3):
                station_by_bike[bike] = rng.choice([*STATION_UIDS, None, None])
        if fetch_index % 40 < 2:
            station_by_bike.update(dict.fromkeys(BIKE_IDS[1:8], 1 + fetch_index % 40))
        all_malformed = rng.random() < 0.03
        for uid in [*STATION_UIDS, None, -1]:
            if rng.random() < 0.06:
                continue
            docked_bikes = [
                bike for bike, station in station_by_bike.items() if station == uid
            ]
            row = _make_place(
                rng, uid, "?" if all_malformed else _make_bike_list(rng, docked_bikes)
            )
            for copy_index in range(rng.choice([1] * 12 + [2, 5])):
                delay = timedelta(hours=rng.choice([0] * 20 + [24, 25, 900]))
                overrides = {"bikes": rng.choice(COUNTS)} if copy_index == 3 else {}
                rows.append({**row, **overrides, "dt": dt, "loaded_at": dt + delay})
    return rows


def _make_bike_list(rng: Random, bikes: list[int]) -> str | None:
    bikes = bikes + rng.sample(BIKE_IDS, rng.choice([0] * 15 + [1, 3]))
    tokens = [
        rng.choice(["{}"] * 9 + ["0{}", "{}.0", " {} "]).format(bike) for bike in bikes
    ]
    tokens += rng.sample(MALFORMED_TOKENS, rng.choice([0] * 12 + [1, 2]))
    return ",".join(tokens) or rng.choice(["", None])


def _make_place(rng: Random, uid: int | None, bike_numbers: str | None) -> dict:
    def maybe_replace(default, *edge_cases):
        return default if rng.random() < 0.9 else rng.choice(edge_cases)

    position = (50 + (uid or 0) % 4 * 0.002, 179.999 if (uid or 0) % 2 else -179.999)
    lat, lng = maybe_replace(
        position, (0.0, 0.0), (None, 1.0), (91.0, math.inf), (50.0, 1e-7)
    )
    counts = {
        name: maybe_replace(rng.choice(COUNTS), *MALFORMED_COUNTS)
        for name in ("bikes", "bike_racks", "free_racks")
    }
    return {
        "uid": uid,
        "lat": lat,
        "lng": lng,
        "name": maybe_replace(f"Station {uid}", *NAMES),
        "number": maybe_replace("007", "", None),
        "place_type": "12" if uid == 1000 else maybe_replace("0", "7", None),
        "bike_numbers": bike_numbers,
        **counts,
    }


def _make_named_pages(snapshots: list[dict]) -> list[tuple[str, str]]:
    places_by_page = {}
    for row in snapshots:
        place = {name: row[name] for name in PLACE_FIELDS if row[name] != math.inf}
        places_by_page.setdefault(row["dt"].strftime("%Y%m%d_%H%M%S.html"), []).append(
            place
        )
    valid_pages = [
        (name, page(places)) for name, places in sorted(places_by_page.items())
    ]
    edge_case_pages = [
        (f"20190930_01{minute:02d}00.html", html)
        for minute, html in enumerate(MALFORMED_PAGES + EDGE_CASE_PAGES)
    ]
    malformed_names = [
        "index.html",
        "20190930_250000.html",
        "20190231_000000.html",
        "20190930x000060",
        "1",
    ]
    return (
        valid_pages
        + edge_case_pages
        + [(name, valid_pages[0][1]) for name in [*malformed_names, "20190930é000000"]]
    )


def _make_pages(rng: Random, snapshots: list[dict]) -> list[tuple]:
    other_region_json = json.dumps(
        {"region_info": {"name": "Next Town"}, "places": [{"uid": "9"}]}
    )
    named_pages = _make_named_pages(snapshots)
    named_pages += [
        *named_pages[:3],
        ("20200329_023000", None),
        ("20200329_023000", page(f"[{other_region_json}]")),
    ]
    return [
        (
            page_id,
            "s",
            name[:6],
            name,
            html,
            at("2021-01-01") + timedelta(rng.randrange(9)),
        )
        for page_id, (name, html) in enumerate(named_pages)
    ]


def _make_archives(rng: Random, snapshots: list[dict]) -> list[tuple]:
    pages_by_day = {}
    for name, html in _make_named_pages(snapshots):
        pages_by_day.setdefault(
            name[:8] if name[:4] == "2020" else "20190930", []
        ).append((name, html))
    files = {
        f"north/{day}.zip": make_zip(members) for day, members in pages_by_day.items()
    }
    valid_zip = make_zip(
        [("20191001_000000.html", page([{"uid": 1, "name": "checked"}]))]
    )
    files |= {
        "south side/20191001 b+%.zip": valid_zip,
        "south side/deep/20191001.zip": valid_zip.replace(b"checked", b"damaged"),
        "north/20191002.zip": make_zip(
            [("20191002_000000.html", b"\xff\xfe"), ("folder/", "")]
        ),
        "north/20191101.zip": b"",
        "north/20191201.zip": make_zip([]),
        "north/20200329_b.zip": valid_zip[:40],
        "a=b.zip": valid_zip,
        "north/20200101.zip.tmp": valid_zip,
        "north/20200102.ZIP": valid_zip,
    }
    return [
        (path, content, at("2019-10-01") + timedelta(rng.randrange(400)))
        for path, content in files.items()
    ]


def _make_monthly_files(rng: Random, snapshots: list[dict]) -> list[tuple]:
    rows_by_path = {}
    for row in snapshots:
        path = f"{rng.choice(['north', 'south'])}/{row['dt']:%Y%m}.csv.gz"
        dt = (
            f"{row['dt']:%Y-%m-%d %H:%M:%S}"
            if rng.random() < 0.98
            else "2019-02-30 00:00:00"
        )
        rows_by_path.setdefault(path, []).append({**row, "dt": dt, "Unnamed: 0": 1})
    files = {}
    for path, rows in rows_by_path.items():
        buffer = io.StringIO()
        columns = rng.sample([*SNAPSHOT_COLUMNS, "Unnamed: 0"], rng.choice([11, 12]))
        writer = csv.DictWriter(buffer, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
        files[path] = gzip_text(buffer.getvalue())
    ragged_csv = '\ufeffuid,name,dt\n8.0\n9,"a\nb",2019-08-01 00:00:00,extra\n\n1,,2019-08-01T00:00:00'
    files |= {
        "north/201908.csv.gz": gzip_text(ragged_csv),
        "south/201908.csv.gz": gzip_text("uid,dt\n"),
        "west/201908.csv.gz": files["north/201909.csv.gz"][:-200],
        "west/201907.csv.gz": b"",
        "west/201906.csv.gz": b"uid,dt\n1,not compressed\n",
        "west/x201908.csv.gz": gzip_text("uid\n3\n"),
        "north/201908.log": b"fname,stage,error\n",
    }
    return [(path, content, at("2021-01-01")) for path, content in files.items()]


def _make_rental_hours(rng: Random) -> list[tuple]:
    date_ranges = [
        ("2019-06-20", 15),
        ("2019-12-28", 5),
        ("2020-03-28", 3),
        ("2020-06-10", 14),
    ]
    hours = [
        at(start) + timedelta(hours=hour)
        for start, days in [*date_ranges, ("2020-12-31", 2)]
        for hour in range(24 * days)
    ]

    def sample_rentals(dt, peak_hour):
        demand_factor = 0.1 if dt >= at("2020-06-16") else 1
        return int(
            demand_factor
            * rng.expovariate(1 / (25 if abs(dt.hour - peak_hour) < 3 else 3))
        )

    count_fn_by_station = {
        -1: lambda dt: 0,
        1: lambda dt: sample_rentals(dt, 8),
        2: lambda dt: sample_rentals(dt, 17),
        3: lambda dt: 0,
        4: lambda dt: 5,
        5: lambda dt: sample_rentals(dt, 8) if dt.year >= 2020 else None,
        6: lambda dt: sample_rentals(dt, 12) if dt.year < 2020 else None,
        7: lambda dt: sample_rentals(dt, 8) if dt >= at("2019-12-31 23:00") else None,
        8: lambda dt: (
            1 + sample_rentals(dt, 22) if dt >= at("2019-12-30 23:00") else None
        ),
        9: lambda dt: dt.hour % 2,
        10: lambda dt: rng.randrange(3) + (0 if 17 <= dt.day <= 24 else 12),
    }
    rows = [
        (uid, dt, count_fn(dt))
        for uid, count_fn in count_fn_by_station.items()
        for dt in hours
    ]
    return [
        row for row in rows if row[2] is not None and (row[0] > 6 or rng.random() > 0.1)
    ]


def _make_weather(rng: Random) -> list[tuple]:
    rows = []
    for offset in range(600):
        day = date(2019, 6, 1) + timedelta(offset)
        for _ in range(rng.choice([0, 2, 3, 4])):
            issued_at = at(day.isoformat()) - timedelta(
                hours=rng.choice([30, 6, 6, 0, -9])
            )
            temperature = rng.choice(
                [round(rng.uniform(-5, 30), 1)] * 8 + [None, math.nan]
            )
            rows.append(
                (
                    day,
                    issued_at,
                    temperature,
                    rng.choice([0.0, 0.0, 0.1, 7.5, math.inf]),
                )
            )
    return rows + rows[:20]
