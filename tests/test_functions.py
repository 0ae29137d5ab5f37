"""Tests for column expressions on edge cases that a plain cast or similar function mishandles."""

import pytest
from pyspark.sql import functions as F

from dockflow.functions import metrics, text, wallclock
from dockflow.functions.bits import first_slot_from
from dockflow.functions.payload import apply_repairs, count_repairs, extract_payload
from tests.helpers import at, make_df, rows_of


def assert_maps(spark, function, cases: dict, data_type: str = "string") -> None:
    df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(rows_of(df.select("value", function("value").alias("result")))) == cases


def test_parse_id(spark):
    invalid = [
        "?",
        "",
        " ",
        "1d",
        "+1",
        "-1",
        "1.5",
        "1.00",
        "1e2",
        "1 2",
        "1\n",
        "١",
        "1" * 19,
        None,
    ]
    valid = {
        "12": 12,
        "012": 12,
        "12.0": 12,
        " 12.0  ": 12,
        "0": 0,
        "9" * 18: 10**18 - 1,
    }
    assert_maps(spark, text.parse_id, valid | dict.fromkeys(invalid))


def test_parse_number(spark):
    invalid = [
        "5+",
        "1d",
        "1f",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        ".",
        "1e",
        "\t1",
        "1\n",
        "",
        None,
    ]
    valid = {"3": 3, " 7 ": 7, "-1": -1, "+.5": 0.5, "5.": 5, "1E-2": 0.01}
    assert_maps(spark, text.parse_number, valid | dict.fromkeys(invalid))


def test_split_tokens_preserves_all_tokens(spark):
    cases = {"1, 2,?,": ("1", " 2", "?", ""), ",": ("", ""), "": (), None: ()}
    assert_maps(spark, text.split_tokens, cases)


def test_parses_fetch_time_from_file_name(spark):
    invalid = ["index.html.0840", "20190822_250000", "20190229_000000", "20190822_0840"]
    invalid += ["00000101_000000"]
    valid = {
        "20190822_084001.html.1": at("2019-08-22 08:40:01"),
        "20200329🚲023000": at("2020-03-29 02:30"),
    }
    assert_maps(spark, wallclock.fetch_time, valid | dict.fromkeys(invalid))


def test_wall_clock_functions_ignore_dst_gap(spark):
    timestamp = at("2020-03-29 02:30:01.5")
    data_type = "timestamp_ntz"
    midnight = wallclock.wall_clock_literal(timestamp.date())
    assert_maps(
        spark, wallclock.floor_hour, {timestamp: at("2020-03-29 02:00")}, data_type
    )
    assert_maps(
        spark,
        lambda time: wallclock.seconds_between(midnight, time),
        {timestamp: 9001},
        data_type,
    )
    assert_maps(
        spark, wallclock.epoch_micros, {timestamp: 1_585_449_001_500_000}, data_type
    )


def test_in_months_boundaries(spark):
    in_range = dict.fromkeys([at("2019-12-01"), at("2020-02-29")], True)
    cases = in_range | dict.fromkeys(
        [at("2019-11-30 23:59:59.9"), at("2020-01-01")], False
    )
    months = ["201912", "202002"]
    assert_maps(
        spark, lambda time: wallclock.in_months(time, months), cases, "timestamp_ntz"
    )


def test_extract_payload_uses_last_assignment_on_first_complete_line(spark):
    cases = {
        "var A.$ = 'x';": "x",
        "var A.$ = '';": "",
        "var A.$ = ';": None,
        "var AB$ = 'x';": None,
        "var A.$ = 'x'; var A.$ = 'y'; var A.$ = 'z": "y",
        "var A.$ = 'x'; f('y');';": "x'; f('y');",
        "var A.$ = 'x\nvar A.$ = 'y\u2028\rz';\r\nvar A.$ = 'later';": "y\u2028\rz",
        None: None,
    }
    assert_maps(spark, lambda html: extract_payload(html, "A.$"), cases)


def test_repairs_apply_in_order(spark):
    repairs = [("a\\'", "b"), ("b", "c")]
    assert_maps(
        spark,
        lambda value: apply_repairs(value, repairs),
        {"a\\'b.": "cc.", None: None},
    )
    assert_maps(
        spark, lambda value: count_repairs(value, repairs), {"a\\'b.": 3, None: 0}
    )


def test_first_slot_from(spark):
    cases = {0b0101: 2, 0b1011: 3, 1 << 61: 61}
    assert_maps(
        spark, lambda bitmask: first_slot_from(bitmask, F.lit(2)), cases, "bigint"
    )


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        ([1, 2, 3, 4], [2, 3, 4, 7], (0.4, 1.5, -1.5)),
        ([3, 3], [1, 1], (1, 2, 2)),
        ([3, 3], [2, 4], (0, 1, 0)),
    ],
)
def test_metrics(spark, actual, predicted, expected):
    df = make_df(spark, "y bigint, p double", zip(actual, predicted))
    metric_fns = metrics.explained_variance, metrics.mean_absolute_error, metrics.bias
    scores = df.agg(*(metric_fn(df.y, df.p) for metric_fn in metric_fns)).first()
    assert tuple(scores) == pytest.approx(expected)
