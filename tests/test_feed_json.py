"""Test that JSON payloads are decoded accurately, with low per-page and per-value overhead.

All payloads, including the corrupted ones, are synthetic.
"""

import pytest

from dockflow.sources import feed_json
from dockflow.sources.feed_json import decode_regions
from tests.helpers import make_df


def payload(places_json: str, name: str = '"Town"') -> str:
    return f'[{{"region_info": {{"name": {name}}}, "places": [{places_json}]}}]'


def decode_payloads(
    spark, payloads: list, fields: list[str], only_region: str | None = None
) -> list:
    pages_df = make_df(
        spark, "page int, payload string", list(enumerate(payloads))
    ).coalesce(1)
    return sorted(
        decode_regions(pages_df, fields, only_region).collect(),
        key=lambda row: row.page,
    )


def count_calls(spark, monkeypatch, name: str):
    call_count = spark.sparkContext.accumulator(0)
    original_fn = getattr(feed_json, name)

    def counting_wrapper(*args):
        call_count.add(1)
        return original_fn(*args)

    monkeypatch.setattr(feed_json, name, counting_wrapper)
    return call_count


def test_creates_one_decoder_per_task(spark, monkeypatch):
    decoder_count = count_calls(spark, monkeypatch, "_new_decoder")
    assert (
        len(decode_payloads(spark, [payload('{"uid": 1}'), "[{"] * 600, ["uid"]))
        == 1200
    )
    assert decoder_count.value == 1


def test_numbers_and_ascii_strings_are_not_converted(spark, monkeypatch):
    conversion_count = count_calls(spark, monkeypatch, "_as_text")
    place_json = '{"uid": 1, "lat": 2.50, "name": "A"}'
    [row] = decode_payloads(spark, [payload(place_json)], ["uid", "lat", "name"])
    assert row.regions == [("Town", [("1", "2.50", "A")])]
    assert conversion_count.value == len(row.regions)


@pytest.mark.parametrize("fields", [["value"], []])
def test_preserves_text_of_all_json_value_types(spark, fields):
    numbers = ["20016100.0", "-0", "1E+400", "9" * 5000]
    expected_by_literal = {number: number for number in numbers} | {
        "null": None,
        "true": "true",
        '""': "",
        '"12"': "12",
        '"Sęp 🚲"': "Sęp 🚲",
        r'"half \ud83d"': "half ?",
        '[1.50, "1.50", {"a": -2e0, "b": null}]': '[1.50,"1.50",{"a":-2e0,"b":null}]',
    }
    rows = decode_payloads(
        spark,
        [payload(f'{{"value": {literal}}}') for literal in expected_by_literal],
        fields,
    )
    assert [row.regions[0].places[0]["value"] for row in rows] == list(
        expected_by_literal.values()
    )


def test_handles_edge_case_keys_numeric_region_names_and_duplicate_places(spark):
    places_json = r'{"uid": 1, "uid": 2}, {"uid": 2}, {}, {"\ud83d": 3}'
    [projected_row] = decode_payloads(
        spark, [payload(places_json, name="7.0")], ["uid"], "7.0"
    )
    assert projected_row.regions == [("7.0", [("2",), ("2",), (None,), (None,)])]
    [all_fields_row] = decode_payloads(spark, [payload(places_json)], [])
    assert all_fields_row.regions == [
        ("Town", [{"uid": "2"}, {"uid": "2"}, {}, {"?": "3"}])
    ]


def test_invalid_payload_reports_error_without_affecting_later_rows(spark):
    valid_payload = payload('{"uid": 1}')
    expected_errors = {
        None: None,
        "": "Expecting value: line 1 column 1 (char 0)",
        "\ufeff[]": "Unexpected UTF-8 BOM (decode using utf-8-sig): line 1 column 1 (char 0)",
        "[] x": "Extra data: line 1 column 4 (char 3)",
        "[NaN]": "NaN is not valid JSON",
        "12": "the payload is not a JSON array",
        "[12]": "a region has no name",
        "[]": "the region 'Town' is not listed",
        payload("12"): "the region 'Town' has no array of places",
        f" {valid_payload} ": None,
    }
    rows = decode_payloads(spark, list(expected_errors), ["uid"], "Town")
    assert [row.json_error for row in rows] == list(expected_errors.values())
    assert [row.regions for row in rows] == [None] * (len(rows) - 1) + [
        [("Town", [("1",)])]
    ]
