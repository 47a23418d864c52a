"""Month selection, feed documents and delivered ZIP archives."""

from __future__ import annotations

import csv
import io
import json
import zipfile

import pytest

from spokes.sources import feed as feed_source, tables
from spokes.schemas import TRIP_COLUMNS
from tests.helpers import  feed, feed_doc, raw_trips

# ------------------------------------------------------------------ months


# -------------------------------------------------------------------- feed


def reasons(spark, docs):
    return {r["snapshot_file"]: (r["valid"], r["reason"], r["station_count"]) for r in feed_source.feed_check(feed(spark, docs)).collect()}


def test_feed_check_takes_json_as_the_standard_defines_it(spark):
    stations = '"data": {"stations": [{}]}'
    docs = {
        "repeated.json": '{"ttl": 1, "ttl": 2, %s}' % stations,
        "fraction.json": '{"last_updated": 1741000005.0, %s}' % stations,
        "nan.json": '{"ttl": NaN, %s}' % stations,
    }
    got = {r["snapshot_file"]: (r["valid"], r["reason"], r["station_count"]) for r in feed_source.feed_check(feed(spark, docs)).collect()}
    assert got == {
        "repeated.json": (True, None, 1),
        "fraction.json": (False, "bad_last_updated", 1),
        "nan.json": (False, "invalid_json", None),
    }


def test_feed_check_reasons(spark):
    # Made-up feed documents for the test, most of them deliberately broken.
    got = reasons(
        spark,
        {
            "bad.json": "{not json",
            "blank.json": "   ",
            "array.json": "[1, 2]",
            "nodata.json": '{"data": {}}',
            "nostations.json": '{"data": {"stations": {"a": 1}}}',
            "mixed.json": '{"data": {"stations": [{"station_id": "a"}, "closed"]}}',
            "textstamp.json": '{"last_updated": "1742014800", "data": {"stations": []}}',
            "boolstamp.json": '{"last_updated": true, "data": {"stations": []}}',
            "floatstamp.json": '{"last_updated": 1.5, "data": {"stations": []}}',
            "nullstamp.json": '{"last_updated": null, "data": {"stations": [{"station_id": "a"}]}}',
            "empty.json": '{"data": {"stations": []}}',
            "two.json": '{"a": 1} {"b": 2}',
        },
    )
    assert got == {
        "bad.json": (False, "invalid_json", None),
        "blank.json": (False, "invalid_json", None),
        "array.json": (False, "root_not_object", None),
        "nodata.json": (False, "missing_stations", None),
        "nostations.json": (False, "missing_stations", None),
        "mixed.json": (False, "station_not_object", 2),
        "textstamp.json": (False, "bad_last_updated", 0),
        "boolstamp.json": (False, "bad_last_updated", 0),
        "floatstamp.json": (False, "bad_last_updated", 0),
        "nullstamp.json": (True, None, 1),
        "empty.json": (True, None, 0),
        "two.json": (False, "invalid_json", None),
    }


def test_nested_station_fields_survive(spark):
    station = {"station_id": "s1", "name": "Nested", "rental_uris": {"ios": "i", "android": "a"}, "rental_methods": ["KEY", "CARD"]}
    rows = feed_source.feed_explode(feed(spark, {"station_information.json": feed_doc([station], 1700000000)})).collect()
    assert len(rows) == 1
    assert json.loads(rows[0]["station_json"]) == station
    assert (rows[0]["source_snapshot"], rows[0]["snapshot_last_updated"]) == ("station_information.json", 1700000000)


def test_feed_explode_matches_python_json_on_the_given_feeds(spark, sf001):
    feeds = tables.feed_snapshots(spark, sf001)
    got = sorted(
        (r["source_snapshot"], json.dumps(json.loads(r["station_json"]), sort_keys=True))
        for r in feed_source.feed_explode(feeds).collect()
    )
    want = []
    for r in feeds.collect():
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), dict):
            continue
        st = doc["data"].get("stations")
        lu = doc.get("last_updated")
        if not isinstance(st, list) or not all(isinstance(s, dict) for s in st):
            continue
        if lu is not None and (isinstance(lu, bool) or not isinstance(lu, int)):
            continue
        want += [(r["snapshot_file"], json.dumps(s, sort_keys=True)) for s in st]
    assert got == sorted(want)


# ---------------------------------------------------------------- archives

GOOD_HEADER = list(TRIP_COLUMNS)


def row(i: int) -> list[str]:
    return [f"R{i}", "classic_bike", "2025-01-02 03:04:05", "", f"Stop, {i}", f"S{i}", 'Say "hi"', "", "41.9", "-87.6", "", "", "member"]
