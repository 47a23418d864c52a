"""A small hand-made warehouse whose every figure was worked out by hand.

Feed stations (id: name): g1 Alpha St, g2 Beta Ave*, g3 Twin Pl, g4 twin pl,
g5 Old Mill, g6 New Mill.  Nine landed trips in month 202501 cover: a copy
differing only by padding, boundary durations (0, 1, 86400, 86401 s and the
0.9 -> 1.1 s second boundary), a name without an ID, a station renamed, an
alias pointing at two feed stations, a missing ride ID and an unparseable
start.
"""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from spokes.plans import quality, reports
from spokes.plans.models import Models
from spokes.sources.feed import current_station_objects
from tests.helpers import feed, feed_doc, raw_trips

FEED = [
    {"station_id": "g1", "name": "Alpha St", "capacity": 10, "has_kiosk": True, "lat": 41.1, "lon": -87.1},
    {"station_id": "g2", "name": "Beta Ave*", "capacity": "12", "has_kiosk": "false", "lat": 41.2, "lon": -87.2},
    {"station_id": "g3", "name": "Twin Pl", "capacity": 8.0, "lat": 41.3, "lon": -87.3},
    {"station_id": "g4", "name": "twin pl", "capacity": 8, "lat": 41.31, "lon": -87.31},
    {"station_id": "g5", "name": "Old Mill", "capacity": 5, "lat": 41.5, "lon": -87.5},
    {"station_id": "g6", "name": "New Mill", "capacity": 6, "lat": 41.6, "lon": -87.6, "rental_uris": {"ios": "x"}},
]


def trip(ride, kind, start, end, sname, sid, ename, eid, seg):
    return {
        "ride_id": ride,
        "rideable_type": f"{kind}_bike",
        "started_at": start,
        "ended_at": end,
        "start_station_name": sname,
        "start_station_id": sid,
        "end_station_name": ename,
        "end_station_id": eid,
        "member_casual": seg,
        "source_month": "202501",
        "source_file": "202501-tripdata.zip",
    }


TRIPS = [
    trip("r1", "classic", "2025-01-05 08:00:00.900", "2025-01-05 08:10:00.100", "Alpha St", "A", "Beta Ave", "B", "member"),
    trip(" r1  ", "classic", "2025-01-05 08:00:00.900", "2025-01-05 08:10:00.100", "Alpha St", "A", "Beta Ave", "B", "member"),
    trip("r2", "electric", "2025-01-05 08:30:00", "2025-01-06 08:30:00", "ALPHA ST**", "A", "Twin Pl", "T", "member"),
    trip("r3", "electric", "2025-01-06 17:00:00", "2025-01-07 17:00:01", "Old Mill", "M", None, None, "casual"),
    trip("r4", "electric", "2025-01-06 17:05:00.900", "2025-01-06 17:05:01.100", "Alpha St", " ", "New Mill", "M", "casual"),
    trip("r5", "classic", "2025-01-06 17:10:00", "2025-01-06 17:10:00", "Beta Ave", "B", "Beta Av", "B", "member"),
    trip("r6", "classic", "2025-01-06 09:00:00", "yesterday", "Alpha St", "A2", "Alpha Zed", "A", "member"),
    trip("  ", "classic", "2025-01-09 10:00:00", "2025-01-09 10:05:00", "Nowhere", "N", None, "X", "casual"),
    trip("r7", "electric", "n/a", "2025-01-06 12:00:00", None, None, None, None, "casual"),
]


def models(spark, trips=TRIPS, stations=FEED):
    feeds = feed(spark, {"station_information.json": feed_doc(stations)})
    return Models(raw_trips(spark, trips), current_station_objects(feeds))


@pytest.fixture(scope="module")
def golden(spark):
    return models(spark)


def test_reconciliation(golden):
    r = quality.reconciliation_counts(golden).first().asDict()
    assert r == dict(raw_rows=9, staged_rows=9, duplicate_rows_removed=1, excluded_rows=2, fact_rows=6, balanced=True)


def test_date_dimension(golden):
    rows = golden.dim_date.orderBy("date_key").select("date_key", "day_of_week", "day_name").collect()
    assert [tuple(r) for r in rows] == [
        (20250105, 0, "Sunday"),
        (20250106, 1, "Monday"),
        (20250107, 2, "Tuesday"),
        (20250108, 3, "Wednesday"),
        (20250109, 4, "Thursday"),
    ]


def test_station_dimension(golden):
    rows = {
        r["station_key"]: (r["historical_station_name"], r["matching_status"], r["gbfs_station_id"])
        for r in golden.dim_station.collect()
    }
    assert rows == {
        "historical:A": ("ALPHA ST**", "matched", "g1"),
        "historical:A2": ("Alpha St", "matched", "g1"),
        "historical:B": ("Beta Av", "matched", "g2"),
        "historical:M": ("New Mill", "ambiguous", None),
        "historical:T": ("Twin Pl", "ambiguous", None),
        "historical:N": ("Nowhere", "unmatched", None),
        "historical:X": (None, "unmatched", None),
        "unknown": ("Unknown station", "unknown", None),
    }
    g2 = golden.dim_station.where("station_key = 'historical:B'").first()
    assert (g2["capacity"], g2["has_kiosk"], g2["gbfs_station_name"]) == (12, False, "Beta Ave*")


def test_station_demand_report(golden):
    rows = [tuple(r) for r in golden.report_station_demand().collect()]
    assert rows == [
        ("named_station", "casual", "historical:M", "New Mill", 1, 2, 0, None, None, 1),
        ("unknown_station", "casual", "unknown", "Unknown station", 1, 2, 1, 1.0, 0.5, None),
        ("named_station", "member", "historical:A", "ALPHA ST**", 2, 4, 2, 43500.0, None, 1),
        ("named_station", "member", "historical:A2", "Alpha St", 1, 4, 0, None, None, 2),
        ("named_station", "member", "historical:B", "Beta Av", 1, 4, 0, None, None, 3),
    ]


def test_usage_report(golden):
    rows = [tuple(r) for r in golden.report_usage_patterns().collect()]
    assert rows == [
        (0, "Sunday", 8, "member", 2, 2, 43500.0),
        (1, "Monday", 9, "member", 1, 0, None),
        (1, "Monday", 17, "casual", 2, 1, 1.0),
        (1, "Monday", 17, "member", 1, 0, None),
    ]


def test_bike_mix_report(golden):
    rows = [tuple(r) for r in golden.report_bike_mix().collect()]
    assert rows == [
        ("electric_bike", "casual", 2, 1.0, 1, 1.0),
        ("classic_bike", "member", 3, 0.75, 1, 600.0),
        ("electric_bike", "member", 1, 0.25, 1, 86400.0),
    ]


def test_all_41_checks_pass(golden):
    suite = quality.quality_suite(golden).collect()
    assert len(suite) == 41
    assert [r["check_name"] for r in suite if not r["passed"]] == []


def failing(spark, trips=TRIPS, stations=FEED) -> set[str]:
    return {r["check_name"] for r in quality.quality_suite(models(spark, trips, stations)).collect() if not r["passed"]}


def test_same_ride_in_another_month_fails_unique(spark):
    again = dict(TRIPS[0], source_month="202502", source_file="202502-tripdata.zip")
    assert failing(spark, TRIPS + [again]) == {"unique:fct_trips.ride_id"}


def test_scooter_and_blank_segment_fail(spark):
    odd = [dict(TRIPS[0], rideable_type="scooter"), dict(TRIPS[2], member_casual=" ")]
    got = failing(spark, odd + TRIPS[3:])
    assert "accepted_values:fct_trips.rideable_type" in got
    assert {"not_null:fct_trips.member_casual", "not_null:mart_station_demand.mart_key", "not_null:mart_bike_mix.mart_key"} <= got


def test_feed_listing_a_station_twice_fails_unique(spark):
    got = failing(spark, TRIPS, FEED + [FEED[0]])
    assert got == {"unique:stg_stations.station_id", "unique:dim_station.station_key"}


@dataclasses.dataclass
class Tampered:
    base: Models
    fct_trips: object

    def __getattr__(self, name):
        return getattr(self.base, name)


def test_tampered_fact_fails_duration_and_reconciliation(golden):
    flagged = golden.fct_trips.withColumn(
        "duration_is_valid", F.when(F.col("ride_id") == "r3", F.lit(True)).otherwise(F.col("duration_is_valid"))
    )
    got = {r["check_name"] for r in quality.quality_suite(Tampered(golden, flagged)).collect() if not r["passed"]}
    assert "valid_duration:fct_trips" in got
    dropped = golden.fct_trips.where(F.col("ride_id") != "r5")
    got = {r["check_name"] for r in quality.quality_suite(Tampered(golden, dropped)).collect() if not r["passed"]}
    assert "trip_reconciliation:fct_trips" in got


def test_ranking_and_segment_totals(golden):
    totals = {r["member_casual"]: r["segment_trip_count"] for r in reports.segment_totals(golden.mart_station_demand).collect()}
    assert totals == {"member": 4, "casual": 2}
