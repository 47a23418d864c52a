"""Resent archives replace what they correct; all archives here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from spokes.plans import redeliveries, restatements
from spokes.schemas import TRIP_DELIVERIES, TRIP_REDELIVERIES
from spokes.sources.feed import current_station_objects
from tests.helpers import ALL_COLUMNS, csv_text, feed, feed_doc, zip_bytes


def archive(*rides: tuple[str, str]) -> bytes:
    """An archive of trips given as ride ID and segment."""
    values = {"started_at": "2025-01-02 03:04:05", "start_lat": "41.5"}
    rows = [[{**values, "ride_id": r, "member_casual": s}.get(c) for c in ALL_COLUMNS] for r, s in rides]
    return zip_bytes({"202501-tripdata.csv": csv_text(ALL_COLUMNS, rows)})


@pytest.fixture(scope="module")
def versions(spark):
    first, later, last = (dt.datetime(2025, m, 1, tzinfo=dt.timezone.utc) for m in (2, 3, 4))
    delivered = [
        ("202501-a.zip", first, archive(("R1", "member"), ("R2", "member"), ("R2", "member"), ("R3", "casual"))),
        ("202501-b.zip", first, archive(("R9", "member"))),
        ("202502-c.zip", first, b"not an archive"),
    ]
    resent = [
        ("202501-a-v2.zip", later, "202501-a.zip", archive((" R1 ", "member"), ("R2", "casual"), ("R4", "member"))),
        ("202501-a-v3.zip", last, "202501-a.zip", archive(("R1", "member"))[:-30]),
        ("202501-b-v2.zip", later, "202501-b.zip", archive(("R9", "member"), ("R9", "member"))),
    ]
    return redeliveries.Versions.of(spark.createDataFrame(delivered, TRIP_DELIVERIES), spark.createDataFrame(resent, TRIP_REDELIVERIES))


def test_newest_good_version_is_in_force(versions):
    rows = redeliveries.current_trip_rows(versions).select("source_file", "ride_id").collect()
    assert sorted(map(tuple, rows)) == [
        ("202501-a-v2.zip", " R1 "),
        ("202501-a-v2.zip", "R2"),
        ("202501-a-v2.zip", "R4"),
        ("202501-b-v2.zip", "R9"),
        ("202501-b-v2.zip", "R9"),
    ]
    assert {r["archive_name"]: r["status"] for r in redeliveries.rejected(versions).collect()} == {
        "202501-a-v3.zip": "corrupt",
        "202502-c.zip": "corrupt",
    }


def test_rows_shared_by_archives_of_a_month(versions):
    # R1 is in two archives and R9 in two, once twice; R2 changed, so it is not shared.
    assert [tuple(r) for r in redeliveries.repeat_delivery_overlap(versions).collect()] == [("202501", 4, 10, 5, 2)]


def test_changes_between_versions(versions):
    got = sorted(tuple(r)[2:] for r in redeliveries.redelivery_changes(versions).collect())
    assert got == [("R2", "changed", ["member_casual"]), ("R3", "withdrawn", []), ("R4", "added", [])]


def test_restated_reports_list_only_changed_figures(spark):
    """R1 and R2 of members; the resent archive has R3 of a casual rider in place of R2."""
    at = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    delivered = [("202501-a.zip", at, archive(("R1", "member"), ("R2", "member")))]
    resent = [("202501-a-v2.zip", at + dt.timedelta(days=9), "202501-a.zip", archive(("R1", "member"), ("R3", "casual")))]
    first = spark.createDataFrame(delivered, TRIP_DELIVERIES)
    later = spark.createDataFrame(resent, TRIP_REDELIVERIES)
    stations = current_station_objects(feed(spark, {"station_information.json": feed_doc([])}))
    restated = lambda resends: restatements.restated_reports(redeliveries.Versions.of(first, resends), stations)
    assert {tuple(r) for r in restated(later).collect()} == {
        ("report_station_demand", "unknown|member", "trip_count", 2, 1),
        ("report_station_demand", "unknown|member", "segment_trip_count", 2, 1),
        ("report_station_demand", "unknown|casual", "trip_count", None, 1),
        ("report_station_demand", "unknown|casual", "segment_trip_count", None, 1),
        ("report_station_demand", "unknown|casual", "valid_duration_trip_count", None, 0),
        ("report_station_demand", "unknown|casual", "unknown_trip_share", None, 1),
        ("report_usage_patterns", "4|3|member", "trip_count", 2, 1),
        ("report_usage_patterns", "4|3|casual", "trip_count", None, 1),
        ("report_usage_patterns", "4|3|casual", "valid_duration_trip_count", None, 0),
        ("report_bike_mix", "|member", "trip_count", 2, 1),
        ("report_bike_mix", "|casual", "trip_count", None, 1),
        ("report_bike_mix", "|casual", "valid_duration_trip_count", None, 0),
        ("report_bike_mix", "|casual", "trip_share_within_segment", None, 1),
    }
    assert restated(later.limit(0)).count() == 0
