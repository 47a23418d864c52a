"""Ingest, build, publish, export and month merge."""

from __future__ import annotations

import csv
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokes.plans import pipeline, reports
from spokes.plans.core import fct_trips
from spokes.plans.models import Models
from spokes.plans.report_files import run_report_files
from spokes.sources import tables
from spokes.sources.feed import current_station_objects
from tests.compare import normalized


def rows(df):
    return normalized(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    return tables.trip_deliveries(spark, sf0001), tables.feed_snapshots(spark, sf0001)


def test_readers_keep_the_last_complete_run_wherever_the_next_one_stops(spark, landed, scratch):
    dl, fd = landed
    wh = pipeline.Warehouse(scratch)
    pipeline.ingest_and_build(dl, fd, wh, "202501")
    before = {name: df.inputFiles() for name, df in pipeline.snapshot(spark, wh).items()}
    assert set(before) == set(pipeline.STORED)
    pipeline.ingest(dl, fd, wh, "202502")
    for table in (None, *pipeline.BUILT_TABLES):
        if table:
            pipeline.build_published_raw(spark, wh, stop_after=table)
        assert {name: df.inputFiles() for name, df in pipeline.snapshot(spark, wh).items()} == before
    pipeline.build_published_raw(spark, wh)
    after = pipeline.snapshot(spark, wh)
    for name in ("raw_trips", "fct_trips"):
        assert {r[0] for r in after[name].select("source_month").distinct().collect()} == {"202502"}


def _trips_csv(columns, *ride_ids):
    return "\n".join([",".join(columns), *(",".join(f"{r}-{c}" for c in columns) for r in ride_ids)]) + "\n"


def test_report_files_run_in_order_until_one_fails(spark, sf0001, scratch):
    raw = tables.raw_trips(spark, sf0001)
    st = current_station_objects(tables.feed_snapshots(spark, sf0001))
    stored = pipeline.Stored(raw, st, {t: getattr(Models(raw, st), t) for t in pipeline.BUILT_TABLES})
    folder, exports = Path(scratch) / "reports", Path(scratch) / "exports"
    folder.mkdir()
    assert run_report_files(spark, stored, str(folder), str(exports)).count() == 0
    # Made-up reports: ordered rows with NULL, no rows, a failure while rows are computed, one never reached.
    (folder / "1_days.sql").write_text("SELECT * FROM VALUES (2, 'b'), (3, NULL), (1, 'é') AS t(n, name) ORDER BY n DESC;\n")
    (folder / "2_none.sql").write_text("SELECT date_key FROM dim_date WHERE date_key < 0")
    (folder / "3_bad.sql").write_text("SELECT raise_error('no such day') FROM dim_date")
    (folder / "4_late.sql").write_text("SELECT 1 AS one")
    (folder / "notes.txt").write_text("not a report")
    got = [tuple(r) for r in run_report_files(spark, stored, str(folder), str(exports)).collect()]
    assert [r[:3] for r in got] == [
        ("1_days.sql", "written", 3),
        ("2_none.sql", "written", 0),
        ("3_bad.sql", "failed", None),
        ("4_late.sql", "skipped", None),
    ]
    assert "no such day" in got[2][3] and [r[3] for r in got if r[1] != "failed"] == [None] * 3
    assert sorted(p.name for p in exports.iterdir() if p.name[0] != ".") == ["1_days.csv", "2_none.csv"]
    assert (exports / "1_days.csv").read_text("utf-8").splitlines() == ["n,name", "3,", "2,b", "1,é"]


def test_csv_dialect_round_trip(spark, scratch):
    from spokes.sinks.export import write_csv_file

    # Made-up values chosen to need quoting, escaping and NULL handling.
    data = [("a\nb", 'say "hi"', "x,y", None, "  pad  ", 1.5e-4, 3), ("plain", "", "z", "w", "é", 2.0, None)]
    df = spark.createDataFrame(data, "c1 string, c2 string, c3 string, c4 string, c5 string, d double, n long")
    path = f"{scratch}/r.csv"
    write_csv_file(df, path)
    with open(path, newline="", encoding="utf-8") as f:
        got = list(csv.reader(f))
    assert got[0] == df.columns
    assert got[1][:5] == ["a\nb", 'say "hi"', "x,y", "", "  pad  "]
    assert float(got[1][5]) == 1.5e-4 and got[1][6] == "3"
    assert got[2][4] == "é" and got[2][6] == ""


def test_end_to_end_stops_at_a_failed_ingest(spark, landed, scratch):
    dl, fd = landed
    got = [tuple(r) for r in pipeline.end_to_end(dl, fd, pipeline.Warehouse(scratch), "202506").collect()]
    assert got == [(1, "ingest", "failed"), (2, "build", "skipped"), (3, "test", "skipped"), (4, "export", "skipped")]


def test_month_merge_empties_a_month_without_rows(spark, sf0001, scratch):
    raw = tables.raw_trips(spark, sf0001)
    pipeline.merge_months(raw, scratch, "202501,202502")
    without = raw.where(F.col("source_month") != "202502")
    merged = pipeline.merge_months(without, scratch, "202502")
    assert {r["source_month"] for r in merged.select("source_month").distinct().collect()} == {"202501"}
    want = fct_trips(Models(raw.where(F.col("source_month") == "202501")).stg_trips)
    assert rows(merged) == rows(want)
