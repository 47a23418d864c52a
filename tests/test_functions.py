"""Column expressions on hand-made odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spokes.functions import (
    blank_to_null,
    date_key,
    day_name,
    day_of_week,
    normalize_station_name,
    parse_boolean,
    parse_double,
    parse_integer,
    parse_wallclock,
    seconds_between,
)


def one(spark, expr, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_blank_to_null_trims_unicode_spaces_only(spark):
    assert one(spark, blank_to_null, "  Alpha St 　") == "Alpha St"
    assert one(spark, blank_to_null, "   ") is None
    assert one(spark, blank_to_null, "\tTab\t") == "\tTab\t"
    assert one(spark, blank_to_null, "MiXed Case") == "MiXed Case"
    assert one(spark, blank_to_null, None) is None


def test_normalize_strips_all_trailing_stars_then_spaces_then_lowers(spark):
    assert one(spark, normalize_station_name, "A* *") == "a*"
    assert one(spark, normalize_station_name, "*") == ""
    assert one(spark, normalize_station_name, "Beta Ave**") == "beta ave"
    assert one(spark, normalize_station_name, " Old Mill (Temp)*") == "old mill (temp)"


def test_wallclock_parsing(spark):
    assert one(spark, parse_wallclock, "2025-01-05 08:00:00.900") == dt.datetime(2025, 1, 5, 8, 0, 0, 900000)
    assert one(spark, parse_wallclock, "2052-03-01 10:00:00") == dt.datetime(2052, 3, 1, 10, 0, 0)
    for bad in ["n/a", "not recorded", "", "2025-01-05", "2025-02-30 10:00:00", None]:
        assert one(spark, parse_wallclock, bad) is None, bad


def test_numeric_and_boolean_parsing(spark):
    assert one(spark, parse_double, "41.5") == 41.5
    assert one(spark, parse_double, "-87") == -87.0
    for bad in ["1d", "1f", "NaN", "Infinity", "abc", "", None]:
        assert one(spark, parse_double, bad) is None, bad
    assert one(spark, parse_integer, "15") == 15
    assert one(spark, parse_integer, "15.0") == 15
    assert one(spark, parse_integer, "15.5") is None
    assert one(spark, parse_integer, "x") is None
    assert one(spark, parse_boolean, "true") is True
    assert one(spark, parse_boolean, "false") is False
    assert one(spark, parse_boolean, "yes") is None


def test_duration_counts_second_boundaries(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2025, 1, 5, 8, 0, 0, 900000), dt.datetime(2025, 1, 5, 8, 0, 1, 100000), 1),
            (dt.datetime(2025, 1, 5, 8, 0, 0, 900000), dt.datetime(2025, 1, 5, 8, 10, 0, 100000), 600),
            (dt.datetime(2025, 1, 6, 17, 0, 0), dt.datetime(2025, 1, 7, 17, 0, 1), 86401),
            (dt.datetime(2025, 3, 9, 1, 59, 59), dt.datetime(2025, 3, 9, 3, 0, 0), 3601),
            (dt.datetime(2025, 1, 6, 17, 10, 0), dt.datetime(2025, 1, 6, 17, 5, 0), -300),
        ],
        "s timestamp_ntz, e timestamp_ntz, want long",
    )
    got = df.select(seconds_between(F.col("s"), F.col("e")).alias("d"), "want").collect()
    assert all(r["d"] == r["want"] for r in got)


def test_calendar_fields(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 5),), (dt.date(2025, 1, 9),)], "d date")
    rows = df.select(date_key(F.col("d")).alias("k"), day_of_week(F.col("d")).alias("w"), day_name(F.col("d")).alias("n")).collect()
    assert [tuple(r) for r in rows] == [(20250105, 0, "Sunday"), (20250109, 4, "Thursday")]


def test_results_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 9, 1, 59, 59), dt.datetime(2025, 3, 9, 3, 0, 0))], "s timestamp_ntz, e timestamp_ntz"
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        r = df.select(seconds_between(F.col("s"), F.col("e")).alias("d"), F.hour("e").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (r["d"], r["h"]) == (3601, 3)
