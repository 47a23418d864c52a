"""Whole-table invariants: sums, shares, and independence from layout and time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spokes.plans.models import Models
from spokes.sources import tables
from spokes.sources.feed import current_station_objects
from tests.compare import normalized


def rows(df):
    return normalized(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def m(spark, odd):
    return Models.read(spark, odd)


def test_each_mart_sums_to_the_fact(m):
    fact_rows = m.fct_trips.count()
    for mart in (m.mart_station_demand, m.mart_usage_patterns, m.mart_bike_mix):
        assert mart.agg(F.sum("trip_count")).first()[0] == fact_rows


def test_bike_mix_shares_sum_to_one_per_segment(m):
    sums = m.mart_bike_mix.groupBy("member_casual").agg(F.sum("trip_share_within_segment").alias("s")).collect()
    assert sums and all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_fact_counts_reconcile_with_valid_durations(m):
    valid = m.fct_trips.where("duration_is_valid").count()
    assert m.mart_station_demand.agg(F.sum("valid_duration_trip_count")).first()[0] == valid


def test_results_do_not_depend_on_input_order_or_partitioning(spark, odd, m):
    raw = tables.raw_trips(spark, odd)
    shuffled = raw.withColumn("_r", F.rand(11)).orderBy("_r").drop("_r").repartition(7)
    other = Models(shuffled, current_station_objects(tables.feed_snapshots(spark, odd)))
    assert rows(other.fct_trips) == rows(m.fct_trips)
    assert rows(other.dim_station) == rows(m.dim_station)
    assert rows(other.mart_usage_patterns) == rows(m.mart_usage_patterns)


def test_results_do_not_depend_on_session_time_zone(spark, odd):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = Models.read(spark, odd)
        want = [rows(base.fct_trips), rows(base.dim_date), rows(base.mart_usage_patterns)]
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        chicago = Models.read(spark, odd)
        got = [rows(chicago.fct_trips), rows(chicago.dim_date), rows(chicago.mart_usage_patterns)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == want


def test_calendar_from_endpoint_summary_equals_direct_calendar(m):
    assert rows(m.dim_date_from_endpoints()) == rows(m.dim_date)
    assert m.dim_date.count() > 0
