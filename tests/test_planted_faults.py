"""Data checks find faults that are planted in good tables, and nothing else."""

from __future__ import annotations

import csv
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spokes.plans import quality
from spokes.plans.core import distinct_staged_trips, retained
from spokes.plans.models import Models
from spokes.sinks.export import write_csv_file

TABLES = ("raw_trips", "stg_trips", "dim_date", "dim_station", "fct_trips", "mart_station_demand", "mart_usage_patterns", "mart_bike_mix")


@pytest.fixture(scope="module")
def good(spark, sf0001):
    m = Models.read(spark, sf0001)
    return {name: getattr(m, name).cache() for name in TABLES}


def test_orphan_keys_are_found(good):
    fact = good["fct_trips"]
    orphans = fact.limit(3).withColumn("start_station_key", F.lit("historical:nowhere")).withColumn("start_date_key", F.lit(19000101).cast("long"))
    t = SimpleNamespace(**good | {"fct_trips": fact.unionByName(orphans.select(*fact.columns))})
    assert quality.check_relationships(SimpleNamespace(**good)).collect() == []
    found = {(r["table_name"], r["column_name"], r["value"], r["child_rows"]) for r in quality.check_relationships(t).collect()}
    assert found == {("fct_trips", "start_station_key", "historical:nowhere", 3), ("fct_trips", "start_date_key", "19000101", 3)}


def test_repeated_grain_is_found(good):
    mart = good["mart_bike_mix"]
    row = mart.orderBy("rideable_type", "member_casual").first()
    t = SimpleNamespace(**good | {"mart_bike_mix": mart.unionAll(mart.sparkSession.createDataFrame([row, row], mart.schema))})
    assert quality.check_grain(SimpleNamespace(**good)).collect() == []
    key = "|".join(row[c] or "" for c in ("rideable_type", "member_casual"))
    assert [tuple(r) for r in quality.check_grain(t).collect()] == [("mart_bike_mix", key, 3)]


def test_reconciliation_uses_noted_counts_and_recounts_if_they_do_not_add_up(good):
    dedup = distinct_staged_trips(good["stg_trips"])
    counts = {"dedup_rows": dedup.count(), "retained_rows": dedup.where(retained()).count()}
    noted = quality.reconciliation_counts(SimpleNamespace(**good), counts)
    assert noted.collect() == quality.reconciliation_counts(SimpleNamespace(**good)).collect()
    assert quality.check_reconciliation(SimpleNamespace(**good, row_counts=counts)).collect() == []
    twice = {name: 2 * n for name, n in counts.items()}
    assert quality.check_reconciliation(SimpleNamespace(**good, row_counts=twice)).collect() == []
    short = good | {"fct_trips": good["fct_trips"].limit(5)}
    assert quality.check_reconciliation(SimpleNamespace(**short, row_counts=counts)).first()["fact_rows"] == 5


def test_large_ordered_report_is_written_by_many_tasks(spark, scratch):
    rows = spark.range(5000, numPartitions=7).select((-F.col("id")).alias("a, b"), F.lit('say "x"').alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert write_csv_file(rows.orderBy("a, b"), f"{scratch}/report.csv") == 5000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    with open(f"{scratch}/report.csv", encoding="utf-8", newline="") as f:
        lines = list(csv.reader(f))
    assert lines[0] == ["a, b", "text"]
    assert lines[1:] == [[str(i), 'say "x"'] for i in range(-4999, 1)]
