"""Streaming jobs equal their batch counterparts, across batches and restarts."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from spokes.plans.models import Models
from spokes.schemas import RAW_TRIPS, TRIP_DELIVERIES
from spokes.sources import tables
from spokes.streaming import common, trips as stream_trips
from tests.compare import normalized


def rows(df):
    return normalized(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    return tables.raw_trips(spark, sf0001)


def split_into(folder, df, parts, seed):
    """Write ``df`` as ``parts`` files in random order, so copies land in different files."""
    df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r").repartition(parts).write.mode("append").parquet(folder)


def run_twice(spark, landed, scratch, job, *extra):
    """First half of the rows, then (same checkpoint) the rest, one file per batch."""
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    first, second = landed.randomSplit([0.5, 0.5], seed=7)
    split_into(src, first, 3, 1)
    job(common.file_stream(spark, src, RAW_TRIPS, max_files_per_trigger=1), out, ckpt, *extra)
    split_into(src, second, 3, 2)
    return job(common.file_stream(spark, src, RAW_TRIPS, max_files_per_trigger=1), out, ckpt, *extra)


def test_stream_fact_equals_batch_fact(spark, landed, scratch):
    got = run_twice(spark, landed, scratch, stream_trips.stream_trip_fact)
    assert rows(got) == rows(Models(landed).fct_trips)


def test_stream_station_demand_equals_mart(spark, landed, scratch):
    got = run_twice(spark, landed, scratch, stream_trips.stream_station_demand)
    want = Models(landed).mart_station_demand
    assert rows(got) == rows(want.select(*got.columns))


def test_stream_hourly_demand_sums_to_fact(spark, landed, scratch):
    got = run_twice(spark, landed, scratch, stream_trips.stream_hourly_demand)
    fact = Models(landed).fct_trips
    want = fact.groupBy(
        F.make_timestamp_ntz(F.year("started_at"), F.month("started_at"), F.dayofmonth("started_at"), F.hour("started_at"), F.lit(0), F.lit(0)).alias("window_start"),
        F.col("start_station_key").alias("station_key"),
        "member_casual",
    ).agg(F.count(F.lit(1)).alias("trip_count"), F.count_if("duration_is_valid").alias("valid_duration_trip_count"))
    want = want.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "station_key", "member_casual", "trip_count", "valid_duration_trip_count")
    assert rows(got) == rows(want)


def test_stream_quality_counts(spark, landed, scratch):
    got = {r["source_month"]: r.asDict() for r in run_twice(spark, landed, scratch, stream_trips.stream_quality_counts).collect()}
    stg = Models(landed).stg_trips
    want = stg.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("ride_id").isNull()).alias("missing_ride_id"),
        F.count_if(F.col("started_at").isNull()).alias("unparseable_start"),
    ).collect()
    assert len(got) == len(want)
    for w in want:
        g = got[w["source_month"]]
        assert (g["raw_rows"], g["missing_ride_id"], g["unparseable_start"]) == (w["raw_rows"], w["missing_ride_id"], w["unparseable_start"])


def test_jobs_stream_a_table_of_several_files(spark, sf0001, scratch):
    """A landed table written by Spark is a folder of files; the result is that of a single file."""
    from spokes import jobs

    spark.read.parquet(f"{sf0001}/raw_trips.parquet").repartition(3).write.parquet(f"{scratch}/raw_trips.parquet")
    one = jobs.stream_hourly_demand(spark, sf0001)
    many = jobs.stream_hourly_demand(spark, scratch)
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).count() == 0
