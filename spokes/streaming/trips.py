"""Streaming trip jobs over landed trip rows arriving as files.

Each landed row is staged as in batch.  De-duplication over all 15 staged
columns is Spark's streaming ``dropDuplicates``: its state store remembers
every distinct staged row, so a copy arriving in a later batch (in any
order) is dropped exactly as the batch ``distinct`` would drop it; no
watermark is used, so nothing is discarded for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.functions import pipe_key
from spokes.plans.core import fact_from_distinct
from spokes.plans.staging import stg_trips
from spokes.schemas import FACT_COLUMNS, FACT_TRIPS, STAGED_TRIP_COLUMNS
from spokes.streaming.common import latest_value_log, read_latest, run_available


def fact_stream(raw_stream: DataFrame) -> DataFrame:
    """Fact rows from a stream of landed trip rows (exact streaming de-duplication)."""
    staged = stg_trips(raw_stream).dropDuplicates(list(STAGED_TRIP_COLUMNS))
    return fact_from_distinct(staged).select(*FACT_COLUMNS)


def stream_trip_fact(raw_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append new fact rows to the stored fact at ``out`` (partitioned by month).

    The file sink commits each micro-batch through its metadata log and the
    checkpoint records source progress and de-duplication state, so a restart
    neither loses nor repeats rows.
    """
    spark = raw_stream.sparkSession
    writer = (
        fact_stream(raw_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("source_month")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
    )
    run_available(writer, spark, large_state=True)
    return spark.read.schema(FACT_TRIPS).parquet(out).select(*FACT_COLUMNS)


STATION_DEMAND_PARTIALS = T.StructType(
    [
        T.StructField("station_key", T.StringType()),
        T.StructField("member_casual", T.StringType()),
        T.StructField("trips", T.LongType()),
        T.StructField("valid_trips", T.LongType()),
        T.StructField("valid_sum", T.LongType()),
    ]
)


def stream_station_demand(raw_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep the station demand mart current while trip rows stream in."""
    spark = raw_stream.sparkSession
    totals = fact_stream(raw_stream).groupBy(
        F.col("start_station_key").alias("station_key"), "member_casual"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("valid_duration_seconds").alias("valid_trips"),
        F.sum("valid_duration_seconds").alias("valid_sum"),
    )
    run_available(
        totals.writeStream.outputMode("update")
        .foreachBatch(latest_value_log(out))
        .option("checkpointLocation", checkpoint),
        spark,
        large_state=True,
    )
    m = read_latest(spark, out, STATION_DEMAND_PARTIALS, ["station_key", "member_casual"])
    return m.select(
        pipe_key(F.col("station_key"), F.col("member_casual")).alias("mart_key"),
        "station_key",
        "member_casual",
        F.col("trips").alias("trip_count"),
        F.col("valid_trips").alias("valid_duration_trip_count"),
        (F.col("valid_sum").cast("double") / F.col("valid_trips")).alias("avg_valid_duration_seconds"),
    )


HOURLY = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("station_key", T.StringType()),
        T.StructField("member_casual", T.StringType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("valid_duration_trip_count", T.LongType()),
    ]
)


def stream_hourly_demand(raw_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Trips per one-hour window of start time, start station and segment."""
    spark = raw_stream.sparkSession
    counts = fact_stream(raw_stream).groupBy(
        F.window("started_at", "1 hour").alias("w"),
        F.col("start_station_key").alias("station_key"),
        "member_casual",
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("duration_is_valid")).alias("valid_duration_trip_count"),
    ).select(
        F.col("w.start").alias("window_start"),
        "station_key",
        "member_casual",
        F.col("w.end").alias("window_end"),
        "trip_count",
        "valid_duration_trip_count",
    )
    run_available(
        counts.writeStream.outputMode("update")
        .foreachBatch(latest_value_log(out))
        .option("checkpointLocation", checkpoint),
        spark,
        large_state=True,
    )
    h = read_latest(spark, out, HOURLY, ["window_start", "station_key", "member_casual"])
    return h.select("window_start", "window_end", "station_key", "member_casual", "trip_count", "valid_duration_trip_count")


QUALITY = T.StructType(
    [
        T.StructField("source_month", T.StringType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("missing_ride_id", T.LongType()),
        T.StructField("unparseable_start", T.LongType()),
        T.StructField("missing_end", T.LongType()),
        T.StructField("unknown_start_station", T.LongType()),
        T.StructField("unexpected_bike_type", T.LongType()),
        T.StructField("unexpected_segment", T.LongType()),
    ]
)


def stream_quality_counts(raw_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Running data-quality counts per delivery month (repeats counted)."""
    spark = raw_stream.sparkSession
    s = stg_trips(raw_stream)
    bike, seg = F.col("rideable_type"), F.col("member_casual")
    counts = s.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("ride_id").isNull()).alias("missing_ride_id"),
        F.count_if(F.col("started_at").isNull()).alias("unparseable_start"),
        F.count_if(F.col("ended_at").isNull()).alias("missing_end"),
        F.count_if(F.col("start_station_id").isNull()).alias("unknown_start_station"),
        F.count_if(bike.isNotNull() & ~bike.isin("classic_bike", "electric_bike")).alias("unexpected_bike_type"),
        F.count_if(seg.isNotNull() & ~seg.isin("member", "casual")).alias("unexpected_segment"),
    )
    run_available(
        counts.writeStream.outputMode("update")
        .foreachBatch(latest_value_log(out))
        .option("checkpointLocation", checkpoint)
    )
    return read_latest(spark, out, QUALITY, ["source_month"])
