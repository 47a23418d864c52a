"""Explicit schemas of the landed tables and the warehouse models.

Landed tables are read with these schemas, never with inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 trip columns every delivered CSV must carry, in their canonical order.
TRIP_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)
LINEAGE_COLUMNS = ("source_month", "source_file")
RAW_TRIP_COLUMNS = TRIP_COLUMNS + LINEAGE_COLUMNS

RAW_TRIPS = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_TRIP_COLUMNS])

FEED_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_file", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

TRIP_DELIVERIES = T.StructType(
    [
        T.StructField("archive_name", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

RAW_STATIONS = T.StructType(
    [
        T.StructField("station_json", T.StringType(), True),
        T.StructField("source_snapshot", T.StringType(), True),
        T.StructField("snapshot_last_updated", T.LongType(), True),
    ]
)

# Archives sent again; ``replaces`` names the first archive of the delivery.
TRIP_REDELIVERIES = T.StructType(
    [
        T.StructField("archive_name", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("replaces", T.StringType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# Staged trip columns (stg_trips), in output order.
STAGED_TRIP_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_latitude",
    "start_longitude",
    "end_latitude",
    "end_longitude",
    "member_casual",
    "source_month",
    "source_file",
)

# Trip fact columns (fct_trips), in output order.
FACT_COLUMNS = (
    "ride_id",
    "rideable_type",
    "member_casual",
    "started_at",
    "ended_at",
    "start_date_key",
    "start_station_key",
    "end_station_key",
    "start_station_name",
    "end_station_name",
    "start_latitude",
    "start_longitude",
    "end_latitude",
    "end_longitude",
    "duration_seconds",
    "duration_is_valid",
    "valid_duration_seconds",
    "source_month",
    "source_file",
)

FACT_TRIPS = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("rideable_type", T.StringType()),
        T.StructField("member_casual", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("start_date_key", T.IntegerType()),
        T.StructField("start_station_key", T.StringType()),
        T.StructField("end_station_key", T.StringType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("start_latitude", T.DoubleType()),
        T.StructField("start_longitude", T.DoubleType()),
        T.StructField("end_latitude", T.DoubleType()),
        T.StructField("end_longitude", T.DoubleType()),
        T.StructField("duration_seconds", T.LongType()),
        T.StructField("duration_is_valid", T.BooleanType()),
        T.StructField("valid_duration_seconds", T.LongType()),
        T.StructField("source_month", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)
