"""Aggregate marts over the trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions import pipe_key
from spokes.operators.measures import measure_columns, merge_partials, partial_measures
from spokes.operators.ranking import share_of_group


def mart_station_demand(fact: DataFrame) -> DataFrame:
    """Trip measures per start station key and rider segment (``unknown`` included)."""
    m = partial_measures(fact, ["start_station_key", "member_casual"])
    return m.select(
        pipe_key(F.col("start_station_key"), F.col("member_casual")).alias("mart_key"),
        F.col("start_station_key").alias("station_key"),
        "member_casual",
        *measure_columns(),
    )


def mart_usage_patterns(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Trip measures per weekday, start hour and rider segment.

    The fact is first reduced to one partial row per (start date, hour,
    segment); only those rows meet the date dimension, and the weekday
    groups merge the partials.  The join therefore never sees trip-level
    rows.
    """
    per_day = partial_measures(
        fact.withColumn("start_hour", F.hour("started_at").cast("long")),
        ["start_date_key", "start_hour", "member_casual"],
    )
    days = dim_date.select(F.col("date_key").alias("start_date_key"), "day_of_week", "day_name")
    m = merge_partials(
        per_day.join(days, "start_date_key"),
        ["day_of_week", "day_name", "start_hour", "member_casual"],
    )
    return m.select(
        pipe_key(F.col("day_of_week"), F.col("start_hour"), F.col("member_casual")).alias("mart_key"),
        "day_of_week",
        "day_name",
        "start_hour",
        "member_casual",
        *measure_columns(),
    )


def mart_bike_mix(fact: DataFrame) -> DataFrame:
    """Trip measures per bike type and segment, with the type's share of its segment."""
    m = partial_measures(fact, ["rideable_type", "member_casual"]).select(
        "rideable_type", "member_casual", *measure_columns()
    )
    return m.select(
        pipe_key(F.col("rideable_type"), F.col("member_casual")).alias("mart_key"),
        "rideable_type",
        "member_casual",
        "trip_count",
        share_of_group("trip_count", ["member_casual"]).alias("trip_share_within_segment"),
        "valid_duration_trip_count",
        "avg_valid_duration_seconds",
    )
