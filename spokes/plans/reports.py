"""The three analytical reports and the rankings behind them.

Reports read the marts, which are already aggregated, so every window
here runs over a handful of rows per segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions.keys import UNKNOWN_STATION_KEY
from spokes.operators.ranking import share_of_group, top_k_per_group

NAMED_STATION = "named_station"
UNKNOWN_STATION = "unknown_station"
TOP_STATIONS = 10

STATION_DEMAND_COLUMNS = (
    "station_group",
    "member_casual",
    "station_key",
    "station_name",
    "trip_count",
    "segment_trip_count",
    "valid_duration_trip_count",
    "avg_valid_duration_seconds",
    "unknown_trip_share",
    "demand_rank",
)


def segment_totals(mart_station_demand: DataFrame) -> DataFrame:
    """Trips per rider segment, unknown stations included (NULL segment kept)."""
    return mart_station_demand.groupBy("member_casual").agg(
        F.sum("trip_count").cast("long").alias("segment_trip_count")
    )


def report_station_demand(
    mart_station_demand: DataFrame, dim_station: DataFrame, top: int = TOP_STATIONS
) -> DataFrame:
    """Per segment, the ``top`` busiest named start stations, then the unknown row.

    Named rows are numbered by trips descending then station key; the unknown
    row carries its share of the segment total.  NULL segments drop out.
    """
    totals = segment_totals(mart_station_demand).where(F.col("member_casual").isNotNull())
    names = dim_station.select("station_key", F.col("historical_station_name").alias("station_name"))
    rows = mart_station_demand.join(names, "station_key").join(totals, "member_casual")
    named = top_k_per_group(
        rows.where(F.col("station_key") != UNKNOWN_STATION_KEY),
        ["member_casual"],
        [F.col("trip_count").desc(), F.col("station_key").asc()],
        top,
        "demand_rank",
    ).select(
        F.lit(NAMED_STATION).alias("station_group"),
        *STATION_DEMAND_COLUMNS[1:8],
        F.lit(None).cast("double").alias("unknown_trip_share"),
        "demand_rank",
    )
    unknown = rows.where(F.col("station_key") == UNKNOWN_STATION_KEY).select(
        F.lit(UNKNOWN_STATION).alias("station_group"),
        *STATION_DEMAND_COLUMNS[1:8],
        (F.col("trip_count") / F.col("segment_trip_count")).alias("unknown_trip_share"),
        F.lit(None).cast("long").alias("demand_rank"),
    )
    return named.unionByName(unknown).orderBy(
        F.col("member_casual").asc_nulls_last(),
        F.col("station_group").asc_nulls_last(),
        F.col("demand_rank").asc_nulls_last(),
    )


def report_usage_patterns(mart_usage_patterns: DataFrame) -> DataFrame:
    """The usage mart without its key, in calendar order (NULL segment last)."""
    return mart_usage_patterns.select(
        "day_of_week",
        "day_name",
        "start_hour",
        "member_casual",
        "trip_count",
        "valid_duration_trip_count",
        "avg_valid_duration_seconds",
    ).orderBy(
        F.col("day_of_week").asc_nulls_last(),
        F.col("start_hour").asc_nulls_last(),
        F.col("member_casual").asc_nulls_last(),
    )


def report_bike_mix(mart_bike_mix: DataFrame) -> DataFrame:
    """The bike mart without its key, by segment then bike type (NULLs last)."""
    return mart_bike_mix.select(
        "rideable_type",
        "member_casual",
        "trip_count",
        "trip_share_within_segment",
        "valid_duration_trip_count",
        "avg_valid_duration_seconds",
    ).orderBy(F.col("member_casual").asc_nulls_last(), F.col("rideable_type").asc_nulls_last())


def station_demand_ranking(mart_station_demand: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Every named start station ranked within its segment, with share of named trips."""
    names = (
        dim_station.groupBy("station_key")
        .agg(F.min("historical_station_name").alias("station_name"))
    )
    named = mart_station_demand.where(
        (F.col("station_key") != UNKNOWN_STATION_KEY) & F.col("member_casual").isNotNull()
    ).join(names, "station_key", "left")
    ranked = top_k_per_group(
        named,
        ["member_casual"],
        [F.col("trip_count").desc(), F.col("station_key").asc()],
        None,
        "demand_rank",
    )
    return ranked.select(
        "member_casual",
        "station_key",
        "station_name",
        "trip_count",
        "valid_duration_trip_count",
        "avg_valid_duration_seconds",
        "demand_rank",
        share_of_group("trip_count", ["member_casual"]).alias("share_of_named"),
    )


def peak_usage_cells(mart_usage_patterns: DataFrame) -> DataFrame:
    """Per segment, the weekday-hour cell(s) with the most trips; ties all kept."""
    m = mart_usage_patterns.where(F.col("member_casual").isNotNull())
    top = F.max("trip_count").over(Window.partitionBy("member_casual"))
    return m.withColumn("_top", top).where(F.col("trip_count") == F.col("_top")).select(
        "member_casual",
        "day_of_week",
        "day_name",
        "start_hour",
        "trip_count",
        "valid_duration_trip_count",
        "avg_valid_duration_seconds",
    )
