"""Core star schema: the trip fact and the date dimension.

``fct_trips`` holds de-duplicated trips with station keys, a start date key
and a validated duration.  Its 15-column ``distinct`` is the one shuffle in
the build that grows with the number of trips; it hashes every column, so a
busy station or month cannot skew it, and exact copies collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions import date_key, day_name, day_of_week, seconds_between, station_key
from spokes.schemas import FACT_COLUMNS, STAGED_TRIP_COLUMNS

# A trip is valid when it lasts more than 0 and at most this many seconds.
MAX_VALID_SECONDS = 86400

MISSING_RIDE_ID = "missing_ride_id"
UNPARSEABLE_START = "unparseable_start"


def distinct_staged_trips(stg: DataFrame) -> DataFrame:
    """Staged rows equal in all 15 columns (NULL equal to NULL) collapse to one."""
    return stg.select(*STAGED_TRIP_COLUMNS).distinct()


def retained():
    return F.col("ride_id").isNotNull() & F.col("started_at").isNotNull()


def excluded_trips(stg: DataFrame) -> DataFrame:
    """De-duplicated staged rows the fact drops, with the reason.

    ``missing_ride_id`` takes precedence over ``unparseable_start``.
    """
    dedup = distinct_staged_trips(stg)
    reason = F.when(F.col("ride_id").isNull(), F.lit(MISSING_RIDE_ID)).otherwise(
        F.lit(UNPARSEABLE_START)
    )
    return dedup.where(~retained()).select(*STAGED_TRIP_COLUMNS, reason.alias("reason"))


def duration_columns(start: str = "started_at", end: str = "ended_at"):
    """``duration_seconds``, ``duration_is_valid`` and ``valid_duration_seconds``."""
    d = seconds_between(F.col(start), F.col(end))
    valid = F.coalesce((d > 0) & (d <= MAX_VALID_SECONDS), F.lit(False))
    return [
        d.alias("duration_seconds"),
        valid.alias("duration_is_valid"),
        F.when(valid, d).alias("valid_duration_seconds"),
    ]


def fact_from_distinct(dedup: DataFrame) -> DataFrame:
    """Fact rows from already de-duplicated staged rows."""
    return dedup.where(retained()).select(
        "ride_id",
        "rideable_type",
        "member_casual",
        "started_at",
        "ended_at",
        date_key(F.col("started_at")).alias("start_date_key"),
        station_key(F.col("start_station_id")).alias("start_station_key"),
        station_key(F.col("end_station_id")).alias("end_station_key"),
        "start_station_name",
        "end_station_name",
        "start_latitude",
        "start_longitude",
        "end_latitude",
        "end_longitude",
        *duration_columns(),
        "source_month",
        "source_file",
    )


def fct_trips(stg: DataFrame) -> DataFrame:
    """The trip fact.

    Staged rows collapse when equal in all 15 columns; rows without a ride ID
    or a parsed start are dropped.  A ride ID with differing copies, or filed
    in two months, stays repeated (the uniqueness check reports it).
    """
    return fact_from_distinct(distinct_staged_trips(stg)).select(*FACT_COLUMNS)


def date_bounds(stg: DataFrame) -> DataFrame:
    """One row: first_date, last_date over all staged starts and ends, day_count."""
    s, e = F.col("started_at").cast("date"), F.col("ended_at").cast("date")
    b = stg.agg(F.min(F.least(s, e)).alias("first_date"), F.max(F.greatest(s, e)).alias("last_date"))
    return b.select(
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1).cast("long").alias("day_count"),
    )


def dim_date(stg: DataFrame) -> DataFrame:
    """Gap-free calendar over every staged start and end date.

    Dates of rows the fact later drops count too.  One global min/max
    aggregate (partial per task) gives the bounds; the days are generated
    from that single row.
    """
    return calendar(date_bounds(stg))


def calendar(bounds: DataFrame) -> DataFrame:
    """Date dimension rows for every day between ``first_date`` and ``last_date``."""
    days = bounds.select(F.explode(F.sequence("first_date", "last_date")).alias("d"))
    return days.select(
        date_key(F.col("d")).alias("date_key"),
        F.col("d").cast("timestamp_ntz").alias("date_day"),
        F.year("d").cast("long").alias("calendar_year"),
        F.month("d").cast("long").alias("calendar_month"),
        F.dayofmonth("d").cast("long").alias("day_of_month"),
        day_of_week(F.col("d")).alias("day_of_week"),
        day_name(F.col("d")).alias("day_name"),
    )
