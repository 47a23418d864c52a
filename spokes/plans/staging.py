"""Staging models: typed, trimmed views over the landed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.functions import (
    blank_to_null,
    parse_boolean,
    parse_double,
    parse_integer,
    parse_wallclock,
)
from spokes.sources.feed import current_station_objects

TIMES = ("started_at", "ended_at")


def staged_trip_expressions() -> dict[str, Column]:
    """Staged column name -> expression over the landed trip columns."""
    c = F.col
    return {
        "ride_id": blank_to_null(c("ride_id")),
        "rideable_type": blank_to_null(c("rideable_type")),
        "started_at": parse_wallclock(c("started_at")),
        "ended_at": parse_wallclock(c("ended_at")),
        "start_station_name": blank_to_null(c("start_station_name")),
        "start_station_id": blank_to_null(c("start_station_id")),
        "end_station_name": blank_to_null(c("end_station_name")),
        "end_station_id": blank_to_null(c("end_station_id")),
        "start_latitude": parse_double(c("start_lat")),
        "start_longitude": parse_double(c("start_lng")),
        "end_latitude": parse_double(c("end_lat")),
        "end_longitude": parse_double(c("end_lng")),
        "member_casual": blank_to_null(c("member_casual")),
        "source_month": c("source_month"),
        "source_file": c("source_file"),
    }


def stg_trips(raw_trips: DataFrame) -> DataFrame:
    """One staged row per landed trip row.

    Seven text fields are trimmed of space separators with blanks turned to
    NULL; start and end times parse as wall-clock ``timestamp_ntz`` (other
    text is NULL); the four coordinates parse as doubles and take their
    staged names.  Lineage columns are copied.

    Both times come out of ``inline``, so that each is parsed once per row.
    Filters move ahead of the staging, and one that names a duration would
    otherwise repeat the parsing dozens of times.
    """
    staged = staged_trip_expressions()
    parsed = F.inline(F.array(F.struct(*[staged[n].alias(f"_{n}") for n in TIMES])))
    staged |= {n: F.col(f"_{n}") for n in TIMES}
    return raw_trips.select("*", parsed).select(*[e.alias(n) for n, e in staged.items()])


def stage_station_objects(raw_stations: DataFrame) -> DataFrame:
    """Type the attributes of raw station rows; every row is kept.

    Fields are read from each object's JSON text: identifiers and names
    trimmed (blank is NULL), coordinates as doubles, capacity as an integer
    (whole floats and numeric text accepted), the kiosk flag from JSON or
    text booleans, and the snapshot epoch as an instant.
    """
    j = F.col("station_json")

    def field(name: str):
        return F.get_json_object(j, f"$.{name}")

    return raw_stations.select(
        j,
        blank_to_null(field("station_id")).alias("station_id"),
        blank_to_null(field("name")).alias("station_name"),
        blank_to_null(field("short_name")).alias("short_name"),
        blank_to_null(field("external_id")).alias("external_id"),
        parse_double(field("lat")).alias("latitude"),
        parse_double(field("lon")).alias("longitude"),
        parse_integer(field("capacity")).alias("capacity"),
        parse_boolean(field("has_kiosk")).alias("has_kiosk"),
        blank_to_null(field("station_type")).alias("station_type"),
        F.col("source_snapshot"),
        F.col("snapshot_last_updated"),
        F.timestamp_seconds("snapshot_last_updated").alias("snapshot_updated_at"),
    )


def stg_stations(feed_snapshots: DataFrame) -> DataFrame:
    """Staged stations of the current feed document ``station_information.json``."""
    return stage_station_objects(current_station_objects(feed_snapshots))
