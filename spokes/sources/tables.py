"""Readers for the landed tables, always with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokes import schemas

RAW_TRIPS = "raw_trips"
FEED_SNAPSHOTS = "feed_snapshots"
TRIP_DELIVERIES = "trip_deliveries"
TRIP_REDELIVERIES = "trip_redeliveries"

_SCHEMAS = {
    RAW_TRIPS: schemas.RAW_TRIPS,
    FEED_SNAPSHOTS: schemas.FEED_SNAPSHOTS,
    TRIP_DELIVERIES: schemas.TRIP_DELIVERIES,
    TRIP_REDELIVERIES: schemas.TRIP_REDELIVERIES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed trip rows, all text, one per received CSV record."""
    return read_table(spark, data_dir, RAW_TRIPS)


def feed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-information feed documents, one row per fetched file."""
    return read_table(spark, data_dir, FEED_SNAPSHOTS)


def trip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered monthly trip archives (ZIP bytes)."""
    return read_table(spark, data_dir, TRIP_DELIVERIES)


def trip_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trip archives sent again later, each naming the one it replaces."""
    return read_table(spark, data_dir, TRIP_REDELIVERIES)


@dataclass(frozen=True)
class Landed:
    """The landed inputs of one warehouse build."""

    raw_trips: DataFrame
    feed_snapshots: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Landed":
        return cls(raw_trips(spark, data_dir), feed_snapshots(spark, data_dir))
