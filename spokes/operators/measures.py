"""Trip measures: trips, trips with a valid duration and their mean.

The measures are algebraic, so they are computed as mergeable partials
(count, valid count, valid sum) that Spark combines map-side before the
shuffle; a hot group (one busy station) therefore never lands whole in one
task.  The mean is the exact integer sum divided by the valid count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID = "valid_duration_seconds"


def partial_measures(df: DataFrame, dims: Sequence[str | Column], value: str = VALID) -> DataFrame:
    """Per group: ``trips``, ``valid_trips`` and ``valid_sum`` (mergeable)."""
    return df.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(value).alias("valid_trips"),
        F.sum(value).alias("valid_sum"),
    )


def merge_partials(df: DataFrame, dims: Sequence[str | Column]) -> DataFrame:
    """Combine partial measures over coarser ``dims``."""
    return df.groupBy(*dims).agg(
        F.sum("trips").alias("trips"),
        F.sum("valid_trips").alias("valid_trips"),
        F.sum("valid_sum").alias("valid_sum"),
    )


def measure_columns() -> list[Column]:
    """Final measure columns from partials."""
    return [
        F.col("trips").cast("long").alias("trip_count"),
        F.col("valid_trips").cast("long").alias("valid_duration_trip_count"),
        (F.col("valid_sum").cast("double") / F.col("valid_trips")).alias("avg_valid_duration_seconds"),
    ]


def trip_measures(df: DataFrame, dims: Sequence[str], value: str = VALID) -> DataFrame:
    """``dims`` plus trip_count, valid_duration_trip_count, avg_valid_duration_seconds.

    Only observed groups appear; NULL dimension values form their own group.
    """
    return partial_measures(df, dims, value).select(*dims, *measure_columns())
