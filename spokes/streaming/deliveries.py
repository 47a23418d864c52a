"""Loading delivered trip archives as they arrive.

Three streaming queries read the same arriving archives: one appends the rows
of good archives to the landed trip table (partitioned by delivery month), one
the records of good archives that can't be used to a table of their own, and
one appends bad archives with their status to a quarantine table.
Both use Spark's file sink, whose metadata log commits each micro-batch
exactly once, and the file source checkpoint remembers which files were
processed, so every archive is loaded once, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.schemas import RAW_TRIP_COLUMNS, RAW_TRIPS
from spokes.sources import archives
from spokes.streaming.common import run_available

QUARANTINE_SCHEMA = "archive_name string, source_month string, status string, csv_member string, missing_columns array<string>"


def stream_delivery_ingest(deliveries: DataFrame, landed: str, quarantine: str, checkpoint: str) -> DataFrame:
    """Run all queries over the available archives; return the landed rows.

    Rejected records go to ``<quarantine>_records``.
    """
    spark = deliveries.sparkSession
    run_available(
        archives.archive_trip_rows(deliveries)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("source_month")
        .option("checkpointLocation", f"{checkpoint}/rows")
        .option("path", landed)
    )
    run_available(
        archives.rejected_records(archives.archive_records(deliveries))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/rejected_records")
        .option("path", f"{quarantine}_records")
    )
    run_available(
        archives.delivery_check(deliveries)
        .where(F.col("status") != archives.OK)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .option("path", quarantine)
    )
    return spark.read.schema(RAW_TRIPS).parquet(landed).select(*RAW_TRIP_COLUMNS)


def read_quarantine(deliveries: DataFrame, quarantine: str) -> DataFrame:
    return deliveries.sparkSession.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)
