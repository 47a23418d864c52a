"""Report figures that change when trip archives are sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.plans import redeliveries
from spokes.plans.models import Models
from spokes.sinks.tables import store

#: Differences up to this share of the larger value are rounding.
TOLERANCE = 1e-9

#: Key columns of each report.
KEYS = {
    "report_station_demand": ("station_key", "member_casual"),
    "report_usage_patterns": ("day_of_week", "start_hour", "member_casual"),
    "report_bike_mix": ("rideable_type", "member_casual"),
}
#: Counts, averages and shares, in whichever report they stand.
MEASURES = (
    "trip_count",
    "segment_trip_count",
    "valid_duration_trip_count",
    "avg_valid_duration_seconds",
    "unknown_trip_share",
    "trip_share_within_segment",
)


def report_figures(raw_trips: DataFrame, raw_stations: DataFrame) -> DataFrame:
    """``report_name, row_key, measure, value``: every figure of the three reports that is not NULL."""
    models = Models(raw_trips, raw_stations)
    # Three marts read the fact.
    models.fct_trips = store(models.fct_trips, "fct_trips", ["source_month"])
    figures = None
    for name, keys in KEYS.items():
        report = getattr(models, name)()
        key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        values = [
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES if m in report.columns
        ]
        rows = report.select(F.lit(name).alias("report_name"), key.alias("row_key"), F.inline(F.array(*values)))
        figures = rows if figures is None else figures.unionByName(rows)
    return figures.where(F.col("value").isNotNull())


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Figures that differ or stand on one side only; the other side is then NULL."""
    both = before.withColumn("later", F.lit(False)).unionByName(after.withColumn("later", F.lit(True)))
    old, new = F.col("old_value"), F.col("new_value")
    same = F.abs(old - new) <= TOLERANCE * F.greatest(F.abs(old), F.abs(new))
    return (
        both.groupBy("report_name", "row_key", "measure")
        .agg(
            F.max(F.when(~F.col("later"), F.col("value"))).alias("old_value"),
            F.max(F.when(F.col("later"), F.col("value"))).alias("new_value"),
        )
        .where(~F.coalesce(same, F.lit(False)))
    )


def restated_reports(versions: redeliveries.Versions, raw_stations: DataFrame) -> DataFrame:
    """Figures of the reports over first archives only, against those over the archives in force.

    Archives in force on either side are unpacked once.
    """
    first = versions.good.where(F.col("archive_name") == F.col("original")).select("archive_name")
    latest = redeliveries.in_force(versions).select("archive_name")
    rows = store(versions.rows(first.union(latest).distinct()), "landed_trips", ["source_file"])

    def figures(chosen: DataFrame) -> DataFrame:
        names = chosen.select(F.col("archive_name").alias("source_file"))
        return report_figures(rows.join(names, "source_file", "left_semi"), raw_stations)

    return changed_figures(figures(first), figures(latest))
