"""How many bikes are on the road at once.

Trips are cut at full hours, so every hour can be counted on its own: its
departures and returns are summed per instant before the shuffle, and a
running total over the instants of one hour gives the number under way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hour_start(ts: Column) -> Column:
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def rides_under_way(fact: DataFrame) -> DataFrame:
    """``rideable_type, started_at, ended_at`` of valid trips, no ride twice at one instant.

    A ride filed several times keeps only what its earlier rows don't cover.
    """
    earlier = Window.partitionBy("ride_id", "rideable_type").orderBy("started_at", "ended_at")
    covered = F.max("ended_at").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return (
        fact.where("duration_is_valid")
        .select("rideable_type", F.greatest("started_at", covered).alias("started_at"), "ended_at")
        .where(F.col("started_at") < F.col("ended_at"))
    )


def fleet_in_use(fact: DataFrame) -> DataFrame:
    """Per date and bike type: most bikes under way at one instant, when first, and how many at midnight.

    A trip is under way from its start up to, but not including, its end.
    """
    one_hour = F.expr("INTERVAL 1 HOUR")
    last = F.col("ended_at") - F.expr("INTERVAL '0.000001' SECOND")
    hours = F.sequence(_hour_start(F.col("started_at")), _hour_start(last), one_hour)
    pieces = rides_under_way(fact).select("*", F.explode(hours).alias("hour"))
    leaves = F.struct(F.greatest("started_at", "hour").alias("at"), F.lit(1).alias("change"))
    # What lasts to the end of the hour or longer is counted anew in the next one.
    returns = F.when(F.col("ended_at") < F.col("hour") + one_hour, F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change")))
    changes = (
        pieces.select("rideable_type", "hour", F.inline(F.array_compact(F.array(leaves, returns))))
        .groupBy("rideable_type", "hour", "at")
        .agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("rideable_type", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    day = F.col("hour").cast("date")
    peak = F.min(F.struct((-F.col("trips")).alias("trips"), "at"))
    return (
        changes.select("*", F.sum("change").over(so_far).alias("trips"))
        .groupBy(day.alias("activity_date"), "rideable_type")
        .agg(
            peak.alias("peak"),
            F.sum(F.when(F.col("at") == day.cast("timestamp_ntz"), F.col("trips")).otherwise(0)).alias("trips_at_midnight"),
        )
        .select("activity_date", "rideable_type", (-F.col("peak.trips")).alias("peak_trips"), F.col("peak.at").alias("peak_at"), "trips_at_midnight")
    )
