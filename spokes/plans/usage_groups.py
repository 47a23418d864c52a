"""Grouping start stations by when they are used."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import UNKNOWN_STATION_KEY
from spokes.session import shared_root

HOURS = 24
# Starting points tried until every group has a station.
SEEDS = range(1, 11)


def usage_profiles(fact: DataFrame) -> DataFrame:
    """Per start station its trips and their shares in 24 weekday and 24 weekend hours."""
    weekend = F.dayofweek("started_at").isin(1, 7).cast("int")
    cells = (
        fact.where(F.col("start_station_key") != UNKNOWN_STATION_KEY)
        .groupBy(F.col("start_station_key").alias("station_key"), (weekend * HOURS + F.hour("started_at")).alias("cell"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    # At most 48 cells per station.
    stations = cells.groupBy("station_key").agg(
        F.sum("trips").alias("trip_count"), F.map_from_entries(F.collect_list(F.struct("cell", "trips"))).alias("_t")
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(2 * HOURS - 1)),
        lambda c: F.coalesce(F.try_element_at("_t", c), F.lit(0)) / F.col("trip_count"),
    )
    return stations.select("station_key", "trip_count", shares.alias("profile"))


def station_usage_groups(fact: DataFrame, groups: int = 4) -> DataFrame:
    """``station_key, trip_count, group_id``: stations with similar daily rhythms share a group.

    Groups come from k-means over the profiles, every station weighing the
    same, run until no centre moves.  With no more distinct profiles than
    groups, each profile is a group of its own.
    """
    shared_root(fact.sparkSession)
    profiles = usage_profiles(fact).checkpoint()
    distinct = profiles.select("profile").distinct().limit(groups + 1).checkpoint()
    if distinct.count() <= groups:
        numbered = distinct.select("profile", (F.row_number().over(Window.orderBy("profile")) - 1).alias("group_id"))
        return profiles.join(numbered, "profile").select("station_key", "trip_count", "group_id")
    points = profiles.withColumn("features", array_to_vector("profile"))
    for seed in SEEDS:
        means = KMeans(k=groups, seed=seed, maxIter=500, tol=0.0, predictionCol="group_id").fit(points)
        grouped = means.transform(points).select("station_key", "trip_count", "group_id").checkpoint()
        if grouped.select("group_id").distinct().count() == groups:
            return grouped
    raise RuntimeError(f"no grouping of the stations fills {groups} groups")
