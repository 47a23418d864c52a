"""The warehouse model graph over landed inputs, built lazily.

``Models`` wires staging, dimensions, the fact and the marts together as
DataFrame plans.  Nothing runs until an action; each model is built once per
``Models`` instance and reused by everything downstream of it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.plans import core, marts, reports, stations
from spokes.plans.staging import stage_station_objects, stg_trips
from spokes.sources import tables
from spokes.session import shared_root
from spokes.sources.feed import current_station_objects


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once and cut its lineage.

    Used for aggregated tables that several downstream plans read with
    different column sets (which defeats Spark's exchange reuse).  The
    reliable checkpoint lands in ``spark.checkpoint.dir`` and survives the
    loss of executors.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


class Models:
    """Lazy DataFrames for every model, from raw trips and raw station objects.

    Small aggregated intermediates that several models read (station
    sightings, the feed stations, the dimension and the marts) are
    materialized once per instance; trip-level tables stay lazy so a job
    that needs one aggregate streams the data once.
    """

    def __init__(self, raw_trips: DataFrame, raw_stations: DataFrame | None = None):
        self.raw_trips = raw_trips
        self.raw_stations = raw_stations

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Models":
        """Models over the landed trips and the current feed's station objects."""
        feeds = tables.feed_snapshots(spark, data_dir)
        return cls(tables.raw_trips(spark, data_dir), current_station_objects(feeds))

    @property
    def spark(self) -> SparkSession:
        return self.raw_trips.sparkSession

    # staging
    @cached_property
    def stg_trips(self) -> DataFrame:
        return stg_trips(self.raw_trips)

    @cached_property
    def stg_stations(self) -> DataFrame:
        if self.raw_stations is None:
            raise ValueError("station models need the raw station objects")
        return materialize(stage_station_objects(self.raw_stations))

    # core
    @cached_property
    def distinct_staged_trips(self) -> DataFrame:
        return core.distinct_staged_trips(self.stg_trips)

    @cached_property
    def fct_trips(self) -> DataFrame:
        return core.fct_trips(self.stg_trips)

    @cached_property
    def dim_date(self) -> DataFrame:
        return core.dim_date(self.stg_trips)

    @cached_property
    def station_observations(self) -> DataFrame:
        return stations.station_observations(self.stg_trips)

    @cached_property
    def endpoint_summary(self) -> DataFrame:
        return materialize(stations.endpoint_summary(self.stg_trips))

    @cached_property
    def station_sightings(self) -> DataFrame:
        return self.endpoint_summary.where(F.col(stations.ID).isNotNull())

    def dim_date_from_endpoints(self) -> DataFrame:
        """The date dimension from the endpoint summary (no extra scan of the trips)."""
        return core.calendar(stations.calendar_bounds(self.endpoint_summary))

    @cached_property
    def station_aliases(self) -> DataFrame:
        return stations.station_aliases(self.station_sightings)

    @cached_property
    def feed_names(self) -> DataFrame:
        return stations.feed_names(self.stg_stations)

    @cached_property
    def candidate_pairs(self) -> DataFrame:
        return stations.candidate_pairs(self.station_aliases, self.feed_names)

    @cached_property
    def match_candidates(self) -> DataFrame:
        return stations.resolve_candidates(
            stations.station_ids(self.station_sightings), self.candidate_pairs
        )

    @cached_property
    def dim_station(self) -> DataFrame:
        return materialize(stations.dim_station_from(self.station_sightings, self.stg_stations))

    # marts
    @cached_property
    def mart_station_demand(self) -> DataFrame:
        return materialize(marts.mart_station_demand(self.fct_trips))

    @cached_property
    def mart_usage_patterns(self) -> DataFrame:
        return materialize(marts.mart_usage_patterns(self.fct_trips, self.dim_date))

    @cached_property
    def mart_bike_mix(self) -> DataFrame:
        return materialize(marts.mart_bike_mix(self.fct_trips))

    # reports
    def report_station_demand(self) -> DataFrame:
        return reports.report_station_demand(self.mart_station_demand, self.dim_station)

    def report_usage_patterns(self) -> DataFrame:
        return reports.report_usage_patterns(self.mart_usage_patterns)

    def report_bike_mix(self) -> DataFrame:
        return reports.report_bike_mix(self.mart_bike_mix)
