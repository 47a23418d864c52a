"""Runnable jobs: each takes a Spark session and the folder of landed tables.

Every job reads the landed tables (``raw_trips``, ``feed_snapshots``,
``trip_deliveries``) from ``data_dir`` and returns a DataFrame.  Jobs whose
result is a warehouse table also store it below the shared folder and
return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.plans import (
    analytics,
    core,
    feed_history,
    fleet,
    learning,
    pipeline,
    quality,
    redeliveries,
    reports,
    restatements,
    stations,
    usage_groups,
)
from spokes.plans.models import Models, materialize
from spokes.schemas import RAW_TRIPS as RAW_TRIPS_SCHEMA
from spokes.schemas import TRIP_DELIVERIES as TRIP_DELIVERIES_SCHEMA
from spokes.sinks import runs
from spokes.sinks.tables import store
from spokes.session import new_token, shared_path
from spokes.sources import archives
from spokes.sources import feed as feed_source
from spokes.sources import months as month_source
from spokes.sources import tables
from spokes.streaming import common as stream_common
from spokes.streaming import deliveries as stream_deliveries
from spokes.streaming import trips as stream_trips


def _models(spark: SparkSession, data_dir: str) -> Models:
    return Models.read(spark, data_dir)


def _stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact written once, for jobs that read it several times."""
    return store(_models(spark, data_dir).fct_trips, "fct_trips", ["source_month"])


def _checked_models(spark: SparkSession, data_dir: str) -> Models:
    """Models for checks of several tables: the trips are de-duplicated once and stored."""
    m = _models(spark, data_dir)
    m.fct_trips = store(m.fct_trips, "fct_trips")
    m.dim_date = m.dim_date_from_endpoints()
    return m


# ---------------------------------------------------------------- staging


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trip rows: trimmed text, lenient times and coordinates."""
    return _models(spark, data_dir).stg_trips


def stg_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed station rows of the current feed, each keeping its JSON."""
    return _models(spark, data_dir).stg_stations


def month_scan(spark: SparkSession, data_dir: str, months: str | None = None) -> DataFrame:
    """Landed trip rows of the chosen delivery months (default 202501-202503)."""
    month_source.parse_months(months)
    return month_source.month_scan(tables.raw_trips(spark, data_dir), months)


def feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validation row per feed document, with the first failing reason."""
    return feed_source.feed_check(tables.feed_snapshots(spark, data_dir))


def feed_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station object of every valid feed document."""
    return feed_source.feed_explode(tables.feed_snapshots(spark, data_dir))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed trip rows per month, then the current feed's station count."""
    trips = (
        tables.raw_trips(spark, data_dir)
        .groupBy("source_month")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("trips").alias("table_name"), "source_month", "row_count", F.lit(0).alias("_o"))
    )
    st = (
        feed_source.current_station_objects(tables.feed_snapshots(spark, data_dir))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit("stations").alias("table_name"),
            F.lit(None).cast("string").alias("source_month"),
            "row_count",
            F.lit(1).alias("_o"),
        )
    )
    return trips.unionByName(st).orderBy("_o", "source_month").drop("_o")


# ------------------------------------------------------------------- core


def distinct_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows collapsed when equal in all 15 columns."""
    return _models(spark, data_dir).distinct_staged_trips


def excluded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined de-duplicated rows the fact drops, stored as their own table."""
    m = _models(spark, data_dir)
    return store(core.excluded_trips(m.stg_trips), "excluded_trips")


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last staged date and the number of calendar days between."""
    return core.date_bounds(_models(spark, data_dir).stg_trips)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored date dimension."""
    return store(_models(spark, data_dir).dim_date, "dim_date")


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored station dimension."""
    return store(_models(spark, data_dir).dim_station, "dim_station")


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trip fact, partitioned by delivery month."""
    return store(_models(spark, data_dir).fct_trips, "fct_trips", ["source_month"])


# ------------------------------------------------------------------ marts


def mart_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored station demand mart."""
    return store(_models(spark, data_dir).mart_station_demand, "mart_station_demand")


def mart_usage_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weekday-hour usage mart."""
    return store(_models(spark, data_dir).mart_usage_patterns, "mart_usage_patterns")


def mart_bike_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bike mix mart."""
    return store(_models(spark, data_dir).mart_bike_mix, "mart_bike_mix")


# ---------------------------------------------------------------- reports


def report_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten named start stations per segment plus the unknown-station row."""
    return _models(spark, data_dir).report_station_demand()


def report_usage_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday by hour by segment measures in calendar order."""
    return _models(spark, data_dir).report_usage_patterns()


def report_bike_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike type by segment measures and shares."""
    return _models(spark, data_dir).report_bike_mix()


def segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per segment from the station demand mart."""
    return reports.segment_totals(_models(spark, data_dir).mart_station_demand)


def station_demand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full ranking of named start stations within each segment."""
    m = _models(spark, data_dir)
    return reports.station_demand_ranking(m.mart_station_demand, m.dim_station)


def peak_usage_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest weekday-hour cell(s) per segment."""
    return reports.peak_usage_cells(_models(spark, data_dir).mart_usage_patterns)


# ------------------------------------------------------- station analysis


def station_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station endpoint sighting in the staged trips."""
    return _models(spark, data_dir).station_observations


def latest_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip station code's most recently observed name."""
    return stations.latest_station_names(_models(spark, data_dir).station_sightings)


def station_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip station code's normalised names."""
    return _models(spark, data_dir).station_aliases


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate counts and match status per trip station code."""
    return _models(spark, data_dir).match_candidates


def ambiguous_match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed stations and names behind every ambiguous match."""
    m = _models(spark, data_dir)
    return stations.ambiguous_match_pairs(m.station_aliases, m.feed_names, m.match_candidates)


def station_rename_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes printed with several exact names, with first and last sightings."""
    return stations.station_rename_history(_models(spark, data_dir).station_sightings)


def shared_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised names shared by several trip station codes."""
    m = _models(spark, data_dir)
    return stations.shared_station_names(m.station_aliases, m.feed_names)


def unmatched_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips starting at unmatched or ambiguous stations."""
    m = _models(spark, data_dir)
    return stations.unmatched_station_demand(m.fct_trips, m.dim_station)


def feed_only_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current feed stations no trip station name matches."""
    m = _models(spark, data_dir)
    return stations.feed_only_stations(m.station_aliases, m.stg_stations)


def station_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of codes sharing names or feed candidates."""
    m = _models(spark, data_dir)
    return stations.station_alias_clusters(m.station_sightings, m.station_aliases, m.candidate_pairs)


def geo_station_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest feed station for each unmatched or ambiguous code."""
    m = _models(spark, data_dir)
    return stations.geo_station_crosswalk(m.fct_trips, m.dim_station, m.stg_stations)


def crosswalk_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often matching stations by position picks the wrong one, per distance limit."""
    m = _models(spark, data_dir)
    return stations.crosswalk_error_rate(m.fct_trips, m.dim_station, m.stg_stations)


def crosswalked_stations(spark: SparkSession, data_dir: str, max_error_rate: float = 0.001) -> DataFrame:
    """Stored station dimension that also takes feed attributes by position.

    The error rate of such matches is measured first, and only distances at
    which it is at most ``max_error_rate`` count.
    """
    m = _models(spark, data_dir)
    positions = materialize(stations.start_positions(m.fct_trips))
    rates = stations.crosswalk_error_rate(positions, m.dim_station, m.stg_stations)
    limit = materialize(stations.acceptable_limit(rates, max_error_rate))
    crosswalk = stations.geo_station_crosswalk(positions, m.dim_station, m.stg_stations)
    return store(stations.crosswalked_stations(m.dim_station, crosswalk, m.stg_stations, limit), "crosswalked_stations")


def station_usage_groups(spark: SparkSession, data_dir: str, groups: int = 4) -> DataFrame:
    """Start stations grouped by the hours in which they are used."""
    return usage_groups.station_usage_groups(_models(spark, data_dir).fct_trips, groups)


# ---------------------------------------------------------------- analysis


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip volume and coverage per delivery month and segment."""
    return analytics.monthly_volume(_models(spark, data_dir).fct_trips)


def late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact trips filed under another month than their start."""
    return analytics.late_trips(_models(spark, data_dir).fct_trips)


def conflicting_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride IDs repeated in the fact and the columns that differ."""
    return analytics.conflicting_ride_ids(_stored_fact(spark, data_dir))


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per calendar day and segment, zero days included."""
    m = _models(spark, data_dir)
    return analytics.daily_trip_counts(m.fct_trips, m.dim_date)


def station_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip measures per start station, hour and segment."""
    return analytics.station_hourly_demand(_models(spark, data_dir).fct_trips)


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination trip counts."""
    return analytics.station_flows(_models(spark, data_dir).fct_trips)


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures, arrivals and net flow per known station."""
    return analytics.station_net_flow(_models(spark, data_dir).fct_trips)


def bike_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike type mix per delivery month and segment."""
    return analytics.bike_mix_by_month(_models(spark, data_dir).fct_trips)


def area_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per area and segment, those without a start station included."""
    return analytics.area_demand(_models(spark, data_dir).fct_trips)


def fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most bikes of each type on the road at once, day by day."""
    return fleet.fleet_in_use(_models(spark, data_dir).fct_trips)


def trip_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip distance and speed by segment and bike type."""
    return analytics.trip_distance_profile(_models(spark, data_dir).fct_trips)


def staged_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per staged column and month next to raw NULLs."""
    return analytics.staged_null_profile(tables.raw_trips(spark, data_dir))


def staged_ride_id_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged ride IDs occurring in several rows."""
    return analytics.staged_ride_id_repeats(_models(spark, data_dir).stg_trips)


def duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration percentiles per segment and bike type."""
    return analytics.duration_quantiles(_models(spark, data_dir).fct_trips)


def approx_distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ride IDs per delivery month."""
    return analytics.approx_distinct_rides(_models(spark, data_dir).stg_trips)


# ----------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the declared non-null columns."""
    return quality.check_not_null(_checked_models(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the declared unique columns."""
    return quality.check_unique(_checked_models(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the allowed sets."""
    return quality.check_accepted_values(_models(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys without parents."""
    return quality.check_relationships(_checked_models(spark, data_dir))


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated grain keys in the marts."""
    return quality.check_grain(_checked_models(spark, data_dir))


def check_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows breaking the duration rule."""
    return quality.check_duration(_models(spark, data_dir))


def check_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row accounting, returned only on a mismatch."""
    return quality.check_reconciliation(_models(spark, data_dir))


def reconciliation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row accounting from raw to fact, always one row."""
    return quality.reconciliation_counts(_models(spark, data_dir))


# ------------------------------------------------------------- deliveries


def delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every delivered archive: readable, one CSV, all 13 columns."""
    return archives.delivery_check(tables.trip_deliveries(spark, data_dir))


def archive_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text trip rows of every good archive, stamped with month and archive name."""
    return archives.archive_trip_rows(tables.trip_deliveries(spark, data_dir))


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct CSV header layouts across delivered archives."""
    return archives.header_layouts(archives.inspect_deliveries(tables.trip_deliveries(spark, data_dir)))


def delivery_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, digest and identical twin of every delivered archive."""
    return archives.delivery_checksums(tables.trip_deliveries(spark, data_dir))


def _versions(spark: SparkSession, data_dir: str) -> redeliveries.Versions:
    return redeliveries.Versions.of(tables.trip_deliveries(spark, data_dir), tables.trip_redeliveries(spark, data_dir))


def resent_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trip rows of all deliveries, resent archives replacing what they correct.

    Rejected archives are stored with their status as ``rejected_archives``.
    """
    versions = _versions(spark, data_dir)
    store(redeliveries.rejected(versions), "rejected_archives")
    return store(redeliveries.current_trip_rows(versions), "landed_trips", ["source_month"])


def repeat_delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows found in more than one archive of the same month."""
    return redeliveries.repeat_delivery_overlap(_versions(spark, data_dir))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides that each resent archive added, withdrew or changed."""
    return redeliveries.redelivery_changes(_versions(spark, data_dir))


def restated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report figures that resent archives changed, old and new."""
    feed = feed_source.current_station_objects(tables.feed_snapshots(spark, data_dir))
    return restatements.restated_reports(_versions(spark, data_dir), feed)


# ------------------------------------------------------------ feed history


def feed_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored validity intervals of station feed versions across snapshots."""
    return store(feed_history.feed_snapshot_history(tables.feed_snapshots(spark, data_dir)), "feed_snapshot_history")


def feed_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations added, removed or changed between consecutive snapshots."""
    return feed_history.feed_snapshot_diff(tables.feed_snapshots(spark, data_dir))


def trip_station_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with their start station's feed attributes as they stood when the trip began."""
    m = _models(spark, data_dir)
    history = feed_history.feed_snapshot_history(tables.feed_snapshots(spark, data_dir))
    return feed_history.trip_station_as_of(m.fct_trips, m.dim_station, history)


# ---------------------------------------------------------------- pipeline


def _warehouse(spark: SparkSession, job: str) -> pipeline.Warehouse:
    return pipeline.Warehouse(shared_path(spark, "warehouse", job, new_token()))


def ingest_raw(spark: SparkSession, data_dir: str, months: str | None = None) -> DataFrame:
    """Load the chosen months' archives and the current feed as one raw run."""
    wh = _warehouse(spark, "ingest_raw")
    return pipeline.ingest(
        tables.trip_deliveries(spark, data_dir), tables.feed_snapshots(spark, data_dir), wh, months
    )


def _build_landed(spark: SparkSession, data_dir: str, job: str) -> tuple[pipeline.Warehouse, DataFrame]:
    """Build and publish the warehouse from the landed tables (eagerly).

    Returns the warehouse and the lazy per-model row counts.
    """
    wh = _warehouse(spark, job)
    raw_trips = tables.raw_trips(spark, data_dir)
    raw_stations = feed_source.current_station_objects(tables.feed_snapshots(spark, data_dir))
    counts = pipeline.build(raw_trips, raw_stations, wh)
    return wh, counts


def _stored_landed(spark: SparkSession, data_dir: str, wh: pipeline.Warehouse) -> pipeline.Stored:
    raw_trips = tables.raw_trips(spark, data_dir)
    raw_stations = feed_source.current_station_objects(tables.feed_snapshots(spark, data_dir))
    return pipeline.Stored(raw_trips, raw_stations, runs.published_tables(spark, wh.built), pipeline.row_counts(spark, wh))


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging views and the six stored tables from the landed tables."""
    return _build_landed(spark, data_dir, "build_warehouse")[1]


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then run all 41 checks over the stored tables."""
    wh, _ = _build_landed(spark, data_dir, "quality_suite")
    return pipeline.run_checks(_stored_landed(spark, data_dir, wh))


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and write the three reports as CSV files."""
    wh, _ = _build_landed(spark, data_dir, "export_reports")
    return pipeline.export(_stored_landed(spark, data_dir, wh), wh.exports)


def end_to_end_run(spark: SparkSession, data_dir: str, months: str | None = None) -> DataFrame:
    """Ingest, build, test and export, stopping at the first failed stage."""
    return pipeline.end_to_end(
        tables.trip_deliveries(spark, data_dir),
        tables.feed_snapshots(spark, data_dir),
        _warehouse(spark, "end_to_end_run"),
        months,
    )


def rerun_equality(spark: SparkSession, data_dir: str, months: str | None = None) -> DataFrame:
    """Ingest and build twice and compare every stored table."""
    return pipeline.rerun_equality(
        tables.trip_deliveries(spark, data_dir),
        tables.feed_snapshots(spark, data_dir),
        _warehouse(spark, "rerun_equality"),
        months,
    )


def resume_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped midway stays invisible; its restart matches a clean run."""
    return pipeline.resume_after_failure(
        tables.trip_deliveries(spark, data_dir),
        tables.feed_snapshots(spark, data_dir),
        _warehouse(spark, "resume_after_failure"),
        _warehouse(spark, "resume_after_failure_clean"),
    )


def incremental_month_merge(spark: SparkSession, data_dir: str, base_months: str | None = None, month: str = "202504") -> DataFrame:
    """Merge one month into a stored fact built from other months."""
    raw = tables.raw_trips(spark, data_dir)
    catalog = shared_path(spark, "tables", "fct_trips_incremental", new_token())
    pipeline.merge_months(raw, catalog, base_months)
    return pipeline.merge_months(raw, catalog, month)


# --------------------------------------------------------------- streaming


def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    base = shared_path(spark, "streams", job, new_token())
    return f"{base}/out", f"{base}/checkpoint"


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_common.table_stream(spark, data_dir, tables.RAW_TRIPS, RAW_TRIPS_SCHEMA)


def stream_trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip fact maintained from landed rows read as a stream."""
    out, ckpt = _stream_dirs(spark, "stream_trip_fact")
    return stream_trips.stream_trip_fact(_raw_stream(spark, data_dir), out, ckpt)


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour window, start station and segment from a stream."""
    out, ckpt = _stream_dirs(spark, "stream_hourly_demand")
    return stream_trips.stream_hourly_demand(_raw_stream(spark, data_dir), out, ckpt)


def stream_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station demand mart kept current from a stream."""
    out, ckpt = _stream_dirs(spark, "stream_station_demand")
    return stream_trips.stream_station_demand(_raw_stream(spark, data_dir), out, ckpt)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running data-quality counts per month from a stream."""
    out, ckpt = _stream_dirs(spark, "stream_quality_counts")
    return stream_trips.stream_quality_counts(_raw_stream(spark, data_dir), out, ckpt)


def stream_delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives loaded as they arrive; bad ones quarantined."""
    out, ckpt = _stream_dirs(spark, "stream_delivery_ingest")
    stream = stream_common.table_stream(spark, data_dir, tables.TRIP_DELIVERIES, TRIP_DELIVERIES_SCHEMA)
    return stream_deliveries.stream_delivery_ingest(stream, f"{out}/landed", f"{out}/quarantine", ckpt)


# ---------------------------------------------------------------- learning


def segment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member probability of each 202504-202506 trip from a model fit on earlier months."""
    fact = _stored_fact(spark, data_dir)
    model_path = shared_path(spark, "models", "segment_classifier", new_token())
    return learning.segment_classifier(fact, model_path)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected hourly departures per station for the week after the data."""
    fact = _stored_fact(spark, data_dir)
    return learning.demand_forecast(fact, learning.forecast_start(fact))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the hourly demand forecast on weeks it has not seen."""
    return learning.forecast_backtest(_stored_fact(spark, data_dir))


# ------------------------------------------------------------------ added


def station_capacity_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net bike flow per matched feed station relative to its docks."""
    m = _models(spark, data_dir)
    return stations.station_capacity_pressure(analytics.station_net_flow(m.fct_trips), m.dim_station)


def trip_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trip durations per segment and bike type in 5-minute bins."""
    return analytics.trip_duration_histogram(_models(spark, data_dir).fct_trips)
