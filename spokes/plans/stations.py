"""Station resolution: trip station codes against the live feed, by name.

Historical trip station codes are never merged.  Each code collects every
name it was printed with (its aliases); it is *matched* when its aliases
together point to exactly one feed station, *ambiguous* for several and
*unmatched* for none.  Only matched codes are enriched from the feed.

All work starts from one pre-aggregation of endpoint sightings to
``(code, name) -> latest time, sightings``; busy stations collapse map-side,
and every later step runs on that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.functions import normalize_station_name, station_key
from spokes.functions.keys import UNKNOWN_STATION_KEY, UNKNOWN_STATION_NAME
from spokes.operators import latest_by
from spokes.operators.components import connected_components
from spokes.operators.nearest import nearest_target
from spokes.session import shared_root

MATCHED = "matched"
UNMATCHED = "unmatched"
AMBIGUOUS = "ambiguous"
UNKNOWN = "unknown"

ID = "historical_station_id"
NAME = "observed_station_name"
AT = "observed_at"


def endpoint_rows(stg: DataFrame) -> DataFrame:
    """Both endpoints of every staged trip, codes and times possibly NULL."""
    ends = F.array(
        F.struct(
            F.col("start_station_id").alias(ID),
            F.col("start_station_name").alias(NAME),
            F.col("started_at").alias(AT),
            F.lit("start").alias("endpoint"),
        ),
        F.struct(
            F.col("end_station_id").alias(ID),
            F.col("end_station_name").alias(NAME),
            F.col("ended_at").alias(AT),
            F.lit("end").alias("endpoint"),
        ),
    )
    return stg.select(F.inline(ends))


def station_observations(stg: DataFrame) -> DataFrame:
    """Every endpoint sighting: code, printed name, time and endpoint.

    One scan yields both endpoints (start with ``started_at``, end with
    ``ended_at``); sightings without a code are dropped.
    """
    return endpoint_rows(stg).where(F.col(ID).isNotNull())


def endpoint_summary(stg: DataFrame) -> DataFrame:
    """``(code, name)`` over all endpoints, code-less ones included, with time range and count.

    One scan of the staged trips serves two models: rows with a code are the
    station sightings (:func:`sightings_by_name`), and the time range over
    all rows gives the calendar bounds (:func:`calendar_bounds`).
    """
    return sightings_by_name(endpoint_rows(stg))


def calendar_bounds(summary: DataFrame) -> DataFrame:
    """First and last date of any start or end, from :func:`endpoint_summary`."""
    b = summary.agg(
        F.min(F.col("first_observed_at").cast("date")).alias("first_date"),
        F.max(F.col("last_observed_at").cast("date")).alias("last_date"),
    )
    return b.select("first_date", "last_date", (F.datediff("last_date", "first_date") + 1).cast("long").alias("day_count"))


def sightings_by_name(obs: DataFrame) -> DataFrame:
    """``(code, name)`` with latest and earliest time and sighting count.

    NULL names are kept so codes that were never named still appear.
    """
    return obs.groupBy(ID, NAME).agg(
        F.max(AT).alias("last_observed_at"),
        F.min(AT).alias("first_observed_at"),
        F.count(F.lit(1)).alias("observations"),
    )


def station_ids(per_name: DataFrame) -> DataFrame:
    return per_name.select(ID).distinct()


def latest_station_names(per_name: DataFrame) -> DataFrame:
    """Each code's most recently observed name (NULL times last, ties to the smallest name)."""
    return latest_by(
        per_name, ID, NAME, "last_observed_at", out_value="historical_station_name"
    )


def station_aliases(per_name: DataFrame) -> DataFrame:
    """Distinct normalised names of each code, with sightings and exact spellings."""
    return (
        per_name.where(F.col(NAME).isNotNull())
        .withColumn("normalized_name", normalize_station_name(F.col(NAME)))
        .groupBy(ID, "normalized_name")
        .agg(
            F.sum("observations").cast("long").alias("observations"),
            F.count(NAME).cast("long").alias("distinct_spellings"),
        )
    )


def feed_names(stg_stations: DataFrame) -> DataFrame:
    """Named feed stations with their normalised name and attributes."""
    return stg_stations.where(F.col("station_name").isNotNull()).select(
        F.col("station_id").alias("gbfs_station_id"),
        F.col("station_name").alias("gbfs_station_name"),
        normalize_station_name(F.col("station_name")).alias("normalized_name"),
        "latitude",
        "longitude",
        "capacity",
        "has_kiosk",
        "station_type",
        F.col("snapshot_updated_at").alias("gbfs_snapshot_updated_at"),
    )


def candidate_pairs(aliases: DataFrame, feed: DataFrame) -> DataFrame:
    """Distinct ``(code, feed station)`` pairs sharing a normalised name.

    The feed has a fixed size; Spark broadcasts it when its measured size is
    under the broadcast threshold and shuffles otherwise.
    """
    return (
        aliases.select(ID, "normalized_name")
        .join(feed.select("normalized_name", "gbfs_station_id"), "normalized_name")
        .select(ID, "gbfs_station_id")
        .distinct()
    )


def status_of(count: F.Column) -> F.Column:
    return (
        F.when(F.coalesce(count, F.lit(0)) == 0, F.lit(UNMATCHED))
        .when(count == 1, F.lit(MATCHED))
        .otherwise(F.lit(AMBIGUOUS))
    )


def resolve_candidates(ids: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per code: candidate count (exact), smallest candidate, match status."""
    counts = candidates.where(F.col("gbfs_station_id").isNotNull()).groupBy(ID).agg(
        F.count_distinct("gbfs_station_id").cast("long").alias("gbfs_candidate_count"),
        F.min("gbfs_station_id").alias("matched_gbfs_station_id"),
    )
    return ids.join(counts, ID, "left").select(
        ID,
        F.coalesce("gbfs_candidate_count", F.lit(0)).cast("long").alias("gbfs_candidate_count"),
        "matched_gbfs_station_id",
        status_of(F.col("gbfs_candidate_count")).alias("matching_status"),
    )


DIM_STATION_COLUMNS = (
    "station_key",
    "historical_station_id",
    "historical_station_name",
    "matching_status",
    "gbfs_station_id",
    "gbfs_station_name",
    "latitude",
    "longitude",
    "capacity",
    "has_kiosk",
    "station_type",
    "gbfs_snapshot_updated_at",
)


def dim_station_from(per_name: DataFrame, stg_stations: DataFrame) -> DataFrame:
    """Station dimension: one row per trip station code, plus ``unknown``.

    ``per_name`` holds the codes' sightings (see :func:`sightings_by_name`);
    the latest one names the code.  Feed attributes are filled only for
    matched codes (one row per feed row with that ID, so a feed listing an
    ID twice shows up as a repeated key).
    """
    feed = feed_names(stg_stations)
    resolved = resolve_candidates(
        station_ids(per_name), candidate_pairs(station_aliases(per_name), feed)
    )
    lookup = F.when(F.col("gbfs_candidate_count") == 1, F.col("matched_gbfs_station_id"))
    known = (
        resolved.join(latest_station_names(per_name).drop("last_observed_at"), ID, "left")
        .withColumn("_lookup", lookup)
        .join(
            feed.drop("normalized_name").withColumnRenamed("gbfs_station_id", "_lookup"),
            "_lookup",
            "left",
        )
        .select(
            station_key(F.col(ID)).alias("station_key"),
            ID,
            "historical_station_name",
            "matching_status",
            F.col("_lookup").alias("gbfs_station_id"),
            *DIM_STATION_COLUMNS[5:],
        )
    )
    unknown = known.sparkSession.createDataFrame(
        [(UNKNOWN_STATION_KEY, UNKNOWN_STATION_NAME, UNKNOWN)],
        "station_key string, historical_station_name string, matching_status string",
    )
    return known.unionByName(unknown, allowMissingColumns=True).select(*DIM_STATION_COLUMNS)


def ambiguous_match_pairs(aliases: DataFrame, feed: DataFrame, resolved: DataFrame) -> DataFrame:
    """For ambiguous codes: each (feed station, normalised name) it matched through."""
    amb = resolved.where(F.col("matching_status") == AMBIGUOUS).select(
        ID, F.col("gbfs_candidate_count").alias("candidate_count")
    )
    pairs = (
        aliases.select(ID, "normalized_name")
        .join(feed.where(F.col("gbfs_station_id").isNotNull()).select("normalized_name", "gbfs_station_id"), "normalized_name")
        .distinct()
    )
    return pairs.join(amb, ID).select(ID, "gbfs_station_id", "normalized_name", "candidate_count")


def station_rename_history(per_name: DataFrame) -> DataFrame:
    """Codes printed with several exact names: each name's first and last sighting."""
    named = per_name.where(F.col(NAME).isNotNull())
    counts = named.groupBy(ID).agg(F.count(F.lit(1)).cast("long").alias("name_count"))
    return (
        named.join(counts.where(F.col("name_count") >= 2), ID)
        .select(
            ID,
            NAME,
            "first_observed_at",
            "last_observed_at",
            F.col("observations").cast("long").alias("observations"),
            "name_count",
        )
    )


def shared_station_names(aliases: DataFrame, feed: DataFrame) -> DataFrame:
    """Normalised names used by two or more trip station codes, with feed station counts."""
    shared = (
        aliases.groupBy("normalized_name")
        .agg(
            F.array_sort(F.collect_set(ID)).alias("station_ids"),
            F.count_distinct(ID).cast("long").alias("id_count"),
        )
        .where(F.col("id_count") >= 2)
    )
    feed_counts = feed.where(F.col("gbfs_station_id").isNotNull()).groupBy("normalized_name").agg(
        F.count_distinct("gbfs_station_id").cast("long").alias("feed_station_count")
    )
    return shared.join(feed_counts, "normalized_name", "left").select(
        "normalized_name",
        "station_ids",
        "id_count",
        F.coalesce("feed_station_count", F.lit(0)).cast("long").alias("feed_station_count"),
    )


def unmatched_station_demand(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact trips starting at codes the feed left unmatched or ambiguous."""
    status = dim.groupBy("station_key").agg(
        F.min("matching_status").alias("matching_status"),
        F.min("historical_station_name").alias("historical_station_name"),
    )
    starts = fact.groupBy(F.col("start_station_key").alias("station_key")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count("valid_duration_seconds").alias("valid_duration_trip_count"),
    )
    # One small row per station, stored so that the total needs no second scan of the trips.
    shared_root(fact.sparkSession)
    starts = starts.checkpoint()
    known_starts = starts.where(F.col("station_key") != UNKNOWN_STATION_KEY).agg(F.sum("trip_count"))
    return (
        starts.join(status.where(F.col("matching_status").isin(UNMATCHED, AMBIGUOUS)), "station_key")
        .select(
            "station_key",
            "historical_station_name",
            "matching_status",
            F.col("trip_count").cast("long").alias("trip_count"),
            F.col("valid_duration_trip_count").cast("long").alias("valid_duration_trip_count"),
            (F.col("trip_count") / known_starts.scalar()).alias("share_of_known_starts"),
        )
    )


def feed_only_stations(aliases: DataFrame, stg_stations: DataFrame) -> DataFrame:
    """Named feed stations whose normalised name matches no trip station alias."""
    feed = stg_stations.where(F.col("station_name").isNotNull()).withColumn(
        "normalized_name", normalize_station_name(F.col("station_name"))
    )
    used = aliases.select("normalized_name").distinct()
    return feed.join(used, "normalized_name", "left_anti").select(
        "station_id", "station_name", "capacity", "latitude", "longitude"
    )


def station_alias_clusters(per_name: DataFrame, aliases: DataFrame, candidates: DataFrame) -> DataFrame:
    """Codes linked through a shared normalised name or feed candidate, as clusters.

    Nothing is merged; each code gets the smallest code of its connected
    component as ``cluster_id``.
    """
    nodes = station_ids(per_name).select(F.col(ID).alias("node"))
    by_name = aliases.select(F.col(ID).alias("node"), F.concat(F.lit("name:"), "normalized_name").alias("hub"))
    by_feed = candidates.where(F.col("gbfs_station_id").isNotNull()).select(
        F.col(ID).alias("node"), F.concat(F.lit("feed:"), "gbfs_station_id").alias("hub")
    )
    comp = connected_components(nodes, by_name.unionByName(by_feed))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias(ID), F.col("component").alias("cluster_id"), "cluster_size"
    )


def nearest_feed_stations(fact: DataFrame, codes: DataFrame, stg_stations: DataFrame) -> DataFrame:
    """Rows of ``codes`` that have a position, each with the feed station nearest to it.

    ``codes`` holds one row per ``station_key``.  A code's position is the
    mean start coordinate of its fact trips.
    """
    positions = (
        fact.where(F.col("start_latitude").isNotNull() & F.col("start_longitude").isNotNull())
        .groupBy(F.col("start_station_key").alias("station_key"))
        .agg(F.avg("start_latitude").alias("lat"), F.avg("start_longitude").alias("lon"))
    )
    targets = stg_stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("station_id").alias("nearest_station_id"),
        F.col("station_name").alias("nearest_station_name"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )
    near = nearest_target(
        codes.join(positions, "station_key").select("station_key", "lat", "lon"),
        targets,
        point_id="station_key",
        target_id="nearest_station_id",
        keep=("nearest_station_name",),
    )
    return codes.join(near, "station_key")


def geo_station_crosswalk(fact: DataFrame, dim: DataFrame, stg_stations: DataFrame) -> DataFrame:
    """Nearest current feed station for each unmatched or ambiguous code with a position."""
    review = (
        dim.where(F.col("matching_status").isin(UNMATCHED, AMBIGUOUS))
        .groupBy("station_key")
        .agg(F.min(ID).alias(ID), F.min("matching_status").alias("matching_status"))
    )
    return nearest_feed_stations(fact, review, stg_stations).select(
        ID,
        "matching_status",
        F.col("nearest_station_id").alias("gbfs_station_id"),
        F.col("nearest_station_name").alias("gbfs_station_name"),
        "distance_m",
        (F.col("distance_m") <= 100).alias("within_100m"),
    )


# Distance limits, in metres, for which a match by position is rated; None is no limit.
CROSSWALK_LIMITS_M = (25, 50, 100, 200, None)


def crosswalk_error_rate(fact: DataFrame, dim: DataFrame, stg_stations: DataFrame) -> DataFrame:
    """How often the nearest feed station is the wrong one, per distance limit.

    Codes matched by name serve as known answers.  ``coverage`` is the share
    of them that get a proposal within the limit, ``error_rate`` the share
    of proposals that name another station; NULL when there are none.
    """
    known = dim.where(F.col("matching_status") == MATCHED).select("station_key", "gbfs_station_id").distinct()
    near = nearest_feed_stations(fact, known, stg_stations)
    wrong = F.col("nearest_station_id") != F.col("gbfs_station_id")
    counts = []
    for limit in CROSSWALK_LIMITS_M:
        close = F.lit(True) if limit is None else F.col("distance_m") <= limit
        counts.append(
            F.struct(
                F.lit(limit).cast("int").alias("limit_m"),
                F.count(F.lit(1)).alias("known_stations"),
                F.count_if(close).alias("proposed_stations"),
                F.count_if(close & wrong).alias("wrong_stations"),
            )
        )
    rated = near.agg(F.array(*counts).alias("limits")).select(F.inline("limits"))
    return rated.select(
        "*",
        F.try_divide("proposed_stations", "known_stations").alias("coverage"),
        F.try_divide("wrong_stations", "proposed_stations").alias("error_rate"),
    )


def start_positions(fact: DataFrame) -> DataFrame:
    """One row per start station: its mean start coordinates, in the fact's columns."""
    placed = fact.where(F.col("start_latitude").isNotNull() & F.col("start_longitude").isNotNull())
    return placed.groupBy("start_station_key").agg(
        F.avg("start_latitude").alias("start_latitude"), F.avg("start_longitude").alias("start_longitude")
    )


def acceptable_limit(rates: DataFrame, max_error_rate: float) -> DataFrame:
    """One row, ``limit_m``: the largest distance limit with at most that error rate, NULL if none has."""
    return rates.where(F.col("error_rate") <= max_error_rate).agg(F.max("limit_m").alias("limit_m"))


def crosswalked_stations(dim: DataFrame, crosswalk: DataFrame, stg_stations: DataFrame, limit: DataFrame) -> DataFrame:
    """The station dimension with feed attributes by name or, within the limit, by position.

    ``crosswalk`` proposes feed stations by position and ``limit`` is the one
    row of :func:`acceptable_limit`.  Codes that share a feed station stay
    apart; a feed that lists the proposed station twice gives two rows.
    """
    limit_m = limit.scalar()
    feed = stg_stations.select(
        F.col("station_id").alias("_id"), F.col("station_name").alias("_name"), F.col("capacity").alias("_capacity")
    )
    proposed = crosswalk.where(F.col("distance_m") <= limit_m).select(ID, F.col("gbfs_station_id").alias("_id")).join(feed, "_id")
    by_name = F.col("matching_status") == MATCHED

    def attribute(name: str, position: str) -> Column:
        return F.when(by_name, F.col(name)).otherwise(F.col(position)).alias(name)

    return dim.join(proposed, ID, "left").select(
        "station_key",
        "historical_station_name",
        "matching_status",
        F.when(by_name, F.lit("name")).when(F.col("_id").isNotNull(), F.lit("position")).alias("match_source"),
        attribute("gbfs_station_id", "_id"),
        attribute("gbfs_station_name", "_name"),
        attribute("capacity", "_capacity"),
        limit_m.alias("limit_m"),
    )


def station_capacity_pressure(net_flow: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily departures, arrivals and net flow per matched feed station, against its capacity.

    Trip station codes matched to the same feed station are summed into
    it; ``net_flow_per_dock`` is net flow divided by the feed capacity
    (NULL when the capacity is unknown or zero).
    """
    matched = (
        dim.where(F.col("matching_status") == MATCHED)
        .groupBy("station_key")
        .agg(F.min("gbfs_station_id").alias("gbfs_station_id"), F.max("capacity").alias("capacity"))
    )
    per_feed = (
        net_flow.join(matched, "station_key")
        .groupBy("gbfs_station_id", "activity_date")
        .agg(
            F.sum("departures").cast("long").alias("departures"),
            F.sum("arrivals").cast("long").alias("arrivals"),
            F.max("capacity").alias("capacity"),
            F.count(F.lit(1)).cast("long").alias("trip_station_codes"),
        )
    )
    return per_feed.select(
        "gbfs_station_id",
        "activity_date",
        "trip_station_codes",
        "capacity",
        "departures",
        "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net_flow"),
        F.when(F.col("capacity") > 0, (F.col("arrivals") - F.col("departures")) / F.col("capacity")).alias("net_flow_per_dock"),
    )
