"""Trip analytics over the fact and the staged rows.

Each analysis is one or two aggregations with map-side partial
combination; windows run only over already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.functions import haversine_m, month_index, yyyymm
from spokes.functions.keys import UNKNOWN_STATION_KEY
from spokes.operators.measures import measure_columns, partial_measures
from spokes.operators.ranking import share_of_group
from spokes.plans.staging import staged_trip_expressions
from spokes.schemas import FACT_COLUMNS, STAGED_TRIP_COLUMNS, TRIP_COLUMNS

SEGMENTS = ("member", "casual")
ELECTRIC = "electric_bike"


def monthly_volume(fact: DataFrame) -> DataFrame:
    """Per delivery month and segment: trips, unknown-station coverage, valid and electric trips."""
    g = fact.groupBy("source_month", "member_casual").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("start_station_key") == UNKNOWN_STATION_KEY).alias("unknown_start_trips"),
        F.count_if(F.col("end_station_key") == UNKNOWN_STATION_KEY).alias("unknown_end_trips"),
        F.count_if(F.col("duration_is_valid")).alias("valid_duration_trip_count"),
        F.count_if(F.col("rideable_type") == ELECTRIC).alias("electric_trip_count"),
    )
    return g.select(
        "source_month",
        "member_casual",
        "trip_count",
        "unknown_start_trips",
        (F.col("unknown_start_trips") / F.col("trip_count")).alias("unknown_start_share"),
        "unknown_end_trips",
        "valid_duration_trip_count",
        "electric_trip_count",
    )


def late_trips(fact: DataFrame) -> DataFrame:
    """Fact trips filed under a month other than the one they started in."""
    start_month = yyyymm(F.col("started_at"))
    filed = month_index(
        F.substring("source_month", 1, 4).try_cast("int"), F.substring("source_month", 5, 2).try_cast("int")
    )
    started = month_index(F.year("started_at"), F.month("started_at"))
    return fact.where(start_month != F.col("source_month")).select(
        "ride_id",
        "started_at",
        "source_month",
        start_month.alias("start_month"),
        (filed - started).alias("months_late"),
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL values of ``key`` held by more than one row (a one-column aggregate)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(key)
    )


def conflicting_ride_ids(fact: DataFrame) -> DataFrame:
    """Ride IDs held by several fact rows, and which columns differ between copies.

    Repeated ride IDs are found first from the ride ID column alone; only
    their rows (a small share of the fact) go through the wide aggregation,
    which keeps per column the smallest and largest value and how many copies
    hold NULL.  A column differs when the extremes differ or it is NULL in
    some copies but not all; memory per ride ID is constant however many
    copies it has.
    """
    others = [c for c in FACT_COLUMNS if c != "ride_id"]
    repeated = fact.join(repeated_keys(fact, "ride_id"), "ride_id", "left_semi")
    aggs = [F.count(F.lit(1)).alias("copies"), F.size(F.collect_set("source_month")).alias("source_months")]
    for i, c in enumerate(others):
        aggs += [
            F.min(c).alias(f"_mn{i}"),
            F.max(c).alias(f"_mx{i}"),
            F.count_if(F.col(c).isNull()).alias(f"_nl{i}"),
        ]
    g = repeated.groupBy("ride_id").agg(*aggs)
    flags = [
        F.when(
            (F.col(f"_mn{i}") != F.col(f"_mx{i}"))
            | ((F.col(f"_nl{i}") > 0) & (F.col(f"_nl{i}") < F.col("copies"))),
            F.lit(c),
        )
        for i, c in enumerate(others)
    ]
    differing = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return g.select(
        "ride_id",
        F.col("copies").cast("long").alias("copies"),
        F.col("source_months").cast("long").alias("source_months"),
        differing.alias("differing_columns"),
    )


def daily_trip_counts(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Trips per calendar day and segment over the whole calendar, zero days included."""
    per_day = fact.where(F.col("member_casual").isin(*SEGMENTS)).groupBy(
        F.col("start_date_key").alias("date_key"), "member_casual"
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("duration_is_valid")).alias("valid_duration_trip_count"),
    )
    cells = dim_date.select(
        "date_key", "date_day", "day_name", F.explode(F.array(*[F.lit(s) for s in SEGMENTS])).alias("member_casual")
    )
    return cells.join(per_day, ["date_key", "member_casual"], "left").select(
        "date_key",
        "date_day",
        "day_name",
        "member_casual",
        F.coalesce("trip_count", F.lit(0)).cast("long").alias("trip_count"),
        F.coalesce("valid_duration_trip_count", F.lit(0)).cast("long").alias("valid_duration_trip_count"),
    )


def station_hourly_demand(fact: DataFrame) -> DataFrame:
    """Trip measures per start station, start hour and segment."""
    m = partial_measures(
        fact.select(
            F.col("start_station_key").alias("station_key"),
            F.hour("started_at").cast("long").alias("start_hour"),
            "member_casual",
            "valid_duration_seconds",
        ),
        ["station_key", "start_hour", "member_casual"],
    )
    return m.select("station_key", "start_hour", "member_casual", *measure_columns())


def station_flows(fact: DataFrame) -> DataFrame:
    """Origin-destination trip counts between station keys."""
    g = fact.groupBy("start_station_key", "end_station_key").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("member_casual") == "member").alias("member_trips"),
        F.count_if(F.col("member_casual") == "casual").alias("casual_trips"),
        F.count("valid_duration_seconds").alias("_vn"),
        F.sum("valid_duration_seconds").alias("_vs"),
    )
    return g.select(
        "start_station_key",
        "end_station_key",
        "trip_count",
        "member_trips",
        "casual_trips",
        (
            (F.col("start_station_key") == F.col("end_station_key"))
            & (F.col("start_station_key") != UNKNOWN_STATION_KEY)
        ).alias("round_trip"),
        (F.col("_vs").cast("double") / F.col("_vn")).alias("avg_valid_duration_seconds"),
    )


def station_net_flow(fact: DataFrame) -> DataFrame:
    """Daily departures, arrivals and net flow per known station (one scan)."""
    events = F.array(
        F.struct(
            F.col("start_station_key").alias("station_key"),
            F.col("started_at").cast("date").alias("activity_date"),
            F.lit(1).alias("dep"),
            F.lit(0).alias("arr"),
        ),
        F.struct(
            F.when(F.col("ended_at").isNotNull(), F.col("end_station_key")).alias("station_key"),
            F.col("ended_at").cast("date").alias("activity_date"),
            F.lit(0).alias("dep"),
            F.lit(1).alias("arr"),
        ),
    )
    ev = fact.select(F.inline(events)).where(
        F.col("station_key").isNotNull() & (F.col("station_key") != UNKNOWN_STATION_KEY)
    )
    g = ev.groupBy("station_key", "activity_date").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals")
    )
    return g.select("station_key", "activity_date", "departures", "arrivals", (F.col("arrivals") - F.col("departures")).alias("net_flow"))


def bike_mix_by_month(fact: DataFrame) -> DataFrame:
    """Bike type mix per delivery month and segment."""
    g = fact.groupBy("source_month", "member_casual", "rideable_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count("valid_duration_seconds").alias("_vn"),
        F.sum("valid_duration_seconds").alias("_vs"),
    )
    return g.select(
        "source_month",
        "member_casual",
        "rideable_type",
        "trip_count",
        share_of_group("trip_count", ["source_month", "member_casual"]).alias("share_within_month_segment"),
        (F.col("_vs").cast("double") / F.col("_vn")).alias("avg_valid_duration_seconds"),
    )


def area_demand(fact: DataFrame) -> DataFrame:
    """Trips per area and segment, those without a start station included.

    An area is a start position rounded to two decimals, the precision of
    trips without a station.  Trips that lack a coordinate form one area.
    """
    placed = F.col("start_latitude").isNotNull() & F.col("start_longitude").isNotNull()
    areas = {f"area_{c}": F.when(placed, _rounded(F.col(f"start_{c}"))) for c in ("latitude", "longitude")}
    keys = [*areas, "member_casual"]
    # One row per station first, so that counting the stations of a busy area stays cheap.
    stations = fact.withColumns(areas).groupBy(*keys, "start_station_key").agg(F.count(F.lit(1)).alias("n"))
    unknown = F.col("start_station_key") == UNKNOWN_STATION_KEY
    demand = stations.groupBy(*keys).agg(
        F.sum("n").alias("trip_count"),
        F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).alias("unknown_station_trips"),
        F.count_if(~unknown).alias("station_count"),
    )
    return demand.withColumn("share_of_segment", share_of_group("trip_count", ["member_casual"]))


def _rounded(degrees: Column) -> Column:
    """``degrees`` to two decimals by its decimal digits, halves away from zero; zero has no sign."""
    return F.round(degrees.cast("string").try_cast("decimal(38,20)"), 2).cast("double")


def trip_distance_profile(fact: DataFrame) -> DataFrame:
    """Great-circle trip distance and speed by segment and bike type."""
    coords = ["start_latitude", "start_longitude", "end_latitude", "end_longitude"]
    with_d = fact.where(F.greatest(*[F.col(c).isNull() for c in coords]) == F.lit(False)).select(
        "member_casual",
        "rideable_type",
        "valid_duration_seconds",
        haversine_m(*[F.col(c) for c in coords]).alias("distance_m"),
    )
    speed = F.when(
        F.col("valid_duration_seconds").isNotNull(),
        F.col("distance_m") / F.col("valid_duration_seconds") * 3.6,
    )
    return with_d.groupBy("member_casual", "rideable_type").agg(
        F.count(F.lit(1)).alias("trips_with_coordinates"),
        F.avg("distance_m").alias("avg_distance_m"),
        F.max("distance_m").alias("max_distance_m"),
        F.count_if(F.col("distance_m") == 0).alias("same_point_trips"),
        F.avg(speed).alias("avg_speed_kmh"),
    )


def staged_null_profile(raw: DataFrame) -> DataFrame:
    """NULLs per staged trip column and delivery month, next to NULLs in the raw text.

    Staging is a one-to-one projection, so raw and staged values come from
    the same scan and are counted in one aggregation per month.
    """
    staged = staged_trip_expressions()
    pairs = list(zip(TRIP_COLUMNS, [c for c in STAGED_TRIP_COLUMNS if c not in ("source_month", "source_file")]))
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for i, (raw_col, stg_col) in enumerate(pairs):
        aggs += [
            F.count_if(staged[stg_col].isNull()).alias(f"_s{i}"),
            F.count_if(F.col(raw_col).isNull()).alias(f"_r{i}"),
        ]
    g = raw.groupBy("source_month").agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(stg_col).alias("column_name"),
                F.col(f"_s{i}").cast("long").alias("null_rows"),
                F.col(f"_r{i}").cast("long").alias("raw_null_rows"),
            )
            for i, (_, stg_col) in enumerate(pairs)
        ]
    )
    return g.select("source_month", F.col("total_rows").cast("long").alias("total_rows"), F.inline(cells)).select(
        "source_month", "column_name", "total_rows", "null_rows", "raw_null_rows"
    )


def staged_ride_id_repeats(stg: DataFrame) -> DataFrame:
    """Staged ride IDs in more than one staged row, before de-duplication.

    Repeated IDs come from a one-column aggregate; only their rows are then
    grouped by all 15 columns to count distinct rows.
    """
    repeated = stg.join(repeated_keys(stg, "ride_id"), "ride_id", "left_semi")
    per_row = repeated.groupBy(*STAGED_TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("ride_id").agg(
        F.sum("n").cast("long").alias("occurrences"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.size(F.collect_set("source_month")).cast("long").alias("source_months"),
    )


# Rank accuracy of the quantile sketch: ranks are within n / accuracy.
QUANTILE_ACCURACY = 1000


def duration_quantiles(fact: DataFrame) -> DataFrame:
    """Approximate median, p90 and p99 of valid durations per segment and bike type."""
    v = F.col("valid_duration_seconds")
    # The aggregates skip NULLs.  A filter on the duration would move below the
    # de-duplication and parse every landed row's times a second time.
    g = fact.groupBy("member_casual", "rideable_type").agg(
        F.count(v).alias("valid_trips"),
        F.percentile_approx(v, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return g.where(F.col("valid_trips") > 0).select(
        "member_casual",
        "rideable_type",
        "valid_trips",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.005


def approx_distinct_rides(stg: DataFrame) -> DataFrame:
    """Staged rows and estimated distinct ride IDs per delivery month."""
    g = stg.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.approx_count_distinct("ride_id", DISTINCT_RSD).cast("double").alias("approx_distinct_ride_ids"),
    )
    return g.select(
        "source_month",
        "staged_rows",
        "approx_distinct_ride_ids",
        (1 - F.col("approx_distinct_ride_ids") / F.col("staged_rows")).alias("approx_repeat_share"),
    )


# Width of a duration histogram bin and the start of the open last bin.
DURATION_BIN_SECONDS = 300
DURATION_OVERFLOW_SECONDS = 7200


def trip_duration_histogram(fact: DataFrame) -> DataFrame:
    """Exact counts of valid durations per segment and bike type in 5-minute bins.

    Bins are ``[k*300, (k+1)*300)`` seconds; durations of two hours or more
    share one open bin whose ``bin_end_seconds`` is NULL.
    """
    v = F.col("valid_duration_seconds")
    start = F.least(F.floor(v / DURATION_BIN_SECONDS) * DURATION_BIN_SECONDS, F.lit(DURATION_OVERFLOW_SECONDS)).cast("long")
    g = fact.groupBy("member_casual", "rideable_type", start.alias("bin_start_seconds")).agg(
        F.count(v).alias("trip_count")
    )
    return g.where(F.col("trip_count") > 0).select(
        "member_casual",
        "rideable_type",
        "bin_start_seconds",
        F.when(F.col("bin_start_seconds") < DURATION_OVERFLOW_SECONDS, F.col("bin_start_seconds") + DURATION_BIN_SECONDS)
        .cast("long")
        .alias("bin_end_seconds"),
        "trip_count",
    )
