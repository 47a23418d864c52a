"""The warehouse pipeline: ingest, build, check and export.

``ingest`` loads the chosen months' delivered archives and the current
station feed into the raw catalog; ``build`` turns the newest raw run into
the star schema and marts in the built catalog; ``run_checks`` runs the 41
data checks over the stored tables; ``export`` writes the three reports.
A finished build publishes its tables together with the raw tables they came
from (see :mod:`spokes.sinks.runs`), so readers never see a half-written run
or a mix of two.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokes.plans import marts, quality, reports
from spokes.plans.core import distinct_staged_trips, fact_from_distinct, fct_trips, retained
from spokes.plans.models import Models
from spokes.schemas import FACT_COLUMNS, RAW_TRIP_COLUMNS
from spokes.session import new_token
from spokes.sinks import runs
from spokes.sinks.export import write_csv_file
from spokes.sources import archives
from spokes.sources.feed import CURRENT_FEED, current_feed, feed_check, feed_explode
from spokes.sources.months import MonthSelectionError, parse_months

log = logging.getLogger(__name__)

RAW_TRIPS = "raw_trips"
RAW_STATIONS = "raw_stations"
REJECTED_RECORDS = "rejected_records"
#: What the description of the stored fact calls the row counts taken while it was written.
ROW_COUNTS = "row_counts"
BUILT_TABLES = (
    "dim_date",
    "dim_station",
    "fct_trips",
    "mart_station_demand",
    "mart_usage_patterns",
    "mart_bike_mix",
)
REPORT_FILES = (
    ("report_station_demand", "01_station_demand.csv"),
    ("report_usage_patterns", "02_usage_patterns.csv"),
    ("report_bike_mix", "03_bike_mix.csv"),
)


class IngestError(RuntimeError):
    """The chosen deliveries or the feed failed their checks; nothing was written."""


@dataclass(frozen=True)
class Warehouse:
    """Folders of one warehouse: raw and built catalogs and the export folder."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def built(self) -> str:
        return f"{self.root}/built"

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"


# ------------------------------------------------------------------ ingest


def ingest(
    deliveries: DataFrame,
    feeds: DataFrame,
    warehouse: Warehouse,
    months: str | None = None,
    stop_after: str | None = None,
    plain_csv: bool = False,
) -> DataFrame:
    """Load the chosen months and the current feed into a new raw run.

    Fails before writing anything when the month list is invalid, a chosen
    month has no archive, a chosen archive is not ``ok`` or the current feed
    document is invalid.  Raw trips are written partitioned by
    ``source_month``; both raw tables are published together.  Returns one
    ``trips`` row per chosen month and one ``stations`` row.

    Broken records don't stop the load.  They are published beside the raw
    tables as ``rejected_records``, if there are any.  With ``plain_csv``,
    deliveries named ``*.csv`` may be bare CSV files.

    ``stop_after`` names a table after which the run stops unpublished, as an
    interrupted run would.
    """
    spark = deliveries.sparkSession
    chosen = parse_months(months)
    # Prefix tests reach the Parquet scan, so other months' archives are not read.
    picked = deliveries.where(reduce(or_, [F.col("archive_name").startswith(m) for m in chosen]))
    inspection = archives.inspect_deliveries(picked, plain_csv).cache()
    try:
        summary = inspection.groupBy("source_month").agg(
            F.count(F.lit(1)).alias("archives"),
            F.count_if(F.col("status") != archives.OK).alias("bad"),
            F.collect_list(F.when(F.col("status") != archives.OK, F.concat_ws(": ", "archive_name", "status"))).alias("why"),
        ).collect()
        found = {r["source_month"] for r in summary}
        missing = [m for m in chosen if m not in found]
        if missing:
            raise MonthSelectionError(f"no delivered archive for month(s): {', '.join(missing)}")
        bad = [w for r in summary for w in r["why"]]
        if bad:
            raise IngestError("chosen archives failed their check: " + "; ".join(sorted(bad)))
        doc = feed_check(current_feed(feeds)).collect()
        if len(doc) != 1 or not doc[0]["valid"]:
            reason = doc[0]["reason"] if doc else "missing"
            raise IngestError(f"{CURRENT_FEED} failed its check: {reason}")

        run = runs.Run(spark, warehouse.raw)
        trips = _write_records(run, archives.archive_records(picked, plain_csv), RAW_TRIP_COLUMNS)
        if stop_after == RAW_TRIPS:
            return load_counts(trips, None, chosen)
        stations = run.write(RAW_STATIONS, feed_explode(current_feed(feeds)))
        run.publish()
        return load_counts(trips, stations, chosen)
    finally:
        inspection.unpersist()


def _write_records(run: runs.Run, records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Write the good ``records`` as raw trips and the others as rejected records; return the raw trips.

    Archives are only read again for the others if there are any.
    """
    seen = Observation()
    counted = records.observe(seen, F.count("reason").alias("rejected"))
    trips = run.write(RAW_TRIPS, counted.where(F.col("reason").isNull()).select(*columns), ("source_month",))
    if seen.get["rejected"]:
        run.write(REJECTED_RECORDS, archives.rejected_records(records))
        log.warning("%d broken records set aside", seen.get["rejected"])
    return trips


def load_records(deliveries: DataFrame, catalog: str) -> DataFrame:
    """Load every good archive record by record; publish the good records and the rejected ones together.

    Returns one row per data record, as :func:`archives.archive_records` gives them.
    """
    run = runs.Run(deliveries.sparkSession, catalog)
    _write_records(run, archives.archive_records(deliveries), [*RAW_TRIP_COLUMNS, "record_number"])
    run.publish()
    stored = runs.published_tables(deliveries.sparkSession, catalog)
    loaded = stored[RAW_TRIPS].withColumn("reason", F.lit(None).cast("string"))
    if REJECTED_RECORDS in stored:
        loaded = loaded.unionByName(stored[REJECTED_RECORDS], allowMissingColumns=True)
    return loaded


def load_files(deliveries: DataFrame, feeds: DataFrame, warehouse: Warehouse, months: str | None = None) -> DataFrame:
    """:func:`ingest`, told file by file: ``file_name, source_month, chosen, status, loaded_rows``.

    A refused load logs its reason, loads no row and leaves the earlier raw
    tables to readers.  An invalid list of months is an error.
    """
    spark, chosen = deliveries.sparkSession, parse_months(months)
    files = archives.inspect_deliveries(deliveries, plain_csv=True).select(
        F.col("archive_name").alias("file_name"),
        "source_month",
        F.coalesce(F.col("source_month").isin(*chosen), F.lit(False)).alias("chosen"),
        "status",
    )
    feed = feed_check(current_feed(feeds)).select(
        F.col("snapshot_file").alias("file_name"),
        F.lit(None).cast("string").alias("source_month"),
        F.lit(True).alias("chosen"),
        F.coalesce("reason", F.lit(archives.OK)).alias("status"),
    )
    files = files.unionByName(feed)
    try:
        ingest(deliveries, feeds, warehouse, months, plain_csv=True)
    except (IngestError, MonthSelectionError) as refusal:
        log.error("load refused: %s", refusal)
        return files.withColumn("loaded_rows", F.lit(0).cast("long"))
    raw = runs.published_tables(spark, warehouse.raw)
    origins = raw[RAW_TRIPS].select(F.col("source_file").alias("file_name")).unionAll(
        raw[RAW_STATIONS].select("source_snapshot")
    )
    loaded = origins.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    return files.join(loaded, "file_name", "left").select(files["*"], F.coalesce("n", F.lit(0)).alias("loaded_rows"))


def load_counts(trips: DataFrame, stations: DataFrame | None, months: tuple[str, ...]) -> DataFrame:
    """``table_name, source_month, row_count``: trips per month, then stations."""
    spark = trips.sparkSession
    wanted = spark.createDataFrame([(m,) for m in months], "source_month string")
    per_month = wanted.join(
        trips.groupBy("source_month").agg(F.count(F.lit(1)).alias("row_count")), "source_month", "left"
    ).select(
        F.lit("trips").alias("table_name"),
        "source_month",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.lit(0).alias("_o"),
    )
    out = per_month
    if stations is not None:
        out = out.unionByName(
            stations.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit("stations").alias("table_name"),
                F.lit(None).cast("string").alias("source_month"),
                "row_count",
                F.lit(1).alias("_o"),
            )
        )
    return out.orderBy("_o", "source_month").drop("_o")


# ------------------------------------------------------------------- build


def build(
    raw_trips: DataFrame,
    raw_stations: DataFrame,
    warehouse: Warehouse,
    stop_after: str | None = None,
    raw_tables: dict[str, dict] | None = None,
) -> DataFrame:
    """Build staging views and the six stored tables into a new built run.

    The fact and the date dimension are stored first and read back, so the
    marts aggregate the stored fact instead of recomputing its
    de-duplication.  Staging models become temporary views ``stg_trips`` and
    ``stg_stations``; stored tables are registered under their own names.
    How many rows the de-duplication left is noted with the fact.
    ``raw_tables`` are the stored raw tables to publish with them.  Nothing
    changes for readers before all tables are complete.  Returns
    ``model_name, materialization, row_count``.

    ``stop_after`` names a table after which the run stops unpublished, as an
    interrupted run would.
    """
    spark = raw_trips.sparkSession
    m = Models(raw_trips, raw_stations)
    run = runs.Run(spark, warehouse.built)
    stored: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        stored[name] = run.write(name, df, partition_by)
        if stop_after == name:
            raise _Stopped(name)
        return stored[name]

    try:
        counted = Observation()
        counts = [F.count(F.lit(1)).alias("dedup_rows"), F.count_if(retained()).alias("retained_rows")]
        trips = fact_from_distinct(distinct_staged_trips(m.stg_trips).observe(counted, *counts))
        fact = put("fct_trips", trips.select(*FACT_COLUMNS), ("source_month",))
        run.tables["fct_trips"][ROW_COUNTS] = counted.get
        # Sightings and calendar bounds come from one scan of the trips.
        dates = put("dim_date", m.dim_date_from_endpoints())
        put("dim_station", m.dim_station)
        put("mart_station_demand", marts.mart_station_demand(fact))
        put("mart_usage_patterns", marts.mart_usage_patterns(fact, dates))
        put("mart_bike_mix", marts.mart_bike_mix(fact))
    except _Stopped:
        return model_counts(m, stored)
    run.include(raw_tables or {})
    run.publish()
    for name, df in {"stg_trips": m.stg_trips, "stg_stations": m.stg_stations, **stored}.items():
        df.createOrReplaceTempView(name)
    return model_counts(m, stored)


class _Stopped(Exception):
    pass


def model_counts(m: Models, stored: dict[str, DataFrame]) -> DataFrame:
    """``model_name, materialization, row_count`` of the staging views and stored tables."""
    parts = [
        m.stg_trips.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("stg_trips").alias("model_name"), F.lit("view").alias("materialization"), "row_count"
        ),
        m.stg_stations.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("stg_stations").alias("model_name"), F.lit("view").alias("materialization"), "row_count"
        ),
    ]
    for name in BUILT_TABLES:
        if name in stored:
            parts.append(
                stored[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("model_name"), F.lit("table").alias("materialization"), "row_count"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model_name", "materialization", F.col("row_count").cast("long").alias("row_count"))


class Stored:
    """Built tables read back by name, plus the raw tables they came from.

    ``row_counts`` holds the counts taken while the fact was written, if known.
    """

    def __init__(
        self, raw_trips: DataFrame, raw_stations: DataFrame, built: dict[str, DataFrame], row_counts: dict[str, int] | None = None
    ):
        self.row_counts = row_counts
        self._m = Models(raw_trips, raw_stations)
        self.raw_trips = raw_trips
        self.stg_trips = self._m.stg_trips
        self.stg_stations = self._m.stg_stations
        for name, df in built.items():
            setattr(self, name, df)


def published(spark: SparkSession, warehouse: Warehouse) -> Stored:
    """The newest built tables of ``warehouse`` and the raw tables they came from."""
    found = snapshot(spark, warehouse)
    if RAW_TRIPS not in found:
        raise RuntimeError(f"no published warehouse in {warehouse.root}")
    return Stored(found[RAW_TRIPS], found[RAW_STATIONS], {t: found[t] for t in BUILT_TABLES}, row_counts(spark, warehouse))


def row_counts(spark: SparkSession, warehouse: Warehouse) -> dict[str, int] | None:
    """The row counts taken while the newest published fact was written."""
    return runs.latest_tables(spark, warehouse.built).get("fct_trips", {}).get(ROW_COUNTS)


def build_published_raw(spark: SparkSession, warehouse: Warehouse, stop_after: str | None = None) -> DataFrame:
    """Build from the newest published raw run of ``warehouse``."""
    meta = runs.latest_tables(spark, warehouse.raw)
    if not meta:
        raise RuntimeError(f"no published raw tables in {warehouse.raw}")
    raw = {name: runs.read_table(spark, m["path"], m) for name, m in meta.items()}
    return build(raw[RAW_TRIPS], raw[RAW_STATIONS], warehouse, stop_after, meta)


# ------------------------------------------------------------ check, export


def run_checks(tables: Stored) -> DataFrame:
    """All 41 data checks over stored tables."""
    return quality.quality_suite(tables)


def export(tables: Stored, folder: str) -> DataFrame:
    """Write the three reports as CSV files into ``folder``; ``file_name, row_count``."""
    spark = tables.raw_trips.sparkSession
    made = {
        "report_station_demand": reports.report_station_demand(tables.mart_station_demand, tables.dim_station),
        "report_usage_patterns": reports.report_usage_patterns(tables.mart_usage_patterns),
        "report_bike_mix": reports.report_bike_mix(tables.mart_bike_mix),
    }
    rows = []
    for report, file_name in REPORT_FILES:
        rows.append((file_name, write_csv_file(made[report], f"{folder}/{file_name}")))
    return spark.createDataFrame(rows, "file_name string, row_count long")


# -------------------------------------------------------------- end to end

SUCCEEDED, FAILED, SKIPPED = "succeeded", "failed", "skipped"
STAGES = ("ingest", "build", "test", "export")


def end_to_end(deliveries: DataFrame, feeds: DataFrame, warehouse: Warehouse, months: str | None = None) -> DataFrame:
    """Ingest, build, test and export in order, stopping at the first failure.

    A failed test stage keeps the built tables but blocks the export, which
    goes to a new folder below ``warehouse.exports``.  The reason of a failure
    is logged.
    """
    spark = deliveries.sparkSession
    exports = f"{warehouse.exports}/{new_token()}"
    status: dict[str, str] = {}

    def attempt(stage: str, fn) -> bool:
        if any(s != SUCCEEDED for s in status.values()):
            status[stage] = SKIPPED
            return False
        try:
            ok = fn()
        except Exception as error:  # any failure of a stage stops the run at that stage
            log.error("stage %s failed: %s", stage, error)
            ok = False
        status[stage] = SUCCEEDED if ok is not False else FAILED
        return status[stage] == SUCCEEDED

    attempt("ingest", lambda: ingest(deliveries, feeds, warehouse, months) is not None)
    attempt("build", lambda: build_published_raw(spark, warehouse) is not None)
    attempt("test", lambda: run_checks(published(spark, warehouse)).where(~F.col("passed")).limit(1).count() == 0)
    attempt("export", lambda: export(published(spark, warehouse), exports).count() == len(REPORT_FILES))
    return spark.createDataFrame(
        [(i + 1, s, status[s]) for i, s in enumerate(STAGES)], "stage_order long, stage_name string, status string"
    )


# ------------------------------------------------------- rerun and resume

STORED = (RAW_TRIPS, RAW_STATIONS, *BUILT_TABLES)


def snapshot(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Every stored table readers currently see, by name."""
    return runs.published_tables(spark, warehouse.built)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Equal as multisets of rows (order ignored, multiplicities kept)."""
    return a.count() == b.count() and a.exceptAll(b).limit(1).count() == 0


def ingest_and_build(deliveries: DataFrame, feeds: DataFrame, warehouse: Warehouse, months: str | None = None) -> None:
    ingest(deliveries, feeds, warehouse, months)
    build_published_raw(deliveries.sparkSession, warehouse)


def rerun_equality(deliveries: DataFrame, feeds: DataFrame, warehouse: Warehouse, months: str | None = None) -> DataFrame:
    """Run ingest and build twice on the same warehouse and compare every table."""
    spark = deliveries.sparkSession
    ingest_and_build(deliveries, feeds, warehouse, months)
    first = snapshot(spark, warehouse)
    ingest_and_build(deliveries, feeds, warehouse, months)
    second = snapshot(spark, warehouse)
    rows = [(t, first[t].count(), second[t].count(), same_rows(first[t], second[t])) for t in STORED]
    return spark.createDataFrame(rows, "table_name string, first_rows long, second_rows long, same_rows boolean")


def resume_after_failure(
    deliveries: DataFrame,
    feeds: DataFrame,
    warehouse: Warehouse,
    clean: Warehouse,
    first_months: str | None = None,
    next_months: str = "202504",
) -> DataFrame:
    """A complete run, a stopped run, then the restart, compared with a clean run.

    The stopped run loads its raw tables and stops within the build; readers
    must still see the first run.  The restart must equal an uninterrupted run of
    the same months built in the ``clean`` warehouse.
    """
    spark = deliveries.sparkSession
    ingest_and_build(deliveries, feeds, warehouse, first_months)
    before = {t: df.count() for t, df in snapshot(spark, warehouse).items()}
    ingest(deliveries, feeds, warehouse, next_months)
    build_published_raw(spark, warehouse, stop_after="fct_trips")
    after_stop = {t: df.count() for t, df in snapshot(spark, warehouse).items()}
    if after_stop != before:
        raise RuntimeError("a stopped run changed what readers see")
    ingest_and_build(deliveries, feeds, warehouse, next_months)
    restarted = snapshot(spark, warehouse)
    ingest_and_build(deliveries, feeds, clean, next_months)
    clean_tables = snapshot(spark, clean)
    rows = [
        (t, after_stop[t], restarted[t].count(), same_rows(restarted[t], clean_tables[t]))
        for t in STORED
    ]
    return spark.createDataFrame(
        rows, "table_name string, rows_after_stop long, rows_after_restart long, matches_clean_run boolean"
    )


# -------------------------------------------------------- incremental merge


def merge_months(raw_trips: DataFrame, catalog: str, months: str | None) -> DataFrame:
    """Add or replace delivery months in the fact stored in ``catalog``; returns the whole fact.

    De-duplication compares all columns, ``source_month`` included, so a
    month's fact rows depend only on that month's raw rows.  Each month is a
    stored table of its own: the new ones are written aside and published
    together with the other months' untouched files.  A merge that stops
    midway changes nothing, and merging a month again gives the same rows.
    """
    spark = raw_trips.sparkSession
    run = runs.Run(spark, catalog)
    run.include(runs.latest_tables(spark, catalog))
    for month in parse_months(months):
        run.write(month, fct_trips(Models(raw_trips.where(F.col("source_month") == month)).stg_trips))
    run.publish()
    return reduce(DataFrame.unionByName, runs.published_tables(spark, catalog).values())
