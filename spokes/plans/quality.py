"""The warehouse's declared data checks and the suite that runs them all.

Checks run over built tables (any object exposing the models as
attributes, e.g. :class:`spokes.plans.models.Models`) and never block the
build; the suite reports every failing check, not only the first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.operators import checks
from spokes.plans.core import MAX_VALID_SECONDS, distinct_staged_trips, retained

# Columns each table declares non-null (21 in all).
NOT_NULL = (
    ("stg_stations", ("station_id",)),
    ("dim_station", ("station_key", "matching_status")),
    ("dim_date", ("date_key",)),
    (
        "fct_trips",
        (
            "ride_id",
            "rideable_type",
            "member_casual",
            "start_station_key",
            "end_station_key",
            "start_date_key",
            "duration_is_valid",
        ),
    ),
    ("mart_station_demand", ("mart_key", "station_key", "member_casual")),
    ("mart_usage_patterns", ("mart_key", "day_of_week", "start_hour", "member_casual")),
    ("mart_bike_mix", ("mart_key", "rideable_type", "member_casual")),
)

# Columns each table declares unique (7).
UNIQUE = (
    ("stg_stations", "station_id"),
    ("dim_station", "station_key"),
    ("dim_date", "date_key"),
    ("fct_trips", "ride_id"),
    ("mart_station_demand", "mart_key"),
    ("mart_usage_patterns", "mart_key"),
    ("mart_bike_mix", "mart_key"),
)

# Allowed value sets (4).
ACCEPTED = (
    ("dim_station", "matching_status", ("matched", "unmatched", "ambiguous", "unknown")),
    ("fct_trips", "rideable_type", ("classic_bike", "electric_bike")),
    ("fct_trips", "member_casual", ("member", "casual")),
    ("fct_trips", "duration_is_valid", (True, False)),
)

# Foreign keys: (child table, column, parent table, parent column) (4).
RELATIONSHIPS = (
    ("fct_trips", "start_station_key", "dim_station", "station_key"),
    ("fct_trips", "end_station_key", "dim_station", "station_key"),
    ("fct_trips", "start_date_key", "dim_date", "date_key"),
    ("mart_station_demand", "station_key", "dim_station", "station_key"),
)

# Grain of each mart (3).
GRAINS = (
    ("mart_bike_mix", ("rideable_type", "member_casual")),
    ("mart_station_demand", ("station_key", "member_casual")),
    ("mart_usage_patterns", ("day_of_week", "start_hour", "member_casual")),
)

# The columns that the duration rule compares.
DURATION = ("duration_seconds", "valid_duration_seconds", "duration_is_valid")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(t) -> DataFrame:
    """NULL counts of the 21 declared non-null columns (one scan per table)."""
    return _union([checks.null_counts(getattr(t, table), table, cols) for table, cols in NOT_NULL])


def check_unique(t) -> DataFrame:
    """Repeated non-NULL values of the 7 declared unique columns."""
    return _union([checks.repeated_values(getattr(t, table), table, col) for table, col in UNIQUE])


def check_accepted_values(t) -> DataFrame:
    """Values outside the allowed sets."""
    allowed: dict[str, dict] = {}
    for table, column, ok in ACCEPTED:
        allowed.setdefault(table, {})[column] = ok
    return _union([checks.unexpected_values(getattr(t, table), table, sets) for table, sets in allowed.items()])


def check_relationships(t) -> DataFrame:
    """Foreign keys without a parent row."""
    return _union(
        [
            checks.orphan_keys(getattr(t, child), child, col, getattr(t, parent), pcol)
            for child, col, parent, pcol in RELATIONSHIPS
        ]
    )


def check_grain(t) -> DataFrame:
    """Repeated grain keys in the three marts."""
    return _union([checks.repeated_grain(getattr(t, table), table, keys) for table, keys in GRAINS])


def _breaks_duration_rule(r: Column) -> Column:
    d, v, ok = (r[c] for c in DURATION)
    in_range = (d > 0) & (d <= MAX_VALID_SECONDS)
    bad_true = v.isNull() | d.isNull() | (d <= 0) | (d > MAX_VALID_SECONDS) | (v != d)
    bad_false = v.isNotNull() | in_range
    return ok.isNull() | (ok & F.coalesce(bad_true, F.lit(True))) | (~ok & F.coalesce(bad_false, F.lit(False)))


def duration_violations(fact: DataFrame) -> DataFrame:
    """Fact rows whose flag and masked duration disagree with the validity rule.

    The rule is given the three columns as one value.  It names them some
    twenty times, and a fact that is not stored would compute the duration
    for each.
    """
    bad = F.exists(F.array(F.struct(*DURATION)), _breaks_duration_rule)
    return fact.where(bad).select("ride_id", *DURATION)


def check_duration(t) -> DataFrame:
    return duration_violations(t.fct_trips)


def reconciliation_counts(t, row_counts: dict[str, int] | None = None) -> DataFrame:
    """Raw-to-fact row accounting, always one row.

    raw and staged counts, duplicates removed by the exact de-duplication,
    rows excluded for a missing ride ID or start, and fact rows.  With
    ``row_counts``, taken while the fact was written, the raw rows are not
    de-duplicated again.
    """
    def counted(df: DataFrame, name: str, condition=None) -> DataFrame:
        n = F.count(F.lit(1)) if condition is None else F.count_if(condition)
        return df.agg(n.alias("n")).select(F.lit(name).alias("metric"), "n")

    parts = [counted(t.raw_trips, "raw_rows"), counted(t.stg_trips, "staged_rows"), counted(t.fct_trips, "fact_rows")]
    if row_counts is None:
        dedup = distinct_staged_trips(t.stg_trips)
        parts += [counted(dedup, "dedup_rows"), counted(dedup, "retained_rows", retained())]
    else:
        known = [(name, row_counts[name]) for name in ("dedup_rows", "retained_rows")]
        parts.append(t.raw_trips.sparkSession.createDataFrame(known, "metric string, n long"))
    metrics = _union(parts)
    names = ["raw_rows", "staged_rows", "dedup_rows", "retained_rows", "fact_rows"]
    # Fold the five one-row counts into one row.
    row = metrics.agg(*[F.max(F.when(F.col("metric") == n, F.col("n"))).cast("long").alias(n) for n in names])
    dup = F.col("raw_rows") - F.col("dedup_rows")
    excl = F.col("dedup_rows") - F.col("retained_rows")
    return row.select(
        "raw_rows",
        "staged_rows",
        dup.alias("duplicate_rows_removed"),
        excl.alias("excluded_rows"),
        "fact_rows",
        (
            (F.col("raw_rows") == F.col("staged_rows"))
            & (F.col("raw_rows") == dup + excl + F.col("fact_rows"))
        ).alias("balanced"),
    )


def check_reconciliation(t) -> DataFrame:
    """The four counts, only when raw rows are not fully accounted for.

    Counts taken while the fact was written are used if they add up.  If not,
    the rows are counted anew: a task that ran twice may have counted twice.
    """
    r = reconciliation_counts(t, getattr(t, "row_counts", None))
    if getattr(t, "row_counts", None) and not r.where("balanced").isEmpty():
        return _unbalanced(r)
    return _unbalanced(reconciliation_counts(t))


def _unbalanced(r: DataFrame) -> DataFrame:
    return r.where(
        F.col("raw_rows") != F.col("duplicate_rows_removed") + F.col("excluded_rows") + F.col("fact_rows")
    ).select("raw_rows", "duplicate_rows_removed", "excluded_rows", "fact_rows")


def quality_suite(t) -> DataFrame:
    """All 41 checks: ``check_name, table_name, failures, passed``."""
    parts: list[DataFrame] = []
    nn = check_not_null(t).select(
        F.concat(F.lit("not_null:"), "table_name", F.lit("."), "column_name").alias("check_name"),
        "table_name",
        F.col("null_rows").alias("failures"),
    )
    parts.append(nn)
    for table, col in UNIQUE:
        parts.append(_count_as(checks.repeated_values(getattr(t, table), table, col), f"unique:{table}.{col}", table))
    counts = [
        F.struct(
            F.lit(f"accepted_values:{table}.{col}").alias("check_name"),
            F.lit(table).alias("table_name"),
            F.count_if((F.col("table_name") == table) & (F.col("column_name") == col)).alias("failures"),
        )
        for table, col, _ in ACCEPTED
    ]
    parts.append(check_accepted_values(t).agg(F.array(*counts).alias("_c")).select(F.inline("_c")))
    for child, col, parent, pcol in RELATIONSHIPS:
        orphans = checks.orphan_keys(getattr(t, child), child, col, getattr(t, parent), pcol)
        parts.append(_sum_as(orphans, "child_rows", f"relationships:{child}.{col}", child))
    for table, keys in GRAINS:
        parts.append(_count_as(checks.repeated_grain(getattr(t, table), table, keys), f"grain:{table}", table))
    parts.append(_count_as(check_duration(t), "valid_duration:fct_trips", "fct_trips"))
    parts.append(_count_as(check_reconciliation(t), "trip_reconciliation:fct_trips", "fct_trips"))
    return _union(parts).select(
        "check_name", "table_name", F.col("failures").cast("long").alias("failures"), (F.col("failures") == 0).alias("passed")
    )


def _count_as(df: DataFrame, name: str, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), "failures"
    )


def _sum_as(df: DataFrame, column: str, name: str, table: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).alias("failures")).select(
        F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), "failures"
    )
