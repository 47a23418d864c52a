"""Resent trip archives: which version of a delivery counts, and what changed.

A resent archive replaces the one it corrects.  All archives of one original
are its versions, in the order they were received (ties by archive name);
the newest that passes its check is in force.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.plans.staging import stg_trips
from spokes.schemas import LINEAGE_COLUMNS, STAGED_TRIP_COLUMNS
from spokes.session import shared_root
from spokes.sources import archives

# What makes two staged rows the same trip record, whatever file they came in.
TRIP_VALUES = tuple(c for c in STAGED_TRIP_COLUMNS if c not in LINEAGE_COLUMNS)


@dataclass(frozen=True)
class Versions:
    """All archives with their content, and one small row per archive about it."""

    archives: DataFrame
    checked: DataFrame

    @classmethod
    def of(cls, deliveries: DataFrame, redeliveries: DataFrame) -> "Versions":
        """First and resent archives; each is opened and checked once."""
        both = deliveries.select("archive_name", "received_at", "content", F.col("archive_name").alias("original"))
        both = both.unionByName(
            redeliveries.select("archive_name", "received_at", "content", F.col("replaces").alias("original"))
        )
        shared_root(deliveries.sparkSession)
        status = archives.delivery_check(both).select("archive_name", "source_month", "status")
        return cls(both, both.drop("content").join(status, "archive_name").checkpoint())

    @property
    def good(self) -> DataFrame:
        return self.checked.where(F.col("status") == archives.OK)

    def rows(self, chosen: DataFrame) -> DataFrame:
        """Text trip rows of the archives named in ``chosen``."""
        return archives.archive_trip_rows(self.archives.join(chosen.select("archive_name"), "archive_name", "left_semi"))


def in_force(versions: Versions) -> DataFrame:
    """The newest good archive of each original; none for an original without a good one."""
    newest = F.max(F.struct("received_at", "archive_name"))
    return versions.good.groupBy("original").agg(newest.alias("_n")).select("original", "_n.archive_name")


def rejected(versions: Versions) -> DataFrame:
    """Archives that failed their check, with the status that says why."""
    return versions.checked.where(F.col("status") != archives.OK)


def current_trip_rows(versions: Versions) -> DataFrame:
    """Trip rows of the archives in force only, so a correction never adds to what it corrects."""
    return versions.rows(in_force(versions))


def repeat_delivery_overlap(versions: Versions) -> DataFrame:
    """Per month with several good archives: staged rows that occur in more than one of them."""
    months = versions.good.groupBy("source_month").agg(F.count(F.lit(1)).alias("archive_count"))
    per_file = (
        stg_trips(versions.rows(versions.good))
        .groupBy("source_month", *TRIP_VALUES, "source_file")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_trip = per_file.groupBy("source_month", *TRIP_VALUES).agg(
        F.sum("_n").alias("_n"), (F.count(F.lit(1)) > 1).alias("_shared")
    )
    counts = per_trip.groupBy("source_month").agg(
        F.sum("_n").alias("staged_rows"),
        F.sum(F.when(F.col("_shared"), F.col("_n"))).alias("overlapping_rows"),
        F.count_if("_shared").alias("overlapping_trips"),
    )
    zero = F.lit(0).cast("long")
    return (
        months.where(F.col("archive_count") > 1)
        .join(counts, "source_month", "left")
        .select(
            "source_month",
            "archive_count",
            *[F.coalesce(c, zero).alias(c) for c in ("staged_rows", "overlapping_rows", "overlapping_trips")],
        )
    )


ADDED, WITHDRAWN, CHANGED = "added", "withdrawn", "changed"


def redelivery_changes(versions: Versions) -> DataFrame:
    """Rides that each resent archive added, withdrew or changed against the version before it.

    A ride's state in a version is its set of distinct staged rows, so order,
    repeats and padding do not matter.  ``changed_columns`` names the columns
    whose set of values differs, in staging order.
    """
    order = Window.partitionBy("original").orderBy("received_at", "archive_name")
    versioned = versions.good.select(
        "archive_name",
        F.lag("archive_name").over(order).alias("before"),
        F.lead("archive_name").over(order).alias("after"),
    )
    # A version takes part in two comparisons: as the later side and as the earlier one.
    sides = versioned.select(
        F.col("archive_name").alias("source_file"),
        F.inline(
            F.array(
                F.struct(F.col("archive_name"), F.col("before").alias("previous_archive"), F.lit(True).alias("later")),
                F.struct(F.col("after").alias("archive_name"), F.col("archive_name").alias("previous_archive"), F.lit(False).alias("later")),
            )
        ),
    ).where(F.col("archive_name").isNotNull() & F.col("previous_archive").isNotNull())
    pair = ("archive_name", "previous_archive", "ride_id")
    compared = sides.select(F.col("source_file").alias("archive_name")).distinct()
    in_later, in_earlier = F.max("later").alias("in_later"), F.max(~F.col("later")).alias("in_earlier")
    states = (
        stg_trips(versions.rows(compared))
        .where(F.col("ride_id").isNotNull())
        .join(sides, "source_file")
        .groupBy("archive_name", "previous_archive", *TRIP_VALUES)
        .agg(in_later, in_earlier)
    )
    rides = (
        states.groupBy(*pair)
        .agg(
            F.max("in_later").alias("_later"),
            F.max("in_earlier").alias("_earlier"),
            F.max(F.col("in_later") != F.col("in_earlier")).alias("_differs"),
        )
        .where("_differs")
        .select(
            *pair,
            F.when(~F.col("_earlier"), F.lit(ADDED)).when(~F.col("_later"), F.lit(WITHDRAWN)).otherwise(F.lit(CHANGED)).alias("change"),
        )
        .checkpoint()
    )
    # Only the few changed rides are compared column by column.
    values = [F.struct(F.lit(i).alias("position"), F.col(c).cast("string").alias("value")) for i, c in enumerate(TRIP_VALUES)]
    columns = (
        states.join(rides.where(F.col("change") == CHANGED).select(*pair), list(pair), "left_semi")
        .select(*pair, "in_later", "in_earlier", F.inline(F.array(*values)))
        .groupBy(*pair, "position", "value")
        .agg(F.max("in_later").alias("_later"), F.max("in_earlier").alias("_earlier"))
        .where(F.col("_later") != F.col("_earlier"))
        .groupBy(*pair)
        .agg(F.array_sort(F.collect_set("position")).alias("_positions"))
    )
    names = F.array(*[F.lit(c) for c in TRIP_VALUES])
    changed = F.transform(F.col("_positions"), lambda i: F.get(names, i))
    return rides.join(columns, list(pair), "left").select(
        "archive_name",
        "previous_archive",
        "ride_id",
        "change",
        F.coalesce(changed, F.array().cast("array<string>")).alias("changed_columns"),
    )
