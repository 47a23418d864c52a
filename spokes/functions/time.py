"""Calendar and duration expressions on wall-clock ``timestamp_ntz`` values.

Everything is computed from date fields, so results never depend on the
session time zone or daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Sunday first (index 0 = Sunday ... 6 = Saturday).
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Seconds from 0000-01-01 to 1970-01-01, both at midnight.
_YEAR_0_TO_1970 = 62_167_219_200


def epoch_second(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock time from year 0 on (floored).

    ``ts`` is named once, as durations are used several times in one filter.
    """
    since_year_0 = ts - F.lit("0000-01-01").cast("timestamp_ntz")
    return since_year_0.cast("interval second").cast("long") - _YEAR_0_TO_1970


def seconds_between(start: Column, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end`` (signed).

    ``00.900`` to ``01.100`` counts 1.  NULL when either side is NULL.
    """
    return epoch_second(end) - epoch_second(start)


def date_key(ts: Column) -> Column:
    """Integer ``YYYYMMDD`` of a date or timestamp."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def day_of_week(d: Column) -> Column:
    """Sunday 0 through Saturday 6."""
    return (F.dayofweek(d) - 1).cast("long")


def day_name(d: Column) -> Column:
    """Full English day name."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(d))


def yyyymm(ts: Column) -> Column:
    """Six-digit ``YYYYMM`` text of a timestamp's year and month."""
    return F.format_string("%04d%02d", F.year(ts), F.month(ts))


def month_index(year: Column, month: Column) -> Column:
    """``year * 12 + month`` as a long, for month arithmetic."""
    return year.cast("long") * 12 + month.cast("long")
