"""Lenient casts: a value that does not parse becomes NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock text 'YYYY-MM-DD HH:MM:SS' with an optional fraction.
_WALLCLOCK = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"


def parse_wallclock(c: Column) -> Column:
    """Parse wall-clock text to ``timestamp_ntz``; other text gives NULL.

    Far years such as 2052 parse.
    """
    return F.when(c.rlike(_WALLCLOCK), c.try_cast("timestamp_ntz"))


def parse_double(c: Column) -> Column:
    """Parse decimal text to double; anything else gives NULL. No range check.

    Java-style type suffixes (``1d``, ``1f``) and the special values NaN and
    infinity are not numbers here.
    """
    s = F.trim(c)
    x = s.try_cast("double")
    suffix = F.lower(F.substring(s, -1, 1)).isin("d", "f")
    return F.when(~suffix & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def parse_integer(c: Column) -> Column:
    """Parse an integer from text such as ``'15'`` or a whole number ``15.0``.

    Fractional values and non-numeric text give NULL.
    """
    d = F.trim(c).try_cast("decimal(38,9)")
    return F.when(d == F.floor(d), d.try_cast("int"))


def parse_boolean(c: Column) -> Column:
    """``true``/``false`` (any case, padded) to boolean; other text gives NULL."""
    s = F.lower(F.trim(c))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))
