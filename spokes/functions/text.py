"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs), in code point order:
# space, no-break space, ogham space mark, en quad through hair space,
# narrow no-break space, medium mathematical space, ideographic space.
# Tabs and line breaks are not in Zs and therefore stay.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing space separators; keep case and inner text."""
    return F.btrim(c, F.lit(SPACE_SEPARATORS))


def blank_to_null(c: Column) -> Column:
    """Trim space separators and turn an empty result into NULL."""
    return F.nullif(strip_spaces(c), F.lit(""))


def normalize_station_name(c: Column) -> Column:
    """Matching key of a station name.

    In order: strip every trailing ``*``, trim space separators, lower-case.
    ``'A* *'`` becomes ``'a*'`` and ``'*'`` becomes ``''`` (still a key).
    Dotted capital I and capital sigma are mapped first so lower-casing
    agrees with SQL engines that lower-case per character.
    """
    stripped = strip_spaces(F.rtrim(c, F.lit("*")))
    return F.lower(F.translate(stripped, "İΣ", "iσ"))
