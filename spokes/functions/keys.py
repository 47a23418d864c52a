"""Surrogate and composite keys of the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HISTORICAL_PREFIX = "historical:"
UNKNOWN_STATION_KEY = "unknown"
UNKNOWN_STATION_NAME = "Unknown station"


def station_key(station_id: Column) -> Column:
    """``historical:<id>``, or ``unknown`` when the trip carries no station ID."""
    return F.coalesce(F.concat(F.lit(HISTORICAL_PREFIX), station_id), F.lit(UNKNOWN_STATION_KEY))


def pipe_key(*parts: Column) -> Column:
    """Parts as unpadded text joined by ``|``; NULL if any part is NULL."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(p.cast("string"))
    return F.concat(*pieces)
