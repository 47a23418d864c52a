"""Column expressions shared by the warehouse jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from spokes.functions.casts import (
    parse_boolean,
    parse_double,
    parse_integer,
    parse_wallclock,
)
from spokes.functions.geo import EARTH_RADIUS_M, haversine_m
from spokes.functions.keys import UNKNOWN_STATION_KEY, pipe_key, station_key
from spokes.functions.text import blank_to_null, normalize_station_name, strip_spaces
from spokes.functions.time import (
    DAY_NAMES,
    date_key,
    day_name,
    day_of_week,
    epoch_second,
    month_index,
    seconds_between,
    yyyymm,
)

__all__ = [
    "DAY_NAMES",
    "EARTH_RADIUS_M",
    "UNKNOWN_STATION_KEY",
    "blank_to_null",
    "date_key",
    "day_name",
    "day_of_week",
    "epoch_second",
    "haversine_m",
    "month_index",
    "normalize_station_name",
    "parse_boolean",
    "parse_double",
    "parse_integer",
    "parse_wallclock",
    "pipe_key",
    "seconds_between",
    "station_key",
    "strip_spaces",
    "yyyymm",
]
