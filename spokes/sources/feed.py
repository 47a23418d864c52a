"""Station-information feed documents: validation and one row per station.

A feed document is ``{"last_updated": epoch, "data": {"stations": [...]}}``.
Documents are checked on the executors with Python's JSON parser and taken
apart with Spark's JSON functions; the driver only sees the plan.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.session import ship_package

CURRENT_FEED = "station_information.json"

# Reasons a feed document is rejected, in the order they are tested.
INVALID_JSON = "invalid_json"
ROOT_NOT_OBJECT = "root_not_object"
MISSING_STATIONS = "missing_stations"
STATION_NOT_OBJECT = "station_not_object"
BAD_LAST_UPDATED = "bad_last_updated"

_ENVELOPE = "struct<last_updated:bigint,data:struct<stations:array<string>>>"


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def check_document(text: str | None) -> tuple[str | None, int | None]:
    """First failing reason of one feed document (None when valid) and its number of stations."""
    try:
        root = json.loads(text or "", parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return INVALID_JSON, None
    if not isinstance(root, dict):
        return ROOT_NOT_OBJECT, None
    data = root.get("data")
    stations = data.get("stations") if isinstance(data, dict) else None
    if not isinstance(stations, list):
        return MISSING_STATIONS, None
    updated = root.get("last_updated")
    if not all(isinstance(s, dict) for s in stations):
        return STATION_NOT_OBJECT, len(stations)
    if updated is not None and type(updated) is not int:
        return BAD_LAST_UPDATED, len(stations)
    return None, len(stations)


def _check_documents(bodies: pd.Series) -> pd.DataFrame:
    checked = [check_document(b) for b in bodies]
    return pd.DataFrame(
        {
            "reason": pd.Series([r for r, _ in checked], dtype="object"),
            "station_count": pd.Series([n for _, n in checked], dtype="Int64"),
        }
    )


def feed_check(feeds: DataFrame) -> DataFrame:
    """One row per document: ``snapshot_file, valid, reason, station_count``.

    ``reason`` is the first failing test: text that is not exactly one JSON
    value (blank text included), a root that is not an object, a missing
    ``data.stations`` array, a station that is not an object, or a
    ``last_updated`` that is present, not null and not an integer (booleans,
    text and ``1.0`` are rejected).  An empty station list is valid.
    ``station_count`` is the array length when there is one.

    Spark's JSON functions ignore text after the first value, so each
    document is parsed once in Python, in Arrow batches; feed documents are
    few and their number does not grow with the trips.
    """
    ship_package(feeds.sparkSession)
    check = F.pandas_udf(_check_documents, "reason string, station_count long")
    return feeds.select("snapshot_file", check("body").alias("checked")).select(
        "snapshot_file",
        F.col("checked.reason").isNull().alias("valid"),
        F.col("checked.reason").alias("reason"),
        F.col("checked.station_count").alias("station_count"),
    )


def valid_documents(feeds: DataFrame) -> DataFrame:
    """Documents that pass :func:`feed_check`, with their text."""
    ok = feed_check(feeds).where("valid").select("snapshot_file")
    return feeds.join(ok, "snapshot_file", "left_semi")


def feed_explode(feeds: DataFrame) -> DataFrame:
    """One row per station object of every valid document.

    ``station_json`` keeps the whole object (nested fields included) as JSON
    text; ``source_snapshot`` is the file name and ``snapshot_last_updated``
    the document's epoch (NULL when absent).
    """
    env = valid_documents(feeds).select(
        "snapshot_file", F.from_json("body", _ENVELOPE).alias("doc")
    )
    return env.select(
        F.explode("doc.data.stations").alias("station_json"),
        F.col("snapshot_file").alias("source_snapshot"),
        F.col("doc.last_updated").alias("snapshot_last_updated"),
    )


def current_feed(feeds: DataFrame) -> DataFrame:
    """Only the current feed document."""
    return feeds.where(F.col("snapshot_file") == CURRENT_FEED)


def current_station_objects(feeds: DataFrame) -> DataFrame:
    """Raw station rows of the current feed (``raw.stations``)."""
    return feed_explode(current_feed(feeds))
