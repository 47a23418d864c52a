"""Builders for small hand-made inputs used across tests.

All trips, stations, feed documents and archives built here are made up for
the tests.
"""

from __future__ import annotations

import io
import json
import zipfile

from spokes.schemas import FEED_SNAPSHOTS, RAW_TRIP_COLUMNS, RAW_TRIPS, TRIP_COLUMNS, TRIP_DELIVERIES


def raw_trips(spark, rows: list[dict]):
    """Landed trip rows from dicts (missing keys are NULL)."""
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_TRIP_COLUMNS) for r in rows], RAW_TRIPS)


def feed(spark, docs: dict[str, str]):
    """Feed snapshot rows from ``{file name: body text}``."""
    import datetime as dt

    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(name, at, body) for name, body in docs.items()], FEED_SNAPSHOTS)


def feed_doc(stations: list, last_updated=1735689600) -> str:
    return json.dumps({"last_updated": last_updated, "ttl": 5, "data": {"stations": stations}})


def zip_bytes(members: dict[str, bytes | str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data.encode("utf-8") if isinstance(data, str) else data)
    return buf.getvalue()


def csv_text(header: list[str], rows: list[list[str]], line_end: str = "\n", bom: bool = False) -> str:
    def field(v: str) -> str:
        if v is None:
            return ""
        if any(ch in v for ch in ',"\r\n'):
            return '"' + v.replace('"', '""') + '"'
        return v

    text = line_end.join([",".join(field(h) for h in header)] + [",".join(field(v) for v in r) for r in rows])
    text += line_end if rows or header else ""
    return ("﻿" if bom else "") + text


def deliveries(spark, archives: dict[str, bytes]):
    import datetime as dt

    at = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(n, at, b) for n, b in archives.items()], TRIP_DELIVERIES)


ALL_COLUMNS = list(TRIP_COLUMNS)
