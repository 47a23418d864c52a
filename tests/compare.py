"""Helpers to compare a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LANDED = ("raw_trips", "feed_snapshots", "trip_deliveries")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_value(x):
    if isinstance(x, float):
        return round(x, 4)
    if isinstance(x, tuple):
        return tuple(_sort_value(v) for v in x)
    return x


def _key(row):
    return tuple((x is None, str(type(x)), _sort_value(x) if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    return len(got) == len(expected) and all(_close(g, e) for g, e in zip(got, expected))


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalized(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), normalized(rel.fetchall())


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in df.collect()]
        exp = [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]
        assert same_rows(got, exp)
        return
    got = spark_rows(df)
    if not same_rows(got, expected):
        extra = [r for r in got if r not in expected][:5]
        missing = [r for r in expected if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; extra {extra}; missing {missing}"
        )
