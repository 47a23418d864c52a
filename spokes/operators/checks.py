"""Generic data checks.  Each returns the offending rows; none means pass.

Every check first reduces its input with an aggregation (map-side partial
counts), so only per-value summaries cross the network, never whole rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``table_name, column_name, null_rows`` in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows")) for c in columns]
    )
    return counts.select(F.inline(pairs)).select(
        F.lit(table).alias("table_name"), "column_name", "null_rows"
    )


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            "occurrences",
        )
    )


def unexpected_values(df: DataFrame, table: str, allowed: dict[str, Sequence]) -> DataFrame:
    """Distinct non-NULL values outside each column's ``allowed`` set (exact, case-sensitive).

    One grouped count over all named columns serves every set.
    """
    counted = df.groupBy(*allowed).agg(F.count(F.lit(1)).alias("_n"))
    values = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            (~F.col(column).isin(*ok)).alias("_bad"),
        )
        for column, ok in allowed.items()
    ]
    return (
        counted.select("_n", F.inline(F.array(*values)))
        .where("_bad")
        .groupBy(F.lit(table).alias("table_name"), "column_name", "value")
        .agg(F.sum("_n").alias("occurrences"))
    )


def orphan_keys(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Distinct non-NULL child keys with no equal parent key, with child row counts.

    The child side is aggregated to one row per key before the anti-join, so
    the join only ever sees distinct keys.
    """
    keys = (
        child.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(parent_column).alias(column)).distinct()
    return keys.join(parents, column, "left_anti").select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
        "child_rows",
    )


def repeated_grain(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Grain values held by more than one row; NULLs group together.

    ``key_text`` joins the values as text with ``|``, NULL as empty text.
    """
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), text.alias("key_text"), "occurrences")
    )
