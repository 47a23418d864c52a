"""Window-based operators: latest value, shares and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame,
    key: str,
    value: str,
    time: str,
    out_value: str | None = None,
    out_time: str | None = None,
) -> DataFrame:
    """The non-NULL ``value`` with the latest ``time`` for each ``key``.

    NULL times rank after every timed row; ties go to the smallest value in
    code point order.  The input is first reduced to one row per
    ``(key, value)`` holding its latest time, so a key with millions of
    sightings is collapsed map-side before the window runs.
    """
    out_value = out_value or value
    out_time = out_time or time
    per_value = (
        df.where(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.max(time).alias(out_time))
    )
    w = Window.partitionBy(key).orderBy(F.col(out_time).desc_nulls_last(), F.col(value).asc())
    return (
        per_value.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(key, F.col(value).alias(out_value), out_time)
    )


def share_of_group(measure: str, group: Sequence[str]) -> Column:
    """``measure`` divided by its total over ``group`` (NULL keys group together).

    Use on aggregated rows only: the window gathers each group in one task.
    """
    return F.col(measure) / F.sum(measure).over(Window.partitionBy(*group))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows within ``group`` by ``order`` (no shared numbers); keep 1..k.

    With ``k`` set, Spark plans a partial ``WindowGroupLimit`` so each task
    keeps only its own top k rows before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("long"))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)
