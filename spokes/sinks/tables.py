"""Stored tables below the shared folder.

A stored table is Parquet written in full to a fresh folder and read back
by path, which also cuts the lineage of whatever produced it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from spokes.session import new_token, shared_path


def partitioned_writer(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrameWriter:
    """Writer of a full table, with its rows gathered by partition folder.

    Without that, every task would write a small file into every folder;
    the rebalance still splits a large folder over several tasks.
    """
    if not partition_by:
        return df.write
    rows = df.hint("rebalance", *[F.col(c) for c in partition_by])
    return rows.write.partitionBy(*partition_by)


def store(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    path: str | None = None,
) -> DataFrame:
    """Write ``df`` as a new stored table and return the stored rows.

    Without ``path`` the table goes to a fresh folder
    ``<shared>/spokes/tables/<name>/<token>``, so readers of an earlier
    version are never disturbed.
    """
    spark = df.sparkSession
    target = path or shared_path(spark, "tables", name, new_token())
    partitioned_writer(df, partition_by).parquet(target)
    return read_stored(spark, target, df)


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a stored table with the schema and column order of ``like``.

    Partition columns come back typed by the schema (a ``202501`` month stays
    text), not inferred.
    """
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)
