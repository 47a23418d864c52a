"""Landed text tables, and rows carried whole beside computed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.sources.tables import table_path

#: The column that holds an input row while computed columns stand beside it.
ROW = "_row"


def landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table as it is."""
    return spark.read.parquet(table_path(data_dir, name))


def packed(rows: DataFrame) -> DataFrame:
    """All columns of ``rows`` in one struct, so that no added column clashes with them."""
    return rows.select(F.struct(*[rows[c] for c in rows.columns]).alias(ROW))


def unpacked(rows: DataFrame) -> DataFrame:
    """The input columns of ``packed`` rows, without what was added."""
    return rows.select(f"{ROW}.*")
