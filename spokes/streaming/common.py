"""Stream sources and exactly-once sinks shared by the streaming jobs.

Aggregates run in update mode: every micro-batch emits the new totals of
the keys it touched.  :func:`latest_value_log` appends them to a table
partitioned by batch ID, overwriting only that batch's partition, so a
replayed batch after a failure rewrites the same rows instead of adding
them.  :func:`read_latest` takes each key's row from its newest batch.  The
stream checkpoint records progress, so a restart resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from spokes.sources.tables import table_path

BATCH = "batch_id"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally matching ``file_pattern``)."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """A landed table as a stream of its files, be it one file or a folder of them.

    The braces make the path a pattern, which may match either.
    """
    folder, _, table = table_path(data_dir, name).rpartition("/")
    return file_stream(spark, f"{folder}/{{{table}}}", schema)


PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def run_available(writer: DataStreamWriter, spark: SparkSession | None = None, large_state: bool = False) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as needed, then stop.

    With ``large_state`` (state that grows with the data, such as exact
    de-duplication) the query starts on the RocksDB state store, which keeps
    state on local disk instead of the executor heap, unless the session
    already names a provider.  The choice is recorded in the checkpoint, so
    restarts keep it; the session setting is restored right after start.
    """
    previous = None
    if large_state and spark is not None:
        previous = spark.conf.get(PROVIDER_KEY, DEFAULT_PROVIDER)
        if previous == DEFAULT_PROVIDER:
            spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        if previous is not None:
            spark.conf.set(PROVIDER_KEY, previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def latest_value_log(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending a batch's updated rows under its batch ID."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def read_latest(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """Each key's values from the newest batch that updated it."""
    values = [f.name for f in schema.fields if f.name not in keys]
    full = StructType([*schema.fields, StructField(BATCH, LongType())])
    log = spark.read.schema(full).parquet(path)
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]).select(*schema.fieldNames())
