"""Reports that users keep as SQL files: run each over the built tables, export each result."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from spokes.plans.pipeline import BUILT_TABLES, Stored
from spokes.sinks.export import write_csv_file
from spokes.sources.files import read_texts

log = logging.getLogger(__name__)

WRITTEN, FAILED, SKIPPED = "written", "failed", "skipped"
RESULT = "report_file string, status string, row_count long, reason string"


def run_report_files(spark: SparkSession, tables: Stored, reports: str, exports: str) -> DataFrame:
    """Run every ``.sql`` file of the folder ``reports`` in name order.

    A file holds one query, which finds the staging views and stored tables
    under their own names.  Its result goes to a CSV file of the same stem in
    ``exports``, in the query's order.  The first report that fails ends the
    run and leaves no file; later ones are skipped.  Returns one row per
    report with the lines written or the reason of the failure, which is also
    logged; a folder without reports gives no rows.
    """
    for name in ("stg_trips", "stg_stations", *BUILT_TABLES):
        getattr(tables, name).createOrReplaceTempView(name)
    done: list[tuple] = []
    for file_name, query in read_texts(spark, reports, ".sql"):
        if any(status != WRITTEN for _, status, _, _ in done):
            done.append((file_name, SKIPPED, None, None))
            continue
        try:
            count = write_csv_file(spark.sql(query), f"{exports}/{file_name.removesuffix('.sql')}.csv")
            done.append((file_name, WRITTEN, count, None))
        except Exception as error:  # whatever a user's query can fail with
            log.error("report %s failed: %s", file_name, error)
            done.append((file_name, FAILED, None, str(error)))
    return spark.createDataFrame(done, RESULT)
