"""Report export: one UTF-8 CSV file per report, rows in report order."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokes.session import new_token

# CSV dialect of exported reports: comma separated, fields with a comma,
# quote or line break double-quoted with inner quotes doubled, NULL as an
# empty field, values written as they are.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Bytes copied at once while parts are joined.
COPY_BYTES = 4 << 20


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_csv_file(df: DataFrame, path: str) -> int:
    """Write ``df`` as exactly one CSV file at ``path``, keeping its row order; return its number of rows.

    All tasks of an ordered result write a part each, into a private folder.
    The parts, which follow each other in row order, are then copied one
    after another into the file as a stream of bytes.  The private folder is
    removed, also after a failure.  An existing file is never replaced.
    """
    spark = df.sparkSession
    target, fs = _fs_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    staging = f"{path}.writing-{new_token()}"
    folder, _ = _fs_path(spark, staging)
    joined, _ = _fs_path(spark, f"{staging}/joined")
    written = Observation()
    rows = df.observe(written, F.count(F.lit(1)).alias("rows"))
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    try:
        rows.write.options(**CSV_OPTIONS | {"header": "false"}).mode("errorifexists").csv(staging)
        parts = sorted(str(s.getPath()) for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-"))
        out = fs.create(joined, False)
        try:
            out.write(bytearray(header.getvalue().encode()))
            for part in parts:
                stream = fs.open(_fs_path(spark, part)[0])
                try:
                    spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, COPY_BYTES, False)
                finally:
                    stream.close()
        finally:
            out.close()
        if not fs.rename(joined, target):
            raise RuntimeError(f"could not move report into {path}")
    finally:
        fs.delete(folder, True)
    return written.get["rows"]
