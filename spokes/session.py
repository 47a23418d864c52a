"""Session helpers: where jobs keep their stored tables and checkpoints.

Stored tables, stream checkpoints and lineage cuts live below the shared
folder the cluster names in ``spark.checkpoint.dir``.  A local session that
leaves the setting unset (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for stored tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset
    (local sessions) a temporary folder is created and registered as the
    checkpoint directory, so ``DataFrame.checkpoint`` works as well.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    app = spark.sparkContext.applicationId
    if not root:
        root = _LOCAL_ROOTS.get(app)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder that all machines of the cluster share")
    if not root:
        root = tempfile.mkdtemp(prefix="spokes-")
        _LOCAL_ROOTS[app] = root
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """Join ``parts`` below ``<shared root>/spokes``."""
    return "/".join([shared_root(spark), "spokes", *parts])


def new_token() -> str:
    """A sortable, unique token for one run of a job."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


_SHIPPED: set[str] = set()

_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of rows that a task hands to its Python worker at once.
_BATCH_BYTES = 4 << 20


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Rows go to the workers in batches of a few megabytes, as texts and
    archives would otherwise be held by the thousand on both sides; a limit
    that the session names stays.

    Jobs that run Python on executors (ZIP reading) call this once per
    application; the package is zipped on the driver and distributed with
    ``SparkContext.addPyFile``, the same mechanism as ``--py-files``.
    """
    import zipfile
    from pathlib import Path

    if spark.conf.get(_BATCH_KEY, None) is None:
        spark.conf.set(_BATCH_KEY, _BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    bundle = Path(tempfile.mkdtemp(prefix="spokes-pkg-")) / "spokes.zip"
    with zipfile.ZipFile(bundle, "w", zipfile.ZIP_DEFLATED) as z:
        for f in sorted(pkg.rglob("*")):
            if f.is_file() and f.suffix in (".py", ".sql") and "__pycache__" not in f.parts:
                z.write(f, f.relative_to(pkg.parent).as_posix())
    sc.addPyFile(str(bundle))
    _SHIPPED.add(sc.applicationId)
