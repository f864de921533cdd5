"""Session helpers: a configured SparkSession and a shared scratch folder.

Jobs that cut lineage or keep streaming state write under the folder named by
``spark.checkpoint.dir``.  On a cluster that setting names shared storage and
is read from the session; only when it is unset (local runs, tests) does
:func:`scratch_dir` fall back to a fresh local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import SparkConf
from pyspark.sql import SparkSession

_LOCAL_SCRATCH: str | None = None


def build_session(master: str | None = None, app: str = "gaugeline", partitions: int | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs are tuned for.

    The master and the number of shuffle partitions are the caller's, as given
    here or to ``spark-submit``; a session without either runs locally.
    """
    submitted = SparkConf().get("spark.master", None)
    builder = SparkSession.builder.master(master or submitted or "local[*]")
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    builder = (
        builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the session names one.  Otherwise a
    local folder is created once per process and registered as the context's
    checkpoint directory, which is only appropriate for local runs.
    """
    global _LOCAL_SCRATCH
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    if _LOCAL_SCRATCH is None:
        _LOCAL_SCRATCH = tempfile.mkdtemp(prefix="gaugeline-")
        spark.sparkContext.setCheckpointDir(_LOCAL_SCRATCH)
    return _LOCAL_SCRATCH


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, table: str) -> str:
    """Path of a named parquet table inside a data folder."""
    return os.path.join(folder, f"{table}.parquet")


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers (once per context).

    Operators that run pandas functions on executors call this before they
    build their plan: the package is zipped and added with ``addPyFile``, so
    executors import it whatever their own ``PYTHONPATH`` says.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="gaugeline-pkg-")
    archive = os.path.join(folder, "gaugeline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.join("gaugeline", os.path.relpath(path, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
