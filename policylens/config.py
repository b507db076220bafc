"""Session-level settings shared by the jobs: where materialised tables live and
how small a lookup side must be before it is broadcast."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup tables are broadcast only when a bounded count proves they hold at most
# this many rows, or when the files they are read from total at most this many
# bytes (below Spark's own default broadcast threshold of 10 MB).
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_FILE_BYTES = 8 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  A local session without
    the setting gets a fresh temporary folder, which is then registered as the
    checkpoint directory so later calls agree.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "materialised tables survive the loss of an executor"
        )
    local = tempfile.mkdtemp(prefix="policylens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and continue from the
    files, so that a table read by several branches of a plan is computed once
    and a lost executor does not recompute its whole lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(spark: SparkSession, name: str) -> str:
    """Stable location of a named table written by the jobs."""
    return f"{checkpoint_root(spark)}/policylens/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh location for an intermediate table of one run."""
    return f"{checkpoint_root(spark)}/policylens-scratch/{name}-{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created with ``scratch_path``.  Paths
    outside the scratch area are refused, so callers cannot remove data by
    mistake."""
    if "/policylens-scratch/" not in path:
        raise ValueError(f"not a scratch folder of this library: {path}")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that plain Python file APIs can read the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    The count stops early: each task reads at most ``max_rows + 1`` rows, so the
    check stays cheap even when the table turns out to be large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def files_within(df: DataFrame, max_bytes: int = BROADCAST_MAX_FILE_BYTES) -> bool:
    """True when ``df`` is read from files totalling at most ``max_bytes``; the
    check lists the files and runs no job.  False when ``df`` is not a file scan."""
    files = df.inputFiles()
    if not files:
        return False
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
        if total > max_bytes:
            return False
    return True


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, proof: DataFrame | None = None) -> DataFrame:
    """Broadcast hint for a side proven small; otherwise the side is returned as
    is and Spark plans a shuffle join.

    ``proof`` is a raw table that ``df`` was cleaned or filtered from, so it
    bounds ``df``.  Its file sizes are checked first (no job); failing that, a
    bounded count of it is a plain scan, whereas counting ``df`` itself would run
    its shuffles once more."""
    source = proof if proof is not None else df
    small = (proof is not None and files_within(proof)) or is_bounded(source, max_rows)
    return F.broadcast(df) if small else df
