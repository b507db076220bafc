"""Small tables that a stream carries from batch to batch.

A state table has two slots, written in turn: a batch reads the slot of the batch before it
and replaces the other one.  A batch that is replayed after a failure therefore finds what
it found the first time, and the state takes the same room however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    folder, files = _folder(spark, path)
    return bool(files.exists(folder))


def slot(root: str, batch_id: int) -> str:
    return f"{root}/slot={batch_id % 2}"


def state_before(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """The state table as the previous batch left it; empty before the first batch."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(slot(root, batch_id - 1))


def committed_state(spark: SparkSession, checkpoint: str, root: str) -> DataFrame:
    """The state table of the last batch that the stream's checkpoint lists as committed.
    Read it while the stream is stopped: the batch after the next one replaces it."""
    commits, files = _folder(spark, f"{checkpoint}/commits")
    names = [status.getPath().getName() for status in files.listStatus(commits)]
    return spark.read.parquet(slot(root, max(int(name) for name in names if name.isdigit())))
