"""Sinks.  Every sink replaces the folder it writes; none appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _date_and_time_as_text(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.DateType):
            cols.append(F.date_format(F.col(field.name), "yyyy-MM-dd").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def csv_sink(df: DataFrame, path: str) -> int:
    """Write ``df`` as a CSV folder with one header row, dates as yyyy-MM-dd and
    NULL as an empty field, replacing earlier content.  Returns the number of data
    rows written, read back from the folder."""
    out = _date_and_time_as_text(df)
    (out.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path))
    spark = df.sparkSession
    return spark.read.option("header", True).csv(path).count()


def json_sink(df: DataFrame, path: str) -> int:
    """Write ``df`` as JSON lines (one document per row), replacing earlier content."""
    out = _date_and_time_as_text(df)
    out.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return df.sparkSession.read.json(path).count()


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as Parquet at ``path``, replacing any earlier table, and return
    the stored table.  Later steps read the files, so the lineage is cut and a
    restart can reuse them."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Write ``df`` as Parquet partitioned by ``partition``, replacing only the partitions
    that it has rows for."""
    (df.repartition(partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition).parquet(path))
