"""Readers.  Raw tables are read under their declared schema so that a drifted
file fails loudly instead of silently changing types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from policylens.sources.schemas import RAW_SCHEMAS


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` under the declared schema of ``name``."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table written by the jobs."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


REJECTED = "rejected_record"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header row under a declared schema.

    The column ``rejected_record`` holds the text of a record that doesn't fit the
    schema (text in a number column, missing or surplus fields) and is NULL otherwise.
    Select all columns, as storing the table does: Spark checks only fields it reads.
    A header that names other columns stops the read."""
    return (spark.read.schema(T.StructType([*schema.fields, T.StructField(REJECTED, T.StringType())]))
            .option("header", True).option("enforceSchema", False).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", REJECTED).option("dateFormat", "yyyy-MM-dd").csv(path))
