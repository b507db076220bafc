"""Stored quantile summaries: one per group and month, for questions about any range of months.

A summary is a KLL sketch.  Sketches are built with partial aggregation, so a group that
holds a large share of the rows is never gathered, and they can be merged: the quantiles of
a year come from twelve small values per group instead of the year's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policylens.sources.sinks import replace_partitions

#: Size of a sketch.  A quantile's rank is then off by less than 0.1 % of the rows, with
#: near certainty, and exact up to this many rows.
SKETCH_SIZE = 4096
MONTH = "year_month"


def summarise(rows: DataFrame, group: str, value: str) -> DataFrame:
    """One mergeable summary per ``group`` and ``year_month`` of the known values."""
    return rows.where(F.col(value).isNotNull()).groupBy(group, MONTH).agg(F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias("summary"))


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Write summaries to the table at ``path``.  Months that they don't have are left as
    they are, so a month with changed rows is the only one to be summarised again."""
    replace_partitions(summaries, path, MONTH)


def stored_summaries(spark: SparkSession, path: str, group: str) -> DataFrame:
    return spark.read.schema(f"{group} string, summary binary, {MONTH} string").parquet(path)


def trailing_quantiles(summaries: DataFrame, group: str, months: int, quantiles: dict[str, float]) -> DataFrame:
    """For every group and month up to its last: number of values and ``quantiles`` over that
    month and those before it, ``months`` in all.  Months without any value have no row."""
    month = F.to_date(F.concat(MONTH, F.lit("01")), "yyyyMMdd")
    # A month serves the windows that end with it or later, but not after the group's last.
    last = F.max(month).over(Window.partitionBy(group))
    ends = F.filter(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months(month, k) <= F.col("_last"))
    served = summaries.withColumn("_last", last).select(group, F.explode(F.transform(ends, lambda k: F.add_months(month, k))).alias("_end"), "summary")
    merged = served.groupBy(group, "_end").agg(F.kll_merge_agg_double("summary", F.lit(SKETCH_SIZE)).alias("summary"))
    return merged.select(group, F.date_format("_end", "yyyyMM").alias(MONTH), F.kll_sketch_get_n_double("summary").alias("n"),
                         *[F.kll_sketch_get_quantile_double("summary", F.lit(p)).alias(name) for name, p in quantiles.items()])
