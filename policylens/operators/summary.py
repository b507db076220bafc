"""Class summaries, frequencies, cubes and scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policylens.operators.joins import attach_global


def unpivot_values(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                   name: str = "variable", value: str = "value") -> DataFrame:
    """Long format: one row per input row and listed column, values as doubles."""
    items = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(*keys, F.inline(items))


def class_summary(df: DataFrame, classes: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per class and variable: non-missing count, mean, exact median, sample
    standard deviation, minimum and maximum.  The exact median buffers each
    group's values, so it is meant for event-level tables, not raw rows."""
    long = unpivot_values(df, classes, cols)
    v = F.col("value")
    return long.groupBy(*classes, "variable").agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.median(v).alias("median"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def event_summary(events: DataFrame, by: Sequence[str], means: Mapping[str, str], spread: str,
                  spread_out: str) -> DataFrame:
    """Per class: row count (NULLs included), means of non-NULL values and the
    sample standard deviation of ``spread``."""
    return events.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col(src).cast("double")).alias(out) for out, src in means.items()],
        F.stddev_samp(F.col(spread).cast("double")).alias(spread_out),
    )


def class_subtotals(df: DataFrame, classes: Sequence[str], aggs: Sequence) -> DataFrame:
    """Aggregates over every combination of ``classes``: each group, each
    subtotal and the grand total, with ``grouping`` as the bit vector of rolled-up
    columns (first class is the highest bit)."""
    return df.cube(*classes).agg(F.grouping_id(*classes).cast("int").alias("grouping"), *aggs)


def frequency(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Counts per ``by + cols`` value (NULL forms its own group) with the share of
    the ``by`` group's rows."""
    counts = df.groupBy(*by, *cols).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by)) if by else F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("share", F.col("n") / total)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("item"), "row_count")
             for name, t in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def volatility_score(df: DataFrame, col: str = "volatility", by: Sequence[str] = (),
                     mean_out: str = "mean_volatility", out: str = "score") -> DataFrame:
    """Percent deviation of ``col`` from its table-wide (or per-``by``) mean:
    0.0 when the value or the mean is NULL, NULL when the mean is 0."""
    with_mean = attach_global(df, [F.avg(col).alias(mean_out)], by)
    v, m = F.col(col), F.col(mean_out)
    score = (F.when(v.isNull() | m.isNull(), F.lit(0.0))
              .when(m == 0, F.lit(None).cast("double"))
              .otherwise((v - m) / m * 100.0))
    return with_mean.withColumn(out, score)
