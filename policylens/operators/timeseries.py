"""Ordered operators over many series at once.

Every window is partitioned by the series keys ``by``.  After curation a
series holds at most one row per calendar day, so a window partition is
bounded by the length of the calendar span, whatever the total data size.
Several windows over the same ``by`` share one exchange, and a later
``groupBy(by + [period])`` reuses that partitioning without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policylens.config import cut_lineage
from policylens.functions.dates import month_key
from policylens.functions.numeric import pct_change


def _keys(by: Sequence[str]) -> list[str]:
    keys = list(by)
    if not keys:
        raise ValueError("ordered operators need at least one series key in `by`")
    return keys


def series_window(by: Sequence[str], time: str) -> Window:
    return Window.partitionBy(*_keys(by)).orderBy(F.col(time))


def daily_return(df: DataFrame, by: Sequence[str], time: str = "trade_date", price: str = "close",
                 first: str = "null", out: str = "daily_return", prev: str = "prev_close") -> DataFrame:
    """Percent change from the previous row of the same series, however many days
    earlier.  ``first='null'`` leaves the first row (and any row after a NULL
    price) NULL; ``first='zero'`` makes those 0."""
    w = series_window(by, time)
    previous = F.lag(F.col(price)).over(w)
    ret = pct_change(F.col(price), F.col(prev))
    if first == "zero":
        ret = F.when(F.col(prev).isNull(), F.lit(0.0)).otherwise(ret)
    elif first != "null":
        raise ValueError(f"unknown first-row rule {first!r}")
    return df.withColumn(prev, previous).withColumn(out, ret)


def period_stats(df: DataFrame, by: Sequence[str], time: str = "trade_date", price: str = "close",
                 ret: str = "daily_return", volume: str = "volume") -> DataFrame:
    """Per series and calendar month: mean, min and max price, mean return, sample
    standard deviation of returns (NULL below two), total volume (NULL when all
    NULL) and the number of rows."""
    keys = list(by)
    return (df.groupBy(*keys, month_key(F.col(time)).alias("year_month"))
              .agg(F.avg(price).alias("avg_close"),
                   F.avg(ret).alias("avg_daily_return"),
                   F.stddev_samp(ret).alias("volatility"),
                   F.min(price).alias("min_close"),
                   F.max(price).alias("max_close"),
                   F.sum(volume).alias("total_volume"),
                   F.count(F.lit(1)).alias("trading_days")))


def period_change(df: DataFrame, by: Sequence[str], time: str, level: str, first: str = "null",
                  out: str = "monthly_change") -> DataFrame:
    """Percent change of ``level`` from the preceding row by ``time`` within the
    series; NULL on the first row, when either value is NULL or the base is 0.
    ``first='zero'`` gives 0 when the previous value is absent or NULL."""
    w = series_window(by, time)
    prev = F.lag(F.col(level)).over(w)
    change = pct_change(F.col(level), prev)
    if first == "zero":
        change = F.when(prev.isNull(), F.lit(0.0)).otherwise(change)
    return df.withColumn(out, change)


def moving_average(df: DataFrame, by: Sequence[str], time: str, col: str, n: int = 30,
                   out: str | None = None, count_out: str = "n_window") -> DataFrame:
    """Trailing mean over the row and the ``n - 1`` preceding rows; shorter windows
    at the start.  The window's row count is exposed as ``count_out``."""
    w = series_window(by, time).rowsBetween(-(n - 1), 0)
    out = out or f"ma_{n}"
    return (df.withColumn(out, F.avg(col).over(w))
              .withColumn(count_out, F.count(F.lit(1)).over(w).cast("int")))


def rolling_std(df: DataFrame, by: Sequence[str], time: str, col: str, n: int = 30,
                out: str = "volatility", count_out: str = "n_window") -> DataFrame:
    """Trailing sample standard deviation over the row and ``n - 1`` preceding rows,
    of the non-NULL values; NULL with fewer than two."""
    w = series_window(by, time).rowsBetween(-(n - 1), 0)
    cnt = F.count(F.col(col)).over(w)
    return (df.withColumn(count_out, cnt.cast("int"))
              .withColumn(out, F.when(F.col(count_out) >= 2, F.stddev_samp(col).over(w))))


def running_total(df: DataFrame, by: Sequence[str], time: str, col: str,
                  out: str = "cum_volume", count_out: str = "cum_rows") -> DataFrame:
    """Sum of non-NULL values and count of rows from the series' first row to the
    current one (NULL sum while all values so far are NULL)."""
    w = series_window(by, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (df.withColumn(out, F.sum(col).over(w))
              .withColumn(count_out, F.count(F.lit(1)).over(w)))


def lead_value(df: DataFrame, by: Sequence[str], time: str, cols: Sequence[str], n: int = 1,
               prefix: str = "next_") -> DataFrame:
    """Values of the row ``n`` rows ahead within the series; NULL past the end."""
    w = series_window(by, time)
    for c in cols:
        df = df.withColumn(f"{prefix}{c}", F.lead(F.col(c), n).over(w))
    return df


def midrank(df: DataFrame, by: Sequence[str], col: str, out: str = "midrank",
            count_out: str | None = "n") -> DataFrame:
    """Ascending rank of ``col`` among the non-NULL values of the same series, ties
    given the mean of the positions they occupy; NULL for NULL values.

    NULLs sort last so they never shift the positions of real values.  The three
    windows share the partitioning on ``by``."""
    keys = _keys(by)
    order = Window.partitionBy(*keys).orderBy(F.col(col).asc_nulls_last())
    ties = Window.partitionBy(*keys, col)
    whole = Window.partitionBy(*keys)
    ranked = df.withColumn(
        out,
        F.when(F.col(col).isNotNull(),
               F.rank().over(order).cast("double") + (F.count(F.lit(1)).over(ties) - 1) / 2.0),
    )
    if count_out:
        ranked = ranked.withColumn(count_out, F.count(F.col(col)).over(whole))
    return ranked


def regularize(df: DataFrame, by: Sequence[str], time: str, cols: Sequence[str],
               grid: str = "grid_date", present: str = "present") -> DataFrame:
    """Put every series on a complete calendar-day grid from its first to last day.
    Absent days carry NULL values and ``present = false``; nothing is filled.

    The series' first and last day come from windows over the series keys; the
    first row of each series expands into the whole day grid and every other row
    into its own day, and a grouping per (series, day) keeps the real values.
    There is no join: on input already partitioned by the series keys (as after
    any per-series window) neither the windows, the grouping nor a later window
    over the grid needs another shuffle.  ``time`` must be unique within a
    series."""
    keys = _keys(by)
    w = Window.partitionBy(*keys)
    lo, hi = F.min(time).over(w), F.max(time).over(w)
    spans = df.select(*keys, time, *cols, lo.alias("_lo"), hi.alias("_hi"))
    days = F.when(F.col(time) == F.col("_lo"), F.sequence(F.col("_lo"), F.col("_hi"))).otherwise(F.array(F.col(time)))
    exploded = spans.select(*keys, time, *cols, F.explode(days).alias(grid))
    hit = F.col(grid) == F.col(time)
    return exploded.groupBy(*keys, grid).agg(*[F.max(F.when(hit, F.col(c))).alias(c) for c in cols],
                                             F.max(hit).alias(present))


def trend_cycle(grid_df: DataFrame, by: Sequence[str], time: str, col: str, period: int = 7,
                out: str = "trend_cycle") -> DataFrame:
    """Centred moving average of a classical decomposition on a complete daily
    grid: the mean of the known values within half a period either side.  NULL
    within half a period of the series' ends or when the window has no value.
    An even period gives the two end points half weight."""
    keys = _keys(by)
    half = period // 2
    w = series_window(keys, time)
    # Ordered like the moving window so both share one sort.
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_day = F.min(time).over(whole)
    last_day = F.max(time).over(whole)
    if period % 2 == 1:
        value = F.avg(col).over(w.rowsBetween(-half, half))
    else:
        inner = w.rowsBetween(-(half - 1), half - 1)
        v = F.col(col)
        lo, hi = F.lag(v, half).over(w), F.lead(v, half).over(w)
        num = (F.coalesce(F.sum(v).over(inner), F.lit(0.0))
               + 0.5 * F.coalesce(lo, F.lit(0.0)) + 0.5 * F.coalesce(hi, F.lit(0.0)))
        den = (F.count(v).over(inner)
               + 0.5 * F.when(lo.isNotNull(), 1).otherwise(0) + 0.5 * F.when(hi.isNotNull(), 1).otherwise(0))
        value = F.when(den > 0, num / den)
    edge = (F.datediff(F.col(time), first_day) < half) | (F.datediff(last_day, F.col(time)) < half)
    return grid_df.withColumn(out, F.when(~edge, value))


def first_last(df: DataFrame, by: Sequence[str], time: str, col: str) -> DataFrame:
    """Earliest and latest row of each series: ``first_<time>``, ``first_<col>``,
    ``last_<time>``, ``last_<col>``.  Partial aggregates, no sort."""
    keys = list(by)
    pair = F.struct(F.col(time).alias("t"), F.col(col).alias("v"))
    agg = df.groupBy(*keys).agg(F.min(pair).alias("_first"), F.max(pair).alias("_last"))
    return agg.select(*keys,
                      F.col("_first.t").alias(f"first_{time}"), F.col("_first.v").alias(f"first_{col}"),
                      F.col("_last.t").alias(f"last_{time}"), F.col("_last.v").alias(f"last_{col}"))



def rank_within(df: DataFrame, group: Sequence[str], value: str, descending: bool = True,
                out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Competition rank (1, 2, 2, 4, ...) of ``value`` within each ``group``, NULL
    for NULL values, without sorting a whole group in one task.

    Distinct (group, value) pairs with their counts are range-partitioned on
    (group, value); each partition computes running counts locally, and a small
    table of per-partition totals gives every partition its offset within each
    group.  The result is joined back on (group, value).  A group with a third of
    all rows is thus spread over many tasks."""
    keys = list(group)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sign = -1.0 if descending else 1.0
    present = df.filter(F.col(value).isNotNull())
    counts = present.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_o", F.col(value).cast("double") * sign)
    # Stored once: ranges are sampled anew each time they are planned, so the offsets and
    # the running counts must read the same partitions.
    spread = cut_lineage(counts.repartitionByRange(n, *keys, "_o").withColumn("_pid", F.spark_partition_id()))
    local = Window.partitionBy("_pid", *keys).orderBy("_o").rowsBetween(Window.unboundedPreceding, -1)
    spread = spread.withColumn("_before", F.coalesce(F.sum("_c").over(local), F.lit(0)))
    totals = spread.groupBy("_pid", *keys).agg(F.sum("_c").alias("_t"))
    prior = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(prior), F.lit(0))).select(
        F.col("_pid").alias("_opid"), *[F.col(k).alias(f"_ok_{i}") for i, k in enumerate(keys)], "_off")
    # Group keys may be NULL (a group of its own), so the joins compare null-safely.
    cond = [F.col("_pid") == F.col("_opid")] + [F.col(k).eqNullSafe(F.col(f"_ok_{i}")) for i, k in enumerate(keys)]
    ranks = (spread.join(offsets, on=cond)
                   .select(*[F.col(k).alias(f"_rk_{i}") for i, k in enumerate(keys)], F.col(value).alias("_rv"),
                           (F.col("_off") + F.col("_before") + 1).cast("int").alias(out)))
    back = [F.col(k).eqNullSafe(F.col(f"_rk_{i}")) for i, k in enumerate(keys)] + [F.col(value) == F.col("_rv")]
    joined = df.join(ranks, on=back, how="left")
    return joined.drop(*[f"_rk_{i}" for i in range(len(keys))], "_rv")
