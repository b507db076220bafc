"""Joins of events to series, lookups and table-wide aggregates.

Horizon joins never compare dates with a range predicate (which Spark can only
plan as a nested-loop join).  Each event is exploded into the exact target dates
(or, for day bands, the calendar months) it looks at and joined on equality, so
the join is a hash or sort-merge join on ``by + date`` and each target row is
counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policylens.functions.numeric import pct_change


def attach_global(df: DataFrame, aggs: Sequence, by: Sequence[str] = ()) -> DataFrame:
    """Attach a table-wide (or per-``by``) aggregate to every row.  Without keys
    the aggregate is one row, which is broadcast; with keys it is an equi-join."""
    keys = list(by)
    if not keys:
        return df.crossJoin(F.broadcast(df.agg(*aggs)))
    return df.join(df.groupBy(*keys).agg(*aggs), on=keys, how="left")


def _horizon_targets(events: DataFrame, time: str, horizons: Sequence[int], rule: str,
                     band: tuple[int, int]) -> DataFrame:
    hs = F.array(*[F.lit(int(h)) for h in horizons])
    exploded = events.withColumn("_h", F.explode(hs))
    d, h = F.col(time), F.col("_h")
    if rule == "month_start":
        return exploded.withColumn("_target", F.add_months(F.trunc(d, "month"), h))
    if rule == "same_day":
        return exploded.withColumn("_target", F.add_months(d, h))
    if rule == "day_band":
        lo, hi = band
        start, end = F.date_add(d, h * lo), F.date_add(d, h * hi)
        months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
        return (exploded.withColumn("_lo", start).withColumn("_hi", end)
                        .withColumn("_target", F.explode(months)))
    raise ValueError(f"unknown horizon rule {rule!r}")


def horizon_levels(events: DataFrame, series: DataFrame, by: Sequence[str], time: str, value: str,
                   horizons: Sequence[int] = (1, 3, 6), rule: str = "month_start",
                   band: tuple[int, int] = (28, 35), prefix: str = "level_") -> DataFrame:
    """Attach to every event the series value ``h`` months later for each horizon.

    ``rule``:
      * ``month_start`` - the row dated the first of the month ``h`` months after
        the event's month;
      * ``same_day`` - the row dated exactly ``h`` months later (same day number,
        or the month's last day);
      * ``day_band`` - the mean of the non-NULL values dated ``band[0]*h`` to
        ``band[1]*h`` days later, both ends included.  Each event is expanded to
        the (at most three) calendar months its band overlaps and joined on
        series and month; the date range is then applied to the few rows of those
        months, so no range join is planned and each row counts once.

    ``series`` must hold one row per ``by + time``.  Unmatched horizons are NULL.
    Columns ``<prefix><h>m`` are added; event columns pass through.
    """
    keys = list(by)
    event_cols = events.columns
    targets = _horizon_targets(events, time, horizons, rule, band)
    if rule == "day_band":
        right = series.select(*keys, F.trunc(F.col(time), "month").alias("_target"),
                              F.col(time).alias("_t"), F.col(value).alias("_v"))
        matched = targets.join(right, on=[*keys, "_target"], how="left")
        inside = (F.col("_t") >= F.col("_lo")) & (F.col("_t") <= F.col("_hi"))
        levels = [F.avg(F.when((F.col("_h") == int(h)) & inside, F.col("_v"))).alias(f"{prefix}{h}m")
                  for h in horizons]
        return matched.groupBy(*event_cols).agg(*levels)
    right = series.select(*keys, F.col(time).alias("_target"), F.col(value).alias("_v"))
    matched = targets.join(right, on=[*keys, "_target"], how="left")
    levels = [F.avg(F.when(F.col("_h") == int(h), F.col("_v"))).alias(f"{prefix}{h}m") for h in horizons]
    return matched.groupBy(*event_cols).agg(*levels)


def horizon_windows(series: DataFrame, by: Sequence[str], time: str, value: str, horizons: Sequence[int] = (1, 3, 6),
                    rule: str = "month_start", band: tuple[int, int] = (28, 35), prefix: str = "level_") -> DataFrame:
    """Attach to every row of a series the value ``h`` months later, by the rules
    ``month_start`` and ``day_band`` of ``horizon_levels``.

    Range frames over the series itself find the later rows, so there is no join
    and a series already partitioned by ``by`` is not shuffled.  Use it for many
    short series; for one long series a join spreads the work better."""
    d = F.col(time)
    if rule == "month_start":
        position, found = F.year(d) * 12 + F.month(d), F.max(F.when(F.dayofmonth(d) == 1, F.col(value)))
        frames = {h: (h, h) for h in horizons}
    elif rule == "day_band":
        position, found = F.unix_date(d), F.avg(value)
        frames = {h: (band[0] * h, band[1] * h) for h in horizons}
    else:
        raise ValueError(f"unknown horizon rule {rule!r}")
    w = Window.partitionBy(*by).orderBy(position)
    return series.select("*", *[found.over(w.rangeBetween(*frames[h])).alias(f"{prefix}{h}m") for h in horizons])


def forward_returns(impact: DataFrame, base: str, horizons: Sequence[int] = (1, 3, 6),
                    level_prefix: str = "level_", return_prefix: str = "return_") -> DataFrame:
    """``return_hm = (level_hm - base) / base * 100``; NULL when either is NULL or
    the base is 0."""
    for h in horizons:
        impact = impact.withColumn(f"{return_prefix}{h}m", pct_change(F.col(f"{level_prefix}{h}m"), F.col(base)))
    return impact
