"""Windows of rows around events, without a join of the series with itself.

The events of a series meet its rows as a short array, of which a row keeps only the
events that take effect at it (day 0: the first row dated on or after the event).  A
window over the series then tells every row the events whose window it lies in.
All steps partition by the series alone, so rows are shuffled at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def events_of_series(series: DataFrame, events: DataFrame, on: str, time: str = "obs_date") -> DataFrame:
    """``series`` with an array ``events`` of the structs of its events, matched by
    ``on``.  Series without events are left out.  ``events`` must be small per key."""
    values = [time, *[c for c in events.columns if c not in (on, time)]]
    return series.join(events.groupBy(on).agg(F.collect_list(F.struct(*values)).alias("events")), on=on)


def _starting(time: str, event_time: str) -> Column:
    """The events dated after the row before, up to this row."""
    return F.filter("events", lambda e: (e[event_time] <= F.col(time)) & (F.col("_previous").isNull() | (e[event_time] > F.col("_previous"))))


def with_starting(rows: DataFrame, series: DataFrame, by: str, time: str, how: str = "inner", event_time: str = "obs_date") -> DataFrame:
    """``rows`` with the columns of their ``series``, of whose array ``events`` only ``starting``
    is left: those events of which the row is day 0.

    Rows are looked at in order before they meet the events, and all other events are dropped
    on the spot: no list of a series' events is ever sorted or held for each of its rows."""
    previous = F.lag(time).over(Window.partitionBy(by).orderBy(time))
    joined = rows.withColumn("_previous", previous).join(series, on=by, how=how)
    return joined.select(*[c for c in joined.columns if c not in ("events", "_previous")], _starting(time, event_time).alias("starting"))


def rows_around_events(rows: DataFrame, series: DataFrame, by: str, time: str, first: int, last: int, event_time: str = "obs_date") -> DataFrame:
    """One row per event and row of its series from ``first`` to ``last`` rows after
    day 0, with the series' columns, the event's fields and that distance as ``offset``.

    ``series`` has an array ``events`` (see ``events_of_series``).  An event later than
    all rows of its series comes once, with the last row and a NULL ``offset``."""
    ordered = Window.partitionBy(by).orderBy(time)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = rows.select("*", F.row_number().over(ordered).alias("_day"), F.lag(time).over(ordered).alias("_previous"),
                           F.lead(time).over(ordered).isNull().alias("_is_last")).join(series, on=by)
    kept = [c for c in numbered.columns if c not in ("events", "_day", "_previous", "_is_last")]
    # As in with_starting: of the series' events a row keeps only those that concern it.
    never = F.filter("events", lambda e: F.col("_is_last") & (e[event_time] > F.col(time)))
    anchored = numbered.select(
        *kept, "_day", F.transform(_starting(time, event_time), lambda e: F.struct(e.alias("event"), F.col("_day").alias("day"))).alias("_starts"),
        F.transform(never, lambda e: F.struct(e.alias("event"), F.lit(None).cast("int").alias("offset"))).alias("_never"),
    ).withColumn("_starts", F.flatten(F.collect_list(F.when(F.size("_starts") > 0, F.col("_starts"))).over(whole)))

    def distance(start: Column) -> Column:
        return F.col("_day") - start["day"]

    near = F.transform(F.filter("_starts", lambda s: distance(s).between(first, last)),
                       lambda s: F.struct(s["event"].alias("event"), distance(s).alias("offset")))
    return anchored.select(*kept, F.explode(F.concat(near, "_never")).alias("_near")).select(
        *kept, "_near.event.*", "_near.offset")
