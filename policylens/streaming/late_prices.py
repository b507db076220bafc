"""Alerts for prices that have not arrived by their deadline.

The price feed is read as a stream in delivery order; the latest delivery time seen is the
stream's clock.  A trading day's deadline is midnight UTC.  Until the clock has passed it,
the day is open and the stream remembers which securities delivered.  Then the day is
closed: every listed security without a price gets an alert at once, and the day's arrivals
are forgotten, so the memory holds a few days however long the stream runs.  A price that
comes later, at any age, is recorded on its alert.

Alerts are stored by trade month, and a batch rewrites only the months it changes.  A batch
that is replayed after a stop finds the memory of the batch before it and writes the same
alerts again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from policylens.config import remove_own_folder
from policylens.operators.curate import validate_prices
from policylens.plans.ingest import PARTITION, finish_interrupted_merge, merges_folder, read_partitioned, replace_months
from policylens.streaming.prices import price_feed
from policylens.streaming.state import exists, slot, state_before

OPEN_DAYS = "security_id bigint, trade_date date, arrived_at timestamp"
CLOCK = "clock timestamp"
ALERTS = (T.StructType().add("security_id", T.LongType()).add("trade_date", T.DateType()).add("mic", T.StringType())
          .add("arrived_at", T.TimestampType()).add(PARTITION, T.StringType()))
KEY = ["security_id", "trade_date"]


@dataclass(frozen=True)
class LatePricePaths:
    """Folders of one alert stream."""

    root: str

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def open_days(self) -> str:
        return f"{self.root}/open_days"

    @property
    def clock(self) -> str:
        return f"{self.root}/clock"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def deadline(trade_date: str = "trade_date") -> Column:
    """Midnight UTC after a trade date, whatever the session's time zone."""
    return F.timestamp_seconds((F.unix_date(trade_date) + 1).cast("long") * 86400)


def first_arrivals(*tables: DataFrame) -> DataFrame:
    """The earliest delivery of every security and trade date in the tables."""
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table).repartition(*KEY)
    return rows.groupBy(*KEY).agg(F.min("arrived_at").alias("arrived_at"))


def due_on(securities: DataFrame, days: list) -> DataFrame:
    """One row per day and security listed on it.  ``days`` come from the calendar."""
    listed = F.filter(F.array(*[F.lit(day) for day in days]).cast("array<date>"), lambda day: (day >= F.col("listed_on")) & (
        F.col("delisted_on").isNull() | (day <= F.col("delisted_on"))))
    return securities.select("security_id", "mic", F.explode(listed).alias("trade_date"))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: LatePricePaths, securities: DataFrame) -> None:
    """Close the days whose deadline the batch passes, and note late arrivals."""
    before = state_before(spark, paths.clock, batch_id, CLOCK).first()
    latest = batch.agg(F.max("received_at")).first()[0]
    known = [t for t in (before and before.clock, latest) if t is not None]
    started, clock = F.lit(before and before.clock).cast("timestamp"), F.lit(max(known, default=None)).cast("timestamp")

    delivered = first_arrivals(validate_prices(batch)[0].select(*KEY, F.col("received_at").alias("arrived_at")))
    arrivals = first_arrivals(state_before(spark, paths.open_days, batch_id, OPEN_DAYS), delivered)
    was_open = F.coalesce(deadline() > started, F.lit(True))
    closing = arrivals.where(was_open & (deadline() <= clock) & (F.col("arrived_at") < deadline())).select("trade_date").distinct()
    days = [row.trade_date for row in closing.collect()]  # no more than the calendar has

    finish_interrupted_merge(spark, paths.alerts, ALERTS)
    if not exists(spark, paths.alerts):
        spark.createDataFrame([], ALERTS).write.partitionBy(PARTITION).parquet(paths.alerts)
    month = F.date_format("trade_date", "yyyyMM")
    late = delivered.where(~was_open).select(month.alias(PARTITION)).distinct().collect()
    months = sorted({row[0] for row in late} | {f"{day:%Y%m}" for day in days})
    if months:
        raised = due_on(securities, days).withColumn("arrived_at", F.lit(None).cast("timestamp"))
        current = read_partitioned(spark, paths.alerts, ALERTS).where(F.col(PARTITION).isin(months)).drop(PARTITION)
        # A replayed batch raises alerts that are there already: both count as one.
        alerts = current.unionByName(raised).repartition(*KEY).groupBy(*KEY).agg(F.max("mic").alias("mic"), F.min("arrived_at").alias("noted"))
        came = arrivals.withColumnRenamed("arrived_at", "came")
        alerts = alerts.join(came, KEY, "left").withColumn("arrived_at", F.least("noted", "came"))
        missed = alerts.where(F.coalesce(F.col("arrived_at") >= deadline(), F.lit(True)))
        staging = f"{merges_folder(paths.alerts)}/{uuid.uuid4().hex}"
        missed.select(*KEY, "mic", "arrived_at", month.alias(PARTITION)).repartition(PARTITION).write.partitionBy(PARTITION).parquet(staging)
        replace_months(spark, staging, paths.alerts, ALERTS)
        remove_own_folder(spark, staging)
    arrivals.where(F.coalesce(deadline() > clock, F.lit(True))).write.mode("overwrite").parquet(slot(paths.open_days, batch_id))
    spark.range(1).select(clock.alias("clock")).write.mode("overwrite").parquet(slot(paths.clock, batch_id))


def start_late_price_alerts(spark: SparkSession, landing: str, paths: LatePricePaths, securities: DataFrame,
                            max_files_per_trigger: int = 1) -> StreamingQuery:
    """Process every delivery file available now and stop; resumes from its checkpoint.
    ``securities`` gives the listings (``security_id``, ``mic``, ``listed_on``,
    ``delisted_on``)."""
    return (price_feed(spark, landing, max_files_per_trigger).writeStream
            .foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, paths, securities))
            .option("checkpointLocation", paths.checkpoint)
            .trigger(availableNow=True).start())


def alert_table(spark: SparkSession, paths: LatePricePaths) -> DataFrame:
    """All alerts so far; ``arrived_at`` and ``hours_late`` are null while a price is missing."""
    late = (F.unix_micros("arrived_at") - F.unix_micros(deadline())) / 3.6e9
    return read_partitioned(spark, paths.alerts, ALERTS).select(*KEY, "mic", "arrived_at", late.alias("hours_late"))
