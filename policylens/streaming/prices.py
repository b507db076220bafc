"""Continuous ingest of the price feed with Structured Streaming.

The feed is read as a file stream under the declared raw schema.  Each
micro-batch goes through ``foreachBatch``:

1. invalid rows are written to the quarantine table, one partition per batch
   id (a replayed batch overwrites its own partition);
2. the batch's chosen deliveries are merged into the curated table, rewriting
   only the trade months they touch (see ``merge_into_curated``); rows received at the
   same time are chosen by their values, whichever batch brought them;
3. the latest-close snapshot is updated from the previous snapshot and the
   merged rows of the batch: the two latest dates of a security after the merge
   are among its two previous latest dates and the batch's dates, because rows
   are only ever replaced or added;
4. monthly statistics are recomputed only for the months the batch touched and,
   per security, the next month holding data, whose first return depends on the
   last row before it.  The row before each recomputed month comes from the
   stored last row of the previous month with data.

State tables (snapshot, monthly statistics) have two slots, written in turn: a
batch reads the slot of the batch before it and replaces the other one.  So
replaying a batch after a failure gives the same result, and the state takes the
same room however long the stream runs.  Progress is tracked by the stream's
checkpoint, so a restart resumes after the last committed batch and never drops
a row for lateness.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from policylens.config import remove_own_folder
from policylens.functions.numeric import pct_change
from policylens.operators.curate import validate_prices
from policylens.plans.ingest import PARTITION, merge_into_curated, read_partitioned, read_partitioned_prices
from policylens.sources.schemas import DAILY_PRICES
from policylens.streaming.state import committed_state, exists, slot, state_before

SNAPSHOT_COLUMNS = ["security_id", "latest_date", "close", "prev_date", "prev_close", "change_pct"]
MONTHLY_COLUMNS = ["security_id", "year_month", "avg_close", "avg_daily_return", "volatility", "min_close",
                   "max_close", "total_volume", "trading_days"]

SNAPSHOT_STATE = "security_id bigint, latest_date date, close double, prev_date date, prev_close double, change_pct double"
MONTHLY_STATE = ("security_id bigint, year_month string, avg_close double, avg_daily_return double, volatility double, "
                 "min_close double, max_close double, total_volume bigint, trading_days bigint, last_date date, last_close double")


@dataclass(frozen=True)
class PriceStreamPaths:
    """Folders of one streaming ingest: curated table, quarantine, state tables
    and the stream's own checkpoint."""

    root: str

    @property
    def curated(self) -> str:
        return f"{self.root}/curated_prices"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def snapshot(self) -> str:
        return f"{self.root}/latest_snapshot"

    @property
    def monthly(self) -> str:
        return f"{self.root}/monthly_stats"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def price_feed(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming read of delivery files in arrival order under the raw schema."""
    return (spark.readStream.schema(DAILY_PRICES)
                 .option("maxFilesPerTrigger", max_files_per_trigger)
                 .parquet(landing))


def update_snapshot(old: DataFrame, touched: DataFrame) -> DataFrame:
    """New snapshot rows: per security the two latest of its previous two dates
    and its touched (post-merge) rows, the touched value winning on equal dates.

    Only the two latest touched rows of a security can be among them, and tasks leave out
    the others before anything is shuffled."""
    newest = Window.partitionBy("security_id").orderBy(F.desc("trade_date"))
    touched = touched.select("security_id", "trade_date", "close", F.row_number().over(newest).alias("_k")).filter("_k <= 2")
    touched_ids = touched.select("security_id").distinct()
    before = old.join(touched_ids, on="security_id", how="left_semi").select("security_id", F.inline(F.array(
        F.struct(F.col("latest_date").alias("d"), F.col("close").alias("close"), F.lit(1).alias("_p")),
        F.struct(F.col("prev_date").alias("d"), F.col("prev_close").alias("close"), F.lit(1).alias("_p")))))
    cand = (touched.select("security_id", F.col("trade_date").alias("d"), "close", F.lit(0).alias("_p"))
            .unionByName(before.filter(F.col("d").isNotNull())))
    per_day = cand.withColumn("_r", F.row_number().over(Window.partitionBy("security_id", "d").orderBy("_p")))
    per_day = per_day.filter(F.col("_r") == 1)
    top = per_day.withColumn("_k", F.row_number().over(Window.partitionBy("security_id").orderBy(F.col("d").desc())))
    top = top.filter(F.col("_k") <= 2)
    snap = top.groupBy("security_id").agg(
        F.max(F.when(F.col("_k") == 1, F.col("d"))).alias("latest_date"),
        F.max(F.when(F.col("_k") == 1, F.col("close"))).alias("close"),
        F.max(F.when(F.col("_k") == 2, F.col("d"))).alias("prev_date"),
        F.max(F.when(F.col("_k") == 2, F.col("close"))).alias("prev_close"))
    snap = snap.withColumn("change_pct", pct_change(F.col("close"), F.col("prev_close")))
    untouched = old.join(touched_ids, on="security_id", how="left_anti")
    return untouched.select(*SNAPSHOT_COLUMNS).unionByName(snap.select(*SNAPSHOT_COLUMNS))


def update_monthly(curated: DataFrame, old: DataFrame, touched: DataFrame) -> DataFrame:
    """Monthly statistics with the months affected by ``touched`` recomputed from the
    partitioned curated table.

    The state carries each month's last row (``last_date``, ``last_close``) so
    the return of a month's first row can be computed without reading older
    months.  The months to renew travel to the prices by security, as the window of
    returns needs them, so prices are shuffled once."""
    touched_months = touched.select("security_id", F.date_format("trade_date", "yyyyMM").alias("year_month"),
                                    F.lit(True).alias("_touched")).distinct()
    w = Window.partitionBy("security_id").orderBy("year_month")
    months = (old.join(touched_months, on=["security_id", "year_month"], how="full")
                 .withColumn("_renew", F.coalesce("_touched", F.lag("_touched").over(w), F.lit(False)))
                 .withColumn("_close_before", F.when(~F.lag("_renew").over(w), F.lag("last_close").over(w))))
    renewed = months.filter("_renew")
    kept = months.filter("not _renew")
    calendar = renewed.select(F.col("year_month").alias(PARTITION)).distinct()
    of_security = renewed.groupBy("security_id").agg(F.collect_list(F.struct("year_month", "_close_before")).alias("_months"))
    own_month = F.filter("_months", lambda m: m["year_month"] == F.col(PARTITION))
    fresh = (curated.join(F.broadcast(calendar), on=PARTITION, how="left_semi")
                    .select("security_id", PARTITION, "trade_date", "close", "volume")
                    .join(of_security, on="security_id")
                    .select("security_id", F.col(PARTITION).alias("year_month"), "trade_date", "close", "volume", F.get(own_month, F.lit(0)).alias("_month"))
                    .filter("_month IS NOT NULL")
                    .select("security_id", "year_month", "trade_date", "close", "volume", "_month._close_before"))
    by_date = Window.partitionBy("security_id").orderBy("trade_date")
    same_month = F.lag("year_month").over(by_date) == F.col("year_month")
    close_before = F.when(same_month | F.col("_close_before").isNull(), F.lag("close").over(by_date)).otherwise(F.col("_close_before"))
    rets = fresh.withColumn("_previous", close_before).withColumn("daily_return", pct_change(F.col("close"), F.col("_previous")))
    stats = rets.groupBy("security_id", "year_month").agg(
        F.avg("close").alias("avg_close"), F.avg("daily_return").alias("avg_daily_return"),
        F.stddev_samp("daily_return").alias("volatility"), F.min("close").alias("min_close"),
        F.max("close").alias("max_close"), F.sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("trading_days"),
        F.max(F.struct("trade_date", "close")).alias("_last"))
    stats = stats.select(*MONTHLY_COLUMNS, F.col("_last.trade_date").alias("last_date"),
                         F.col("_last.close").alias("last_close"))
    return kept.select(*stats.columns).unionByName(stats)


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: PriceStreamPaths) -> None:
    """Apply one micro-batch to the curated table and the state tables."""
    valid, quarantine = validate_prices(batch)
    (quarantine.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
               .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(paths.quarantine))
    if not exists(spark, paths.curated):
        empty = spark.createDataFrame([], DAILY_PRICES).withColumn(PARTITION, F.lit("").cast("string"))
        empty.write.mode("overwrite").partitionBy(PARTITION).parquet(paths.curated)
    touched, staging = merge_into_curated(spark, paths.curated, valid, any_order=True)
    snapshot = update_snapshot(state_before(spark, paths.snapshot, batch_id, SNAPSHOT_STATE), touched)
    snapshot.write.mode("overwrite").parquet(slot(paths.snapshot, batch_id))
    monthly = update_monthly(read_partitioned(spark, paths.curated),
                             state_before(spark, paths.monthly, batch_id, MONTHLY_STATE), touched)
    monthly.write.mode("overwrite").parquet(slot(paths.monthly, batch_id))
    remove_own_folder(spark, staging)


def start_price_stream(spark: SparkSession, landing: str, paths: PriceStreamPaths,
                       max_files_per_trigger: int = 1) -> StreamingQuery:
    """Process every delivery file available now, batch by batch, and stop.  Run
    it again after new files land; it resumes from the checkpoint."""
    feed = price_feed(spark, landing, max_files_per_trigger)
    return (feed.writeStream
                .foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, paths))
                .option("checkpointLocation", paths.checkpoint)
                .trigger(availableNow=True)
                .start())


def curated_table(spark: SparkSession, paths: PriceStreamPaths) -> DataFrame:
    return read_partitioned_prices(spark, paths.curated)


def snapshot_table(spark: SparkSession, paths: PriceStreamPaths) -> DataFrame:
    return committed_state(spark, paths.checkpoint, paths.snapshot).select(*SNAPSHOT_COLUMNS)


def monthly_table(spark: SparkSession, paths: PriceStreamPaths) -> DataFrame:
    return committed_state(spark, paths.checkpoint, paths.monthly).select(*MONTHLY_COLUMNS)
