"""Stored tables: where they lie, and what an interrupted merge leaves behind."""

import datetime

from pyspark.sql import functions as F

from policylens.config import checkpoint_root, table_path
from policylens.functions.numeric import format_fixed
from policylens.operators.curate import combine_deliveries, latest_delivery, validate_prices
from policylens.operators.timeseries import rank_within
from policylens.plans import ingest, prices, securities, study
from policylens.plans.inputs import STORED_PRICES
from policylens.sources.tables import raw_table

ROW = "security_id long, trade_date date, open double, high double, low double, close double, volume long, mic string, received_at timestamp"


def price(security, month, close, received):
    return (security, datetime.date(2024, month, 3), None, None, None, close, 5, "X", datetime.datetime(2024, received, 4))


def test_a_merge_that_stopped_while_replacing_a_month_is_finished(spark, tmp_path):
    target = str(tmp_path / "prices")
    ingest.write_partitioned_prices(spark.createDataFrame([price(1, 1, 10.0, 1), price(2, 1, 20.0, 1), price(1, 2, 11.0, 2)], ROW), target)
    _, staging = ingest.merge_into_curated(spark, target, spark.createDataFrame([price(1, 1, 10.5, 5)], ROW))
    # The state after a crash: the old month is gone and the new one is not in place.
    (tmp_path / "prices" / "trade_month=202401").rename(tmp_path / "lost")
    (tmp_path / "prices.merges" / "policylens-scratch" / staging.rsplit("/", 1)[1] / "_APPLIED").rename(tmp_path / "mark")
    spark.catalog.refreshByPath(target)
    ingest.merge_into_curated(spark, target, spark.createDataFrame([price(3, 2, 30.0, 6)], ROW))
    rows = {(r.security_id, r.trade_date.month): r.close for r in ingest.read_partitioned_prices(spark, target).collect()}
    assert rows == {(1, 1): 10.5, (2, 1): 20.0, (1, 2): 11.0, (3, 2): 30.0}


def test_ranks_of_many_values_match_a_sort(spark):
    df = spark.range(200_000).select("id", (F.col("id") % 3).alias("g"), F.pmod(F.xxhash64("id"), F.lit(10**9)).cast("double").alias("v"))
    got = rank_within(df, ["g"], "v", partitions=4).toPandas()
    assert (got["rank"] == got.groupby("g").v.rank(method="min", ascending=False)).all()


def test_missing_numbers_have_no_text(spark):
    assert [r[0] for r in spark.createDataFrame([(None,), (4.0,)], "x double").select(format_fixed("x")).collect()] == [None, "4.00"]


def test_there_is_one_root_for_stored_tables(spark):
    assert checkpoint_root(spark) == checkpoint_root(spark)


def test_merged_tables_are_stored(spark, small_dir):
    for job, name in ((study.merged_analysis_index, "merged_analysis_index"), (securities.merged_analysis_by_security, "merged_analysis_by_security")):
        got = job(spark, small_dir)
        assert spark.read.parquet(table_path(spark, name)).count() == got.count() > 0


def test_deliveries_are_combined_before_the_shuffle(spark, odd_dir):
    valid, _ = validate_prices(raw_table(spark, odd_dir, "daily_prices"))
    copies = valid.unionByName(valid).unionByName(valid.withColumn("volume", F.lit(None).cast("long")))
    got, expected = combine_deliveries(copies), latest_delivery(copies)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0
    # From the top of the plan down: final grouping, exchange, grouping within each task.
    plan = got._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange hashpartitioning(security_id", 1)
    assert "max(" in above and "partial_max(" in below


def test_jobs_read_the_stored_prices_that_the_session_names(spark, small_dir):
    expected = prices.monthly_stats(spark, small_dir)
    ingest.ingest_daily_prices(spark, small_dir)
    spark.conf.set(STORED_PRICES, table_path(spark, "curated_prices"))
    try:
        got = prices.monthly_stats(spark, "a folder without deliveries")
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(security_id") == 1 and "received_at" not in plan
        compared = [c for c, kind in expected.dtypes if kind != "double"]
        assert got.count() == expected.count() > 0
        assert got.select(compared).exceptAll(expected.select(compared)).count() == 0
    finally:
        spark.conf.unset(STORED_PRICES)
