"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from policylens.plans import market_model, prices, securities, study, study_stats
from policylens.plans.ingest import PARTITION, merge_deliveries
from policylens.sources.tables import raw_table
from policylens.streaming import prices as price_stream


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    study.event_impact_month_start, study.event_impact_day_band, securities.event_impact_by_security,
    securities.event_impact_band_by_security, study_stats.rally_duration,
])
def test_horizon_joins_are_equi_joins(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize("job", [
    prices.daily_returns, prices.monthly_stats, prices.moving_average_30, prices.trend_cycle_7,
    prices.return_midranks, prices.rolling_volatility, securities.build_merged_by_security,
    securities.correlation_by_security, securities.ols_by_security, study.study_merged,
])
def test_no_single_partition_and_no_python(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "SinglePartition" not in text
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_curation_and_returns_share_one_price_exchange(spark, small_dir):
    text = plan_text(prices.monthly_stats(spark, small_dir))
    assert text.count("Exchange hashpartitioning(security_id") == 1
    assert "SortAggregate" not in text


def test_study_filters_reach_the_scan(spark, small_dir):
    df = study.study_merged(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(authority,ALDR)" in text
    assert "EqualTo(index_id,900101)" in text


def test_by_security_merge_adds_no_exchange_above_the_union(spark, small_dir):
    text = plan_text(securities.build_merged_by_security(spark, small_dir))
    top = text.split("Union")[0]
    assert "Exchange" not in top


def test_daily_grid_plans_no_join(spark, small_dir):
    text = plan_text(prices.trend_cycle_7(spark, small_dir))
    assert "Join" not in text


@pytest.mark.parametrize("job", [
    securities.event_impact_by_security, securities.event_impact_band_by_security, securities.post_cut_volatility,
])
def test_impact_by_security_scans_prices_once(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert text.count("daily_prices.parquet") == 1
    assert "Exchange" not in text.split("Union")[0]


def test_day_band_expands_to_months_not_days(spark, small_dir):
    text = study.event_impact_day_band(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "INTERVAL '1' MONTH" in text or "1 months" in text


def test_merged_deliveries_are_shuffled_once_into_their_stored_order(spark, small_dir):
    raw = raw_table(spark, small_dir, "daily_prices")
    text = plan_text(merge_deliveries(raw, raw, any_order=True))
    assert text.count("Exchange ") == text.count("Exchange rangepartitioning(trade_month") == 1


def test_only_the_newest_rows_reach_the_snapshots_shuffles(spark, small_dir):
    old = spark.createDataFrame([], price_stream.SNAPSHOT_STATE)
    text = plan_text(price_stream.update_snapshot(old, raw_table(spark, small_dir, "daily_prices")))
    assert re.search(r"WindowGroupLimit \[security_id#\d+L?\], \[trade_date#\d+ DESC NULLS LAST\], row_number\(\), 2, Partial", text)


def test_renewed_months_are_not_merged_with_other_rows_before_their_returns(spark, small_dir):
    raw = raw_table(spark, small_dir, "daily_prices")
    curated = raw.selectExpr("*", f"date_format(trade_date, 'yyyyMM') AS {PARTITION}")
    old = spark.read.schema(price_stream.MONTHLY_STATE).parquet(f"{small_dir}/daily_prices.parquet")
    assert plan_text(price_stream.update_monthly(curated, old, raw)).count("Union") == 1


def test_prices_are_not_sorted_with_all_events_of_their_series(spark, small_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        query = market_model.abnormal_volume(spark, small_dir)._jdf.queryExecution()
        text = spark.sparkContext._jvm.PythonSQLUtils.explainString(query, "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    sorted_columns = re.findall(r"\) Sort\nInput \[\d+\]: (.*)", text)
    assert sorted_columns and not any("volume#" in columns and re.search(r"\bevents#", columns) for columns in sorted_columns)
