"""Plan rewrites checked against straightforward versions of the same job."""

import pytest
from pyspark.sql import functions as F

from policylens.operators.curate import curate_prices, validate_prices
from policylens.operators.timeseries import period_change
from policylens.plans import securities
from policylens.plans.inputs import curated_prices, ingested_rates, security_master
from policylens.plans.prices import security_monthly_stats
from policylens.plans.study import STAT_COLUMNS
from policylens.sources.tables import raw_table


def _same(got, want, key):
    g = got.toPandas().sort_values(key).reset_index(drop=True)
    w = want.toPandas().sort_values(key).reset_index(drop=True)
    assert list(g.columns) == list(w.columns)
    assert len(g) == len(w)
    for c in g.columns:
        assert ((g[c] == w[c]) | (g[c].isna() & w[c].isna())).all(), c


@pytest.mark.parametrize("which", ["small", "odd"])
def test_union_merge_equals_join_merge(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    monthly = security_monthly_stats(curated_prices(spark, d))
    master = security_master(spark, d)
    rates = ingested_rates(spark, d)
    present = monthly.select("security_id").distinct()
    series = present.join(master.select("security_id", "authority").filter(F.col("authority").isNotNull()),
                          "security_id")
    joined = series.join(rates, "authority").join(
        monthly.select("security_id", "year_month", *STAT_COLUMNS), ["security_id", "year_month"], "left")
    want = period_change(joined, ["security_id"], "obs_date", "avg_close").select(
        *securities.MERGED_BY_SECURITY_COLUMNS)
    _same(securities.merged_analysis_by_security(spark, d), want, ["security_id", "obs_date"])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_window_choice_equals_struct_max(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    valid, _ = validate_prices(raw_table(spark, d, "daily_prices"))
    best = valid.groupBy("security_id", "trade_date").agg(
        F.max(F.struct("received_at", "close", "volume", "open", "high", "low", "mic")).alias("b"))
    want = best.select("security_id", "trade_date", "b.open", "b.high", "b.low", "b.close", "b.volume", "b.mic",
                       "b.received_at")
    _same(curated_prices(spark, d), want, ["security_id", "trade_date"])


def test_results_do_not_depend_on_row_order(spark, small_dir):
    raw = raw_table(spark, small_dir, "daily_prices")
    shuffled = raw.orderBy(F.rand(7)).repartition(5)
    a = curate_prices(raw)[0]
    b = curate_prices(shuffled)[0]
    _same(a, b, ["security_id", "trade_date"])
