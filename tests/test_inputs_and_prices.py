"""Curated inputs and per-security price jobs against equivalent SQL in DuckDB."""

import pytest

from policylens.plans import ingest, prices
from policylens.plans.inputs import (
    CLEAN_INDEX_SQL,
    CURATED_PRICES_SQL,
    INGESTED_RATES_SQL,
    SECURITY_MASTER_SQL,
)
from tests.conftest import assert_frames_match

CASES = [
    (ingest.ingest_daily_prices, CURATED_PRICES_SQL, ["security_id", "trade_date"]),
    (ingest.ingest_index_levels, CLEAN_INDEX_SQL, ["index_id", "level_date"]),
    (ingest.ingest_policy_rates, INGESTED_RATES_SQL, ["authority", "obs_date"]),
    (ingest.ingest_securities, SECURITY_MASTER_SQL, ["security_id"]),
    (prices.daily_returns, prices.DAILY_RETURNS_SQL, ["security_id", "trade_date"]),
    (prices.monthly_stats, prices.MONTHLY_STATS_SQL, ["security_id", "year_month"]),
    (prices.fill_missing_volume, prices.FILL_MISSING_VOLUME_SQL, ["security_id", "trade_date"]),
    (prices.moving_average_30, prices.MOVING_AVERAGE_30_SQL, ["security_id", "trade_date"]),
    (prices.running_volume, prices.RUNNING_VOLUME_SQL, ["security_id", "trade_date"]),
    (prices.next_close, prices.NEXT_CLOSE_SQL, ["security_id", "trade_date"]),
    (prices.daily_grid, prices.DAILY_GRID_SQL, ["security_id", "grid_date"]),
    (prices.trend_cycle_7, prices.TREND_CYCLE_7_SQL, ["security_id", "grid_date"]),
    (prices.return_midranks, prices.RETURN_MIDRANKS_SQL, ["security_id", "trade_date"]),
    (prices.rolling_volatility, prices.ROLLING_VOLATILITY_SQL, ["security_id", "trade_date"]),
    (prices.venue_monthly_volume, prices.VENUE_MONTHLY_VOLUME_SQL, ["mic", "year_month"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_equivalent_sql(spark, small_dir, odd_dir, job, sql, key, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_frames_match(job(spark, data_dir), sql, data_dir, key)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_return_quantiles_rank_tolerance(spark, small_dir, odd_dir, which):
    import math

    data_dir = small_dir if which == "small" else odd_dir
    got = {r.security_id: r for r in prices.approx_return_quantiles(spark, data_dir).collect()}
    rets = prices.daily_returns(spark, data_dir).filter("daily_return IS NOT NULL").toPandas()
    assert set(got) == set(rets.security_id)
    for sid, group in rets.groupby("security_id"):
        values = sorted(group.daily_return)
        n = len(values)
        row = got[sid]
        assert row.n == n
        for p, q in ((0.05, row.q05), (0.5, row.q50), (0.95, row.q95)):
            positions = [i + 1 for i, v in enumerate(values) if v == q]
            assert positions
            assert min(abs(pos - math.ceil(p * n)) for pos in positions) <= 0.01 * n + 1e-9
