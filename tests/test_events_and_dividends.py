"""Volumes around cuts, dividend-adjusted prices and the feed audit against their equivalent SQL."""

import pytest

from policylens.plans import dividends, feed_audit, market_model
from tests.conftest import assert_frames_match

JOBS = [
    (market_model.abnormal_volume, market_model.ABNORMAL_VOLUME_SQL, ["security_id", "obs_date"]),
    (dividends.dividend_adjusted_prices, dividends.DIVIDEND_ADJUSTED_PRICES_SQL, ["security_id", "trade_date"]),
    (feed_audit.price_feed_audit, feed_audit.PRICE_FEED_AUDIT_SQL, ["mic", "year_month"]),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job, sql, key", JOBS, ids=lambda v: getattr(v, "__name__", ""))
def test_matches_sql(spark, small_dir, odd_dir, folder, job, sql, key):
    data_dir = small_dir if folder == "small" else odd_dir
    assert_frames_match(job(spark, data_dir), sql, data_dir, key)
