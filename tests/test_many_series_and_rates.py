"""Many-series jobs and rate reports against equivalent SQL in DuckDB."""

import pytest

from policylens.plans import rates, securities
from tests.conftest import assert_frames_match

SEC = ["security_id", "obs_date"]
CASES = [
    (securities.merged_analysis_by_security, securities.MERGED_ANALYSIS_BY_SECURITY_SQL, SEC),
    (securities.event_impact_by_security, securities.EVENT_IMPACT_BY_SECURITY_SQL, SEC),
    (securities.event_impact_band_by_security, securities.EVENT_IMPACT_BAND_BY_SECURITY_SQL, SEC),
    (securities.post_cut_volatility, securities.POST_CUT_VOLATILITY_SQL, SEC),
    (securities.security_rate_sensitivity, securities.SECURITY_RATE_SENSITIVITY_SQL, ["security_id"]),
    (securities.sector_monthly_stats, securities.SECTOR_MONTHLY_STATS_SQL, ["sector", "year_month"]),
    (securities.cross_authority_cut_impact, securities.CROSS_AUTHORITY_CUT_IMPACT_SQL,
     ["authority", "horizon_months"]),
    (securities.prices_enriched, securities.PRICES_ENRICHED_SQL, ["security_id", "trade_date"]),
    (securities.benchmark_paired_returns, securities.BENCHMARK_PAIRED_RETURNS_SQL, ["security_id", "trade_date"]),
    (securities.total_return, securities.TOTAL_RETURN_SQL, ["kind", "series_id"]),
    (rates.classify_rate_changes, rates.CLASSIFY_RATE_CHANGES_SQL, ["authority", "obs_date"]),
    (rates.months_between_cuts, rates.MONTHS_BETWEEN_CUTS_SQL, ["authority", "obs_date"]),
    (rates.change_type_frequency, rates.CHANGE_TYPE_FREQUENCY_SQL, ["authority", "change_type"]),
    (rates.latest_snapshot, rates.LATEST_SNAPSHOT_SQL, ["authority"]),
    (rates.cumulative_cut, rates.CUMULATIVE_CUT_SQL, ["authority"]),
    (rates.quarterly_sample, rates.QUARTERLY_SAMPLE_SQL, ["authority", "quarter_start"]),
    (rates.monthly_events, rates.MONTHLY_EVENTS_SQL, ["authority", "year_month"]),
    (rates.annotated_series, rates.ANNOTATED_SERIES_SQL, ["level_date"]),
    (rates.input_row_counts, rates.INPUT_ROW_COUNTS_SQL, ["item"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_equivalent_sql(spark, small_dir, odd_dir, job, sql, key, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_frames_match(job(spark, data_dir), sql, data_dir, key)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_class_medians(spark, small_dir, odd_dir, which):
    """Exact counts and means; the median is a stored return whose rank is within
    n/100 of the middle."""
    import math

    data_dir = small_dir if which == "small" else odd_dir
    got = securities.approx_class_medians(spark, data_dir)
    assert_frames_match(got.drop("median_3m"), securities.APPROX_CLASS_MEDIANS_COUNTS_SQL, data_dir,
                        ["authority", "significant_cut"])
    returns = securities.event_impact_by_security(spark, data_dir).filter("return_3m IS NOT NULL").toPandas()
    for row in got.collect():
        values = sorted(returns[(returns.authority == row.authority)
                                & (returns.significant_cut == row.significant_cut)].return_3m)
        n = len(values)
        positions = [i + 1 for i, v in enumerate(values) if v == row.median_3m]
        assert positions, "median must be one of the returns"
        target = math.ceil(n / 2)
        assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("which", ["small", "odd"])
def test_added_jobs_match_equivalent_sql(spark, small_dir, odd_dir, which):
    from policylens.plans import market_model

    data_dir = small_dir if which == "small" else odd_dir
    assert_frames_match(securities.sector_event_impact(spark, data_dir), securities.SECTOR_EVENT_IMPACT_SQL, data_dir,
                        ["sector", "horizon_months"])
    assert_frames_match(market_model.rolling_beta(spark, data_dir), market_model.ROLLING_BETA_SQL, data_dir,
                        ["security_id", "trade_date"], rel=1e-6, abs_=1e-7)
    assert_frames_match(market_model.abnormal_returns(spark, data_dir), market_model.ABNORMAL_RETURNS_SQL, data_dir,
                        ["security_id", "obs_date"], rel=1e-6, abs_=1e-7)
