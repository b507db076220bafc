"""Study statistics and report figures against equivalent SQL in DuckDB."""

import pytest

from policylens.plans import study_stats as s
from tests.conftest import assert_frames_match

CASES = [
    (s.volatility_score, s.VOLATILITY_SCORE_SQL, ["obs_date"]),
    (s.cut_class_summary, s.CUT_CLASS_SUMMARY_SQL, ["significant_cut", "variable"]),
    (s.cut_event_summary, s.CUT_EVENT_SUMMARY_SQL, ["significant_cut"]),
    (s.cut_summary_cube, s.CUT_SUMMARY_CUBE_SQL, ["grouping", "change_type", "significant_cut"]),
    (s.mean_forward_return, s.MEAN_FORWARD_RETURN_SQL, ["n_1m"]),
    (s.impact_bars, s.IMPACT_BARS_SQL, ["obs_date", "horizon_months"]),
    (s.horizon_scorecard, s.HORIZON_SCORECARD_SQL, ["horizon_months"]),
    (s.regime_comparison, s.REGIME_COMPARISON_SQL, ["regime"]),
    (s.rally_duration, s.RALLY_DURATION_SQL, ["obs_date"]),
    (s.correlation_matrix, s.CORRELATION_MATRIX_SQL, ["row_var", "col_var"]),
    (s.trend_lines, s.TREND_LINES_SQL, ["y"]),
    (s.event_correlations, s.EVENT_CORRELATIONS_SQL, ["x"]),
    (s.formatted_impact_report, s.FORMATTED_IMPACT_REPORT_SQL, ["obs_date"]),
    (s.regression_features, s.REGRESSION_FEATURES_SQL, ["obs_date"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_equivalent_sql(spark, small_dir, odd_dir, job, sql, key, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_frames_match(job(spark, data_dir), sql, data_dir, key)
