"""Single-series study jobs against equivalent SQL in DuckDB."""

import pytest

from policylens.plans import study
from tests.conftest import assert_frames_match

CASES = [
    (study.merged_analysis_index, study.MERGED_ANALYSIS_INDEX_SQL, ["obs_date"]),
    (study.event_impact_month_start, study.EVENT_IMPACT_MONTH_START_SQL, ["obs_date"]),
    (study.event_impact_same_day, study.EVENT_IMPACT_SAME_DAY_SQL, ["obs_date"]),
    (study.event_impact_day_band, study.EVENT_IMPACT_DAY_BAND_SQL, ["obs_date"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_equivalent_sql(spark, small_dir, odd_dir, job, sql, key, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_frames_match(job(spark, data_dir), sql, data_dir, key)
