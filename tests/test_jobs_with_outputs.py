"""Jobs that write tables, checked through the rows they return."""

import pytest

from policylens.plans import exports, ingest, study_runs
from tests.conftest import assert_frames_match

CASES = [
    (ingest.upsert_daily_prices, ingest.UPSERT_DAILY_PRICES_SQL, ["security_id", "trade_date"]),
    (study_runs.rate_cut_study, study_runs.RATE_CUT_STUDY_SQL, ["obs_date"]),
    (study_runs.rate_cut_study_band, study_runs.RATE_CUT_STUDY_BAND_SQL, ["obs_date"]),
    (exports.export_study_csv, exports.EXPORT_STUDY_CSV_SQL, ["output"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, odd_dir, job, sql, key):
    assert_frames_match(job(spark, odd_dir), sql, odd_dir, key)


def test_csv_round_trip(spark, small_dir):
    from policylens.config import table_path
    from policylens.plans import study

    exports.export_study_csv(spark, small_dir)
    back = spark.read.option("header", True).csv(table_path(spark, "study_csv") + "/cut_impact_analysis")
    want = study.event_impact_month_start(spark, small_dir)
    assert back.columns == want.columns
    got = sorted((r.obs_date, r.return_1m or "") for r in back.collect())
    exp = sorted((r.obs_date.isoformat(), "" if r.return_1m is None else repr(r.return_1m)) for r in want.collect())
    assert [g[0] for g in got] == [e[0] for e in exp]
    for (_, a), (_, b) in zip(got, exp):
        assert (a == "" and b == "") or abs(float(a) - float(b)) < 1e-9


def test_json_and_csv_sinks_round_trip(spark, tmp_path):
    import datetime as dt

    from policylens.sources.sinks import csv_sink, json_sink

    rows = [(1, dt.date(2020, 3, 1), True, 1.25, "a"), (2, None, None, None, None), (3, dt.date(2021, 12, 31), False,
                                                                                     -0.5, "")]
    df = spark.createDataFrame(rows, "id int, d date, b boolean, x double, s string")
    for sink, fmt in ((json_sink, "json"), (csv_sink, "csv")):
        path = str(tmp_path / fmt)
        assert sink(df, path) == 3
        assert sink(df.limit(1), path) == 1  # replaced, not appended
        sink(df, path)
        reader = spark.read.option("header", True) if fmt == "csv" else spark.read
        back = {r.id if fmt == "json" else int(r.id): r for r in reader.format(fmt).load(path).collect()}
        assert back[1].d == "2020-03-01" and str(back[1].b).lower() == "true"
        assert back[2].d is None and back[2].x is None
        assert float(back[3].x) == -0.5
