"""The study from CSV inputs."""

import csv
import glob

from policylens.config import local_path, table_path
from policylens.plans import study, study_runs
from policylens.sources.tables import raw_table


def written(df, path):
    with open(path, "w", newline="") as f:
        rows = csv.writer(f)
        rows.writerow(df.columns)
        rows.writerows(df.collect())
    return str(path)


def test_csv_and_tables_give_the_same_rows(spark, small_dir, tmp_path):
    rates = written(raw_table(spark, small_dir, "policy_rates"), tmp_path / "rates.csv")
    levels = written(raw_table(spark, small_dir, "index_levels"), tmp_path / "levels.csv")
    with open(rates, "a") as f:  # made-up records that do not fit the schema
        f.write("ALDR,2031-01-01,high,0.0,Hold,0\nALDR,2031-02-01,1.0\nALDR,2031-03-01,1.0,0.0,Hold,0,more\n")
    got = sorted(study_runs.study_from_csv(spark, rates, levels).collect())
    want = sorted(study.study_merged(spark, small_dir).select(*study.MERGED_COLUMNS).collect())
    assert [r.obs_date for r in got] == [r.obs_date for r in want]
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            assert x == y or abs(x - y) < 1e-9
    assert spark.read.parquet(table_path(spark, "policy_rates_csv_quarantine")).count() == 3
    dates = []
    for part in sorted(glob.glob(local_path(table_path(spark, "study_from_csv_csv/merged_analysis")) + "/part-*")):
        with open(part) as f:
            dates += [r["obs_date"] for r in csv.DictReader(f)]
    assert dates == sorted(r.obs_date.isoformat() for r in want)
