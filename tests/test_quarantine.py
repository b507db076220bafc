"""Every raw row ends up either in the clean table or in quarantine."""

import pytest
from pyspark.sql import functions as F

from policylens.functions.dates import parse_date
from policylens.operators.curate import clean_index_levels, clean_policy_rates, curate_prices
from policylens.sources.tables import raw_table


@pytest.mark.parametrize("which", ["small", "odd"])
def test_policy_rate_rows_are_kept_or_quarantined(spark, small_dir, odd_dir, which):
    raw = raw_table(spark, small_dir if which == "small" else odd_dir, "policy_rates")
    clean, quarantine = clean_policy_rates(raw)
    keys = raw.select("authority", parse_date("obs_date").alias("d"))
    clean_keys = clean.select("authority", F.col("obs_date").alias("d"))
    bad = quarantine.select("authority", parse_date("obs_date").alias("d"))
    assert clean.groupBy("authority", "obs_date").count().filter("count > 1").count() == 0
    assert clean_keys.join(bad.filter("d IS NOT NULL"), ["authority", "d"]).count() == 0
    covered = clean_keys.unionByName(bad).distinct()
    assert keys.distinct().join(covered, ["authority", "d"], "left_anti").filter("d IS NOT NULL").count() == 0
    assert raw.filter(parse_date("obs_date").isNull()).count() == quarantine.filter(
        F.col("reason").startswith("obs_date")).count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_index_rows_are_kept_or_quarantined(spark, small_dir, odd_dir, which):
    raw = raw_table(spark, small_dir if which == "small" else odd_dir, "index_levels")
    clean, quarantine = clean_index_levels(raw)
    key = ["index_id", "level_date"]
    # A key may keep a valid row while another row of it is rejected on its own
    # (a missing close, say); only conflicts reject the key as a whole.
    conflicts = quarantine.filter(F.col("reason").startswith("conflicting")).select(*key)
    assert clean.join(conflicts, key).count() == 0
    covered = clean.select(*key).unionByName(quarantine.select(*key)).distinct()
    assert raw.select(*key).distinct().join(covered, key, "left_anti").count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_price_rows_are_kept_or_quarantined(spark, small_dir, odd_dir, which):
    raw = raw_table(spark, small_dir if which == "small" else odd_dir, "daily_prices")
    clean, quarantine = curate_prices(raw)
    key = ["security_id", "trade_date"]
    valid = raw.count() - quarantine.count()
    assert valid >= clean.count()
    assert clean.groupBy(*key).count().filter("count > 1").count() == 0
    assert raw.select(*key).distinct().join(clean.select(*key).unionByName(quarantine.select(*key)).distinct(),
                                            key, "left_anti").filter("trade_date IS NOT NULL").count() == 0
