"""Streams over small feeds made up for the test: the split into batches doesn't matter."""

import random
from datetime import date, datetime

import pytest

from policylens.operators.curate import PRICE_COLUMNS, curate_prices
from policylens.plans.prices import monthly_stats
from policylens.sources.schemas import DAILY_PRICES
from policylens.streaming.late_prices import LatePricePaths, alert_table, process_batch as alert_batch
from policylens.streaming.prices import MONTHLY_COLUMNS, PriceStreamPaths, curated_table, process_batch
from policylens.streaming.state import slot


def row(security, day, close, received, volume=1):
    return (security, date(2024, 1, day), 1.0, 1.0, 1.0, close, volume, "AAAA", datetime(2024, 1, *received))


FEED = [row(1, 2, 10.0, (2, 22)), row(1, 2, 12.0, (2, 22)), row(1, 2, 11.0, (2, 22)), row(2, 2, 5.0, (2, 22), None), row(2, 2, 5.0, (2, 22), 7),
        row(1, 3, None, (3, 22)), row(2, 3, 5.5, (3, 22)), row(2, 3, 5.5, (3, 22)), row(3, 2, 7.0, (4, 9)), row(1, 3, 10.5, (4, 23)), row(2, 4, 6.0, (5, 0))]


def batches(spark, cuts):
    bounds = [0, *cuts, len(FEED)]
    return [spark.createDataFrame(FEED[a:b], DAILY_PRICES) for a, b in zip(bounds, bounds[1:])]


@pytest.mark.parametrize("cuts", [[], [1, 2, 4], [4, 7]])
def test_rows_received_together_may_come_in_different_batches(spark, tmp_path, cuts):
    paths = PriceStreamPaths(str(tmp_path / "out"))
    for n, batch in enumerate(batches(spark, cuts)):
        process_batch(spark, batch, n, paths)
    want = curate_prices(spark.createDataFrame(FEED, DAILY_PRICES))[0]
    assert sorted(map(str, curated_table(spark, paths).select(PRICE_COLUMNS).collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("seed", range(3))
def test_alerts_do_not_depend_on_batches_or_replays(spark, tmp_path, seed):
    pick = random.Random(seed)
    listings = [(1, "AAAA", date(2020, 1, 1), None), (2, "BBBB", date(2020, 1, 1), date(2024, 1, 3)), (3, "CCCC", date(2024, 1, 2), None), (4, "DDDD", date(2024, 1, 3), None)]
    securities = spark.createDataFrame(listings, "security_id long, mic string, listed_on date, delisted_on date")
    paths = LatePricePaths(str(tmp_path / "out"))
    for n, batch in enumerate(batches(spark, sorted(pick.sample(range(1, len(FEED)), seed + 1)))):
        for _ in range(1 + pick.randrange(2)):  # a stopped batch is run again
            alert_batch(spark, batch, n, paths, securities)
    got = sorted((r.security_id, r.trade_date.day, r.mic, r.arrived_at and r.arrived_at.day, r.hours_late) for r in alert_table(spark, paths).collect())
    # The 4th is no trading day: its only price came at the deadline.
    assert got == [(1, 3, "AAAA", 4, 23.0), (3, 2, "CCCC", 4, 33.0), (3, 3, "CCCC", None, None), (4, 3, "DDDD", None, None)]


def test_months_and_latest_rows_equal_those_of_the_whole_feed(spark, tmp_path):
    pick = random.Random(8)
    feed = [(s, date(2024, m, d), 1.0, 1.0, 1.0, round(pick.uniform(5, 20), 2), pick.randrange(99), "AAAA", datetime(2024, 9, pick.randrange(1, 28)))
            for s in range(4) for m in (1, 2, 4, 5, 7) for d in range(1, 29, 3) for _ in range(2) if pick.random() < 0.4]
    pick.shuffle(feed)
    paths = PriceStreamPaths(str(tmp_path / "out"))
    for n in range(4):
        process_batch(spark, spark.createDataFrame(feed[n::4], DAILY_PRICES), n, paths)
    spark.createDataFrame(feed, DAILY_PRICES).write.parquet(str(tmp_path / "daily_prices.parquet"))

    def rows(table):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in table.collect())

    assert rows(spark.read.parquet(slot(paths.monthly, 3)).select(MONTHLY_COLUMNS)) == rows(monthly_stats(spark, str(tmp_path)).select(MONTHLY_COLUMNS))
    latest = {}
    for r in sorted(curated_table(spark, paths).collect(), key=lambda r: r.trade_date):
        latest[r.security_id] = [*latest.get(r.security_id, []), (r.trade_date, r.close)][-2:]
    found = {r.security_id: [(r.prev_date, r.prev_close), (r.latest_date, r.close)] for r in spark.read.parquet(slot(paths.snapshot, 3)).collect()}
    assert found == latest
