"""Panel regression, robust slopes and stored quantiles against plain versions."""

import math

import numpy as np
import pytest

from policylens.operators.summaries_by_month import store_summaries, stored_summaries, summarise, trailing_quantiles
from policylens.plans.prices import daily_returns, monthly_stats
from policylens.plans.securities import build_merged_by_security


def month_number(text):
    return int(text[:4]) * 12 + int(text[4:]) - 1


def loss(y, x, a, b, scale):
    u = np.abs(y - a - b * x) / scale
    return np.where(u <= 1.345, u * u / 2, 1.345 * u - 1.345 ** 2 / 2).sum()


def check_robust(row, x, y):
    slope, level = np.polyfit(x, y, 1)
    scale = 1.4826 * np.median(np.abs(y - level - slope * x))
    assert (row.n, row.plain_estimate, row.scale) == (len(x), pytest.approx(slope), pytest.approx(scale))
    # Reweighting many times, as a slow but sure way to the least loss.
    a, b = level, slope
    for _ in range(3000):
        u = np.abs(y - a - b * x) / scale
        b, a = np.polyfit(x, y, 1, w=np.sqrt(np.where(u <= 1.345, 1, 1.345 / np.maximum(u, 1e-9))))
    assert row.estimate == pytest.approx(b, rel=1e-5, abs=1e-7) and row.outlying_share == pytest.approx((np.abs(y - a - b * x) / scale > 1.345).mean(), abs=1e-9)


def test_changed_months_are_the_only_ones_summarised_again(spark, tmp_path):
    path, columns = str(tmp_path / "summaries"), "g string, year_month string, v double"
    store_summaries(summarise(spark.createDataFrame([("a", "202401", 1.0), ("a", "202402", 2.0), (None, "202402", 9.0)], columns), "g", "v"), path)
    store_summaries(summarise(spark.createDataFrame([("a", "202402", 5.0), ("a", "202402", 7.0), ("a", "202404", None)], columns), "g", "v"), path)
    found = trailing_quantiles(stored_summaries(spark, path, "g"), "g", 2, {"low": 0.01, "high": 0.99})
    assert sorted(map(tuple, found.collect())) == [("a", "202401", 1, 1.0, 1.0), ("a", "202402", 3, 1.0, 7.0)]
