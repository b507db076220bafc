"""Operators on small hand-built tables with answers worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from policylens.functions.distributions import studentized_range_quantile, t_two_sided_p
from policylens.functions.labels import classify_change
from policylens.functions.numeric import format_signed_pct
from policylens.functions.dates import display_date, parse_date
from policylens.operators.anova import anova_oneway, tukey_pairs
from policylens.operators.correlation import pearson_long, spearman_long
from policylens.operators.joins import forward_returns, horizon_levels
from policylens.operators.regression import ols_coefficients, ols_fit, ols_fit_stats, ols_predict
from policylens.operators.summary import class_summary
from policylens.operators.timeseries import daily_return, midrank, period_stats, trend_cycle, regularize


def d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def monthly_levels(spark):
    rows = [("A", d(f"2020-{m:02d}-01"), 100.0 + 10 * i) for i, m in enumerate(range(3, 11))]
    rows.append(("A", d("2020-03-15"), 100.0))
    return spark.createDataFrame(rows, "s string, obs_date date, level double")


@pytest.mark.parametrize("rule,expected", [
    ("month_start", {"2020-03-01": [10, 30, 60], "2020-03-15": [10, 30, 60], "2020-10-01": [None] * 3}),
    ("same_day", {"2020-03-01": [10, 30, 60], "2020-03-15": [None] * 3, "2020-10-01": [None] * 3}),
    ("day_band", {"2020-03-01": [10, 30, 60], "2020-03-15": [None, None, 65], "2020-10-01": [None] * 3}),
])
def test_horizon_rules(monthly_levels, rule, expected):
    events = monthly_levels.filter(F.col("obs_date").isin(d("2020-03-01"), d("2020-03-15"), d("2020-10-01")))
    events = events.withColumnRenamed("level", "base")
    out = forward_returns(horizon_levels(events, monthly_levels, ["s"], "obs_date", "level", rule=rule), "base")
    got = {r.obs_date.isoformat(): [r.return_1m, r.return_3m, r.return_6m] for r in out.collect()}
    for day, want in expected.items():
        for g, w in zip(got[day], want):
            assert (g is None and w is None) or math.isclose(g, w, abs_tol=1e-9), (day, got[day], want)


@pytest.mark.parametrize("first,returns,mean,vol", [
    ("null", [None, 10.0, -10.0], 0.0, 14.142136),
    ("zero", [0.0, 10.0, -10.0], 0.0, 10.0),
])
def test_first_return_modes(spark, first, returns, mean, vol):
    df = spark.createDataFrame([("A", d("2020-01-02"), 100.0), ("A", d("2020-01-03"), 110.0),
                                ("A", d("2020-01-06"), 99.0)], "s string, t date, close double")
    ret = daily_return(df, ["s"], "t", "close", first=first).orderBy("t")
    got = [r.daily_return for r in ret.collect()]
    for g, w in zip(got, returns):
        assert (g is None and w is None) or math.isclose(g, w, abs_tol=1e-9)
    stats = period_stats(ret.withColumn("volume", F.lit(1)), ["s"], "t").collect()[0]
    assert math.isclose(stats.avg_daily_return, mean, abs_tol=1e-9)
    assert math.isclose(stats.volatility, vol, abs_tol=1e-6)


def test_one_row_month_has_null_volatility_and_zero_base_gives_null(spark):
    df = spark.createDataFrame([("A", d("2020-01-31"), 0.0), ("A", d("2020-02-03"), 5.0)],
                               "s string, t date, close double")
    ret = daily_return(df, ["s"], "t", "close")
    stats = {r.year_month: r for r in period_stats(ret.withColumn("volume", F.lit(None).cast("bigint")),
                                                   ["s"], "t").collect()}
    assert stats["202002"].avg_daily_return is None  # previous close is 0
    assert stats["202001"].volatility is None and stats["202001"].total_volume is None


def test_class_boundaries(spark):
    values = [-0.30, -0.25, -0.01, 0.0, None, 0.25, 0.50]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c double")
    got = [r.k for r in df.select("i", classify_change("c").alias("k")).orderBy("i").collect()]
    assert got == ["Significant Cut", "Minor Cut", "Minor Cut", "Hold", "Hold", "Minor Hike", "Significant Hike"]


def test_cut_summary(spark):
    bp = [(1, -93), (1, -40), (1, -30), (1, -25), (1, -25), (0, -20), (0, -20), (0, -15), (0, -10), (0, -8)]
    df = spark.createDataFrame(bp, "significant_cut int, basis_points int")
    got = {r.significant_cut: r for r in class_summary(df, ["significant_cut"], ["basis_points"]).collect()}
    assert (got[1].n, got[1].mean, got[1].median) == (5, -42.6, -30.0)
    assert math.isclose(got[1].std, 28.832274, abs_tol=1e-6)
    assert (got[0].n, got[0].mean, got[0].median) == (5, -14.6, -15.0)
    assert math.isclose(got[0].std, 5.549775, abs_tol=1e-6)


@pytest.fixture(scope="module")
def xy(spark):
    return spark.createDataFrame([(1.0, 2.0, 100.0), (2.0, 4.0, 200.0), (3.0, 5.0, 300.0), (4.0, 4.0, 400.0),
                                  (5.0, 5.0, 500.0)], "x double, y double, x100 double")


def test_pearson_spearman_midranks(spark, xy):
    p = pearson_long(xy, [("x", "y")]).collect()[0]
    assert math.isclose(p.r, 0.774597, abs_tol=1e-6) and p.n == 5
    s = spearman_long(xy, [("x", "y")]).collect()[0]
    assert math.isclose(s.r, 0.737865, abs_tol=1e-6)
    ranks = midrank(xy.withColumn("k", F.lit(1)), ["k"], "y").orderBy("x").collect()
    assert [r.midrank for r in ranks] == [1.0, 2.5, 4.5, 2.5, 4.5]


def test_spearman_is_invariant_under_monotone_transforms(spark, xy):
    a = spearman_long(xy, [("x", "y")]).collect()[0].r
    b = spearman_long(xy.withColumn("y", F.exp("y")).withColumn("x", F.col("x") ** 3), [("x", "y")]).collect()[0].r
    assert math.isclose(a, b, abs_tol=1e-12)


def test_constant_column_gives_null_correlation(spark, xy):
    r = pearson_long(xy.withColumn("c", F.lit(3.0)), [("x", "c")]).collect()[0]
    assert r.r is None and r.p_value is None and r.n == 5


def test_regression_known_answer_and_collinearity(spark, xy):
    for xs in (["x"], ["x", "x100"]):
        fit = ols_fit(xy, "y", xs)
        coefs = {r.term: r for r in ols_coefficients(fit, xs).collect()}
        assert math.isclose(coefs["Intercept"].estimate, 2.2, abs_tol=1e-9)
        assert math.isclose(coefs["x"].estimate, 0.6, abs_tol=1e-9)
        assert math.isclose(coefs["x"].std_error, 0.282843, abs_tol=1e-6)
        stats = ols_fit_stats(xy, fit, "y", xs).collect()[0]
        assert math.isclose(stats.r_squared, 0.6, abs_tol=1e-9)
        assert math.isclose(stats.rmse, 0.692820, abs_tol=1e-6)
        assert math.isclose(stats.root_mse, 0.894427, abs_tol=1e-6)
        assert math.isclose(stats.f_value, 4.5, abs_tol=1e-9)
        assert stats.rank == 2
    assert coefs["x100"].aliased and coefs["x100"].estimate == 0.0 and coefs["x100"].std_error is None


def test_regression_matches_numpy_and_residuals_sum_to_zero(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 3))
    y = 0.5 + x @ np.array([1.5, -2.0, 0.25]) + rng.normal(size=60)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    fit = ols_fit(df, "y", ["a", "b", "c"])
    got = [r.estimate for r in ols_coefficients(fit, ["a", "b", "c"]).orderBy("pos").collect()]
    design = np.column_stack([np.ones(60), x])
    want, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose(got, want, atol=1e-9)
    resid = ols_predict(df, fit, "y", ["a", "b", "c"]).agg(F.sum("residual")).collect()[0][0]
    assert abs(resid) < 1e-9


def test_grouped_regression_equals_separate_runs(spark, xy):
    both = xy.withColumn("g", F.lit("a")).unionByName(
        xy.withColumn("g", F.lit("b")).withColumn("y", F.col("y") * 2 + 1))
    grouped = {r.g: r.estimate for r in ols_coefficients(ols_fit(both, "y", ["x"], ["g"]), ["x"], ["g"])
               .filter("term = 'x'").collect()}
    alone = ols_coefficients(ols_fit(both.filter("g = 'b'"), "y", ["x"]), ["x"]).filter("term = 'x'").collect()[0]
    assert math.isclose(grouped["b"], alone.estimate, abs_tol=1e-12)
    assert math.isclose(grouped["a"], 0.6, abs_tol=1e-12)


def test_anova_and_tukey(spark):
    rows = [("g1", 1.0), ("g1", 2.0), ("g1", 3.0), ("g2", 4.0), ("g2", 5.0), ("g2", 6.0), ("g3", 9.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    a = anova_oneway(df, "v", "g").collect()[0]
    assert math.isclose(a.ss_between, 39.428571, abs_tol=1e-6) and math.isclose(a.ss_within, 4.0, abs_tol=1e-12)
    assert (a.df_between, a.df_within) == (2, 4)
    assert math.isclose(a.f_value, 19.714286, abs_tol=1e-6)
    assert a.ss_between + a.ss_within == pytest.approx(float(np.sum((np.array([r[1] for r in rows]) - 30 / 7) ** 2)))
    pairs = tukey_pairs(df, "v", "g").collect()
    assert len(pairs) == 3 and all(p.group_a < p.group_b for p in pairs)
    q = studentized_range_quantile(0.05, 3, 4)
    g12 = [p for p in pairs if (p.group_a, p.group_b) == ("g1", "g2")][0]
    half = q * math.sqrt(1.0 / 2 * (1 / 3 + 1 / 3))
    assert math.isclose(g12.lower, -3 - half, abs_tol=1e-6) and g12.significant


def test_distribution_values(spark):
    p = spark.range(1).select(t_two_sided_p(F.lit(2.228139), F.lit(10)).alias("p")).collect()[0].p
    assert math.isclose(p, 0.05, abs_tol=1e-6)
    assert round(studentized_range_quantile(0.05, 3, 10), 3) == 3.877
    assert round(studentized_range_quantile(0.05, 4, 60), 3) == 3.737


def test_text_formats_and_dates(spark):
    df = spark.createDataFrame([(d("2020-03-01"), 3.254, " 2021-04-01 "), (d("2021-12-09"), -0.1, "2021-04-31"),
                                (d("2022-01-15"), -0.001, "01.04.2021"), (d("2022-06-30"), None, None)],
                               "t date, r double, s string")
    got = df.select(display_date("t").alias("a"), format_signed_pct("r").alias("b"), parse_date("s").alias("c")).collect()
    assert [g.a for g in got] == ["01MAR2020", "09DEC2021", "15JAN2022", "30JUN2022"]
    assert [g.b for g in got] == ["+3.25%", "-0.10%", "0.00%", "N/A"]
    assert [g.c for g in got] == [d("2021-04-01"), None, None, None]


def test_trend_cycle_edges_and_gaps(spark):
    days = [d("2020-01-01") + dt.timedelta(days=i) for i in range(10) if i != 5]
    df = spark.createDataFrame([("A", t, float(i)) for i, t in enumerate(days)], "s string, t date, close double")
    grid = regularize(df, ["s"], "t", ["close"])
    out = {r.grid_date: r.trend_cycle for r in trend_cycle(grid, ["s"], "grid_date", "close", 7).collect()}
    assert len(out) == 10
    assert out[d("2020-01-01")] is None and out[d("2020-01-03")] is None and out[d("2020-01-10")] is None
    known = [v for k, v in [(t, i) for i, t in enumerate(days)] if d("2020-01-02") <= k <= d("2020-01-08")]
    assert math.isclose(out[d("2020-01-05")], sum(known) / len(known), abs_tol=1e-12)


def test_empty_input(spark):
    empty = spark.createDataFrame([], "s string, t date, close double")
    assert daily_return(empty, ["s"], "t", "close").count() == 0
    fit = ols_fit(spark.createDataFrame([], "x double, y double"), "y", ["x"])
    row = fit.collect()[0]
    assert row.n == 0 and row.b0 is None


def test_rank_within_matches_window_rank(spark):
    from pyspark.sql import Window

    from policylens.operators.timeseries import rank_within

    rng = np.random.default_rng(5)
    rows = [(g, float(v)) for g, v in zip(rng.choice(["a", "b", "n"], 400), rng.integers(0, 30, 400))]
    rows = [(None if g == "n" else g, v) for g, v in rows]
    rows += [("a", None), ("c", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double").withColumn("id", F.monotonically_increasing_id())
    got = rank_within(df, ["g"], "v", descending=True, partitions=7)
    want = df.withColumn("w", F.when(F.col("v").isNotNull(),
                                     F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last()))))
    joined = got.join(want.select("id", "w"), "id")
    assert joined.count() == len(rows)
    assert joined.filter("NOT (rank <=> w)").count() == 0


def test_broadcast_checks(spark, small_dir):
    from policylens.config import files_within, maybe_broadcast
    from policylens.sources.tables import raw_table

    venues = raw_table(spark, small_dir, "venues")
    assert files_within(venues)
    assert not files_within(venues, max_bytes=10)
    assert not files_within(spark.range(3))
    plan = maybe_broadcast(venues.select("mic"), proof=venues)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in plan.lower()
    big = spark.range(1000)
    assert "broadcast" not in maybe_broadcast(big, max_rows=10)._jdf.queryExecution().analyzed().toString().lower()
