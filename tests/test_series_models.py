"""Models of one series each, against straightforward versions of the same definitions."""

import itertools
import math

import numpy as np
import pytest

from policylens.operators import series_models as models
from policylens.plans import series
from policylens.plans.market_model import known_pairs
from policylens.plans.prices import daily_returns, monthly_stats
from policylens.plans.securities import benchmark_paired_returns


def cost(returns, cuts):
    bounds = [*cuts, len(returns)]
    return sum((b - a) * math.log(max(np.mean(returns[a:b] ** 2), 1e-4)) + 3 * math.log(len(returns)) for a, b in zip(bounds, bounds[1:]))


@pytest.mark.parametrize("quiet", [1.0, 0.003])
def test_spells_have_the_least_cost_of_all(quiet):
    pick = np.random.default_rng(4)
    for n in (1, 39, 40, 61, 130):
        returns = pick.normal(0, np.repeat([1.0, quiet, 3.0, 1.0], -(-n // 4))[:n])
        least = {0: 0.0}
        for t in range(20, n + 1):
            least[t] = min((least[s] + cost(returns[s:t], [0]) + (3 * math.log(n) - 3 * math.log(t - s)) for s in least if t - s >= 20), default=math.inf)
        starts = models.spells(returns)
        want = least[n] if n >= 40 else cost(returns, [0])
        assert cost(returns, starts.tolist()) == pytest.approx(want, abs=1e-6)
        assert n < 40 or min(np.diff([*starts, n])) >= 20


def log_likelihood(returns, omega, alpha, beta):
    e = returns - returns.mean()
    h, total = np.mean(e ** 2), 0.0
    for x in e:
        total -= 0.5 * (math.log(2 * math.pi) + math.log(h) + x * x / h)
        h = omega + alpha * x * x + beta * h
    return total, math.sqrt(h)


@pytest.mark.parametrize("alpha, beta", [(0.1, 0.85), (0.0, 0.0), (0.5, 0.2), (0.3, 0.69)])
def test_conditional_variance_is_the_most_likely(alpha, beta):
    pick = np.random.default_rng(9)
    returns, h = [], 1.0
    for _ in range(600):
        returns.append(pick.normal(0, math.sqrt(h)))
        h = 0.05 + alpha * returns[-1] ** 2 + beta * h
    returns = np.array(returns)
    squares = (returns - returns.mean()) ** 2
    point = models.fit_conditional_variance(squares)
    omega, a, b = (float(v[0]) for v in models.parameters(point[None]))
    best = log_likelihood(returns, omega, a, b)[0]
    assert omega > 0 and a >= 0 and b >= 0 and a + b <= 0.999 + 1e-12
    assert models.likelihoods(squares, point[None])[0] == pytest.approx(best, abs=1e-6)
    tries = np.column_stack([np.log(squares.mean()) + pick.normal(0, 1.5, 4000), np.log(pick.uniform(0.001, 1, 4000)), pick.uniform(0, 1, 4000)])
    near = np.clip(point + pick.normal(0, 0.05, (4000, 3)), [-50, math.log(0.001), 0], [50, 0, 1])
    assert max(models.likelihoods(squares, tries).max(), models.likelihoods(squares, near).max()) < best + 0.01


def test_a_fit_tries_few_parameters(monkeypatch):
    tried, variance = [], models.conditional_variance
    monkeypatch.setattr(models, "conditional_variance", lambda squares, omega, *others: tried.append(len(omega)) or variance(squares, omega, *others))
    models.fit_conditional_variance(np.random.default_rng(5).normal(0, np.repeat([1.0, 2.0, 0.5], 200)) ** 2)
    assert sum(tried) < 2500


def test_forecasts_follow_from_their_parameters(spark, small_dir):
    returns = daily_returns(spark, small_dir).toPandas().dropna(subset=["daily_return"]).sort_values("trade_date")
    rows = {r.security_id: r for r in series.volatility_forecast(spark, small_dir).collect()}
    long = returns.groupby("security_id").filter(lambda g: len(g) >= 250)
    assert set(rows) == set(long.security_id) and rows
    for key, own in long.groupby("security_id"):
        row = rows[key]
        total, following = log_likelihood(own.daily_return.to_numpy(), row.omega, row.alpha, row.beta)
        assert (row.n, row.last_date) == (len(own), own.trade_date.iloc[-1])
        assert (row.log_likelihood, row.next_volatility) == pytest.approx((total, following))


def test_every_return_lies_in_one_spell(spark, small_dir):
    returns = daily_returns(spark, small_dir).toPandas().dropna(subset=["daily_return"])
    found = series.volatility_regimes(spark, small_dir).toPandas()
    assert set(found.security_id) == set(returns.security_id)
    for row in found.itertuples():
        own = returns[(returns.security_id == row.security_id) & (returns.trade_date >= row.first_date) & (returns.trade_date <= row.last_date)]
        assert len(own) == row.n_returns and math.sqrt((own.daily_return ** 2).mean()) == pytest.approx(row.volatility)
    assert found.n_returns.sum() == len(returns)


def path(y, x):
    """The whole path of exposures, by solving its equations at once."""
    n = len(x)
    steps = np.diff(np.eye(n), axis=0)
    return np.linalg.solve(np.diag(x * x) + 10000 * steps.T @ steps, x * y)


def test_betas_solve_their_equations(spark, small_dir):
    pairs = known_pairs(benchmark_paired_returns(spark, small_dir)).toPandas().sort_values(["security_id", "trade_date"])
    found = series.time_varying_beta(spark, small_dir).toPandas().sort_values(["security_id", "trade_date"])
    assert found[["security_id", "trade_date"]].values.tolist() == pairs[["security_id", "trade_date"]].values.tolist()
    for key, own in pairs.groupby("security_id"):
        y, x, got = own.daily_return.to_numpy(), own.benchmark_return.to_numpy(), found[found.security_id == key]
        assert got.beta_hindsight.to_numpy() == pytest.approx(path(y, x), rel=1e-6, abs=1e-8)
        for t in {1, len(x) // 2, len(x)}:
            assert got.beta_known.iloc[t - 1] == pytest.approx(path(y[:t], x[:t])[-1], rel=1e-6, abs=1e-8)


def test_beta_is_null_while_the_benchmark_stands_still(spark):
    rows = [(1, f"2024-01-{d:02d}", 2.0 * x, x) for d, x in enumerate([0.0, 0.0, 1.0, -2.0], start=1)] + [(2, "2024-01-01", 1.0, 0.0)]
    pairs = spark.createDataFrame(rows, "security_id long, d string, daily_return double, benchmark_return double").selectExpr("*", "date(d) trade_date")
    got = [(r.beta_known, r.beta_hindsight) for r in models.drifting_betas(pairs).orderBy("security_id", "trade_date").collect()]
    assert got[:2] == [(None, pytest.approx(2.0))] * 2 and got[2:4] == [(pytest.approx(2.0), pytest.approx(2.0))] * 2 and got[4] == (None, None)


def plain_decomposition(y, first):
    n, trend, weight = len(y), np.zeros(len(y)), np.ones(len(y))
    for _ in range(16):
        means = []
        for m in range(12):
            at = [i for i in range(n) if (first + i) % 12 == m]
            means.append(np.average((y - trend)[at], weights=weight[at] if weight[at].any() else None))
        season = np.array([means[(first + i) % 12] - np.mean(means) for i in range(n)])
        for i in range(n):
            at = np.arange(21) + min(max(i - 10, 0), n - 21)
            near = weight[at] * (1 - (np.abs(at - i) / np.abs(at - i).max()) ** 3) ** 3
            trend[i] = np.polyfit(at - i, (y - season)[at], 1, w=np.sqrt(near))[1]
        rest = y - trend - season
        reach = 6 * np.median(np.abs(rest))
        weight = np.where(np.abs(rest) < reach, (1 - (rest / reach) ** 2) ** 2, 0)
    return trend, season, rest


def test_seasonal_parts_match_plain_loops():
    pick = np.random.default_rng(2)
    for first, n in ((0, 24), (7, 61)):
        months = first + np.arange(n)
        y = 3 + 0.01 * months + 0.2 * np.sin(months * np.pi / 6) + pick.normal(0, 0.02, n)
        y[n // 2] += 2
        for got, want in zip(models.decompose(y, months % 12), plain_decomposition(y, first), strict=True):
            assert got == pytest.approx(want, abs=1e-9)


def test_seasonal_parts_multiply_to_the_price(spark, small_dir):
    found = series.seasonal_decomposition(spark, small_dir).toPandas()
    want = monthly_stats(spark, small_dir).select("security_id", "year_month", "avg_close").toPandas()
    assert sorted(found[["security_id", "year_month", "avg_close"]].values.tolist()) == sorted(want.values.tolist())
    known = found.dropna()
    assert len(known) and (known.trend * known.season * known.remainder).to_numpy() == pytest.approx(known.avg_close.to_numpy())


def test_random_choice_is_near_the_exact_chance():
    pool = np.array([0.1, 0.5, -2.0, 3.0, 1.0, 1.0, -0.4, 0.2, 2.5, -1.0])
    for cut in ([3], [0, 1, 5], [2, 6, 9], range(10)):
        chosen = np.isin(np.arange(10), list(cut))
        far = abs(pool[chosen].mean() - pool.mean()) - 1e-9
        exact = np.mean([abs(np.mean(c) - pool.mean()) >= far for c in itertools.combinations(pool, chosen.sum())])
        assert series.random_choice_p(pool, chosen, "ALDR 1") == pytest.approx(exact, abs=0.015)


def test_cut_months_match_a_plain_count(spark, small_dir):
    from policylens.plans.inputs import ingested_rates, security_master
    levels = monthly_stats(spark, small_dir).toPandas()
    setter = {r.security_id: r.authority for r in security_master(spark, small_dir).collect()}
    month = levels.year_month.str[:4].astype(int) * 12 + levels.year_month.str[4:].astype(int) - 1
    price = dict(zip(zip(levels.security_id, month, strict=True), levels.avg_close, strict=True))
    cuts = {(r.authority, r.obs_date.year * 12 + r.obs_date.month - 1) for r in ingested_rates(spark, small_dir).collect() if r.change_type in ("Cut", "Emergency Cut")}
    pools = {}
    for (key, m), start in price.items():
        for h in (1, 3, 6):
            if (key, m + h) in price and setter.get(key):
                pools.setdefault((setter[key], h), {}).setdefault(m, []).append((price[key, m + h] - start) / start * 100)
    want = {}
    for (authority, h), months in pools.items():
        means = {m: np.mean(v) for m, v in months.items()}
        chosen = [v for m, v in means.items() if (authority, m) in cuts]
        if chosen:
            want[authority, h] = (len(means), len(chosen), pytest.approx(np.mean(list(means.values()))), pytest.approx(np.mean(chosen)))
    got = series.cut_return_significance(spark, small_dir).collect()
    assert {(r.authority, r.horizon_months): (r.n_months, r.n_cuts, r.pool_return, r.cut_return) for r in got} == want
    assert got and all(0 <= r.p_value <= 1 for r in got)
