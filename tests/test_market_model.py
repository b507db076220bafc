"""Market-model jobs against brute-force pandas versions on the test tables."""

import math

import numpy as np
import pytest

from policylens.plans import market_model as mm
from policylens.plans.inputs import ingested_rates, security_master
from policylens.plans.securities import benchmark_paired_returns


@pytest.fixture(scope="module", params=["small", "odd"])
def setup(request, spark, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    paired = benchmark_paired_returns(spark, d).toPandas()
    paired = paired.dropna(subset=["daily_return", "benchmark_return"]).sort_values(["security_id", "trade_date"])
    return spark, d, paired


def test_abnormal_returns_brute_force(setup):
    spark, d, paired = setup
    got = {(r.security_id, r.obs_date): r for r in mm.abnormal_returns(spark, d).collect()}
    rates = ingested_rates(spark, d).toPandas()
    cuts = rates[rates.change_type.isin(["Cut", "Emergency Cut"])]
    master = security_master(spark, d).toPandas()
    expected = 0
    for sid, rows in paired.groupby("security_id"):
        auth = master.loc[master.security_id == sid, "authority"]
        if auth.empty or auth.isna().all():
            continue
        rows = rows.reset_index(drop=True)
        for ev in cuts[cuts.authority == auth.iloc[0]].obs_date:
            expected += 1
            g = got[(sid, ev)]
            later = np.nonzero((rows.trade_date >= ev).to_numpy())[0]
            if len(later) == 0:
                assert g.car is None
                continue
            t0 = later[0]
            est = rows.iloc[max(0, t0 - 120): max(0, t0 - 10)]
            est = est[[t0 - 120 <= i <= t0 - 11 for i in est.index]]
            evw = rows.iloc[t0: t0 + 11]
            assert g.n_estimation == len(est) and g.n_event == len(evw)
            if len(est) < 30 or np.var(est.benchmark_return) == 0:
                assert g.car is None
                continue
            beta, alpha = np.polyfit(est.benchmark_return, est.daily_return, 1)
            car = float(np.sum(evw.daily_return - alpha - beta * evw.benchmark_return))
            assert math.isclose(g.beta, beta, rel_tol=1e-6, abs_tol=1e-9)
            assert math.isclose(g.car, car, rel_tol=1e-6, abs_tol=1e-7)
    assert expected == len(got)


def test_rolling_beta_brute_force(setup):
    spark, d, paired = setup
    got = mm.rolling_beta(spark, d).toPandas().set_index(["security_id", "trade_date"])
    for sid, rows in paired.groupby("security_id"):
        rows = rows.reset_index(drop=True)
        for i in range(0, len(rows), 37):
            win = rows.iloc[max(0, i - 59): i + 1]
            g = got.loc[(sid, rows.trade_date[i])]
            assert g.n_window == len(win)
            if len(win) < 20 or np.var(win.benchmark_return) == 0:
                assert g.beta is None or math.isnan(g.beta)
            else:
                want = np.cov(win.daily_return, win.benchmark_return)[0, 1] / np.var(win.benchmark_return, ddof=1)
                assert math.isclose(g.beta, want, rel_tol=1e-6, abs_tol=1e-9)


def _t_p_value(t, df):
    """Two-sided p-value of a t statistic by numerical integration of its density."""
    from math import gamma, pi, sqrt

    # The central part is a finite integral, so heavy tails (df = 1) are exact.
    x = np.linspace(0.0, abs(t), 200001)
    c = gamma((df + 1) / 2) / (sqrt(df * pi) * gamma(df / 2))
    dens = c * (1 + x * x / df) ** (-(df + 1) / 2)
    return float(1.0 - 2 * np.trapezoid(dens, x))


def test_abnormal_return_summary_brute_force(setup):
    spark, d, _ = setup
    car = mm.abnormal_returns(spark, d).toPandas()
    car = car[car.car.notna()].merge(security_master(spark, d).toPandas()[["security_id", "sector"]],
                                     on="security_id", how="left")
    car["significant_cut"] = (car.basis_points.abs() >= 25).astype(int)
    got = {(r.authority, r.significant_cut, r.sector): r for r in mm.abnormal_return_summary(spark, d).collect()}
    groups = car.groupby(["authority", "significant_cut", car.sector.fillna("<none>")])
    assert len(got) == groups.ngroups
    for (auth, sig, sector), g in groups:
        r = got[(auth, sig, None if sector == "<none>" else sector)]
        assert r.n == len(g)
        assert math.isclose(r.mean_car, g.car.mean(), rel_tol=1e-9, abs_tol=1e-9)
        if len(g) >= 2 and g.car.std() > 0:
            t = g.car.mean() / (g.car.std() / math.sqrt(len(g)))
            assert math.isclose(r.t_value, t, rel_tol=1e-6)
            assert math.isclose(r.p_value, _t_p_value(t, len(g) - 1), abs_tol=1e-4)
        else:
            assert r.t_value is None and r.p_value is None
