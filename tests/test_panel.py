"""Studies over all securities against brute-force pandas and NumPy versions."""

import math

import numpy as np
import pandas as pd
import pytest

from policylens.plans import panel
from policylens.plans.inputs import curated_prices, ingested_rates, security_master
from policylens.plans.securities import build_merged_by_security
from policylens.sources.tables import raw_table

CUTS = ["Cut", "Emergency Cut"]


def close(got, want):
    if want is None or math.isnan(want):
        return got is None or math.isnan(got)
    return math.isclose(got, want, rel_tol=1e-6, abs_tol=1e-7)


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request, spark, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    frames = {"merged": build_merged_by_security(spark, d), "prices": curated_prices(spark, d),
              "master": security_master(spark, d), "rates": ingested_rates(spark, d),
              "quotes": raw_table(spark, d, "rate_expectations")}
    return spark, d, {name: df.toPandas() for name, df in frames.items()}


def fit(x, y):
    """Least squares on an intercept and those columns that add something."""
    kept, base = [], np.ones((len(y), 1))
    for k in range(x.shape[1]):
        rest = x[:, k] - base @ np.linalg.lstsq(base, x[:, k], rcond=None)[0]
        if rest @ rest > 1e-9 * np.sum((x[:, k] - x[:, k].mean()) ** 2) and rest @ rest > 1e-18:
            kept.append(k)
            base = np.column_stack([base, x[:, k]])
    return kept, np.linalg.lstsq(base, y, rcond=None)[0]


def test_walk_forward_forecast(data):
    spark, d, t = data
    got = {(r.authority, r.year_month): r for r in panel.walk_forward_forecast(spark, d).collect()}
    xs = ["rate_change", "basis_points", "rate"]
    rows = t["merged"].dropna(subset=["monthly_change", *xs])
    expected = 0
    for setter, all_rows in rows.groupby("authority"):
        for month in sorted(all_rows.year_month.unique())[24:]:
            expected += 1
            train, test = all_rows[all_rows.year_month < month], all_rows[all_rows.year_month == month]
            kept, b = fit(train[xs].to_numpy(float), train.monthly_change.to_numpy(float))
            guess = b[0] + test[xs].to_numpy(float)[:, kept] @ b[1:]
            r = got[(setter, month)]
            assert (r.n_train, r.n_test) == (len(train), len(test))
            assert close(r.model_rmse, float(np.sqrt(np.mean((test.monthly_change - guess) ** 2))))
            assert close(r.mean_rmse, float(np.sqrt(np.mean((test.monthly_change - train.monthly_change.mean()) ** 2))))
    assert len(got) == expected


def test_sector_rate_sensitivity(data):
    spark, d, t = data
    got = {r.sector: r for r in panel.sector_rate_sensitivity(spark, d).collect()}
    rows = t["merged"].dropna(subset=["monthly_change", "rate_change"]).merge(t["master"][["security_id", "sector"]], on="security_id")
    groups = rows.groupby(rows.sector.fillna("<none>"))
    assert len(got) == groups.ngroups
    for sector, g in groups:
        r = got[None if sector == "<none>" else sector]
        x = g.rate_change - g.groupby("security_id").rate_change.transform("mean")
        y = g.monthly_change - g.groupby("security_id").monthly_change.transform("mean")
        months = g.year_month.nunique()
        assert (r.n, r.n_securities, r.n_months) == (len(g), g.security_id.nunique(), months)
        if (x ** 2).sum() < 1e-20:
            assert r.estimate is None and r.std_error is None
            continue
        b = (x * y).sum() / (x ** 2).sum()
        assert close(r.estimate, b)
        if months >= 3:
            s = (x * (y - b * x)).groupby(g.year_month).sum()
            assert close(r.std_error, math.sqrt(months / (months - 1) * (s ** 2).sum()) / (x ** 2).sum())


def test_cut_surprise_study(data):
    spark, d, t = data
    got = {r.security_id: r for r in panel.cut_surprise_study(spark, d).collect()}
    cuts = t["rates"][t["rates"].change_type.isin(CUTS)].dropna(subset=["rate", "rate_change"])
    quotes = t["quotes"].dropna(subset=["expected_rate"]).drop_duplicates()
    expected = 0
    for s in t["master"].dropna(subset=["authority"]).itertuples():
        rows = t["prices"][t["prices"].security_id == s.security_id].sort_values("trade_date")
        returns, x, y = rows.close.pct_change().to_numpy() * 100, [], []
        for c in cuts[cuts.authority == s.authority].itertuples():
            before = quotes[(quotes.authority == s.authority) & (quotes.quote_date < c.obs_date)]
            day = int((rows.trade_date < c.obs_date).sum())
            if before.empty or day >= len(rows) or math.isnan(returns[day]):
                continue
            surprise = c.rate - before[before.quote_date == before.quote_date.max()].expected_rate.mean()
            x.append([round(surprise, 6), round(c.rate_change - surprise, 6)])
            y.append(returns[day])
        if not y:
            continue
        expected += 1
        r = got[s.security_id]
        kept, b = fit(np.array(x), np.array(y))
        assert (r.n, r["rank"]) == (len(y), 1 + len(kept))
        effects = dict(zip(kept, b[1:]))
        assert math.isclose(r.intercept, b[0], rel_tol=1e-4, abs_tol=1e-6)
        for k, value in enumerate([r.surprise_effect, r.expected_effect]):
            assert (value is None) == (k not in effects)
            assert value is None or math.isclose(value, effects[k], rel_tol=1e-4, abs_tol=1e-6)
    assert len(got) == expected


def test_cut_portfolio_backtest(data):
    spark, d, t = data
    got = panel.cut_portfolio_backtest(spark, d).toPandas().set_index(["horizon_months", "year_month"])
    prices = t["prices"].merge(t["master"].dropna(subset=["authority"])[["security_id", "authority"]], on="security_id")
    prices["month"] = pd.PeriodIndex(pd.to_datetime(prices.trade_date), freq="M")
    last = prices.sort_values("trade_date").groupby(["authority", "security_id", "month"]).close.last().reset_index()
    before = last.assign(month=last.month + 1)
    both = last.merge(before, on=["authority", "security_id", "month"], suffixes=("", "_before"))
    both["ret"] = (both.close / both.close_before - 1) * 100
    cuts = t["rates"][t["rates"].change_type.isin(CUTS)]
    cut_months = set(zip(cuts.authority, pd.PeriodIndex(pd.to_datetime(cuts.obs_date), freq="M")))
    assert len(got) == 3 * both.month.nunique()
    for h in (1, 3, 6):
        held_growth = all_growth = 1.0
        for month, rows in both.groupby("month"):
            held = rows[[any((a, month - k) in cut_months for k in range(1, h + 1)) for a in rows.authority]]
            r = got.loc[(h, month.strftime("%Y%m"))]
            all_growth *= 1 + rows.ret.mean() / 100
            held_growth *= 1 + (held.ret.mean() / 100 if len(held) else 0)
            assert (r.n_held, r.n_all) == (len(held), len(rows))
            assert close(r.held_return, held.ret.mean()) and close(r.all_return, rows.ret.mean())
            assert close(r.held_growth, held_growth) and close(r.all_growth, all_growth)
