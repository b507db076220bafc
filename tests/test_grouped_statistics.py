"""Grouped statistics equal brute-force per-security computations."""

import math

import numpy as np
import pytest

from policylens.plans import securities
from policylens.plans.study_stats import PREDICTORS, X_VARS, Y_VARS


@pytest.fixture(scope="module", params=["small", "odd"])
def merged(request, spark, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    return spark, d, securities.build_merged_by_security(spark, d).toPandas()


def _r(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    if len(a) < 2 or np.ptp(a) == 0 or np.ptp(b) == 0:
        return None
    return float(np.corrcoef(a, b)[0, 1])


def _close(a, b, tol=1e-7):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or math.isnan(a)) and (b is None or (isinstance(b, float) and math.isnan(b)))
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_correlation_by_security(merged):
    spark, d, m = merged
    got = {(r.security_id, r.x, r.y): r for r in securities.correlation_by_security(spark, d).collect()}
    for sid, rows in m.groupby("security_id"):
        for x in X_VARS:
            for y in Y_VARS:
                pair = rows[[x, y]].dropna()
                g = got[(sid, x, y)]
                assert g.n == len(pair)
                assert _close(g.r, _r(pair[x], pair[y]))


def test_spearman_by_security(merged):
    spark, d, m = merged
    got = {r.security_id: r for r in securities.spearman_by_security(spark, d).collect()}
    assert set(got) == set(m.security_id)
    for sid, rows in m.groupby("security_id"):
        pair = rows[["rate_change", "monthly_change"]].dropna()
        g = got[sid]
        assert g.n == len(pair)
        assert _close(g.r, _r(pair.rate_change.rank(method="average"), pair.monthly_change.rank(method="average")))


def test_ols_by_security(merged):
    spark, d, m = merged
    got = securities.ols_by_security(spark, d).toPandas()
    assert len(got) == 4 * m.security_id.nunique()
    for sid, rows in m.groupby("security_id"):
        rows = rows[["monthly_change", *PREDICTORS]].dropna()
        g = got[got.security_id == sid].set_index("term")
        assert (g.n == len(rows)).all()
        if len(rows) == 0:
            assert g.estimate.isna().all()
            continue
        cols = [c for c, aliased in zip(PREDICTORS, g.loc[PREDICTORS, "aliased"]) if not aliased]
        design = np.column_stack([np.ones(len(rows))] + [rows[c].astype(float) for c in cols])
        beta, *_ = np.linalg.lstsq(design, rows.monthly_change.astype(float), rcond=None)
        assert math.isclose(g.loc["Intercept", "estimate"], beta[0], rel_tol=1e-6, abs_tol=1e-6)
        for c, b in zip(cols, beta[1:]):
            assert math.isclose(g.loc[c, "estimate"], b, rel_tol=1e-6, abs_tol=1e-6)
        assert int(g["rank"].iloc[0]) == 1 + len(cols)


def test_anova_by_security(merged):
    spark, d, m = merged
    got = {r.security_id: r for r in securities.anova_by_security(spark, d).collect()}
    for sid, rows in m.groupby("security_id"):
        rows = rows[["avg_daily_return", "change_type"]].dropna()
        if rows.empty:
            assert sid not in got
            continue
        g = got[sid]
        grand = rows.avg_daily_return.mean()
        groups = rows.groupby("change_type").avg_daily_return
        ssb = float(sum(len(v) * (v.mean() - grand) ** 2 for _, v in groups))
        ssw = float(sum(((v - v.mean()) ** 2).sum() for _, v in groups))
        assert (g.k, g.n) == (groups.ngroups, len(rows))
        assert math.isclose(g.ss_between, ssb, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(g.ss_within, ssw, rel_tol=1e-9, abs_tol=1e-12)


def test_sector_event_impact(merged):
    from policylens.plans.inputs import security_master

    spark, d, _ = merged
    impact = securities.event_impact_by_security(spark, d).toPandas()
    impact = impact.merge(security_master(spark, d).toPandas()[["security_id", "sector"]], on="security_id",
                          how="left")
    got = {(r.sector, r.horizon_months): r for r in securities.sector_event_impact(spark, d).collect()}
    sectors = impact.sector.fillna("<none>")
    assert len(got) == 3 * sectors.nunique()
    for sector, g in impact.groupby(sectors):
        for h in (1, 3, 6):
            r = got[(None if sector == "<none>" else sector, h)]
            vals = g[f"return_{h}m"].dropna()
            assert r.n_events == len(g[["authority", "obs_date"]].drop_duplicates())
            assert r.n == len(vals)
            if len(vals):
                assert math.isclose(r.mean_return, vals.mean(), rel_tol=1e-9, abs_tol=1e-12)
                assert math.isclose(r.share_positive, (vals > 0).mean(), rel_tol=1e-12)
            else:
                assert r.mean_return is None and r.share_positive is None
