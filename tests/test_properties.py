"""Property tests on generated rows: curation follows its rules whatever the
order, repetition and partitioning of the input, and monthly statistics equal
a brute-force pandas computation."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from policylens.operators.curate import curate_prices
from policylens.operators.timeseries import daily_return, period_stats
from policylens.sources.schemas import DAILY_PRICES

START = dt.date(2024, 1, 25)
STAMP = dt.datetime(2024, 3, 1, 22, 0, tzinfo=dt.timezone.utc)

closes = st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.just(-1.0),
                   st.floats(min_value=0.5, max_value=500, allow_nan=False).map(lambda v: round(v, 2)))
rows = st.tuples(
    st.sampled_from([1, 2, 3]),
    st.one_of(st.none(), st.integers(0, 20).map(lambda i: START + dt.timedelta(days=i))),
    closes,
    st.one_of(st.none(), st.integers(0, 1000)),
    st.integers(0, 3).map(lambda h: STAMP + dt.timedelta(hours=h)),
)


def _raw(spark, data):
    full = [(sid, d, None, None, None, c, v, "XMIC", r) for sid, d, c, v, r in data]
    return spark.createDataFrame(full, DAILY_PRICES)


def _expected(data):
    """The curation rules written out directly."""
    best = {}
    for sid, d, c, v, r in data:
        if d is None or d.weekday() >= 5 or c is None or math.isnan(c) or c <= 0:
            continue
        key = (sid, d)
        rank = (r, c, -1 if v is None else v)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (c, v, r))
    return {k: v[1] for k, v in best.items()}


def _as_dict(df):
    out = {}
    for row in df.collect():
        out[(row.security_id, row.trade_date)] = (row.close, row.volume, row.received_at)
    return out


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(rows, min_size=0, max_size=40), st.randoms())
def test_curation_rules_order_and_repetition(spark, data, rnd):
    got = _as_dict(curate_prices(_raw(spark, data))[0])
    want = _expected(data)
    assert set(got) == set(want)
    for k, (c, v, r) in want.items():
        gc, gv, gr = got[k]
        assert gc == c and gv == v and gr.replace(tzinfo=None) == r.replace(tzinfo=None)
    shuffled = list(data) + list(data[: len(data) // 2])
    rnd.shuffle(shuffled)
    again = _as_dict(curate_prices(_raw(spark, shuffled).repartition(3))[0])
    assert again == got


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(0, 60), st.floats(1, 100).map(lambda v: round(v, 2)),
                          st.one_of(st.none(), st.integers(0, 50))),
                min_size=1, max_size=40, unique_by=lambda t: (t[0], t[1])))
def test_monthly_stats_match_pandas(spark, data):
    recs = [(sid, START + dt.timedelta(days=i), c, v) for sid, i, c, v in data]
    df = spark.createDataFrame(recs, "sid bigint, t date, close double, volume bigint")
    got = {(r.sid, r.year_month): r for r in period_stats(daily_return(df, ["sid"], "t", "close"), ["sid"], "t")
           .collect()}
    pdf = pd.DataFrame(recs, columns=["sid", "t", "close", "volume"]).sort_values(["sid", "t"])
    pdf["ret"] = pdf.groupby("sid").close.pct_change(fill_method=None) * 100
    pdf["ym"] = pdf.t.map(lambda d: d.strftime("%Y%m"))
    for (sid, ym), g in pdf.groupby(["sid", "ym"]):
        r = got[(sid, ym)]
        assert r.trading_days == len(g)
        assert math.isclose(r.avg_close, g.close.mean(), rel_tol=1e-12)
        rets = g.ret.dropna()
        if len(rets):
            assert math.isclose(r.avg_daily_return, rets.mean(), rel_tol=1e-9, abs_tol=1e-12)
        else:
            assert r.avg_daily_return is None
        if len(rets) >= 2:
            assert math.isclose(r.volatility, float(np.std(rets, ddof=1)), rel_tol=1e-9, abs_tol=1e-12)
        else:
            assert r.volatility is None
        vols = g.volume.dropna()
        assert r.total_volume == (int(vols.sum()) if len(vols) else None)
    assert len(got) == pdf.groupby(["sid", "ym"]).ngroups


def _add_months(d, n):
    y, m = divmod(d.month - 1 + n, 12)
    y, m = d.year + y, m + 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))


@SETTINGS
@given(st.lists(st.integers(0, 420), min_size=1, max_size=30, unique=True),
       st.lists(st.integers(0, 420), min_size=1, max_size=6, unique=True))
def test_horizon_rules_match_brute_force(spark, series_days, event_days):
    from policylens.operators.joins import horizon_levels

    base = dt.date(2020, 1, 31)
    series = {base + dt.timedelta(days=i): float(i) for i in series_days}
    sdf = spark.createDataFrame([("s", d, v) for d, v in series.items()], "k string, t date, v double")
    edf = spark.createDataFrame([("s", base + dt.timedelta(days=i)) for i in event_days], "k string, t date")
    for rule in ("month_start", "same_day", "day_band"):
        got = {r.t: (r.level_1m, r.level_3m, r.level_6m)
               for r in horizon_levels(edf, sdf, ["k"], "t", "v", rule=rule).collect()}
        for i in event_days:
            e = base + dt.timedelta(days=i)
            want = []
            for h in (1, 3, 6):
                if rule == "month_start":
                    want.append(series.get(_add_months(e.replace(day=1), h)))
                elif rule == "same_day":
                    want.append(series.get(_add_months(e, h)))
                else:
                    vals = [v for d, v in series.items() if 28 * h <= (d - e).days <= 35 * h]
                    want.append(sum(vals) / len(vals) if vals else None)
            for g, w in zip(got[e], want):
                assert (g is None and w is None) or math.isclose(g, w, abs_tol=1e-9), (rule, e, got[e], want)
