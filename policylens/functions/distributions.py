"""Probability functions for test statistics.

Spark SQL has no t or F distribution, but the regularised incomplete beta
function of the Apache Commons Math library on Spark's class path gives both:

* two-sided t:   p = I_{df/(df+t^2)}(df/2, 1/2)
* upper-tail F:  p = I_{d2/(d2+d1*F)}(d2/2, d1/2)

These are applied to aggregated rows only (one per test), never to raw rows.
The studentized-range quantile for Tukey's test is found by numerical
integration in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b) as a double."""
    return F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        _c(x).cast("double"),
        _c(a).cast("double"),
        _c(b).cast("double"),
    ).cast("double")


def t_two_sided_p(t, df) -> Column:
    """Two-sided p-value of a t statistic; NULL when either input is NULL or
    ``df`` is not positive."""
    tt, d = _c(t).cast("double"), _c(df).cast("double")
    x = d / (d + tt * tt)
    return F.when(tt.isNotNull() & (d > 0), regularized_beta(x, d / 2.0, F.lit(0.5)))


def f_upper_p(f, d1, d2) -> Column:
    """Upper-tail p-value of an F statistic with ``(d1, d2)`` degrees of freedom."""
    ff, a, b = _c(f).cast("double"), _c(d1).cast("double"), _c(d2).cast("double")
    x = b / (b + a * ff)
    return F.when(ff.isNotNull() & (a > 0) & (b > 0), regularized_beta(x, b / 2.0, a / 2.0))


def correlation_p_value(r, n) -> Column:
    """Two-sided p-value of a Pearson ``r`` from ``n`` rows, using
    ``t = r * sqrt((n-2)/(1-r^2))`` with ``n-2`` degrees of freedom.

    Since ``df/(df+t^2) = 1 - r^2`` this needs no division: 0 when ``|r|`` is 1,
    NULL when ``r`` is NULL or ``n`` is below 3."""
    rr, nn = _c(r).cast("double"), _c(n).cast("double")
    df = nn - 2.0
    x = F.greatest(F.lit(0.0), F.lit(1.0) - rr * rr)
    return (F.when(rr.isNull() | (nn < 3), F.lit(None).cast("double"))
             .when(F.abs(rr) >= 1.0, F.lit(0.0))
             .otherwise(regularized_beta(x, df / 2.0, F.lit(0.5))))


# ---------------------------------------------------------------------------
# Studentized range
# ---------------------------------------------------------------------------

_GL_X, _GL_W = np.polynomial.legendre.leggauss(32)
_erfc = np.frompyfunc(math.erfc, 1, 1)


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * _erfc(-x / math.sqrt(2.0)).astype(float)


def _composite_nodes(lo: float, hi: float, pieces: int) -> tuple[np.ndarray, np.ndarray]:
    edges = np.linspace(lo, hi, pieces + 1)
    half = (edges[1:] - edges[:-1]) / 2.0
    mid = (edges[1:] + edges[:-1]) / 2.0
    x = (mid[:, None] + half[:, None] * _GL_X[None, :]).ravel()
    w = (half[:, None] * _GL_W[None, :]).ravel()
    return x, w


def studentized_range_cdf(q: float, k: int, df: float) -> float:
    """P(Q <= q) for the range of ``k`` standard normal means divided by an
    independent chi/sqrt(df) scale (Harter's integral)."""
    if q <= 0:
        return 0.0
    z, wz = _composite_nodes(-8.5, 8.5, 6)
    phi_z = np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)
    cdf_z = _norm_cdf(z)

    def inner(scale: np.ndarray) -> np.ndarray:
        # k * integral phi(z) (Phi(z) - Phi(z - w))^(k-1) dz for each w = q * s
        w = q * scale
        diff = cdf_z[None, :] - _norm_cdf((z[None, :] - w[:, None]).ravel()).reshape(len(w), len(z))
        diff = np.clip(diff, 0.0, 1.0)
        return k * (phi_z[None, :] * diff ** (k - 1)) @ wz

    if not math.isfinite(df) or df > 1e6:
        return float(inner(np.array([1.0]))[0])
    sd = math.sqrt(1.0 / (2.0 * df))
    lo, hi = max(1e-12, 1.0 - 12.0 * sd), 1.0 + 12.0 * sd
    s, ws = _composite_nodes(lo, hi, 6)
    log_density = (
        (df / 2.0) * math.log(df) - math.lgamma(df / 2.0) - (df / 2.0 - 1.0) * math.log(2.0)
        + (df - 1.0) * np.log(s) - df * s * s / 2.0
    )
    return float(np.sum(ws * np.exp(log_density) * inner(s)))


def studentized_range_quantile(alpha: float, k: int, df: float) -> float:
    """Upper ``alpha`` point of the studentized range for ``k`` means and ``df``
    degrees of freedom (3.877 for alpha 0.05, k 3, df 10)."""
    if k < 2 or not df or df <= 0:
        return float("nan")
    target = 1.0 - alpha

    def g(q: float) -> float:
        return studentized_range_cdf(q, k, df) - target

    lo, hi = 1.0, 4.0
    g_lo, g_hi = g(lo), g(hi)
    while g_hi < 0:
        lo, g_lo = hi, g_hi
        hi *= 2.0
        if hi > 1e4:
            return float("nan")
        g_hi = g(hi)
    # Illinois variant of regula falsi: bracketed, converges in a few steps.
    side = 0
    for _ in range(100):
        mid = hi - g_hi * (hi - lo) / (g_hi - g_lo)
        g_mid = g(mid)
        if abs(g_mid) < 1e-10 or hi - lo < 1e-9:
            return mid
        if g_mid > 0:
            hi, g_hi = mid, g_mid
            if side == 1:
                g_lo /= 2.0
            side = 1
        else:
            lo, g_lo = mid, g_mid
            if side == -1:
                g_hi /= 2.0
            side = -1
    return mid


@F.pandas_udf(T.DoubleType())
def _q_crit_udf(alpha: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    out = []
    cache: dict[tuple, float] = {}
    for a, kk, d in zip(alpha, k, df):
        if pd.isna(a) or pd.isna(kk) or pd.isna(d):
            out.append(None)
            continue
        key = (float(a), int(kk), float(d))
        if key not in cache:
            v = studentized_range_quantile(*key)
            cache[key] = None if math.isnan(v) else v
        out.append(cache[key])
    return pd.Series(out, dtype="float64")


def studentized_range_q(alpha, k, df) -> Column:
    """Column expression for the upper ``alpha`` point of the studentized range.
    Apply it to a table of distinct ``(alpha, k, df)`` rows."""
    return _q_crit_udf(_c(alpha).cast("double"), _c(k).cast("int"), _c(df).cast("double"))
