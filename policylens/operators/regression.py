"""Ordinary least squares over many groups at once, with redundant terms detected.

The fit needs only each group's means and centred cross-products, which one
partial aggregation (``avg`` and ``covar_pop``) produces.  The small moment
matrix is then swept pivot by pivot in column expressions (Goodnight's sweep,
one ``select`` per pivot so expressions stay small), entirely inside the JVM.

A predictor is aliased when, after the sweep of the earlier non-aliased terms,
its residual sum of squares is at most ``tol`` times its sum of squares about
its mean (so a constant predictor is aliased).  Aliased terms get estimate 0
and no tests; the rank counts the intercept and the swept predictors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policylens.functions.distributions import f_upper_p, t_two_sided_p

INTERCEPT = "Intercept"


def _m(i: int, j: int) -> str:
    a, b = (i, j) if i <= j else (j, i)
    return f"_m_{a}_{b}"


def _complete(df: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return cond


def ols_fit(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str] = (), tol: float = 1e-9) -> DataFrame:
    """One row per group with the fitted model in wide form.

    Columns: ``by``, ``n``, ``rank``, ``mean_<v>``, ``b_<k>`` (estimate of
    predictor k, 0 when aliased), ``aliased_<k>``, ``b0`` (intercept), ``inv_<i>_<j>``
    (inverse centred cross-product matrix of swept terms), ``sse`` and ``sst``.
    Groups without complete rows appear with ``n = 0`` and NULL estimates.
    """
    keys = list(by)
    p = len(xs)
    names = [*xs, y]  # index p is the response
    # One aggregation over all rows: incomplete rows are nulled out inside the
    # aggregates, so groups without complete rows still appear (with n = 0) and
    # the input is read once.
    ok = _complete(df, names)
    values = df.select(*keys, ok.alias("_ok"),
                       *[F.when(ok, F.col(c).cast("double")).alias(f"_v{i}") for i, c in enumerate(names)])
    aggs = [F.count(F.when(F.col("_ok"), 1)).alias("n")]
    aggs += [F.avg(f"_v{i}").alias(f"mean_{i}") for i in range(p + 1)]
    aggs += [F.covar_pop(f"_v{i}", f"_v{j}").alias(f"_c_{i}_{j}") for i in range(p + 1) for j in range(i, p + 1)]
    moments = values.groupBy(*keys).agg(*aggs) if keys else values.agg(*aggs)
    return ols_fit_moments(moments, p, keys, tol)


def ols_fit_moments(moments: DataFrame, p: int, by: Sequence[str] = (), tol: float = 1e-9) -> DataFrame:
    """The fit of ``ols_fit`` from moments known already.  Variables 0 to ``p - 1`` are
    the predictors and ``p`` is the response: ``n`` rows, means ``mean_<i>`` and population
    covariances ``_c_<i>_<j>`` for i <= j."""
    keys = list(by)
    n = F.col("n").cast("double")
    cur = moments.select(
        *keys, "n", *[f"mean_{i}" for i in range(p + 1)],
        *[(n * F.col(f"_c_{i}_{j}")).alias(_m(i, j)) for i in range(p + 1) for j in range(i, p + 1)],
        *[(n * F.col(f"_c_{i}_{i}")).alias(f"_ss_{i}") for i in range(p + 1)],
    )
    carried = [*keys, "n", *[f"mean_{i}" for i in range(p + 1)], *[f"_ss_{i}" for i in range(p + 1)]]
    for k in range(p):
        d = F.col(_m(k, k))
        aliased = (F.col("n") == 0) | (d <= F.lit(tol) * F.col(f"_ss_{k}")) | (d <= 0)
        cur = cur.withColumn(f"aliased_{k}", aliased)
        new_cols = []
        for i in range(p + 1):
            for j in range(i, p + 1):
                old = F.col(_m(i, j))
                if i == k and j == k:
                    swept = F.lit(-1.0) / d
                elif i == k:
                    swept = F.col(_m(k, j)) / d
                elif j == k:
                    swept = F.col(_m(i, k)) / d
                else:
                    swept = old - F.col(_m(i, k)) * F.col(_m(k, j)) / d
                new_cols.append(F.when(F.col(f"aliased_{k}"), old).otherwise(swept).alias(_m(i, j)))
        carried.append(f"aliased_{k}")
        cur = cur.select(*carried, *new_cols)

    has_rows = F.col("n") > 0
    b = {k: F.when(has_rows, F.when(F.col(f"aliased_{k}"), F.lit(0.0)).otherwise(F.col(_m(k, p))))
         for k in range(p)}
    b0 = F.col(f"mean_{p}")
    for k in range(p):
        b0 = b0 - b[k] * F.col(f"mean_{k}")
    swept_count = sum((F.when(~F.col(f"aliased_{k}"), 1).otherwise(0) for k in range(p)), F.lit(0))
    inv = []
    for i in range(p):
        for j in range(i, p):
            both = ~F.col(f"aliased_{i}") & ~F.col(f"aliased_{j}")
            inv.append(F.when(both, -F.col(_m(i, j))).alias(f"inv_{i}_{j}"))
    fit = cur.select(
        *keys, "n",
        F.when(has_rows, F.lit(1) + swept_count).cast("int").alias("rank"),
        *[F.col(f"mean_{i}") for i in range(p + 1)],
        *[b[k].alias(f"b_{k}") for k in range(p)],
        *[F.when(has_rows, F.col(f"aliased_{k}")).alias(f"aliased_{k}") for k in range(p)],
        F.when(has_rows, b0).alias("b0"),
        *inv,
        F.when(has_rows, F.greatest(F.col(_m(p, p)), F.lit(0.0))).alias("sse"),
        F.when(has_rows, F.col(f"_ss_{p}")).alias("sst"),
    )
    return fit


def ols_coefficients(fit: DataFrame, xs: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Long table: one row per group and term (intercept first, then ``xs`` in
    order) with ``n``, ``rank``, ``estimate``, ``aliased``, ``std_error``,
    ``t_value`` and ``p_value``.  Tests are NULL for aliased terms and when no
    residual degrees of freedom remain."""
    keys = list(by)
    p = len(xs)
    dfree = (F.col("n") - F.col("rank")).cast("double")
    mse = F.when(dfree > 0, F.col("sse") / dfree)
    # Variance factor of the intercept: 1/n + mean' inv mean over swept terms.
    quad = F.lit(0.0)
    for i in range(p):
        for j in range(p):
            a, c = (i, j) if i <= j else (j, i)
            quad = quad + F.coalesce(F.col(f"inv_{a}_{c}") * F.col(f"mean_{i}") * F.col(f"mean_{j}"), F.lit(0.0))
    terms = [F.struct(F.lit(INTERCEPT).alias("term"), F.lit(0).alias("pos"), F.col("b0").alias("estimate"),
                      F.when(F.col("n") > 0, F.lit(False)).alias("aliased"),
                      (F.try_divide(F.lit(1.0), F.col("n").cast("double")) + quad).alias("vf"))]
    for k, name in enumerate(xs):
        terms.append(F.struct(F.lit(name).alias("term"), F.lit(k + 1).alias("pos"), F.col(f"b_{k}").alias("estimate"),
                              F.col(f"aliased_{k}").alias("aliased"), F.col(f"inv_{k}_{k}").alias("vf")))
    long = fit.select(*keys, "n", "rank", mse.alias("_mse"), (F.col("n") - F.col("rank")).alias("_df"),
                      F.inline(F.array(*terms)))
    se = F.when(~F.col("aliased") & F.col("_mse").isNotNull(), F.sqrt(F.col("_mse") * F.col("vf")))
    long = long.withColumn("std_error", se).withColumn("t_value", F.try_divide(F.col("estimate"), F.col("std_error")))
    long = long.withColumn("p_value", t_two_sided_p(F.col("t_value"), F.col("_df")))
    return long.select(*keys, "term", "pos", "n", "rank", "estimate", "aliased", "std_error", "t_value", "p_value")


def ols_predict(df: DataFrame, fit: DataFrame, y: str, xs: Sequence[str], by: Sequence[str] = (),
                pred: str = "predicted", resid: str = "residual") -> DataFrame:
    """Every row with its fitted value and residual.  The fitted value is NULL when
    a predictor of a non-aliased term is NULL; aliased terms contribute 0.
    Without ``by`` the one-row model is broadcast."""
    keys = list(by)
    p = len(xs)
    model = fit.select(*keys, "b0", *[f"b_{k}" for k in range(p)], *[f"aliased_{k}" for k in range(p)])
    joined = df.join(model, on=keys, how="left") if keys else df.crossJoin(F.broadcast(model))
    value = F.col("b0")
    for k, x in enumerate(xs):
        term = F.when(F.col(f"aliased_{k}"), F.lit(0.0)).otherwise(F.col(f"b_{k}") * F.col(x).cast("double"))
        value = value + term
    # The CASE keeps a later "prediction is not NULL" filter from being turned into
    # a NOT NULL filter on the model columns and pushed into the sweep's projections.
    value = F.when(F.col("b0").isNotNull(), value)
    out = joined.withColumn(pred, value).withColumn(resid, F.col(y).cast("double") - F.col(pred))
    return out.drop("b0", *[f"b_{k}" for k in range(p)], *[f"aliased_{k}" for k in range(p)])


def ols_fit_stats(df: DataFrame, fit: DataFrame, y: str, xs: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """R², adjusted R², ``rmse = sqrt(SSE/n)``, ``root_mse = sqrt(SSE/(n-rank))``,
    mean absolute error and the overall F test, per group.  SSE and MAE come from
    the residuals of the rows used in the fit."""
    keys = list(by)
    names = [*xs, y]
    fitted_rows = df.filter(_complete(df, names))
    pred = ols_predict(fitted_rows, fit, y, xs, keys)
    res = (pred.groupBy(*keys) if keys else pred.groupBy()).agg(
        F.sum(F.col("residual") * F.col("residual")).alias("sse_rows"),
        F.avg(F.abs(F.col("residual"))).alias("mae"))
    base = fit.select(*keys, "n", "rank", "sst")
    joined = base.join(res, on=keys, how="left") if keys else base.crossJoin(res)
    n = F.col("n").cast("double")
    rank = F.col("rank").cast("double")
    sse, sst = F.col("sse_rows"), F.col("sst")
    r2 = F.when(sst > 0, F.lit(1.0) - sse / sst)
    dfree = n - rank
    adj = F.when((dfree > 0) & r2.isNotNull(), F.lit(1.0) - (F.lit(1.0) - r2) * (n - 1.0) / dfree)
    f_value = F.when((rank > 1) & (dfree > 0) & (sse > 0), ((sst - sse) / (rank - 1.0)) / (sse / dfree))
    return joined.select(
        *keys, "n", "rank",
        r2.alias("r_squared"), adj.alias("adj_r_squared"),
        F.when(n > 0, F.sqrt(sse / n)).alias("rmse"),
        F.when(dfree > 0, F.sqrt(sse / dfree)).alias("root_mse"),
        "mae",
        f_value.alias("f_value"),
        f_upper_p(f_value, rank - 1.0, dfree).alias("f_p_value"),
    )
