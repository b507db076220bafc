"""The study's statistics and report figures against NumPy and pandas on its merged table."""

import numpy as np
import pandas as pd
import pytest

from policylens.plans import study, study_stats as s
from policylens.plans.exports import export_dashboard_json
from policylens.plans.model import regression_model_fit

MODEL = ["monthly_change", "rate_change", "basis_points", "rate"]


@pytest.fixture(scope="module")
def merged(spark, small_dir):
    return study.study_merged(spark, small_dir).toPandas().sort_values("obs_date", ignore_index=True)


@pytest.fixture(scope="module")
def complete(merged):
    return merged.dropna(subset=MODEL)


@pytest.fixture(scope="module")
def parameters(spark, small_dir):
    return s.ols_parameter_table(spark, small_dir).toPandas().set_index("term")


@pytest.fixture(scope="module")
def fitted(complete):
    """Least-squares predictions per observation date."""
    x = np.column_stack([np.ones(len(complete)), complete[MODEL[1:]].to_numpy(float)])
    y = complete["monthly_change"].to_numpy(float)
    return pd.Series(x @ np.linalg.lstsq(x, y, rcond=None)[0], index=complete["obs_date"])


def check_correlations(got, rows_of, ranked=False):
    got = got.toPandas()
    assert len(got) == len(s.X_VARS) * len(s.Y_VARS)
    for row in got.itertuples():
        pair = rows_of(row.x, row.y)[[row.x, row.y]].astype(float)
        pair = pair.rank() if ranked else pair
        assert row.n == len(pair)
        assert row.r == pytest.approx(np.corrcoef(pair[row.x], pair[row.y])[0, 1], abs=1e-9)
        assert 0 <= row.p_value <= 1


def test_correlations(spark, small_dir, merged):
    def of_pair(x, y):
        return merged.dropna(subset=[x, y])

    everywhere = merged.dropna(subset=[*s.X_VARS, *s.Y_VARS])
    check_correlations(s.pearson_pairwise(spark, small_dir), of_pair)
    check_correlations(s.pearson_listwise(spark, small_dir), lambda x, y: everywhere)
    check_correlations(s.spearman_pairwise(spark, small_dir), of_pair, ranked=True)


def test_regression_terms(spark, small_dir, complete, parameters):
    kept = [t for t in parameters.index[1:] if not parameters.aliased[t]]
    x = np.column_stack([np.ones(len(complete)), complete[kept].to_numpy(float)])
    y = complete["monthly_change"].to_numpy(float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    sse, free = ((y - x @ beta) ** 2).sum(), len(y) - x.shape[1]
    error = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sse / free)
    terms = parameters.loc[[parameters.index[0], *kept]]
    np.testing.assert_allclose(terms.estimate.astype(float), beta, rtol=1e-6)
    np.testing.assert_allclose(terms.std_error.astype(float), error, rtol=1e-6)
    np.testing.assert_allclose(terms.t_value.astype(float), beta / error, rtol=1e-6)

    r2 = 1 - sse / ((y - y.mean()) ** 2).sum()
    stats = s.ols_fit_stats(spark, small_dir).toPandas().iloc[0]
    assert stats.r_squared == pytest.approx(r2)
    assert stats.adj_r_squared == pytest.approx(1 - (1 - r2) * (len(y) - 1) / free)
    assert stats.rmse == pytest.approx(np.sqrt(sse / len(y)))
    assert stats.root_mse == pytest.approx(np.sqrt(sse / free))
    assert stats.mae == pytest.approx(np.abs(y - x @ beta).mean())
    for column in ("r_squared", "adj_r_squared", "rmse", "root_mse"):
        np.testing.assert_allclose(parameters[column], stats[column])
    for job in (s.ols_coefficients, s.ols_inference):
        part = job(spark, small_dir).toPandas().set_index("term")
        pd.testing.assert_frame_equal(part, parameters[part.columns])


def test_predictions(spark, small_dir, merged, fitted):
    got = s.ols_predictions(spark, small_dir).toPandas().set_index("obs_date")
    assert len(got) == len(merged)
    np.testing.assert_allclose(got.predicted_change[fitted.index], fitted, atol=1e-8)
    np.testing.assert_allclose(got.residual[fitted.index], got.monthly_change[fitted.index] - fitted, atol=1e-8)
    points = s.scatter_points(spark, small_dir).toPandas()
    fit = points[points.kind == "fit"].set_index("obs_date")
    np.testing.assert_allclose(fit.x[fitted.index], fitted, atol=1e-8)
    trend, both = points[points.kind == "trend"].sort_values("obs_date"), merged.dropna(subset=MODEL[:2])
    line = np.polyfit(both.rate_change.astype(float), both.monthly_change, 1)
    np.testing.assert_allclose(trend.fitted, np.polyval(line, both.rate_change.astype(float)), atol=1e-8)


def test_trained_model_gives_the_same_predictions(spark, small_dir, fitted):
    got = regression_model_fit(spark, small_dir).toPandas().set_index("obs_date")
    assert len(got) == len(fitted)
    np.testing.assert_allclose(got.prediction[fitted.index], fitted, atol=1e-4)


def test_variance_across_change_types(spark, small_dir, merged):
    rows = merged.dropna(subset=["avg_daily_return", "change_type"])
    groups = rows.groupby("change_type").avg_daily_return
    within = ((rows.avg_daily_return - groups.transform("mean")) ** 2).sum()
    between = ((groups.mean() - rows.avg_daily_return.mean()) ** 2 * groups.size()).sum()
    k, n = groups.ngroups, len(rows)
    got = s.anova_change_type(spark, small_dir).toPandas().iloc[0]
    assert (got.k, got.n) == (k, n)
    assert got.f_value == pytest.approx(between / (k - 1) / (within / (n - k)))
    pairs = s.tukey_change_type(spark, small_dir).toPandas()
    assert len(pairs) == k * (k - 1) // 2
    means = groups.mean()
    np.testing.assert_allclose(pairs["diff"], means[pairs.group_a].to_numpy() - means[pairs.group_b].to_numpy(), atol=1e-12)


def test_report_figures(spark, small_dir, merged, parameters):
    impact = study.event_impact_month_start(spark, small_dir).toPandas()
    summary = s.run_summary(spark, small_dir).toPandas().iloc[0]
    assert summary.n_events == len(impact)
    assert summary.mean_return_1m == pytest.approx(impact.return_1m.mean())
    assert summary.r_squared == pytest.approx(parameters.r_squared.iloc[0])
    assert summary.headline_r == pytest.approx(merged.rate_change.astype(float).corr(merged.monthly_change))

    labels = s.significance_labels(spark, small_dir).toPandas()
    assert (labels.kind == "return").sum() == 3 * len(impact)
    for row in labels[labels.kind == "return"].itertuples():
        assert row.label == ("positive" if row.value > 0 else "negative" if row.value < 0 else "N/A")

    effect = s.scenario_effect(spark, small_dir).toPandas().set_index("move").effect
    slope = parameters.estimate.where(~parameters.aliased.astype(bool), 0).fillna(0)
    for move, value in effect.items():
        assert value == pytest.approx(move * (slope["rate_change"] + 100 * slope["basis_points"]), abs=1e-9)


def test_first_returns_of_zero_change_few_keys(spark, small_dir, merged):
    got = s.reconcile_outputs(spark, small_dir).toPandas().set_index("column_name")
    assert (got.rows_left == len(merged)).all() and (got.rows_right == len(merged)).all() and (got.n_missing == 0).all()
    for column, row in got.iterrows():
        assert row.mean_left == pytest.approx(merged[column].mean())


def test_dashboard_documents(spark, small_dir, merged):
    counts = export_dashboard_json(spark, small_dir).toPandas().set_index("output").row_count
    assert counts["run_summary"] == 1 and counts["trend_lines"] == 2 and (counts > 0).all()
