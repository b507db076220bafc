"""Statistics and report figures of the single-series study, all computed from
the merged table and the cut-impact table.

X variables are the rate columns, Y the index's monthly measures; the
regression explains the monthly change of the mean level by the rate change,
the change in basis points and the rate level, in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.functions.dates import display_date
from policylens.functions.labels import CUT_TYPES, direction_label, significance_stars
from policylens.functions.numeric import format_fixed, format_signed_pct
from policylens.operators.anova import anova_oneway, tukey_pairs
from policylens.operators.correlation import (
    correlation_matrix as corr_matrix,
    pearson_listwise as pearson_listwise_op,
    pearson_long,
    pearson_pairwise as pearson_pairwise_op,
    spearman_pairwise as spearman_pairwise_op,
)
from policylens.operators.joins import horizon_levels
from policylens.operators.prepare import assemble_features, complete_cases
from policylens.operators.regression import ols_coefficients as coef_op
from policylens.operators.regression import ols_fit, ols_fit_stats as fit_stats_op, ols_predict
from policylens.operators.summary import class_subtotals, class_summary, event_summary
from policylens.operators.summary import volatility_score as volatility_score_op
from policylens.plans.inputs import STUDY_AUTHORITY, ingested_rates, with_ctes
from policylens.plans.study import HORIZONS, STUDY_MERGED_CTES, cut_events, event_impact, stored_merged, study_merged

X_VARS = ["rate", "rate_change", "basis_points"]
Y_VARS = ["avg_close", "avg_daily_return", "volatility", "monthly_change"]
RESPONSE = "monthly_change"
PREDICTORS = ["rate_change", "basis_points", "rate"]


def _impact_of(merged: DataFrame) -> DataFrame:
    return event_impact(merged, by=["authority"], rule="month_start")


def _impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impact_of(study_merged(spark, data_dir))


# ---------------------------------------------------------------------------
# Correlation
# ---------------------------------------------------------------------------

def pearson_pairwise_of(merged: DataFrame) -> DataFrame:
    return pearson_pairwise_op(merged, X_VARS, Y_VARS)


def pearson_listwise_of(merged: DataFrame) -> DataFrame:
    return pearson_listwise_op(merged, X_VARS, Y_VARS)


def spearman_pairwise_of(merged: DataFrame) -> DataFrame:
    return spearman_pairwise_op(merged, X_VARS, Y_VARS)


def pearson_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r, count and p-value of each rate variable with each monthly
    measure, each pair on its own complete rows."""
    return pearson_pairwise_of(study_merged(spark, data_dir))


def pearson_listwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same twelve correlations on rows complete in all seven variables."""
    return pearson_listwise_of(study_merged(spark, data_dir))


def spearman_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlations, ranks taken within each pair's complete rows."""
    return spearman_pairwise_of(study_merged(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full labelled 7 x 7 Pearson matrix on listwise-complete rows."""
    return corr_matrix(study_merged(spark, data_dir), [*X_VARS, *Y_VARS])


def event_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut size against the three-month forward return, and rate change against
    monthly volume."""
    merged = stored_merged(spark, data_dir)
    impact = _impact_of(merged).withColumn("cut_size", F.abs(F.col("basis_points")))
    a = pearson_long(impact, [("cut_size", "return_3m")], with_p=False)
    b = pearson_long(merged, [("rate_change", "total_volume")], with_p=False)
    return a.unionByName(b)


# ---------------------------------------------------------------------------
# Regression
# ---------------------------------------------------------------------------

def _fit(merged: DataFrame) -> DataFrame:
    return ols_fit(merged, RESPONSE, PREDICTORS)


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares estimates with redundant terms flagged as aliased."""
    coefs = coef_op(_fit(study_merged(spark, data_dir)), PREDICTORS)
    return coefs.orderBy("pos").select("term", "estimate", "aliased")


def ols_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard error, t-value and two-sided p-value of every term."""
    coefs = coef_op(_fit(study_merged(spark, data_dir)), PREDICTORS)
    return coefs.orderBy("pos").select("term", "estimate", "std_error", "t_value", "p_value")


def ols_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """R², adjusted R², both root mean squared errors, MAE and the F test."""
    merged = stored_merged(spark, data_dir)
    return fit_stats_op(merged, _fit(merged), RESPONSE, PREDICTORS)


def ols_predictions_of(merged: DataFrame) -> DataFrame:
    pred = ols_predict(merged, _fit(merged), RESPONSE, PREDICTORS, pred="predicted_change")
    return pred.select("obs_date", "monthly_change", "rate_change", "basis_points", "rate",
                       "predicted_change", "residual")


def ols_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value and residual for every merged row, incomplete rows kept."""
    return ols_predictions_of(stored_merged(spark, data_dir))


def ols_parameter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per term with estimate, tests, aliasing and the fit statistics."""
    return ols_parameter_table_of(stored_merged(spark, data_dir))


def ols_parameter_table_of(merged: DataFrame) -> DataFrame:
    fit = _fit(merged)
    coefs = coef_op(fit, PREDICTORS)
    stats = fit_stats_op(merged, fit, RESPONSE, PREDICTORS).select("r_squared", "adj_r_squared", "rmse", "root_mse")
    return coefs.crossJoin(F.broadcast(stats)).orderBy("pos").select(
        "term", "estimate", "std_error", "t_value", "p_value", "aliased",
        "r_squared", "adj_r_squared", "rmse", "root_mse")


def _line(df: DataFrame, y: str, x: str) -> DataFrame:
    yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
    agg = df.agg(F.regr_count(yc, xc).alias("n"), F.regr_sxx(yc, xc).alias("sxx"),
                 F.regr_syy(yc, xc).alias("syy"), F.regr_sxy(yc, xc).alias("sxy"),
                 F.regr_avgx(yc, xc).alias("mx"), F.regr_avgy(yc, xc).alias("my"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return agg.select(
        F.lit(y).alias("y"), F.lit(x).alias("x"), "n",
        slope.alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r_squared"))


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-variable least-squares lines: monthly change on rate change, volatility
    on rate."""
    merged = study_merged(spark, data_dir)
    return _line(merged, "monthly_change", "rate_change").unionByName(_line(merged, "volatility", "rate"))


def regression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature arrays ``[rate_change, basis_points, rate]`` and labels of the rows
    complete in the regression's variables."""
    merged = complete_cases(study_merged(spark, data_dir), [RESPONSE, *PREDICTORS])
    return assemble_features(merged, PREDICTORS).select(
        "obs_date", "features", F.col(RESPONSE).cast("double").alias("label"))


# ---------------------------------------------------------------------------
# ANOVA
# ---------------------------------------------------------------------------

def anova_change_type_of(merged: DataFrame) -> DataFrame:
    return anova_oneway(merged, "avg_daily_return", "change_type")


def tukey_change_type_of(merged: DataFrame) -> DataFrame:
    return tukey_pairs(merged, "avg_daily_return", "change_type")


def anova_change_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of the index's mean daily return across change types."""
    return anova_change_type_of(study_merged(spark, data_dir))


def tukey_change_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey-Kramer 95% limits for every pair of change types."""
    return tukey_change_type_of(study_merged(spark, data_dir))


# ---------------------------------------------------------------------------
# Summaries
# ---------------------------------------------------------------------------

def _cut_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_events(study_merged(spark, data_dir))


def cut_class_summary_of(merged: DataFrame) -> DataFrame:
    return class_summary(cut_events(merged), ["significant_cut"],
                         ["basis_points", "avg_daily_return", "volatility", "monthly_change"])


def cut_event_summary_of(merged: DataFrame) -> DataFrame:
    return event_summary(
        cut_events(merged), ["significant_cut"],
        {"mean_basis_points": "basis_points", "mean_return": "avg_daily_return",
         "mean_volatility": "volatility", "mean_monthly_change": "monthly_change"},
        spread="basis_points", spread_out="std_basis_points")


def cut_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median, spread and range of four variables per significance
    class of cuts."""
    return cut_class_summary_of(study_merged(spark, data_dir))


def cut_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per significance class: events, four means and the spread of cut sizes."""
    return cut_event_summary_of(study_merged(spark, data_dir))


def cut_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut summary over every combination of change type and significance class,
    with subtotals and a grand total."""
    out = class_subtotals(_cut_rows(spark, data_dir), ["change_type", "significant_cut"], [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("basis_points").cast("double")).alias("mean_basis_points"),
        F.avg("avg_daily_return").alias("mean_daily_return"),
        F.avg("monthly_change").alias("mean_monthly_change"),
    ])
    return out.select("change_type", "significant_cut", "grouping", "n", "mean_basis_points",
                      "mean_daily_return", "mean_monthly_change")


def mean_forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the known forward returns at each horizon over all cuts."""
    impact = _impact(spark, data_dir)
    return impact.agg(*[F.avg(f"return_{h}m").alias(f"mean_return_{h}m") for h in HORIZONS],
                      *[F.count(f"return_{h}m").alias(f"n_{h}m") for h in HORIZONS])


def volatility_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merged row's volatility as a percent deviation from the mean."""
    return volatility_score_op(study_merged(spark, data_dir)).select(
        "obs_date", "volatility", "mean_volatility", "score")


def _long_returns(impact: DataFrame) -> DataFrame:
    items = F.array(*[F.struct(F.lit(h).alias("horizon_months"), F.col(f"return_{h}m").alias("return_pct"))
                      for h in HORIZONS])
    return impact.select("obs_date", "significant_cut", F.inline(items))


def horizon_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per horizon: count of known returns, their mean and the share above zero."""
    long = _long_returns(_impact(spark, data_dir))
    horizons = spark.createDataFrame([(h,) for h in HORIZONS], "horizon_months int")
    stats = long.filter(F.col("return_pct").isNotNull()).groupBy("horizon_months").agg(
        F.count(F.lit(1)).alias("n"), F.avg("return_pct").alias("mean_return"),
        F.avg(F.when(F.col("return_pct") > 0, 1.0).otherwise(0.0)).alias("share_positive"))
    return (F.broadcast(horizons).join(stats, on="horizon_months", how="left")
            .select("horizon_months", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
                    "mean_return", "share_positive"))


def impact_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward return per cut and horizon in long form."""
    return _long_returns(_impact(spark, data_dir)).select("obs_date", "horizon_months", "significant_cut",
                                                         "return_pct")


def regime_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly change and volatility in cut, hold and hike regimes."""
    merged = study_merged(spark, data_dir)
    regime = (F.when(F.col("change_type").isin(list(CUT_TYPES)), "cut")
               .when(F.col("change_type") == "Hold", "hold")
               .when(F.col("change_type") == "Hike", "hike"))
    return (merged.withColumn("regime", regime).filter(F.col("regime").isNotNull())
                  .groupBy("regime").agg(F.count(F.lit(1)).alias("n"),
                                         F.avg("monthly_change").alias("mean_monthly_change"),
                                         F.avg("volatility").alias("mean_volatility")))


def significance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star labels of the regression p-values and direction labels of the
    forward returns."""
    merged = stored_merged(spark, data_dir)
    coefs = coef_op(_fit(merged), PREDICTORS)
    terms = coefs.select(F.lit("term").alias("kind"), F.col("term").alias("name"),
                         F.col("p_value").alias("value"), significance_stars("p_value").alias("label"))
    long = _long_returns(_impact_of(merged))
    returns = long.select(
        F.lit("return").alias("kind"),
        F.concat(F.date_format("obs_date", "yyyy-MM-dd"), F.lit("_"), F.col("horizon_months").cast("string"),
                 F.lit("m")).alias("name"),
        F.col("return_pct").alias("value"), direction_label("return_pct").alias("label"))
    return terms.unionByName(returns)


# Rate moves of the scenario table, in percentage points.
SCENARIO_MOVES = (-0.50, -0.25, 0.0, 0.25, 0.50)


def scenario_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted monthly change for given rate moves: rate change m, basis points
    100 m and the latest rate plus m; aliased terms contribute nothing."""
    fit = _fit(study_merged(spark, data_dir))
    rates = ingested_rates(spark, data_dir, STUDY_AUTHORITY)
    latest = rates.agg(F.max_by("rate", "obs_date").alias("latest_rate"))
    moves = spark.createDataFrame([(float(m),) for m in SCENARIO_MOVES], "move double")
    model = fit.select("b0", "b_0", "b_1", "b_2").crossJoin(latest)
    m = F.col("move")
    effect = F.col("b_0") * m + F.col("b_1") * (m * 100.0)
    return (moves.crossJoin(F.broadcast(model))
                 .select("move", effect.alias("effect"),
                         (F.col("b0") + effect + F.col("b_2") * (F.col("latest_rate") + m)).alias("predicted_change")))


def rally_duration(spark: SparkSession, data_dir: str, max_months: int = 12) -> DataFrame:
    """Consecutive months the index's monthly mean level kept rising after each
    cut, up to ``max_months``."""
    merged = study_merged(spark, data_dir)
    events = cut_events(merged).select("authority", "obs_date", F.col("avg_close").alias("level_0m"))
    levels = horizon_levels(events, merged.select("authority", "obs_date", "avg_close"), by=["authority"],
                            time="obs_date", value="avg_close", horizons=range(1, max_months + 1))
    ok = F.lit(True)
    rising = F.lit(0)
    for k in range(1, max_months + 1):
        cur, prev = F.col(f"level_{k}m"), F.col(f"level_{k - 1}m")
        ok = ok & F.coalesce(cur > prev, F.lit(False))
        rising = rising + F.when(ok, 1).otherwise(0)
    return levels.select("obs_date", rising.cast("int").alias("months_rising"),
                         (rising == max_months).alias("capped"))


def formatted_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut impact as display text: 01MAR2020 dates, two-decimal rates and signed
    percent returns."""
    impact = _impact(spark, data_dir)
    return impact.select(
        "obs_date", display_date("obs_date").alias("date_label"), format_fixed("rate", 2).alias("rate_text"),
        *[format_signed_pct(f"return_{h}m").alias(f"return_{h}m_text") for h in HORIZONS])


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point pairs for two scatter charts: monthly change against rate change with
    the fitted line, and actual against predicted change."""
    merged = stored_merged(spark, data_dir)
    line = _line(merged, "monthly_change", "rate_change").select("slope", "intercept")
    trend = (merged.filter(F.col("rate_change").isNotNull() & F.col("monthly_change").isNotNull())
                   .crossJoin(F.broadcast(line))
                   .select(F.lit("trend").alias("kind"), "obs_date", F.col("rate_change").alias("x"),
                           F.col("monthly_change").alias("y"),
                           (F.col("intercept") + F.col("slope") * F.col("rate_change")).alias("fitted")))
    pred = ols_predict(merged, _fit(merged), RESPONSE, PREDICTORS, pred="predicted_change")
    fit = (pred.filter(F.col("predicted_change").isNotNull() & F.col("monthly_change").isNotNull())
               .select(F.lit("fit").alias("kind"), "obs_date", F.col("predicted_change").alias("x"),
                       F.col("monthly_change").alias("y"), F.col("predicted_change").alias("fitted")))
    return trend.unionByName(fit)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: cut count, headline correlation (rate change with monthly change,
    chosen by name), regression R² and mean one-month return."""
    merged = stored_merged(spark, data_dir)
    return run_summary_of(merged, _impact_of(merged))


def run_summary_of(merged: DataFrame, impact: DataFrame) -> DataFrame:
    events = impact.agg(F.count(F.lit(1)).alias("n_events"), F.avg("return_1m").alias("mean_return_1m"))
    headline = pearson_long(merged, [("rate_change", "monthly_change")], with_p=False).select(
        F.col("r").alias("headline_r"))
    r2 = fit_stats_op(merged, _fit(merged), RESPONSE, PREDICTORS).select("r_squared")
    return events.crossJoin(headline).crossJoin(r2).select("n_events", "headline_r", "r_squared", "mean_return_1m")


def reconcile(left: DataFrame, right: DataFrame, keys: list[str], cols: list[str], tol: float = 0.01) -> DataFrame:
    """Compare two versions of a table: row counts, column means, keys on one side
    only and keys whose values differ (one NULL, or by at least ``tol``)."""
    l_rows = left.agg(F.count(F.lit(1)).alias("rows_left"),
                      *[F.avg(c).alias(f"_ml_{i}") for i, c in enumerate(cols)])
    r_rows = right.agg(F.count(F.lit(1)).alias("rows_right"),
                       *[F.avg(c).alias(f"_mr_{i}") for i, c in enumerate(cols)])
    lsel = left.select(*keys, F.lit(True).alias("_in_l"), *[F.col(c).alias(f"_l_{i}") for i, c in enumerate(cols)])
    rsel = right.select(*keys, F.lit(True).alias("_in_r"), *[F.col(c).alias(f"_r_{i}") for i, c in enumerate(cols)])
    both = lsel.join(rsel, on=keys, how="full_outer")
    in_both = F.col("_in_l").isNotNull() & F.col("_in_r").isNotNull()
    diffs = [F.sum(F.when(in_both & (
        (F.col(f"_l_{i}").isNull() != F.col(f"_r_{i}").isNull())
        | (F.abs(F.col(f"_l_{i}") - F.col(f"_r_{i}")) >= tol)), 1).otherwise(0)).alias(f"_d_{i}")
        for i in range(len(cols))]
    per_key = both.agg(F.sum(F.when(in_both, 0).otherwise(1)).alias("n_missing"), *diffs)
    wide = l_rows.crossJoin(r_rows).crossJoin(per_key)
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_ml_{i}").alias("mean_left"),
                               F.col(f"_mr_{i}").alias("mean_right"), F.col(f"_d_{i}").cast("bigint").alias("n_diff"))
                      for i, c in enumerate(cols)])
    return wide.select("rows_left", "rows_right", F.coalesce(F.col("n_missing"), F.lit(0)).cast("bigint").alias("n_missing"),
                       F.inline(items)).select(
        "column_name", "rows_left", "rows_right", "mean_left", "mean_right", "n_missing", "n_diff")


def reconcile_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged table with NULL first returns against the zero-filled version."""
    left = study_merged(spark, data_dir, first="null")
    right = study_merged(spark, data_dir, first="zero")
    return reconcile(left, right, ["obs_date"], ["avg_daily_return", "volatility", "monthly_change"])


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).  P-values and Tukey limits need distribution
# functions DuckDB lacks; those jobs are checked against known answers instead.
# ---------------------------------------------------------------------------

_M = STUDY_MERGED_CTES


def _impact_cte(level_expr) -> str:
    cols = ", ".join(f"{level_expr(h)} AS level_{h}m" for h in HORIZONS)
    rets = ", ".join(f"CASE WHEN level_at_event = 0 THEN NULL ELSE (level_{h}m - level_at_event) / level_at_event * 100 END"
                     f" AS return_{h}m" for h in HORIZONS)
    return f"""
impact_levels AS (
    SELECT e.obs_date, e.change_type, e.rate, e.basis_points, e.significant_cut, e.avg_close AS level_at_event, {cols}
    FROM cut_events e
),
impact AS (SELECT *, {rets} FROM impact_levels)"""


_MONTH_START_IMPACT = _impact_cte(
    lambda h: f"(SELECT m.avg_close FROM merged m WHERE m.obs_date = "
              f"CAST(date_trunc('month', e.obs_date) + INTERVAL {h} MONTH AS DATE))")

_LONG_RETURNS = "\nlong_returns AS (" + " UNION ALL ".join(
    f"SELECT obs_date, {h} AS horizon_months, significant_cut, return_{h}m AS return_pct FROM impact"
    for h in HORIZONS) + ")"

VOLATILITY_SCORE_SQL = with_ctes(*_M, body="""
SELECT obs_date, volatility, m AS mean_volatility,
       CASE WHEN volatility IS NULL OR m IS NULL THEN 0.0 WHEN m = 0 THEN NULL
            ELSE (volatility - m) / m * 100 END AS score
FROM merged, (SELECT avg(volatility) AS m FROM merged)""")

CUT_CLASS_SUMMARY_SQL = with_ctes(*_M, body="""
SELECT significant_cut, variable, count(value) AS n, avg(value) AS mean, median(value) AS median,
       stddev_samp(value) AS std, min(value) AS min, max(value) AS max
FROM (
    SELECT significant_cut, 'basis_points' AS variable, CAST(basis_points AS DOUBLE) AS value FROM cut_events
    UNION ALL SELECT significant_cut, 'avg_daily_return', avg_daily_return FROM cut_events
    UNION ALL SELECT significant_cut, 'volatility', volatility FROM cut_events
    UNION ALL SELECT significant_cut, 'monthly_change', monthly_change FROM cut_events)
GROUP BY 1, 2""")

CUT_EVENT_SUMMARY_SQL = with_ctes(*_M, body="""
SELECT significant_cut, count(*) AS n, avg(basis_points) AS mean_basis_points, avg(avg_daily_return) AS mean_return,
       avg(volatility) AS mean_volatility, avg(monthly_change) AS mean_monthly_change,
       stddev_samp(basis_points) AS std_basis_points
FROM cut_events GROUP BY 1""")

CUT_SUMMARY_CUBE_SQL = with_ctes(*_M, body="""
SELECT change_type, significant_cut, CAST(grouping(change_type, significant_cut) AS INTEGER) AS grouping,
       count(*) AS n, avg(basis_points) AS mean_basis_points, avg(avg_daily_return) AS mean_daily_return,
       avg(monthly_change) AS mean_monthly_change
FROM cut_events GROUP BY CUBE (change_type, significant_cut)""")

MEAN_FORWARD_RETURN_SQL = with_ctes(*_M, _MONTH_START_IMPACT, body="""
SELECT avg(return_1m) AS mean_return_1m, avg(return_3m) AS mean_return_3m, avg(return_6m) AS mean_return_6m,
       count(return_1m) AS n_1m, count(return_3m) AS n_3m, count(return_6m) AS n_6m
FROM impact""")

IMPACT_BARS_SQL = with_ctes(*_M, _MONTH_START_IMPACT, _LONG_RETURNS, body="""
SELECT obs_date, CAST(horizon_months AS INTEGER) AS horizon_months, significant_cut, return_pct FROM long_returns""")

HORIZON_SCORECARD_SQL = with_ctes(*_M, _MONTH_START_IMPACT, _LONG_RETURNS, body="""
SELECT CAST(h.horizon_months AS INTEGER) AS horizon_months, count(r.return_pct) AS n, avg(r.return_pct) AS mean_return,
       avg(CASE WHEN r.return_pct > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE r.return_pct IS NOT NULL) AS share_positive
FROM (VALUES (1), (3), (6)) h(horizon_months)
LEFT JOIN long_returns r ON r.horizon_months = h.horizon_months
GROUP BY 1""")

REGIME_COMPARISON_SQL = with_ctes(*_M, body="""
SELECT regime, count(*) AS n, avg(monthly_change) AS mean_monthly_change, avg(volatility) AS mean_volatility
FROM (SELECT *, CASE WHEN change_type IN ('Cut', 'Emergency Cut') THEN 'cut' WHEN change_type = 'Hold' THEN 'hold'
                     WHEN change_type = 'Hike' THEN 'hike' END AS regime FROM merged)
WHERE regime IS NOT NULL GROUP BY 1""")


def _rally_sql(max_months: int = 12) -> str:
    levels = ", ".join(
        f"(SELECT m.avg_close FROM merged m WHERE m.obs_date = "
        f"CAST(date_trunc('month', e.obs_date) + INTERVAL {k} MONTH AS DATE)) AS l{k}" for k in range(1, max_months + 1))
    ok = []
    for k in range(1, max_months + 1):
        ok.append(" AND ".join(f"coalesce(l{j} > l{j - 1}, false)" for j in range(1, k + 1)))
    rising = " + ".join(f"CASE WHEN {cond} THEN 1 ELSE 0 END" for cond in ok)
    return with_ctes(*_M, body=f"""
SELECT obs_date, CAST({rising} AS INTEGER) AS months_rising, ({rising}) = {max_months} AS capped
FROM (SELECT e.obs_date, e.avg_close AS l0, {levels} FROM cut_events e)""")


RALLY_DURATION_SQL = _rally_sql()


def _pair_r(x: str, y: str) -> str:
    return (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END")


_SEVEN = [*X_VARS, *Y_VARS]

CORRELATION_MATRIX_SQL = with_ctes(*_M, """
complete AS (SELECT * FROM merged WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _SEVEN) + ")", body=(
    " UNION ALL ".join(
        f"SELECT '{a}' AS row_var, '{b}' AS col_var, "
        + (f"CASE WHEN ({_pair_r(a, b)}) IS NOT NULL THEN 1.0 END" if a == b else _pair_r(a, b))
        + " AS r FROM complete" for a in _SEVEN for b in _SEVEN)))

TREND_LINES_SQL = with_ctes(*_M, body=" UNION ALL ".join(f"""
SELECT '{y}' AS y, '{x}' AS x, regr_count({y}, {x}) AS n,
       CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 THEN regr_sxy({y}, {x}) / regr_sxx({y}, {x}) END AS slope,
       CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0
            THEN regr_avgy({y}, {x}) - regr_sxy({y}, {x}) / regr_sxx({y}, {x}) * regr_avgx({y}, {x}) END AS intercept,
       CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0
            THEN regr_sxy({y}, {x}) * regr_sxy({y}, {x}) / (regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS r_squared
FROM merged""" for y, x in [("monthly_change", "rate_change"), ("volatility", "rate")]))

EVENT_CORRELATIONS_SQL = with_ctes(*_M, _MONTH_START_IMPACT, body=f"""
SELECT 'cut_size' AS x, 'return_3m' AS y, regr_count(return_3m, cut_size) AS n, {_pair_r('cut_size', 'return_3m')} AS r
FROM (SELECT abs(basis_points) AS cut_size, return_3m FROM impact)
UNION ALL
SELECT 'rate_change', 'total_volume', regr_count(total_volume, rate_change), {_pair_r('rate_change', 'total_volume')}
FROM merged""")


def _signed(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'N/A' ELSE "
            f"(CASE WHEN round({c}, 2) > 0 THEN '+' WHEN round({c}, 2) < 0 THEN '-' ELSE '' END) "
            f"|| printf('%.2f', abs(round({c}, 2))) || '%' END")


FORMATTED_IMPACT_REPORT_SQL = with_ctes(*_M, _MONTH_START_IMPACT, body=f"""
SELECT obs_date, upper(strftime(obs_date, '%d%b%Y')) AS date_label, printf('%.2f', round(rate, 2)) AS rate_text,
       {_signed('return_1m')} AS return_1m_text, {_signed('return_3m')} AS return_3m_text,
       {_signed('return_6m')} AS return_6m_text
FROM impact""")

REGRESSION_FEATURES_SQL = with_ctes(*_M, body="""
SELECT obs_date, [rate_change, CAST(basis_points AS DOUBLE), rate] AS features, monthly_change AS label
FROM merged WHERE monthly_change IS NOT NULL AND rate_change IS NOT NULL AND basis_points IS NOT NULL
  AND rate IS NOT NULL""")
