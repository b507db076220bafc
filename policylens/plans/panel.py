"""Studies over all securities at once: what cuts and rate changes do to returns.

Every job reduces prices or the merged table per security first, and then per
rate-setter, sector and calendar month.  What is left after that has a size given
by the calendar, so the last steps cost nothing at any number of securities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policylens.functions.distributions import t_two_sided_p
from policylens.functions.numeric import pct_change
from policylens.operators.events import events_of_series, with_starting
from policylens.operators.prepare import complete_cases, select_events
from policylens.operators.regression import ols_fit, ols_fit_moments
from policylens.plans.inputs import curated_prices, ingested_rates, security_master
from policylens.plans.prices import security_returns
from policylens.plans.securities import build_merged_by_security
from policylens.plans.study import HORIZONS
from policylens.plans.study_stats import PREDICTORS, RESPONSE
from policylens.sources.tables import raw_table

MIN_TRAINING_MONTHS = 24


def cut_surprises(rates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Cuts split into what the market expected and what it did not.

    The expected rate is the mean of the distinct quotes on the last quoted day before
    the cut; cuts without one are left out."""
    known = complete_cases(quotes, ["expected_rate"]).distinct().groupBy("authority", F.col("quote_date").alias("day")).agg(
        F.avg("expected_rate").alias("expected_rate"))
    cuts = select_events(rates).filter("rate IS NOT NULL AND rate_change IS NOT NULL").select(
        "authority", F.col("obs_date").alias("day"), "rate", "rate_change")
    # A quote of the day of the cut looks past it, so cuts come first within a day.
    order = Window.partitionBy("authority").orderBy("day", F.col("rate").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    both = cuts.unionByName(known, allowMissingColumns=True).withColumn(
        "expected", F.last("expected_rate", ignorenulls=True).over(order))
    surprise = F.col("rate") - F.col("expected")
    return both.filter("rate IS NOT NULL AND expected IS NOT NULL").select(
        "authority", F.col("day").alias("obs_date"), F.round(surprise, 6).alias("surprise"),
        F.round(F.col("rate_change") - surprise, 6).alias("expected_change"))


def cut_surprise_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security, the regression of its return on the first trading day on or after a
    cut on the cut's unexpected and expected part.  Redundant terms have no effect."""
    surprises = cut_surprises(ingested_rates(spark, data_dir), raw_table(spark, data_dir, "rate_expectations"))
    series = events_of_series(security_master(spark, data_dir).select("security_id", "authority"), surprises, on="authority")
    returns = security_returns(curated_prices(spark, data_dir)).select("security_id", "trade_date", "daily_return")
    responses = with_starting(returns, series, "security_id", "trade_date").filter(
        "daily_return IS NOT NULL").select("security_id", "authority", "daily_return", F.inline("starting"))
    fit = ols_fit(responses, "daily_return", ["surprise", "expected_change"], by=["security_id", "authority"])
    return fit.select("security_id", "authority", "n", "rank", F.col("b0").alias("intercept"),
                      F.when(~F.col("aliased_0"), F.col("b_0")).alias("surprise_effect"),
                      F.when(~F.col("aliased_1"), F.col("b_1")).alias("expected_effect"),
                      F.when(F.col("sst") > 0, 1.0 - F.col("sse") / F.col("sst")).alias("r_squared"))


def cut_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly return of holding the securities whose rate-setter cut in the 1, 3 or 6
    months before, beside that of holding all, and what each strategy grows to."""
    closes = curated_prices(spark, data_dir).groupBy("security_id", F.trunc("trade_date", "month").alias("month")).agg(
        F.max_by("close", "trade_date").alias("close"))
    w = Window.partitionBy("security_id").orderBy("month")
    last_month = F.add_months(F.lag("month").over(w), 1) == F.col("month")
    returns = closes.select("security_id", "month", F.when(last_month, pct_change("close", F.lag("close").over(w))).alias("ret"))
    setters = security_master(spark, data_dir).select("security_id", "authority").filter("authority IS NOT NULL")
    per_setter = returns.filter("ret IS NOT NULL").join(setters, on="security_id").groupBy("authority", "month").agg(
        F.count("ret").alias("n"), F.sum("ret").alias("total"))

    horizons = F.explode(F.array(*[F.lit(h) for h in HORIZONS])).alias("horizon_months")
    cuts = select_events(ingested_rates(spark, data_dir)).select("authority", F.trunc("obs_date", "month").alias("cut"), horizons)
    held = cuts.select("authority", "horizon_months", "cut", F.explode(F.sequence(F.lit(1), "horizon_months")).alias("later")).select(
        "authority", "horizon_months", F.add_months("cut", F.col("later")).alias("month"), F.lit(True).alias("held")).distinct()
    rows = per_setter.select("*", horizons).join(held, on=["authority", "horizon_months", "month"], how="left")
    months = rows.groupBy("horizon_months", "month").agg(
        F.coalesce(F.sum(F.when(F.col("held"), F.col("n"))), F.lit(0)).alias("n_held"),
        (F.sum(F.when(F.col("held"), F.col("total"))) / F.sum(F.when(F.col("held"), F.col("n")))).alias("held_return"),
        F.sum("n").alias("n_all"), (F.sum("total") / F.sum("n")).alias("all_return"))
    so_far = Window.partitionBy("horizon_months").orderBy("month")

    def growth(ret: str):
        return F.product(1.0 + F.coalesce(F.col(ret), F.lit(0.0)) / 100.0).over(so_far)

    return months.select("horizon_months", F.date_format("month", "yyyyMM").alias("year_month"), "n_held", "held_return",
                         "n_all", "all_return", (F.col("held_return") - F.col("all_return")).alias("excess_return"),
                         growth("held_return").alias("held_growth"), growth("all_return").alias("all_growth"))


def pooled_sensitivity(rows: DataFrame) -> DataFrame:
    """Per sector, the slope of ``monthly_change`` on ``rate_change`` within securities,
    with standard errors that let the securities of a month move together.

    ``rows`` are complete and have ``security_id``, ``sector`` and ``year_month``."""
    security = Window.partitionBy("security_id")
    moved = F.min("rate_change").over(security) < F.max("rate_change").over(security)
    centred = rows.select(
        "sector", "year_month",
        # Exactly 0 for a constant rate, whatever the rounding of its mean.
        F.when(moved, F.col("rate_change") - F.avg("rate_change").over(security)).otherwise(0.0).alias("x"),
        (F.col("monthly_change") - F.avg("monthly_change").over(security)).alias("y"),
        (F.row_number().over(security.orderBy("obs_date")) == 1).cast("long").alias("first_row"))
    months = centred.groupBy("sector", "year_month").agg(
        F.count("*").alias("n"), F.sum("first_row").alias("n_securities"),
        F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("x") * F.col("x")).alias("xx"))
    sectors = months.groupBy("sector").agg(
        F.sum("n").alias("n"), F.sum("n_securities").alias("n_securities"), F.count("*").alias("n_months"),
        F.sum("xy").alias("xy"), F.sum("xx").alias("xx"), F.collect_list(F.struct("xy", "xx")).alias("months"))
    fitted = sectors.withColumn("estimate", F.try_divide("xy", "xx"))
    spread = F.aggregate("months", F.lit(0.0), lambda total, m: total + F.pow(m["xy"] - F.col("estimate") * m["xx"], F.lit(2.0)))
    groups = F.col("n_months")
    error = F.when((groups >= 3) & F.col("estimate").isNotNull(), F.sqrt(groups / (groups - 1) * spread) / F.col("xx"))
    tested = fitted.withColumn("std_error", error).withColumn("t_value", F.try_divide("estimate", "std_error"))
    return tested.select("sector", "n", "n_securities", "n_months", "estimate", "std_error", "t_value",
                         t_two_sided_p("t_value", groups - 1).alias("p_value"))


def sector_rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each sector's monthly changes follow the rate changes of its securities'
    rate-setters, in percent for each percentage point."""
    sectors = security_master(spark, data_dir).select("security_id", "sector")
    merged = complete_cases(build_merged_by_security(spark, data_dir), ["monthly_change", "rate_change"])
    return pooled_sensitivity(merged.join(sectors, on="security_id", how="left"))


def forecast_errors(rows: DataFrame, min_months: int = MIN_TRAINING_MONTHS) -> DataFrame:
    """Forecast each month of a rate-setter by the regression over its earlier months.

    All securities share the predictors of an observation, so its rows are first reduced
    to their number, mean and spread.  Running sums of these give the moments of every
    training set, and the regression is solved from the moments."""
    p = len(PREDICTORS)
    observations = rows.groupBy("authority", "year_month", "obs_date", *PREDICTORS).agg(
        F.count("*").alias("rows"), F.avg(RESPONSE).alias(f"v{p}"),
        (F.var_pop(RESPONSE) * F.count("*")).alias("spread"))
    by_date = Window.partitionBy("authority").orderBy("obs_date")
    month = F.year("obs_date") * 12 + F.month("obs_date")
    # Measured from the first observation, a predictor that never moved is exactly 0.
    centred = observations.select(
        "authority", "year_month", "rows", "spread", f"v{p}", month.alias("month"),
        *[(F.col(x) - F.first(x).over(by_date)).cast("double").alias(f"v{i}") for i, x in enumerate(PREDICTORS)])
    by_month = Window.partitionBy("authority").orderBy("month")
    earlier = by_month.rangeBetween(Window.unboundedPreceding, -1)

    def total(value):
        return F.sum(F.col("rows") * value).over(earlier)

    pairs = [(i, j) for i in range(p + 1) for j in range(i, p + 1)]
    sums = centred.select(
        "*", F.sum("rows").over(earlier).alias("n"), (F.dense_rank().over(by_month) - 1).alias("months"),
        F.sum("spread").over(earlier).alias("within"), *[total(F.col(f"v{i}")).alias(f"s{i}") for i in range(p + 1)],
        *[total(F.col(f"v{i}") * F.col(f"v{j}")).alias(f"s{i}_{j}") for i, j in pairs]).filter(F.col("months") >= min_months)
    n = F.col("n")
    kept = ["authority", "year_month", "rows", "spread", *[f"v{i}" for i in range(p + 1)]]
    moments = sums.select(
        *kept, "n", *[(F.col(f"s{i}") / n).alias(f"mean_{i}") for i in range(p + 1)],
        *[((F.col(f"s{i}_{j}") + (F.col("within") if i == p else F.lit(0.0))) / n
           - F.col(f"s{i}") / n * F.col(f"s{j}") / n).alias(f"_c_{i}_{j}") for i, j in pairs])
    fit = ols_fit_moments(moments, p, by=kept)
    forecast = sum((F.col(f"b_{i}") * F.col(f"v{i}") for i in range(p)), F.col("b0"))

    def squared_error(guess):
        return F.sum(F.col("spread") + F.col("rows") * F.pow(F.col(f"v{p}") - guess, F.lit(2.0)))

    months = fit.groupBy("authority", "year_month").agg(
        F.max("n").alias("n_train"), F.sum("rows").alias("n_test"),
        squared_error(forecast).alias("model"), squared_error(F.col(f"mean_{p}")).alias("mean"))
    return months.select("authority", "year_month", "n_train", "n_test",
                         F.sqrt(F.col("model") / F.col("n_test")).alias("model_rmse"),
                         F.sqrt(F.col("mean") / F.col("n_test")).alias("mean_rmse"),
                         (1.0 - F.try_divide("model", "mean")).alias("skill"))


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-sample test of the study's regression: each month forecast from the months
    before it, compared with the plain mean of those months."""
    return forecast_errors(complete_cases(build_merged_by_security(spark, data_dir), [RESPONSE, *PREDICTORS]))
