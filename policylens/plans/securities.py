"""Many-series jobs: every security against its own rate-setter.

The merged table is built for all securities at once: each security with
curated prices and a known rate-setter gets one row per observation of that
rate-setter, joined to its own monthly statistics.  The rate table, venues and
index levels are fixed in size, so they are broadcast after a bounded count;
the security master and prices grow with the data, so joins against them are
left to Spark's planner, which broadcasts only below its size threshold and
otherwise shuffles on ``security_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policylens.config import cut_lineage, maybe_broadcast, table_path
from policylens.functions.numeric import pct_change
from policylens.operators.anova import anova_oneway
from policylens.operators.correlation import pearson_long, spearman_long
from policylens.operators.joins import forward_returns, horizon_windows
from policylens.operators.prepare import select_events
from policylens.operators.regression import ols_coefficients, ols_fit
from policylens.operators.timeseries import first_last, period_change, rank_within
from policylens.plans.inputs import (
    CLEAN_INDEX_CTE,
    CURATED_PRICES_CTE,
    INGESTED_RATES_CTE,
    SECURITY_MASTER_CTE,
    clean_index,
    curated_prices,
    ingested_rates,
    security_master,
    with_ctes,
)
from policylens.plans.prices import (
    SECURITY_MONTHLY_CTE,
    SECURITY_RETURNS_CTE,
    security_monthly_stats,
    security_returns,
)
from policylens.plans.study import HORIZONS, STAT_COLUMNS, cut_events
from policylens.sources.sinks import materialize
from policylens.sources.tables import raw_table
from policylens.plans.study_stats import PREDICTORS, RESPONSE, X_VARS, Y_VARS

MERGED_BY_SECURITY_COLUMNS = [
    "security_id", "authority", "obs_date", "year_month", "rate", "rate_change", "change_type", "basis_points",
    "avg_close", "avg_daily_return", "volatility", "min_close", "max_close", "total_volume", "trading_days",
    "monthly_change",
]

IMPACT_BY_SECURITY_COLUMNS = [
    "security_id", "authority", "obs_date", "change_type", "rate", "basis_points", "significant_cut",
    "level_at_event", "level_1m", "level_3m", "level_6m", "return_1m", "return_3m", "return_6m",
]


def merged_by_security(monthly: DataFrame, master: DataFrame, rates: DataFrame, first: str = "null",
                       rates_proof: DataFrame | None = None) -> DataFrame:
    """Merged table for many securities.  ``monthly`` holds per-security monthly
    statistics; ``master`` maps security_id to authority; ``rates`` are the
    ingested observations of all rate-setters; ``rates_proof`` is the raw rate
    table they came from, whose bounded count licenses broadcasting them.

    Observation rows (security x its rate-setter's dates) and statistics rows are
    unioned and repartitioned once by ``security_id``.  A window per (security,
    month) hands each observation its month's statistics, and a window per
    security orders the observations for the monthly change; both reuse that
    single exchange.  This replaces a sort-merge join on (security, month),
    which would shuffle both sides and then shuffle again for the window."""
    series = master.select("security_id", "authority").filter(F.col("authority").isNotNull())
    observations = series.join(maybe_broadcast(rates, proof=rates_proof), on="authority", how="inner")
    obs_rows = observations.select(
        "security_id", "year_month", "authority", "obs_date", "rate", "rate_change", "change_type", "basis_points",
        *[F.lit(None).cast(t).alias(c) for c, t in monthly.select(*STAT_COLUMNS).dtypes])
    stat_rows = monthly.select(
        "security_id", "year_month", F.lit(None).cast("string").alias("authority"),
        F.lit(None).cast("date").alias("obs_date"), *[F.lit(None).cast(t).alias(c) for c, t in rates.select(
            "rate", "rate_change", "change_type", "basis_points").dtypes],
        *STAT_COLUMNS)
    both = obs_rows.unionByName(stat_rows).repartition("security_id")
    month = Window.partitionBy("security_id", "year_month")
    # Ordered by month over the whole partition so it shares the month window's sort.
    security = (Window.partitionBy("security_id").orderBy("year_month")
                .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    filled = both.select(
        "security_id", "year_month", "authority", "obs_date", "rate", "rate_change", "change_type", "basis_points",
        *[F.max(c).over(month).alias(c) for c in STAT_COLUMNS],
        # A security is a series only when it has curated prices, i.e. statistics rows.
        F.max(F.col("obs_date").isNull()).over(security).alias("_has_prices"))
    joined = filled.filter(F.col("obs_date").isNotNull() & F.col("_has_prices")).drop("_has_prices")
    return period_change(joined, by=["security_id"], time="obs_date", level="avg_close", first=first)


def build_merged_by_security(spark: SparkSession, data_dir: str, first: str = "null") -> DataFrame:
    monthly = security_monthly_stats(curated_prices(spark, data_dir), first=first)
    return merged_by_security(monthly, security_master(spark, data_dir), ingested_rates(spark, data_dir), first,
                              rates_proof=raw_table(spark, data_dir, "policy_rates"))


def merged_analysis_by_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each security's monthly statistics joined to its own rate-setter's
    observations, with the month-on-month change of its mean close.  It is stored for
    later steps in place of any earlier one, and the stored table is returned."""
    return materialize(build_merged_by_security(spark, data_dir).select(*MERGED_BY_SECURITY_COLUMNS),
                       table_path(spark, "merged_analysis_by_security"))


def _impact_by_security(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    """Every cut with its security's level then and later.  Levels are looked up
    by windows over the merged table, which stays partitioned by security."""
    merged = build_merged_by_security(spark, data_dir)
    levels = horizon_windows(merged, ["security_id"], "obs_date", "avg_close", HORIZONS, rule)
    return forward_returns(cut_events(levels), "level_at_event", HORIZONS).select(*IMPACT_BY_SECURITY_COLUMNS)


def event_impact_by_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut impact at 1, 3 and 6 months for every security and every cut by its
    rate-setter, matched to month-start observations."""
    return _impact_by_security(spark, data_dir, "month_start")


def event_impact_band_by_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut impact for every security with day-band horizons (28h to 35h days)."""
    return _impact_by_security(spark, data_dir, "day_band")


def correlation_by_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve rate-versus-market Pearson correlations per security."""
    merged = build_merged_by_security(spark, data_dir)
    return pearson_long(merged, [(x, y) for x in X_VARS for y in Y_VARS], by=["security_id"])


def ols_by_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's regression fitted separately for every security."""
    merged = build_merged_by_security(spark, data_dir)
    fit = ols_fit(merged, RESPONSE, PREDICTORS, by=["security_id"])
    return ols_coefficients(fit, PREDICTORS, by=["security_id"]).select(
        "security_id", "term", "n", "rank", "estimate", "aliased", "std_error", "t_value", "p_value")


def spearman_by_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of rate changes with each security's monthly change."""
    merged = build_merged_by_security(spark, data_dir)
    return spearman_long(merged, [("rate_change", "monthly_change")], by=["security_id"]).select(
        "security_id", "n", "r", "p_value")


def anova_by_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of mean daily return across change types per security."""
    return anova_oneway(build_merged_by_security(spark, data_dir), "avg_daily_return", "change_type",
                        by=["security_id"])


def post_cut_volatility(spark: SparkSession, data_dir: str, threshold: float = 50) -> DataFrame:
    """Percent change in each security's volatility from the month of every cut
    larger than ``threshold`` basis points to the next month."""
    merged = build_merged_by_security(spark, data_dir)
    months = horizon_windows(merged, ["security_id"], "obs_date", "volatility", [1], prefix="vol_next_")
    events = select_events(months).filter(F.abs(F.col("basis_points")) > threshold)
    return events.select("security_id", "obs_date", "basis_points", F.col("volatility").alias("vol_event"),
                         F.col("vol_next_1m").alias("vol_next"),
                         pct_change("vol_next_1m", "volatility").alias("vol_change"))


def security_rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each security's monthly change with its rate-setter's rate
    changes, ranked within its sector (highest first).  The rank is computed by
    range partitioning, so a sector with a large share of all securities is not
    sorted in one task."""
    merged = build_merged_by_security(spark, data_dir)
    corr = pearson_long(merged, [("rate_change", "monthly_change")], by=["security_id"], with_p=False)
    corr = corr.withColumn("r", F.when(F.col("n") >= 3, F.col("r")))
    sectors = security_master(spark, data_dir).select("security_id", "sector")
    joined = corr.join(sectors, on="security_id", how="left")
    ranked = rank_within(cut_lineage(joined), ["sector"], "r", descending=True, out="sector_rank")
    return ranked.select("security_id", "sector", "n", "r", "sector_rank")


def sector_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted monthly return, volatility and volume per sector."""
    monthly = security_monthly_stats(curated_prices(spark, data_dir))
    sectors = security_master(spark, data_dir).select("security_id", "sector")
    joined = monthly.join(sectors, on="security_id", how="left")
    return joined.groupBy("sector", "year_month").agg(
        F.count(F.lit(1)).alias("n_securities"),
        F.avg("avg_daily_return").alias("mean_return"),
        F.avg("volatility").alias("mean_volatility"),
        F.sum("total_volume").alias("total_volume"))


def _long_impact(impact: DataFrame) -> DataFrame:
    items = F.array(*[F.struct(F.lit(h).alias("horizon_months"), F.col(f"return_{h}m").alias("ret"))
                      for h in HORIZONS])
    return impact.select("authority", "obs_date", F.inline(items))


def cross_authority_cut_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rate-setter and horizon: distinct cut dates, security-events with a
    known return, their mean return and the share above zero.

    Security-events are first reduced to one row per (authority, horizon, cut
    date) by partial aggregation, so a rate-setter with many securities never
    sends its rows to one task."""
    long = _long_impact(_impact_by_security(spark, data_dir, "month_start"))
    per_event = long.groupBy("authority", "horizon_months", "obs_date").agg(
        F.count("ret").alias("n"), F.sum("ret").alias("s"),
        F.sum(F.when(F.col("ret") > 0, 1).otherwise(0)).alias("pos"))
    out = per_event.groupBy("authority", "horizon_months").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("pos").alias("pos"))
    return out.select("authority", "horizon_months", "n_events", "n",
                      F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("mean_return"),
                      F.when(F.col("n") > 0, F.col("pos") / F.col("n")).alias("share_positive"))


def approx_class_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median three-month return after cuts per rate-setter and
    significance class (rank error at most n/1000), with exact count and mean."""
    impact = _impact_by_security(spark, data_dir, "month_start").filter(F.col("return_3m").isNotNull())
    return impact.groupBy("authority", "significant_cut").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("return_3m", 0.5, 1000).alias("median_3m"),
        F.avg("return_3m").alias("mean_3m"))


def prices_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated prices with security attributes and a listed-on-that-day flag."""
    prices = curated_prices(spark, data_dir).select("security_id", "trade_date", "close", "volume")
    master = security_master(spark, data_dir).select(
        "security_id", "ticker", "sector", "currency", "authority", "benchmark_id", "listed_on", "delisted_on",
        F.lit(True).alias("_matched"))
    joined = prices.join(master, on="security_id", how="left")
    listed = F.when(
        F.col("_matched").isNotNull(),
        F.coalesce((F.col("trade_date") >= F.col("listed_on"))
                   & (F.col("delisted_on").isNull() | (F.col("trade_date") <= F.col("delisted_on"))), F.lit(False)))
    return joined.select("security_id", "trade_date", "close", "volume", "ticker", "sector", "currency",
                         "authority", "benchmark_id", listed.alias("listed"))


def benchmark_paired_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each security's daily return beside its benchmark index's return on the
    same date (securities with a benchmark row that day only)."""
    rets = security_returns(curated_prices(spark, data_dir)).select("security_id", "trade_date", "daily_return")
    bench = security_master(spark, data_dir).select("security_id", "benchmark_id").filter(
        F.col("benchmark_id").isNotNull())
    index_rets = security_returns(
        clean_index(spark, data_dir).select(F.col("index_id").alias("security_id"),
                                            F.col("level_date").alias("trade_date"), "close")
    ).select(F.col("security_id").alias("benchmark_id"), "trade_date", F.col("daily_return").alias("benchmark_return"))
    with_bench = rets.join(bench, on="security_id", how="inner")
    small = maybe_broadcast(index_rets, proof=raw_table(spark, data_dir, "index_levels"))
    paired = with_bench.join(small, on=["benchmark_id", "trade_date"], how="inner")
    return paired.select("security_id", "trade_date", "benchmark_id", "daily_return", "benchmark_return")


def total_return(spark: SparkSession, data_dir: str, since: str = "2020-01-01") -> DataFrame:
    """Percent change of every security and index from its first close on or
    after ``since`` to its latest close."""
    start = F.to_date(F.lit(since))
    sec = first_last(curated_prices(spark, data_dir).filter(F.col("trade_date") >= start)
                     .select(F.col("security_id").alias("series_id"), F.col("trade_date").alias("date"), "close"),
                     ["series_id"], "date", "close").withColumn("kind", F.lit("security"))
    idx = first_last(clean_index(spark, data_dir).filter(F.col("level_date") >= start)
                     .select(F.col("index_id").alias("series_id"), F.col("level_date").alias("date"), "close"),
                     ["series_id"], "date", "close").withColumn("kind", F.lit("index"))
    both = sec.unionByName(idx)
    return both.select("kind", "series_id", "first_date", "first_close", "last_date", "last_close",
                       (F.try_divide(F.col("last_close") - F.col("first_close"), F.col("first_close")) * 100.0)
                       .alias("total_return"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# ---------------------------------------------------------------------------

_BY_SECURITY_CTES = (
    CURATED_PRICES_CTE, SECURITY_RETURNS_CTE, SECURITY_MONTHLY_CTE, SECURITY_MASTER_CTE, INGESTED_RATES_CTE, """
merged_sec_base AS (
    SELECT s.security_id, s.authority, r.obs_date, r.year_month, r.rate, r.rate_change, r.change_type, r.basis_points,
           m.avg_close, m.avg_daily_return, m.volatility, m.min_close, m.max_close, m.total_volume, m.trading_days,
           lag(m.avg_close) OVER (PARTITION BY s.security_id ORDER BY r.obs_date) AS prev_avg
    FROM security_master s
    JOIN ingested_rates r ON r.authority = s.authority
    LEFT JOIN security_monthly m ON m.security_id = s.security_id AND m.year_month = r.year_month
    WHERE s.security_id IN (SELECT security_id FROM security_monthly)
),
merged_sec AS (
    SELECT * EXCLUDE (prev_avg),
           CASE WHEN prev_avg = 0 THEN NULL ELSE (avg_close - prev_avg) / prev_avg * 100 END AS monthly_change
    FROM merged_sec_base
),
sec_events AS (
    SELECT *, CASE WHEN abs(basis_points) >= 25 THEN 1 ELSE 0 END AS significant_cut
    FROM merged_sec WHERE change_type IN ('Cut', 'Emergency Cut')
)""")


def _sec_impact(level) -> str:
    cols = ", ".join(f"{level(h)} AS level_{h}m" for h in HORIZONS)
    rets = ", ".join(f"CASE WHEN level_at_event = 0 THEN NULL ELSE (level_{h}m - level_at_event) / level_at_event * 100 "
                     f"END AS return_{h}m" for h in HORIZONS)
    return f"""
sec_levels AS (
    SELECT e.security_id, e.authority, e.obs_date, e.change_type, e.rate, e.basis_points, e.significant_cut,
           e.avg_close AS level_at_event, {cols}
    FROM sec_events e
),
sec_impact AS (SELECT *, {rets} FROM sec_levels)"""


_SEC_MONTH_START = _sec_impact(
    lambda h: f"(SELECT m.avg_close FROM merged_sec m WHERE m.security_id = e.security_id AND m.obs_date = "
              f"CAST(date_trunc('month', e.obs_date) + INTERVAL {h} MONTH AS DATE))")
_SEC_BAND = _sec_impact(
    lambda h: f"(SELECT avg(m.avg_close) FROM merged_sec m WHERE m.security_id = e.security_id AND m.obs_date "
              f"BETWEEN e.obs_date + {28 * h} AND e.obs_date + {35 * h})")

MERGED_ANALYSIS_BY_SECURITY_SQL = with_ctes(*_BY_SECURITY_CTES, body="SELECT * FROM merged_sec")
EVENT_IMPACT_BY_SECURITY_SQL = with_ctes(*_BY_SECURITY_CTES, _SEC_MONTH_START, body="SELECT * FROM sec_impact")
EVENT_IMPACT_BAND_BY_SECURITY_SQL = with_ctes(*_BY_SECURITY_CTES, _SEC_BAND, body="SELECT * FROM sec_impact")

POST_CUT_VOLATILITY_SQL = with_ctes(*_BY_SECURITY_CTES, body="""
SELECT security_id, obs_date, basis_points, vol_event, vol_next,
       CASE WHEN vol_event = 0 THEN NULL ELSE (vol_next - vol_event) / vol_event * 100 END AS vol_change
FROM (SELECT e.security_id, e.obs_date, e.basis_points, e.volatility AS vol_event,
             (SELECT m.volatility FROM merged_sec m WHERE m.security_id = e.security_id
                AND m.obs_date = CAST(date_trunc('month', e.obs_date) + INTERVAL 1 MONTH AS DATE)) AS vol_next
      FROM merged_sec e WHERE e.change_type IN ('Cut', 'Emergency Cut') AND abs(e.basis_points) > 50)""")

SECURITY_RATE_SENSITIVITY_SQL = with_ctes(*_BY_SECURITY_CTES, body="""
SELECT c.security_id, s.sector, c.n, c.r,
       CASE WHEN c.r IS NOT NULL THEN CAST(rank() OVER (PARTITION BY s.sector ORDER BY c.r DESC NULLS LAST) AS INTEGER)
       END AS sector_rank
FROM (SELECT security_id, regr_count(monthly_change, rate_change) AS n,
             CASE WHEN regr_count(monthly_change, rate_change) >= 3 AND regr_sxx(monthly_change, rate_change) > 0
                       AND regr_syy(monthly_change, rate_change) > 0
                  THEN greatest(-1.0, least(1.0, regr_sxy(monthly_change, rate_change)
                       / sqrt(regr_sxx(monthly_change, rate_change) * regr_syy(monthly_change, rate_change)))) END AS r
      FROM merged_sec GROUP BY 1) c
LEFT JOIN security_master s ON s.security_id = c.security_id""")

SECTOR_MONTHLY_STATS_SQL = with_ctes(CURATED_PRICES_CTE, SECURITY_RETURNS_CTE, SECURITY_MONTHLY_CTE,
                                     SECURITY_MASTER_CTE, body="""
SELECT s.sector, m.year_month, count(*) AS n_securities, avg(m.avg_daily_return) AS mean_return,
       avg(m.volatility) AS mean_volatility, CAST(sum(m.total_volume) AS BIGINT) AS total_volume
FROM security_monthly m LEFT JOIN security_master s ON s.security_id = m.security_id
GROUP BY 1, 2""")

CROSS_AUTHORITY_CUT_IMPACT_SQL = with_ctes(*_BY_SECURITY_CTES, _SEC_MONTH_START, body=" UNION ALL ".join(f"""
SELECT authority, {h} AS horizon_months, count(DISTINCT obs_date) AS n_events, count(return_{h}m) AS n,
       avg(return_{h}m) AS mean_return,
       avg(CASE WHEN return_{h}m > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE return_{h}m IS NOT NULL) AS share_positive
FROM sec_impact GROUP BY 1""" for h in HORIZONS))

PRICES_ENRICHED_SQL = with_ctes(CURATED_PRICES_CTE, SECURITY_MASTER_CTE, body="""
SELECT p.security_id, p.trade_date, p.close, p.volume, s.ticker, s.sector, s.currency, s.authority, s.benchmark_id,
       CASE WHEN s.security_id IS NULL THEN NULL
            ELSE coalesce(p.trade_date >= s.listed_on AND (s.delisted_on IS NULL OR p.trade_date <= s.delisted_on), false)
       END AS listed
FROM curated_prices p LEFT JOIN security_master s ON s.security_id = p.security_id""")

BENCHMARK_PAIRED_RETURNS_SQL = with_ctes(CURATED_PRICES_CTE, SECURITY_RETURNS_CTE, SECURITY_MASTER_CTE,
                                         CLEAN_INDEX_CTE, body="""
SELECT r.security_id, r.trade_date, s.benchmark_id, r.daily_return, i.benchmark_return
FROM security_returns r
JOIN security_master s ON s.security_id = r.security_id AND s.benchmark_id IS NOT NULL
JOIN (SELECT index_id, level_date,
             (close - lag(close) OVER w) / lag(close) OVER w * 100 AS benchmark_return
      FROM clean_index WINDOW w AS (PARTITION BY index_id ORDER BY level_date)) i
  ON i.index_id = s.benchmark_id AND i.level_date = r.trade_date""")

TOTAL_RETURN_SQL = with_ctes(CURATED_PRICES_CTE, CLEAN_INDEX_CTE, body="""
SELECT kind, series_id, min(d) AS first_date, arg_min(c, d) AS first_close, max(d) AS last_date,
       arg_max(c, d) AS last_close, (arg_max(c, d) - arg_min(c, d)) / arg_min(c, d) * 100 AS total_return
FROM (SELECT 'security' AS kind, security_id AS series_id, trade_date AS d, close AS c FROM curated_prices
      UNION ALL SELECT 'index', index_id, level_date, close FROM clean_index)
WHERE d >= DATE '2020-01-01' GROUP BY 1, 2""")

APPROX_CLASS_MEDIANS_COUNTS_SQL = with_ctes(*_BY_SECURITY_CTES, _SEC_MONTH_START, body="""
SELECT authority, significant_cut, count(*) AS n, avg(return_3m) AS mean_3m
FROM sec_impact WHERE return_3m IS NOT NULL GROUP BY 1, 2""")


def sector_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector (NULL forms its own group) and horizon: distinct cuts
    (rate-setter and date) that touched the sector, security-events with a known
    forward return, their equal-weighted mean and the share above zero.  Rows are
    first reduced per (sector, horizon, cut) by partial aggregation."""
    impact = _impact_by_security(spark, data_dir, "month_start")
    sectors = security_master(spark, data_dir).select("security_id", "sector")
    items = F.array(*[F.struct(F.lit(h).alias("horizon_months"), F.col(f"return_{h}m").alias("ret"))
                      for h in HORIZONS])
    long = impact.join(sectors, on="security_id", how="left").select("sector", "authority", "obs_date", F.inline(items))
    per_cut = long.groupBy("sector", "horizon_months", "authority", "obs_date").agg(
        F.count("ret").alias("n"), F.sum("ret").alias("s"),
        F.sum(F.when(F.col("ret") > 0, 1).otherwise(0)).alias("pos"))
    out = per_cut.groupBy("sector", "horizon_months").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("pos").alias("pos"))
    return out.select("sector", "horizon_months", "n_events", "n",
                      F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("mean_return"),
                      F.when(F.col("n") > 0, F.col("pos") / F.col("n")).alias("share_positive"))

SECTOR_EVENT_IMPACT_SQL = with_ctes(*_BY_SECURITY_CTES, _SEC_MONTH_START, body=" UNION ALL ".join(f"""
SELECT s.sector, {h} AS horizon_months, count(DISTINCT (i.authority, i.obs_date)) AS n_events,
       count(i.return_{h}m) AS n, avg(i.return_{h}m) AS mean_return,
       avg(CASE WHEN i.return_{h}m > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE i.return_{h}m IS NOT NULL) AS share_positive
FROM sec_impact i LEFT JOIN security_master s ON s.security_id = i.security_id
GROUP BY 1""" for h in HORIZONS))
