"""Per-security jobs over curated prices: returns, monthly statistics, moving
windows, grids and venue roll-ups.

All windows partition by ``security_id``; a curated security holds at most one
row per calendar day, so every window partition is bounded by the calendar
span however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.functions.dates import month_key
from policylens.operators.timeseries import (
    daily_return,
    lead_value,
    midrank,
    moving_average,
    period_stats,
    regularize,
    rolling_std,
    running_total,
    trend_cycle,
)
from policylens.plans.inputs import CURATED_PRICES_CTE, curated_prices, with_ctes

SECURITY = ["security_id"]


def security_returns(prices: DataFrame, first: str = "null") -> DataFrame:
    return daily_return(prices, SECURITY, "trade_date", "close", first=first)


def security_monthly_stats(prices: DataFrame, first: str = "null") -> DataFrame:
    return period_stats(security_returns(prices, first), SECURITY, "trade_date", "close", "daily_return", "volume")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily percent return of every security from its previous curated row."""
    return security_returns(curated_prices(spark, data_dir)).select(
        "security_id", "trade_date", "close", "prev_close", "daily_return")


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security and calendar month: close statistics, mean daily return,
    volatility, total volume and trading days."""
    return security_monthly_stats(curated_prices(spark, data_dir))


def fill_missing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated prices with NULL volume replaced by 0."""
    return curated_prices(spark, data_dir).select(
        "security_id", "trade_date", "close", F.coalesce(F.col("volume"), F.lit(0).cast("bigint")).alias("volume"))


def moving_average_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-row mean close per security with the window's row count."""
    return moving_average(curated_prices(spark, data_dir), SECURITY, "trade_date", "close", 30).select(
        "security_id", "trade_date", "close", "ma_30", "n_window")


def running_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of volume and running row count per security."""
    return running_total(curated_prices(spark, data_dir), SECURITY, "trade_date", "volume").select(
        "security_id", "trade_date", "volume", "cum_volume", "cum_rows")


def next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and close of each security's next curated row."""
    out = lead_value(curated_prices(spark, data_dir), SECURITY, "trade_date", ["trade_date", "close"])
    return out.select("security_id", "trade_date", "close",
                      F.col("next_trade_date").alias("next_date"), "next_close")


def daily_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every security's closes on a complete calendar-day grid."""
    return regularize(curated_prices(spark, data_dir), SECURITY, "trade_date", ["close"]).select(
        "security_id", "grid_date", "close", "present")


def trend_cycle_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred seven-day moving average of close on the daily grid."""
    grid = regularize(curated_prices(spark, data_dir), SECURITY, "trade_date", ["close"])
    return trend_cycle(grid, SECURITY, "grid_date", "close", 7).select(
        "security_id", "grid_date", "close", "trend_cycle")


def return_midranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midrank of each daily return within its security."""
    ranked = midrank(security_returns(curated_prices(spark, data_dir)), SECURITY, "daily_return")
    return ranked.select("security_id", "trade_date", "daily_return", "midrank", "n")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-row sample standard deviation of daily returns."""
    out = rolling_std(security_returns(curated_prices(spark, data_dir)), SECURITY, "trade_date", "daily_return", 30)
    return out.select("security_id", "trade_date", "n_window", "volatility")


def venue_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, rows and active securities per venue and month.

    Rows are first reduced to one per (venue, month, security) with partial
    aggregation, so the distinct count never buffers a venue's rows in one task;
    the hot venue's months only add one small row per security."""
    prices = curated_prices(spark, data_dir).withColumn("year_month", month_key("trade_date"))
    per_security = prices.groupBy("mic", "year_month", "security_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("volume").alias("volume"))
    return per_security.groupBy("mic", "year_month").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_securities"),
        F.sum("volume").alias("total_volume"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each security's daily returns
    (Greenwald-Khanna sketches with relative rank error 1/1000), exact counts."""
    rets = security_returns(curated_prices(spark, data_dir)).filter(F.col("daily_return").isNotNull())
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], 1000)
    return (rets.groupBy("security_id")
                .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                .select("security_id", "n", F.col("_q")[0].alias("q05"), F.col("_q")[1].alias("q50"),
                        F.col("_q")[2].alias("q95")))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# ---------------------------------------------------------------------------

SECURITY_RETURNS_CTE = """
security_returns AS (
    SELECT security_id, trade_date, close, volume,
           lag(close) OVER (PARTITION BY security_id ORDER BY trade_date) AS prev_close,
           (close - prev_close) / prev_close * 100 AS daily_return
    FROM curated_prices
)"""

SECURITY_MONTHLY_CTE = """
security_monthly AS (
    SELECT security_id, strftime(trade_date, '%Y%m') AS year_month,
           avg(close) AS avg_close, avg(daily_return) AS avg_daily_return,
           stddev_samp(daily_return) AS volatility, min(close) AS min_close, max(close) AS max_close,
           CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS trading_days
    FROM security_returns GROUP BY 1, 2
)"""

DAILY_RETURNS_SQL = with_ctes(CURATED_PRICES_CTE, SECURITY_RETURNS_CTE, body="""
SELECT security_id, trade_date, close, prev_close, daily_return FROM security_returns""")

MONTHLY_STATS_SQL = with_ctes(CURATED_PRICES_CTE, SECURITY_RETURNS_CTE, SECURITY_MONTHLY_CTE,
                              body="SELECT * FROM security_monthly")

FILL_MISSING_VOLUME_SQL = with_ctes(CURATED_PRICES_CTE, body="""
SELECT security_id, trade_date, close, coalesce(volume, 0) AS volume FROM curated_prices""")

MOVING_AVERAGE_30_SQL = with_ctes(CURATED_PRICES_CTE, body="""
SELECT security_id, trade_date, close,
       avg(close) OVER w AS ma_30, CAST(count(*) OVER w AS INTEGER) AS n_window
FROM curated_prices
WINDOW w AS (PARTITION BY security_id ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)""")

RUNNING_VOLUME_SQL = with_ctes(CURATED_PRICES_CTE, body="""
SELECT security_id, trade_date, volume,
       CAST(sum(volume) OVER w AS BIGINT) AS cum_volume, count(*) OVER w AS cum_rows
FROM curated_prices
WINDOW w AS (PARTITION BY security_id ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")

NEXT_CLOSE_SQL = with_ctes(CURATED_PRICES_CTE, body="""
SELECT security_id, trade_date, close,
       lead(trade_date) OVER w AS next_date, lead(close) OVER w AS next_close
FROM curated_prices WINDOW w AS (PARTITION BY security_id ORDER BY trade_date)""")

_GRID_CTE = """
grid AS (
    SELECT b.security_id, CAST(g.grid_date AS DATE) AS grid_date, p.close, p.close IS NOT NULL AS present
    FROM (SELECT security_id, min(trade_date) AS lo, max(trade_date) AS hi FROM curated_prices GROUP BY 1) b,
         LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS grid_date) g
    LEFT JOIN curated_prices p ON p.security_id = b.security_id AND p.trade_date = CAST(g.grid_date AS DATE)
)"""

DAILY_GRID_SQL = with_ctes(CURATED_PRICES_CTE, _GRID_CTE, body="SELECT * FROM grid")

TREND_CYCLE_7_SQL = with_ctes(CURATED_PRICES_CTE, _GRID_CTE, body="""
SELECT security_id, grid_date, close,
       CASE WHEN grid_date - min(grid_date) OVER p < 3 OR max(grid_date) OVER p - grid_date < 3 THEN NULL
            ELSE avg(close) OVER (PARTITION BY security_id ORDER BY grid_date
                                  ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend_cycle
FROM grid WINDOW p AS (PARTITION BY security_id)""")

RETURN_MIDRANKS_SQL = with_ctes(CURATED_PRICES_CTE, SECURITY_RETURNS_CTE, body="""
SELECT security_id, trade_date, daily_return,
       CASE WHEN daily_return IS NULL THEN NULL ELSE
           rank() OVER (PARTITION BY security_id ORDER BY daily_return ASC NULLS LAST)
           + (count(*) OVER (PARTITION BY security_id, daily_return) - 1) / 2.0 END AS midrank,
       count(daily_return) OVER (PARTITION BY security_id) AS n
FROM security_returns""")

ROLLING_VOLATILITY_SQL = with_ctes(CURATED_PRICES_CTE, SECURITY_RETURNS_CTE, body="""
SELECT security_id, trade_date, CAST(count(daily_return) OVER w AS INTEGER) AS n_window,
       CASE WHEN count(daily_return) OVER w >= 2 THEN stddev_samp(daily_return) OVER w END AS volatility
FROM security_returns
WINDOW w AS (PARTITION BY security_id ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)""")

VENUE_MONTHLY_VOLUME_SQL = with_ctes(CURATED_PRICES_CTE, body="""
SELECT mic, strftime(trade_date, '%Y%m') AS year_month, count(*) AS n_rows,
       count(DISTINCT security_id) AS n_securities, CAST(sum(volume) AS BIGINT) AS total_volume
FROM curated_prices GROUP BY 1, 2""")
