"""Prices net of cash dividends.

A dividend lowers the price on its ex-date without a loss to the holder.  Scaling
all earlier closes by ``1 - amount / last close before the ex-date`` takes the drop
out, so that returns across ex-dates are total returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policylens.functions.numeric import pct_change
from policylens.operators.events import with_starting
from policylens.plans.inputs import CURATED_PRICES_CTE, curated_prices, with_ctes
from policylens.sources.tables import raw_table


def latest_notices(dividends: DataFrame) -> DataFrame:
    """The notice that counts for each security and ex-date: the last announced, then
    the largest amount (unknown amounts lowest)."""
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    latest = F.max(F.struct("announced_at", amount.alias("amount"))).alias("notice")
    return dividends.filter(F.col("ex_date").isNotNull()).groupBy("security_id", "ex_date").agg(latest).select(
        "security_id", "ex_date", F.col("notice.amount").alias("amount"))


def adjusted_prices(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Every price row with its adjustment, adjusted close and adjusted return.

    A dividend counts at the first row on or after its ex-date, if its amount is above
    0 and below the close of the row before; that row must exist."""
    per_security = latest_notices(dividends).filter("amount > 0").groupBy("security_id").agg(
        F.collect_list(F.struct("ex_date", "amount")).alias("events"))
    rows = with_starting(prices.select("security_id", "trade_date", "close"), per_security, "security_id", "trade_date", "left", "ex_date")
    forward = Window.partitionBy("security_id").orderBy("trade_date")
    before = F.col("close_before")
    factor = F.aggregate("starting", F.lit(1.0), lambda product, d: product * F.when(
        d["amount"] < before, 1.0 - d["amount"] / before).otherwise(1.0))
    later = (Window.partitionBy("security_id").orderBy(F.col("trade_date").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    factors = rows.withColumn("close_before", F.lag("close").over(forward)).withColumn("factor", F.coalesce(factor, F.lit(1.0)))
    adjusted = factors.withColumn("adjustment", F.coalesce(F.product("factor").over(later), F.lit(1.0))).withColumn(
        "adj_close", F.col("close") * F.col("adjustment"))
    return adjusted.select("security_id", "trade_date", "close", "adjustment", "adj_close",
                           pct_change("adj_close", F.lag("adj_close").over(forward)).alias("adj_return"))


def dividend_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole curated price table restated net of cash dividends."""
    return adjusted_prices(curated_prices(spark, data_dir), raw_table(spark, data_dir, "dividends"))


# Equivalent SQL (DuckDB)
DIVIDEND_ADJUSTED_PRICES_SQL = with_ctes(CURATED_PRICES_CTE, """
notices AS (
    SELECT security_id, ex_date, amount
    FROM (SELECT security_id, ex_date, CASE WHEN NOT isnan(amount) THEN amount END AS amount, announced_at
          FROM dividends WHERE ex_date IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY security_id, ex_date ORDER BY announced_at DESC, amount DESC NULLS LAST) = 1
),
used AS (
    SELECT n.security_id, n.ex_date, 1 - n.amount / arg_max(p.close, p.trade_date) AS factor
    FROM notices n JOIN curated_prices p ON p.security_id = n.security_id AND p.trade_date < n.ex_date
    WHERE EXISTS (SELECT 1 FROM curated_prices q WHERE q.security_id = n.security_id AND q.trade_date >= n.ex_date)
    GROUP BY n.security_id, n.ex_date, n.amount
    HAVING n.amount > 0 AND n.amount < arg_max(p.close, p.trade_date)
),
adjusted AS (
    SELECT p.security_id, p.trade_date, p.close, coalesce(product(u.factor), 1) AS adjustment
    FROM curated_prices p LEFT JOIN used u ON u.security_id = p.security_id AND u.ex_date > p.trade_date
    GROUP BY ALL
)""", body="""
SELECT *, close * adjustment AS adj_close,
       (close * adjustment / lag(close * adjustment) OVER (PARTITION BY security_id ORDER BY trade_date) - 1) * 100 AS adj_return
FROM adjusted""")
