"""Audit of the raw price feed: what was delivered, and what became of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policylens.config import cut_lineage
from policylens.functions.dates import month_key
from policylens.operators.curate import DELIVERY_ORDER, PRICE_COLUMNS, price_rejection_reason
from policylens.plans.inputs import CURATED_PRICES_CTE, with_ctes
from policylens.sources.tables import raw_table

COUNTS = ["n_delivered", "n_repeats", "n_invalid", "n_superseded", "n_current", "n_late"]


def classified_deliveries(raw: DataFrame) -> DataFrame:
    """Distinct delivered rows with how often each came and, as 0 or 1, whether it is
    invalid, current, superseded or late.  Copies are counted before the shuffle."""
    rows = raw.groupBy(*PRICE_COLUMNS).agg(F.count("*").alias("n_delivered"))
    rows = rows.withColumn("valid", price_rejection_reason().isNull())
    day = Window.partitionBy("security_id", "trade_date", "valid")
    # As in curation, a price that is not a number ranks as unknown.
    order = [(F.when(~F.isnan(c), F.col(c)) if c in ("open", "high", "low") else F.col(c)).desc_nulls_last()
             for c in DELIVERY_ORDER]
    current = F.col("valid") & (F.row_number().over(day.orderBy(*order)) == 1)
    # Days since 1970 in UTC, whatever the time zone of the session.
    first_day = F.floor(F.min(F.unix_seconds("received_at")).over(day) / 86400)
    rows = rows.withColumn("current", current).withColumn("late", F.col("current") & (first_day > F.unix_date("trade_date")))
    return rows.select(
        "security_id", "trade_date", "mic", "n_delivered", (F.col("n_delivered") - 1).alias("n_repeats"),
        (~F.col("valid")).cast("long").alias("n_invalid"),
        (F.col("valid") & ~F.col("current")).cast("long").alias("n_superseded"),
        F.col("current").cast("long").alias("n_current"), F.coalesce(F.col("late"), F.lit(False)).cast("long").alias("n_late"))


def listed_securities(securities: DataFrame, days: DataFrame) -> DataFrame:
    """``days`` (venue and date) with the number of securities listed there that day: a
    running total of listings and delistings, so securities are never paired with days."""
    spans = securities.filter("delisted_on IS NULL OR delisted_on >= listed_on")
    steps = spans.select("mic", F.inline(F.array(
        F.struct(F.col("listed_on").alias("trade_date"), F.lit(1).alias("step")),
        F.struct(F.date_add("delisted_on", 1).alias("trade_date"), F.lit(-1).alias("step")))))
    changes = steps.filter("trade_date IS NOT NULL").groupBy("mic", "trade_date").agg(F.sum("step").alias("step"))
    both = changes.unionByName(days.select("mic", "trade_date", F.lit(True).alias("open")), allowMissingColumns=True)
    listed = F.coalesce(F.sum("step").over(Window.partitionBy("mic").orderBy("trade_date")), F.lit(0))
    return both.withColumn("listed", listed).filter("open").select("mic", "trade_date", "listed")


def price_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue and month: rows delivered, repeated, invalid, superseded, current and
    late, and the days on which a security listed there has no price although the venue
    delivered others."""
    securities = raw_table(spark, data_dir, "securities").select("security_id", F.col("mic").alias("home"), "listed_on", "delisted_on")
    rows = classified_deliveries(raw_table(spark, data_dir, "daily_prices")).join(securities, on="security_id", how="left")
    listed = (F.col("trade_date") >= F.col("listed_on")) & (F.col("delisted_on").isNull() | (F.col("trade_date") <= F.col("delisted_on")))
    # One row per venue and day (and home venue, nearly always the same) feeds all that follows.
    daily = cut_lineage(rows.withColumn("priced", F.when(listed, F.col("n_current")).otherwise(0))
                        .groupBy("mic", "trade_date", "home").agg(*[F.sum(c).alias(c) for c in [*COUNTS, "priced"]]))
    days = daily.filter("n_current > 0").select("mic", "trade_date").distinct()
    priced = daily.groupBy(F.col("home").alias("mic"), "trade_date").agg(F.sum("priced").alias("priced"))
    missing = listed_securities(securities.withColumnRenamed("home", "mic"), days).join(
        priced, on=["mic", "trade_date"], how="left").select(
        "mic", "trade_date", (F.col("listed") - F.coalesce("priced", F.lit(0))).alias("n_missing"))
    both = daily.select("mic", "trade_date", *COUNTS).unionByName(missing, allowMissingColumns=True)
    return both.groupBy("mic", month_key("trade_date").alias("year_month")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*COUNTS, "n_missing"]])


# Equivalent SQL (DuckDB)
PRICE_FEED_AUDIT_SQL = with_ctes(CURATED_PRICES_CTE, """
distinct_rows AS (SELECT DISTINCT * FROM daily_prices),
delivered AS (
    SELECT mic, strftime(trade_date, '%Y%m') AS year_month, count(*) AS n_delivered FROM daily_prices GROUP BY ALL
),
checked AS (
    SELECT mic, strftime(trade_date, '%Y%m') AS year_month, count(*) AS n_distinct,
           count(*) FILTER (WHERE (trade_date IS NOT NULL AND isodow(trade_date) < 6 AND close IS NOT NULL
                                   AND NOT isnan(close) AND close > 0) IS NOT TRUE) AS n_invalid
    FROM distinct_rows GROUP BY ALL
),
first_deliveries AS (
    SELECT security_id, trade_date, min(received_at) AS first_at FROM valid_prices GROUP BY ALL
),
kept AS (
    SELECT c.mic, strftime(c.trade_date, '%Y%m') AS year_month, count(*) AS n_current,
           count(*) FILTER (WHERE CAST(f.first_at AS DATE) > c.trade_date) AS n_late
    FROM curated_prices c JOIN first_deliveries f USING (security_id, trade_date) GROUP BY ALL
),
missing AS (
    SELECT d.mic, strftime(d.trade_date, '%Y%m') AS year_month, count(*) AS n_missing
    FROM (SELECT DISTINCT mic, trade_date FROM curated_prices) d
    JOIN securities s ON s.mic = d.mic AND d.trade_date >= s.listed_on
                      AND (s.delisted_on IS NULL OR d.trade_date <= s.delisted_on)
    WHERE NOT EXISTS (SELECT 1 FROM curated_prices c WHERE c.security_id = s.security_id AND c.trade_date = d.trade_date)
    GROUP BY ALL
)""", body="""
SELECT d.mic, d.year_month, d.n_delivered, d.n_delivered - c.n_distinct AS n_repeats, c.n_invalid,
       c.n_distinct - c.n_invalid - coalesce(k.n_current, 0) AS n_superseded, coalesce(k.n_current, 0) AS n_current,
       coalesce(k.n_late, 0) AS n_late, coalesce(m.n_missing, 0) AS n_missing
FROM delivered d
JOIN checked c ON c.mic = d.mic AND c.year_month IS NOT DISTINCT FROM d.year_month
LEFT JOIN kept k ON k.mic = d.mic AND k.year_month = d.year_month
LEFT JOIN missing m ON m.mic = d.mic AND m.year_month = d.year_month""")
