"""Reports over the ingested rate table of all rate-setters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policylens.config import maybe_broadcast
from policylens.functions.dates import month_distance
from policylens.functions.labels import CUT_TYPES, classify_change
from policylens.operators.prepare import select_events
from policylens.operators.summary import frequency, row_counts
from policylens.plans.inputs import (
    CLEAN_INDEX_CTE,
    INGESTED_RATES_CTE,
    STUDY_AUTHORITY,
    STUDY_INDEX,
    clean_index,
    ingested_rates,
    with_ctes,
)
from policylens.plans.study import STUDY_MERGED_CTES, event_impact_month_start
from policylens.sources.tables import raw_table


def classify_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation labelled by the size and sign of its rate change."""
    rates = ingested_rates(spark, data_dir)
    return rates.select("authority", "obs_date", "rate_change", classify_change("rate_change").alias("change_class"))


def months_between_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cut, the previous cut of the same rate-setter and the whole months
    and days since it."""
    cuts = select_events(ingested_rates(spark, data_dir))
    prev = F.lag("obs_date").over(Window.partitionBy("authority").orderBy("obs_date"))
    out = cuts.withColumn("prev_cut_date", prev)
    return out.select("authority", "obs_date", "prev_cut_date",
                      month_distance("obs_date", "prev_cut_date").alias("months_since_prev"),
                      F.datediff("obs_date", "prev_cut_date").alias("days_since_prev"))


def change_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each change type per rate-setter."""
    return frequency(ingested_rates(spark, data_dir), ["authority"], ["change_type"]).select(
        "authority", "change_type", "n", "share")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rate-setter's latest rate and its change from the observation before."""
    rates = ingested_rates(spark, data_dir)
    w = Window.partitionBy("authority").orderBy("obs_date")
    with_prev = rates.withColumn("prev_date", F.lag("obs_date").over(w)).withColumn("prev_rate", F.lag("rate").over(w))
    latest = with_prev.groupBy("authority").agg(
        F.max_by(F.struct("obs_date", "rate", "prev_date", "prev_rate"), "obs_date").alias("s"))
    return latest.select("authority", F.col("s.obs_date").alias("latest_date"), F.col("s.rate").alias("rate"),
                         F.col("s.prev_date").alias("prev_date"), F.col("s.prev_rate").alias("prev_rate"),
                         (F.col("s.rate") - F.col("s.prev_rate")).alias("change"))


def cumulative_cut(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2025-12-31") -> DataFrame:
    """Basis points cut by each rate-setter between ``start`` and ``end``."""
    rates = ingested_rates(spark, data_dir)
    in_range = (F.col("change_type").isin(list(CUT_TYPES))
                & (F.col("obs_date") >= F.to_date(F.lit(start))) & (F.col("obs_date") <= F.to_date(F.lit(end))))
    out = rates.groupBy("authority").agg(
        F.count(F.when(in_range, 1)).alias("n_cuts"),
        F.coalesce(F.sum(F.when(in_range, F.col("basis_points"))), F.lit(0)).cast("bigint").alias("total_bp"))
    return out.withColumn("total_pct", F.col("total_bp") / 100.0)


def quarterly_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first observation of each calendar quarter per rate-setter."""
    rates = ingested_rates(spark, data_dir)
    first = rates.groupBy("authority", F.trunc("obs_date", "quarter").alias("quarter_start")).agg(
        F.min(F.struct("obs_date", "rate")).alias("s"))
    return first.select("authority", "quarter_start", F.col("s.obs_date").alias("obs_date"),
                        F.col("s.rate").alias("rate"))


def monthly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts merged by calendar month per rate-setter."""
    cuts = select_events(ingested_rates(spark, data_dir))
    return cuts.groupBy("authority", "year_month").agg(
        F.count(F.lit(1)).alias("n_cuts"),
        F.sum("basis_points").cast("bigint").alias("total_bp"),
        F.max_by("rate", "obs_date").alias("last_rate"),
        F.max(F.col("change_type") == "Emergency Cut").alias("emergency"))


def annotated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study index's daily closes with the study rate-setter's cut dates
    marked."""
    index = clean_index(spark, data_dir, STUDY_INDEX).select("level_date", "close")
    cuts = select_events(ingested_rates(spark, data_dir, STUDY_AUTHORITY)).select(
        F.col("obs_date").alias("level_date"), F.col("change_type").alias("marker"), F.col("rate").alias("marker_rate"))
    small = maybe_broadcast(cuts, proof=raw_table(spark, data_dir, "policy_rates"))
    return index.join(small, on="level_date", how="left").select(
        "level_date", "close", "marker", "marker_rate")


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw row counts of the inputs (repeats and invalid rows included) and the
    number of cut events of the study, as a run log."""
    tables = {name: raw_table(spark, data_dir, name)
              for name in ("policy_rates", "index_levels", "securities", "daily_prices")}
    tables["cut_events"] = event_impact_month_start(spark, data_dir)
    return row_counts(tables)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# ---------------------------------------------------------------------------

_R = (INGESTED_RATES_CTE,)

CLASSIFY_RATE_CHANGES_SQL = with_ctes(*_R, body="""
SELECT authority, obs_date, rate_change,
       CASE WHEN rate_change < -0.25 THEN 'Significant Cut' WHEN rate_change < 0 THEN 'Minor Cut'
            WHEN rate_change > 0.25 THEN 'Significant Hike' WHEN rate_change > 0 THEN 'Minor Hike'
            ELSE 'Hold' END AS change_class
FROM ingested_rates""")

MONTHS_BETWEEN_CUTS_SQL = with_ctes(*_R, body="""
SELECT authority, obs_date, prev_cut_date,
       CAST((year(obs_date) - year(prev_cut_date)) * 12 + month(obs_date) - month(prev_cut_date) AS INTEGER)
           AS months_since_prev,
       CAST(obs_date - prev_cut_date AS INTEGER) AS days_since_prev
FROM (SELECT authority, obs_date, lag(obs_date) OVER (PARTITION BY authority ORDER BY obs_date) AS prev_cut_date
      FROM ingested_rates WHERE change_type IN ('Cut', 'Emergency Cut'))""")

CHANGE_TYPE_FREQUENCY_SQL = with_ctes(*_R, body="""
SELECT authority, change_type, n, n / sum(n) OVER (PARTITION BY authority) AS share
FROM (SELECT authority, change_type, count(*) AS n FROM ingested_rates GROUP BY 1, 2)""")

LATEST_SNAPSHOT_SQL = with_ctes(*_R, body="""
SELECT authority, obs_date AS latest_date, rate, prev_date, prev_rate, rate - prev_rate AS change
FROM (SELECT authority, obs_date, rate,
             lag(obs_date) OVER w AS prev_date, lag(rate) OVER w AS prev_rate,
             row_number() OVER (PARTITION BY authority ORDER BY obs_date DESC) AS rn
      FROM ingested_rates WINDOW w AS (PARTITION BY authority ORDER BY obs_date))
WHERE rn = 1""")

CUMULATIVE_CUT_SQL = with_ctes(*_R, body="""
SELECT authority, count(*) FILTER (WHERE c) AS n_cuts,
       CAST(coalesce(sum(basis_points) FILTER (WHERE c), 0) AS BIGINT) AS total_bp,
       CAST(coalesce(sum(basis_points) FILTER (WHERE c), 0) AS DOUBLE) / 100 AS total_pct
FROM (SELECT *, change_type IN ('Cut', 'Emergency Cut') AND obs_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
                AS c FROM ingested_rates)
GROUP BY 1""")

QUARTERLY_SAMPLE_SQL = with_ctes(*_R, body="""
SELECT authority, CAST(date_trunc('quarter', obs_date) AS DATE) AS quarter_start, min(obs_date) AS obs_date,
       arg_min_null(rate, obs_date) AS rate
FROM ingested_rates GROUP BY 1, 2""")

MONTHLY_EVENTS_SQL = with_ctes(*_R, body="""
SELECT authority, year_month, count(*) AS n_cuts, CAST(sum(basis_points) AS BIGINT) AS total_bp,
       arg_max_null(rate, obs_date) AS last_rate, bool_or(change_type = 'Emergency Cut') AS emergency
FROM ingested_rates WHERE change_type IN ('Cut', 'Emergency Cut') GROUP BY 1, 2""")

ANNOTATED_SERIES_SQL = with_ctes(*_R, CLEAN_INDEX_CTE, body="""
SELECT i.level_date, i.close, r.change_type AS marker, r.rate AS marker_rate
FROM clean_index i
LEFT JOIN ingested_rates r ON r.obs_date = i.level_date AND r.authority = 'ALDR'
                          AND r.change_type IN ('Cut', 'Emergency Cut')
WHERE i.index_id = 900101""")

INPUT_ROW_COUNTS_SQL = with_ctes(*STUDY_MERGED_CTES, body="""
SELECT 'policy_rates' AS item, count(*) AS row_count FROM policy_rates
UNION ALL SELECT 'index_levels', count(*) FROM index_levels
UNION ALL SELECT 'securities', count(*) FROM securities
UNION ALL SELECT 'daily_prices', count(*) FROM daily_prices
UNION ALL SELECT 'cut_events', count(*) FROM cut_events""")
