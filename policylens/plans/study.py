"""The single-series rate-cut study: one rate-setter's observations against one
benchmark index.

The merged table joins every rate observation to the index's statistics for
its calendar month; the event tables measure the index's mean level at each cut
and 1, 3 and 6 months later under three matching rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.config import scratch_path, table_path
from policylens.operators.joins import forward_returns, horizon_levels
from policylens.operators.prepare import flag_significant, select_events
from policylens.operators.timeseries import daily_return, period_change, period_stats
from policylens.plans.inputs import (
    CLEAN_INDEX_CTE,
    INGESTED_RATES_CTE,
    STUDY_AUTHORITY,
    STUDY_INDEX,
    clean_index,
    ingested_rates,
    with_ctes,
)
from policylens.sources.sinks import materialize

HORIZONS = (1, 3, 6)

MERGED_COLUMNS = [
    "obs_date", "year_month", "rate", "rate_change", "change_type", "basis_points",
    "avg_close", "avg_daily_return", "volatility", "min_close", "max_close",
    "total_volume", "trading_days", "monthly_change",
]

IMPACT_COLUMNS = [
    "obs_date", "change_type", "rate", "basis_points", "significant_cut", "level_at_event",
    "level_1m", "level_3m", "level_6m", "return_1m", "return_3m", "return_6m",
]

STAT_COLUMNS = ["avg_close", "avg_daily_return", "volatility", "min_close", "max_close",
                "total_volume", "trading_days"]


def index_monthly_stats(index_rows: DataFrame, first: str = "null") -> DataFrame:
    """Daily returns and monthly statistics of index series (keyed by index_id)."""
    returns = daily_return(index_rows, by=["index_id"], time="level_date", price="close", first=first)
    return period_stats(returns, by=["index_id"], time="level_date", price="close",
                        ret="daily_return", volume="volume")


def merged_table(rates: DataFrame, monthly: DataFrame, first: str = "null") -> DataFrame:
    """Rate observations (one authority) left-joined to one series' monthly
    statistics, with the month-on-month change of the mean level taken after the
    join, by observation date.  Keeps the ``authority`` column."""
    stats = monthly.select("year_month", *STAT_COLUMNS)
    joined = rates.join(stats, on="year_month", how="left")
    return period_change(joined, by=["authority"], time="obs_date", level="avg_close", first=first)


def study_merged(spark: SparkSession, data_dir: str, first: str = "null",
                 authority: str = STUDY_AUTHORITY, index_id: int = STUDY_INDEX) -> DataFrame:
    rates = ingested_rates(spark, data_dir, authority)
    monthly = index_monthly_stats(clean_index(spark, data_dir, index_id), first=first)
    return merged_table(rates, monthly, first=first)


def stored_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """``study_merged`` built once and read from storage, for jobs that use it several times."""
    return materialize(study_merged(spark, data_dir), scratch_path(spark, "study-merged"))


def cut_events(merged: DataFrame) -> DataFrame:
    """Cut rows of a merged table with their significance flag and base level."""
    events = flag_significant(select_events(merged), "basis_points", 25)
    return events.withColumn("level_at_event", F.col("avg_close"))


def event_impact(merged: DataFrame, by: list[str], rule: str = "month_start",
                 horizons=HORIZONS) -> DataFrame:
    """Levels and forward returns after every cut, within each series ``by``."""
    events = cut_events(merged).select(
        *by, "obs_date", "change_type", "rate", "basis_points", "significant_cut", "level_at_event")
    levels = horizon_levels(events, merged.select(*by, "obs_date", "avg_close"), by=by,
                            time="obs_date", value="avg_close", horizons=horizons, rule=rule)
    return forward_returns(levels, "level_at_event", horizons)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def merged_analysis_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's merged table: each observation of the study rate-setter with
    the benchmark index's statistics for that calendar month.  It is stored for later
    steps in place of any earlier one, and the stored table is returned."""
    return materialize(study_merged(spark, data_dir).select(*MERGED_COLUMNS), table_path(spark, "merged_analysis_index"))


def _impact(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    merged = study_merged(spark, data_dir)
    return event_impact(merged, by=["authority"], rule=rule).select(*IMPACT_COLUMNS)


def event_impact_month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index level at each cut and 1, 3 and 6 months later, matched to the
    observation on the first of the month h months after the cut's month."""
    return _impact(spark, data_dir, "month_start")


def event_impact_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut impact matched to the observation exactly h months later."""
    return _impact(spark, data_dir, "same_day")


def event_impact_day_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut impact matched to the mean of observations 28h to 35h days later."""
    return _impact(spark, data_dir, "day_band")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# ---------------------------------------------------------------------------

STUDY_MERGED_CTES = (
    INGESTED_RATES_CTE,
    CLEAN_INDEX_CTE,
    """
index_returns AS (
    SELECT level_date, close, volume,
           (close - lag(close) OVER (ORDER BY level_date)) / lag(close) OVER (ORDER BY level_date) * 100
               AS daily_return
    FROM clean_index WHERE index_id = 900101
),
index_monthly AS (
    SELECT strftime(level_date, '%Y%m') AS year_month,
           avg(close) AS avg_close, avg(daily_return) AS avg_daily_return,
           stddev_samp(daily_return) AS volatility, min(close) AS min_close, max(close) AS max_close,
           CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS trading_days
    FROM index_returns GROUP BY 1
),
merged_base AS (
    SELECT r.obs_date, r.year_month, r.rate, r.rate_change, r.change_type, r.basis_points,
           m.avg_close, m.avg_daily_return, m.volatility, m.min_close, m.max_close,
           m.total_volume, m.trading_days,
           lag(m.avg_close) OVER (ORDER BY r.obs_date) AS prev_avg
    FROM ingested_rates r LEFT JOIN index_monthly m ON m.year_month = r.year_month
    WHERE r.authority = 'ALDR'
),
merged AS (
    SELECT * EXCLUDE (prev_avg),
           CASE WHEN prev_avg = 0 THEN NULL ELSE (avg_close - prev_avg) / prev_avg * 100 END AS monthly_change
    FROM merged_base
),
cut_events AS (
    SELECT *, CASE WHEN abs(basis_points) >= 25 THEN 1 ELSE 0 END AS significant_cut
    FROM merged WHERE change_type IN ('Cut', 'Emergency Cut')
)""",
)

MERGED_ANALYSIS_INDEX_SQL = with_ctes(*STUDY_MERGED_CTES, body="SELECT * FROM merged")

_IMPACT_SELECT = """
SELECT e.obs_date, e.change_type, e.rate, e.basis_points, e.significant_cut,
       e.avg_close AS level_at_event, {l1} AS level_1m, {l3} AS level_3m, {l6} AS level_6m,
       CASE WHEN e.avg_close = 0 THEN NULL ELSE ({l1} - e.avg_close) / e.avg_close * 100 END AS return_1m,
       CASE WHEN e.avg_close = 0 THEN NULL ELSE ({l3} - e.avg_close) / e.avg_close * 100 END AS return_3m,
       CASE WHEN e.avg_close = 0 THEN NULL ELSE ({l6} - e.avg_close) / e.avg_close * 100 END AS return_6m
FROM cut_events e"""


def _level(target: str) -> str:
    return f"(SELECT m.avg_close FROM merged m WHERE m.obs_date = {target})"


def _band(h: int) -> str:
    return (f"(SELECT avg(m.avg_close) FROM merged m WHERE m.obs_date BETWEEN e.obs_date + {28 * h} "
            f"AND e.obs_date + {35 * h})")


EVENT_IMPACT_MONTH_START_SQL = with_ctes(*STUDY_MERGED_CTES, body=_IMPACT_SELECT.format(
    **{f"l{h}": _level(f"CAST(date_trunc('month', e.obs_date) + INTERVAL {h} MONTH AS DATE)") for h in HORIZONS}))

EVENT_IMPACT_SAME_DAY_SQL = with_ctes(*STUDY_MERGED_CTES, body=_IMPACT_SELECT.format(
    **{f"l{h}": _level(f"CAST(e.obs_date + INTERVAL {h} MONTH AS DATE)") for h in HORIZONS}))

EVENT_IMPACT_DAY_BAND_SQL = with_ctes(*STUDY_MERGED_CTES, body=_IMPACT_SELECT.format(
    **{f"l{h}": _band(h) for h in HORIZONS}))
