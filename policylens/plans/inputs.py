"""The curated inputs every job starts from, as lazy DataFrames.

Filters on an authority or index are applied to the raw scan, before
validation, so they reach the Parquet reader as pushed filters.  That is exact
because every validation rule works within one key (authority and date, index
and date)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.operators.curate import (
    PRICE_COLUMNS,
    clean_index_levels,
    clean_policy_rates,
    clean_securities,
    curate_prices,
)
from policylens.sources.schemas import RAW_SCHEMAS
from policylens.sources.tables import raw_table

# The single-series study follows this rate-setter and benchmark index.
STUDY_AUTHORITY = "ALDR"
STUDY_INDEX = 900101


#: Setting that names a stored table of curated prices, as ``ingest_daily_prices`` writes it.
STORED_PRICES = "spark.policylens.curatedPrices"


def curated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid price rows, latest delivery per security and trading day.

    They are read from the table that the session names in ``spark.policylens.curatedPrices``;
    without that setting they are chosen from the raw deliveries of ``data_dir``."""
    if stored := spark.conf.get(STORED_PRICES, None):
        return spark.read.schema(RAW_SCHEMAS["daily_prices"]).parquet(stored).select(*PRICE_COLUMNS)
    return curate_prices(raw_table(spark, data_dir, "daily_prices"))[0]


def clean_index(spark: SparkSession, data_dir: str, index_id: int | None = None) -> DataFrame:
    raw = raw_table(spark, data_dir, "index_levels")
    if index_id is not None:
        raw = raw.filter(F.col("index_id") == F.lit(index_id))
    return clean_index_levels(raw)[0]


def ingested_rates(spark: SparkSession, data_dir: str, authority: str | None = None) -> DataFrame:
    raw = raw_table(spark, data_dir, "policy_rates")
    if authority is not None:
        raw = raw.filter(F.col("authority") == F.lit(authority))
    return clean_policy_rates(raw)[0]


def security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Securities with their venue currency and rate-setter."""
    return clean_securities(raw_table(spark, data_dir, "securities"), raw_table(spark, data_dir, "venues"))[0]


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the curated inputs, as common table expressions.
# The raw tables are views under their own names.  Job SQL elsewhere in this
# package prefixes these definitions.
# ---------------------------------------------------------------------------

CURATED_PRICES_CTE = """
valid_prices AS (
    SELECT security_id, trade_date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           close, volume, mic, CAST(received_at AS TIMESTAMP) AS received_at
    FROM daily_prices
    WHERE trade_date IS NOT NULL AND isodow(trade_date) < 6
      AND close IS NOT NULL AND NOT isnan(close) AND close > 0
),
curated_prices AS (
    SELECT security_id, trade_date, open, high, low, close, volume, mic, received_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY security_id, trade_date
            ORDER BY received_at DESC, close DESC, volume DESC NULLS LAST,
                     open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                     mic DESC NULLS LAST) AS rn
        FROM valid_prices)
    WHERE rn = 1
)"""

CLEAN_INDEX_CTE = """
valid_levels AS (
    SELECT DISTINCT index_id, level_date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           close, volume
    FROM index_levels
    WHERE level_date IS NOT NULL AND isodow(level_date) < 6
      AND close IS NOT NULL AND NOT isnan(close) AND close > 0
),
clean_index AS (
    SELECT index_id, level_date, open, high, low, close, volume
    FROM (SELECT *, count(*) OVER (PARTITION BY index_id, level_date) AS n FROM valid_levels)
    WHERE n = 1
)"""

INGESTED_RATES_CTE = """
parsed_rates AS (
    SELECT authority,
           regexp_replace(obs_date, '^\\s+|\\s+$', '', 'g') AS date_text,
           rate, rate_change,
           lower(regexp_replace(regexp_replace(change_type, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS type_text,
           basis_points
    FROM policy_rates
),
typed_rates AS (
    SELECT DISTINCT authority,
           CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS obs_date,
           rate, rate_change,
           CASE type_text WHEN 'hold' THEN 'Hold' WHEN 'hike' THEN 'Hike' WHEN 'cut' THEN 'Cut'
                          WHEN 'emergency cut' THEN 'Emergency Cut' END AS change_type,
           basis_points
    FROM parsed_rates
),
ingested_rates AS (
    SELECT authority, obs_date, strftime(obs_date, '%Y%m') AS year_month,
           rate, rate_change, change_type, basis_points
    FROM (SELECT *, count(*) OVER (PARTITION BY authority, obs_date) AS n
          FROM typed_rates WHERE obs_date IS NOT NULL)
    WHERE n = 1
)"""

SECURITY_MASTER_CTE = """
security_master AS (
    SELECT s.security_id,
           regexp_replace(s.ticker, '^\\s+|\\s+$', '', 'g') AS ticker,
           regexp_replace(s.security_name, '^\\s+|\\s+$', '', 'g') AS security_name,
           s.asset_class, s.sector, s.mic, s.currency,
           v.currency AS venue_currency, v.authority,
           s.listed_on, s.delisted_on, s.benchmark_id
    FROM (SELECT *, count(*) OVER (PARTITION BY security_id) AS n FROM securities) s
    LEFT JOIN venues v ON v.mic = s.mic
    WHERE s.n = 1
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """Assemble an equivalent query from common table expressions and a body."""
    return "WITH " + ",".join(ctes) + "\n" + body


CURATED_PRICES_SQL = with_ctes(CURATED_PRICES_CTE, body="SELECT * FROM curated_prices")
CLEAN_INDEX_SQL = with_ctes(CLEAN_INDEX_CTE, body="SELECT * FROM clean_index")
INGESTED_RATES_SQL = with_ctes(INGESTED_RATES_CTE, body="SELECT * FROM ingested_rates")
SECURITY_MASTER_SQL = with_ctes(SECURITY_MASTER_CTE, body="SELECT * FROM security_master")
