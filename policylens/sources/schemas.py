"""Declared schemas of the raw inputs.  Readers never infer types from data."""

from pyspark.sql import types as T

VENUES = T.StructType([
    T.StructField("mic", T.StringType()),
    T.StructField("venue_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("utc_offset", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("authority", T.StringType()),
    T.StructField("opened_on", T.DateType()),
])

POLICY_RATES = T.StructType([
    T.StructField("authority", T.StringType()),
    T.StructField("obs_date", T.StringType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("rate_change", T.DoubleType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("basis_points", T.IntegerType()),
])

INDEX_LEVELS = T.StructType([
    T.StructField("index_id", T.LongType()),
    T.StructField("level_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

SECURITIES = T.StructType([
    T.StructField("security_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("security_name", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("mic", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("benchmark_id", T.LongType()),
])

DAILY_PRICES = T.StructType([
    T.StructField("security_id", T.LongType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("mic", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

RATE_EXPECTATIONS = T.StructType([
    T.StructField("authority", T.StringType()),
    T.StructField("quote_date", T.DateType()),
    T.StructField("expected_rate", T.DoubleType()),
])

DIVIDENDS = T.StructType([
    T.StructField("security_id", T.LongType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("announced_at", T.TimestampType()),
])

RAW_SCHEMAS = {
    "venues": VENUES,
    "policy_rates": POLICY_RATES,
    "index_levels": INDEX_LEVELS,
    "securities": SECURITIES,
    "daily_prices": DAILY_PRICES,
    "rate_expectations": RATE_EXPECTATIONS,
    "dividends": DIVIDENDS,
}
