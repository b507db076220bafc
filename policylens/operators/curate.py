"""Validation and de-duplication of the raw inputs.

Each function returns ``(clean, quarantine)``.  The quarantine table holds the
rejected raw rows with a ``reason`` column, so that nothing disappears silently.

Plan notes.  Prices: the latest delivery is chosen by a window per security that
later per-security windows reuse, so curation and returns share one shuffle.  Index levels and rates:
one aggregation per key takes the smallest and largest row, which are equal
exactly when the key holds a single distinct row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policylens.config import maybe_broadcast
from policylens.functions.dates import parse_date, strip_space
from policylens.functions.labels import canonical_change_type

PRICE_COLUMNS = ["security_id", "trade_date", "open", "high", "low", "close", "volume", "mic", "received_at"]
INDEX_COLUMNS = ["index_id", "level_date", "open", "high", "low", "close", "volume"]
RATE_COLUMNS = ["authority", "obs_date", "year_month", "rate", "rate_change", "change_type", "basis_points"]
SECURITY_COLUMNS = [
    "security_id", "ticker", "security_name", "asset_class", "sector", "mic", "currency",
    "venue_currency", "authority", "listed_on", "delisted_on", "benchmark_id",
]


def _nan_to_null(c: str):
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def _is_weekend(d):
    # weekday(): 0 = Monday ... 6 = Sunday
    return F.weekday(d) >= 5


def price_rejection_reason(date_col: str = "trade_date", close_col: str = "close"):
    """Reason a raw price or level row is invalid, NULL when it is valid."""
    d, c = F.col(date_col), F.col(close_col)
    return (F.when(d.isNull(), F.lit(f"{date_col} missing"))
             .when(_is_weekend(d), F.lit(f"{date_col} on a weekend"))
             .when(c.isNull(), F.lit("close missing"))
             .when(F.isnan(c), F.lit("close not a number"))
             .when(c <= 0, F.lit("close not positive")))


def validate_prices(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw price rows into valid rows (NaN in open/high/low made NULL) and
    quarantined rows with a reason."""
    tagged = raw.withColumn("reason", price_rejection_reason())
    valid = tagged.filter(F.col("reason").isNull()).select(
        "security_id", "trade_date", _nan_to_null("open"), _nan_to_null("high"), _nan_to_null("low"),
        "close", "volume", "mic", "received_at",
    )
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return valid, quarantine


DELIVERY_ORDER = ["received_at", "close", "volume", "open", "high", "low", "mic"]


def latest_delivery(valid: DataFrame) -> DataFrame:
    """One row per ``(security_id, trade_date)``: the latest ``received_at``; on a
    tie the largest close, then the largest volume (NULL lowest), then the
    remaining columns, so the choice is deterministic.

    The choice is a window partitioned by ``security_id`` alone and ordered by trade date and
    delivery: a row is chosen when it is the first of its trade date.  Any later
    window over the same security (returns, moving averages) reuses that
    exchange and sort order, so curation plus returns cost one shuffle.  Exact
    repeats stand next to each other and go the same way."""
    order = [F.col("trade_date").asc()] + [F.col(c).desc_nulls_last() for c in DELIVERY_ORDER]
    w = Window.partitionBy("security_id").orderBy(*order)
    first_of_day = F.coalesce(F.lag("trade_date").over(w) != F.col("trade_date"), F.lit(True))
    return valid.withColumn("_first", first_of_day).filter(F.col("_first")).select(*PRICE_COLUMNS)


def combine_deliveries(valid: DataFrame) -> DataFrame:
    """The rows of ``latest_delivery``, found by grouping.

    Each task first reduces its own deliveries of a security and day to one, so copies and
    restatements never gather in one task, however many there are.  Right where the result
    is stored; jobs that go on by security save a shuffle with ``latest_delivery``."""
    delivery = F.max(F.struct(*DELIVERY_ORDER)).alias("_latest")
    return valid.groupBy("security_id", "trade_date").agg(delivery).select(
        "security_id", "trade_date", "_latest.*").select(*PRICE_COLUMNS)


def curate_prices(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Curated prices: valid rows, latest delivery per security and trading day."""
    valid, quarantine = validate_prices(raw)
    return latest_delivery(valid), quarantine


def _reject_conflicts(rows: DataFrame, key: list[str], reason: str) -> tuple[DataFrame, DataFrame]:
    """One row per key when all of the key's rows are equal; keys holding several
    distinct rows are rejected whole.

    A single aggregation per key takes the smallest and largest row (as structs);
    they are equal exactly when the key has one distinct row, which is then the
    clean row.  Partial aggregation collapses repeats map-side.  The rejected
    keys' rows are found again only for the quarantine table."""
    values = [c for c in rows.columns if c not in key]
    row = F.struct(*[F.col(c) for c in values])
    per_key = rows.groupBy(*key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    single = F.col("_lo").eqNullSafe(F.col("_hi"))
    clean = per_key.filter(single).select(*key, *[F.col(f"_lo.{c}").alias(c) for c in values])
    bad_keys = per_key.filter(~single).select(*key)
    conflicts = (rows.join(bad_keys, on=key, how="left_semi").dropDuplicates()
                 .withColumn("reason", F.lit(reason)))
    return clean.select(*rows.columns), conflicts


def clean_index_levels(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One clean row per ``(index_id, level_date)``.  Rows with a bad date or close
    are rejected; NaN in open/high/low becomes NULL; exact repeats count once;
    a key with several distinct rows is rejected with all of them."""
    tagged = raw.withColumn("reason", price_rejection_reason("level_date", "close"))
    bad = tagged.filter(F.col("reason").isNotNull())
    good = tagged.filter(F.col("reason").isNull()).select(
        "index_id", "level_date", _nan_to_null("open"), _nan_to_null("high"), _nan_to_null("low"),
        "close", "volume",
    )
    clean, conflicts = _reject_conflicts(good, ["index_id", "level_date"], "conflicting rows for one index and date")
    quarantine = bad.unionByName(conflicts, allowMissingColumns=True)
    return clean.select(*INDEX_COLUMNS), quarantine


def clean_policy_rates(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One clean row per ``(authority, obs_date)``.

    ``obs_date`` must be a real ``yyyy-MM-dd`` date after trimming; change types
    are canonicalised; repeats count once; a key with several distinct rows is
    rejected whole."""
    parsed = raw.select(
        "authority",
        F.col("obs_date").alias("obs_date_raw"),
        parse_date("obs_date").alias("obs_date"),
        "rate", "rate_change",
        F.col("change_type").alias("change_type_raw"),
        canonical_change_type("change_type").alias("change_type"),
        "basis_points",
    )
    bad = (parsed.filter(F.col("obs_date").isNull())
           .select("authority", F.col("obs_date_raw").alias("obs_date"), "rate", "rate_change",
                   F.col("change_type_raw").alias("change_type"), "basis_points")
           .withColumn("reason", F.lit("obs_date not a yyyy-MM-dd calendar date")))
    good = parsed.filter(F.col("obs_date").isNotNull()).select(
        "authority", "obs_date", "rate", "rate_change", "change_type", "basis_points")
    clean, conflicts = _reject_conflicts(good, ["authority", "obs_date"], "conflicting rows for one authority and date")
    conflicts = conflicts.withColumn("obs_date", F.date_format("obs_date", "yyyy-MM-dd"))
    clean = clean.withColumn("year_month", F.date_format("obs_date", "yyyyMM"))
    quarantine = bad.unionByName(conflicts)
    return clean.select(*RATE_COLUMNS), quarantine


def clean_securities(securities: DataFrame, venues: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Security master with trimmed ticker and name, and the venue's currency and
    rate-setter attached by exact ``mic``.  A ``security_id`` that occurs more
    than once is rejected with all its rows."""
    counted = securities.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("security_id")))
    quarantine = (counted.filter(F.col("_n") > 1).drop("_n")
                  .withColumn("reason", F.lit("security_id occurs more than once")))
    unique = counted.filter(F.col("_n") == 1).drop("_n").select(
        "security_id",
        strip_space("ticker").alias("ticker"),
        strip_space("security_name").alias("security_name"),
        "asset_class", "sector", "mic", "currency", "listed_on", "delisted_on", "benchmark_id",
    )
    venue_cols = venues.select("mic", F.col("currency").alias("venue_currency"), "authority").dropDuplicates(["mic"])
    joined = unique.join(maybe_broadcast(venue_cols, proof=venues), on="mic", how="left")
    return joined.select(*SECURITY_COLUMNS), quarantine
