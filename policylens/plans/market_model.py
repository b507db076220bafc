"""Market-model measures: each security's return explained by its benchmark's.

``abnormal_returns`` is the classic event study around every cut of a
security's rate-setter: alpha and beta are estimated on a window of trading
days before the cut, and the abnormal return (actual minus alpha plus beta
times the benchmark return) is summed over a window starting on the first
trading day on or after the cut.  ``rolling_beta`` tracks the trailing beta.

``abnormal_volume`` compares the volume traded after a cut with the volume before.

Trading days count a security's own rows (for returns: those where both are
known).  Each row is handed to the events near it, so prices are read once and
each security's work is bounded by its events times the window lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policylens.config import maybe_broadcast
from policylens.functions.distributions import t_two_sided_p
from policylens.functions.labels import flag_significant
from policylens.operators.events import events_of_series, rows_around_events
from policylens.operators.prepare import select_events
from policylens.plans.inputs import (
    CLEAN_INDEX_CTE,
    CURATED_PRICES_CTE,
    INGESTED_RATES_CTE,
    SECURITY_MASTER_CTE,
    curated_prices,
    ingested_rates,
    security_master,
    with_ctes,
)
from policylens.plans.prices import SECURITY_RETURNS_CTE
from policylens.plans.securities import benchmark_paired_returns
from policylens.sources.tables import raw_table

# Estimation window (trading days relative to the event day) and event window.
ESTIMATION = (-120, -11)
EVENT = (0, 10)
MIN_ESTIMATION_DAYS = 30
BETA_WINDOW = 60
MIN_BETA_DAYS = 20


def known_pairs(paired: DataFrame) -> DataFrame:
    """Paired returns with both values known."""
    return paired.filter(F.col("daily_return").isNotNull() & F.col("benchmark_return").isNotNull())


def cuts_of_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each security that has a rate-setter with cuts, and an array ``events`` of them."""
    cuts = select_events(ingested_rates(spark, data_dir)).select("authority", "obs_date", "change_type", "basis_points")
    return events_of_series(security_master(spark, data_dir).select("security_id", "authority"),
                            maybe_broadcast(cuts, proof=raw_table(spark, data_dir, "policy_rates")), on="authority")


def market_model_car(rows: DataFrame, keys: list[str], estimation=ESTIMATION, event=EVENT,
                     min_days: int = MIN_ESTIMATION_DAYS) -> DataFrame:
    """Per ``keys`` (security and event): estimation rows, alpha, beta, event rows and
    the cumulative abnormal return over the event window.  ``rows`` are paired returns
    with their ``offset`` from the event; a NULL offset counts in neither window."""
    est, evt = F.col("offset").between(*estimation), F.col("offset").between(*event)
    y, x = F.col("daily_return"), F.col("benchmark_return")
    agg = rows.groupBy(*keys).agg(
        F.count(F.when(est, 1)).alias("n_estimation"),
        F.regr_sxy(F.when(est, y), F.when(est, x)).alias("_sxy"),
        F.regr_sxx(F.when(est, y), F.when(est, x)).alias("_sxx"),
        F.avg(F.when(est, y)).alias("_my"), F.avg(F.when(est, x)).alias("_mx"),
        F.count(F.when(evt, 1)).alias("n_event"),
        F.sum(F.when(evt, y)).alias("_sy"), F.sum(F.when(evt, x)).alias("_sx"))
    ok = (F.col("n_estimation") >= min_days) & (F.col("_sxx") > 0)
    beta = F.when(ok, F.col("_sxy") / F.col("_sxx"))
    alpha = F.when(ok, F.col("_my") - beta * F.col("_mx"))
    out = agg.withColumn("beta", beta).withColumn("alpha", alpha)
    car = F.when(ok & (F.col("n_event") > 0),
                 F.col("_sy") - F.col("n_event") * F.col("alpha") - F.col("beta") * F.col("_sx"))
    return out.withColumn("car", car).select(*keys, "n_estimation", "alpha", "beta", "n_event", "car")


def abnormal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-model cumulative abnormal return of every security over trading
    days 0 to 10 after each cut by its rate-setter, with alpha and beta estimated
    on days -120 to -11."""
    pairs = known_pairs(benchmark_paired_returns(spark, data_dir))
    rows = rows_around_events(pairs, cuts_of_securities(spark, data_dir), "security_id", "trade_date", ESTIMATION[0], EVENT[1])
    return market_model_car(rows, ["security_id", "authority", "obs_date", "change_type", "basis_points"]).select(
        "security_id", "authority", "obs_date", "change_type", "basis_points", "n_estimation", "alpha", "beta",
        "n_event", "car")


def abnormal_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean traded volume of every security over trading days 0 to 10 after each cut by
    its rate-setter, relative to the median volume of days -120 to -11.  Events without
    a known volume in either window are left out; a median of 0 gives no ratio."""
    prices = curated_prices(spark, data_dir).select("security_id", "trade_date", "volume")
    rows = rows_around_events(prices, cuts_of_securities(spark, data_dir), "security_id", "trade_date", ESTIMATION[0], EVENT[1])
    after = F.when(F.col("offset").between(*EVENT), F.col("volume"))
    before = F.when(F.col("offset").between(*ESTIMATION), F.col("volume"))
    out = rows.groupBy("security_id", "authority", "obs_date").agg(
        F.count(after).alias("n_event"), F.count(before).alias("n_base"),
        F.avg(after).alias("mean_volume"), F.median(before).alias("base_median"))
    return out.filter("n_event > 0 AND n_base > 0").withColumn(
        "abnormal_volume", F.try_divide("mean_volume", "base_median"))


def rolling_beta(spark: SparkSession, data_dir: str, n: int = BETA_WINDOW, min_days: int = MIN_BETA_DAYS) -> DataFrame:
    """Trailing beta of each security's daily return on its benchmark's over the
    row and the ``n - 1`` preceding paired rows; NULL below ``min_days`` rows."""
    pairs = known_pairs(benchmark_paired_returns(spark, data_dir))
    w = Window.partitionBy("security_id").orderBy("trade_date").rowsBetween(-(n - 1), 0)
    cnt = F.count(F.lit(1)).over(w)
    var = F.var_samp("benchmark_return").over(w)
    beta = F.when((cnt >= min_days) & (var > 0), F.covar_samp("daily_return", "benchmark_return").over(w) / var)
    return pairs.select("security_id", "trade_date", "benchmark_id", cnt.cast("int").alias("n_window"),
                           beta.alias("beta"))


def abnormal_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sectional test of the cumulative abnormal returns: per rate-setter,
    significance class of the cut (at least 25 basis points) and sector (NULL
    forms its own group), the number of security-events with a known CAR, their
    mean and sample standard deviation, and the t-test of a zero mean
    (``t = mean / (std / sqrt(n))`` with ``n - 1`` degrees of freedom).

    Rows are reduced by partial aggregation, so a rate-setter or sector holding
    most securities never gathers its rows in one task."""
    car = abnormal_returns(spark, data_dir).filter(F.col("car").isNotNull())
    sectors = security_master(spark, data_dir).select("security_id", "sector")
    rows = car.join(sectors, on="security_id", how="left").withColumn(
        "significant_cut", flag_significant("basis_points", 25))
    out = rows.groupBy("authority", "significant_cut", "sector").agg(
        F.count(F.lit(1)).alias("n"), F.avg("car").alias("mean_car"), F.stddev_samp("car").alias("std_car"))
    t = F.when((F.col("n") >= 2) & (F.col("std_car") > 0),
               F.col("mean_car") / (F.col("std_car") / F.sqrt(F.col("n").cast("double"))))
    return (out.withColumn("t_value", t)
               .withColumn("p_value", t_two_sided_p(F.col("t_value"), F.col("n") - 1))
               .select("authority", "significant_cut", "sector", "n", "mean_car", "std_car", "t_value", "p_value"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# ---------------------------------------------------------------------------

_PAIRED_CTE = """
numbered_pairs AS (
    SELECT r.security_id, r.trade_date, s.benchmark_id, r.daily_return, i.benchmark_return,
           row_number() OVER (PARTITION BY r.security_id ORDER BY r.trade_date) AS day
    FROM security_returns r
    JOIN security_master s ON s.security_id = r.security_id AND s.benchmark_id IS NOT NULL
    JOIN (SELECT index_id, level_date, (close - lag(close) OVER w) / lag(close) OVER w * 100 AS benchmark_return
          FROM clean_index WINDOW w AS (PARTITION BY index_id ORDER BY level_date)) i
      ON i.index_id = s.benchmark_id AND i.level_date = r.trade_date
    WHERE r.daily_return IS NOT NULL AND i.benchmark_return IS NOT NULL
)"""

ROLLING_BETA_SQL = with_ctes(CURATED_PRICES_CTE, SECURITY_RETURNS_CTE, SECURITY_MASTER_CTE, CLEAN_INDEX_CTE,
                             _PAIRED_CTE, body=f"""
SELECT security_id, trade_date, benchmark_id, CAST(count(*) OVER w AS INTEGER) AS n_window,
       CASE WHEN count(*) OVER w >= {MIN_BETA_DAYS} AND var_samp(benchmark_return) OVER w > 0
            THEN covar_samp(daily_return, benchmark_return) OVER w / var_samp(benchmark_return) OVER w END AS beta
FROM numbered_pairs
WINDOW w AS (PARTITION BY security_id ORDER BY day ROWS BETWEEN {BETA_WINDOW - 1} PRECEDING AND CURRENT ROW)""")

ABNORMAL_RETURNS_SQL = with_ctes(
    CURATED_PRICES_CTE, SECURITY_RETURNS_CTE, SECURITY_MASTER_CTE, CLEAN_INDEX_CTE, INGESTED_RATES_CTE, _PAIRED_CTE,
    f"""
events AS (
    SELECT m.security_id, m.authority, r.obs_date, r.change_type, r.basis_points
    FROM security_master m
    JOIN ingested_rates r ON r.authority = m.authority AND r.change_type IN ('Cut', 'Emergency Cut')
    WHERE m.security_id IN (SELECT security_id FROM numbered_pairs)
),
anchored AS (
    SELECT e.*, (SELECT min(p.day) FROM numbered_pairs p
                 WHERE p.security_id = e.security_id AND p.trade_date >= e.obs_date) AS event_day
    FROM events e
),
window_rows AS (
    SELECT a.security_id, a.obs_date, p.day - a.event_day AS off, p.daily_return AS y, p.benchmark_return AS x
    FROM anchored a JOIN numbered_pairs p
      ON p.security_id = a.security_id AND p.day BETWEEN a.event_day + ({ESTIMATION[0]}) AND a.event_day + {EVENT[1]}
),
moments AS (
    SELECT security_id, obs_date,
           count(*) FILTER (WHERE off <= {ESTIMATION[1]}) AS n_estimation,
           regr_sxy(y, x) FILTER (WHERE off <= {ESTIMATION[1]}) AS sxy,
           regr_sxx(y, x) FILTER (WHERE off <= {ESTIMATION[1]}) AS sxx,
           avg(y) FILTER (WHERE off <= {ESTIMATION[1]}) AS my, avg(x) FILTER (WHERE off <= {ESTIMATION[1]}) AS mx,
           count(*) FILTER (WHERE off >= {EVENT[0]}) AS n_event,
           sum(y) FILTER (WHERE off >= {EVENT[0]}) AS sy, sum(x) FILTER (WHERE off >= {EVENT[0]}) AS sx
    FROM window_rows GROUP BY 1, 2
),
fitted AS (
    SELECT a.security_id, a.authority, a.obs_date, a.change_type, a.basis_points,
           coalesce(m.n_estimation, 0) AS n_estimation, coalesce(m.n_event, 0) AS n_event, m.sy, m.sx,
           CASE WHEN m.n_estimation >= {MIN_ESTIMATION_DAYS} AND m.sxx > 0 THEN m.sxy / m.sxx END AS beta,
           m.my, m.mx
    FROM anchored a LEFT JOIN moments m ON m.security_id = a.security_id AND m.obs_date = a.obs_date
)""", body="""
SELECT security_id, authority, obs_date, change_type, basis_points, n_estimation, my - beta * mx AS alpha, beta,
       n_event, CASE WHEN beta IS NOT NULL AND n_event > 0 THEN sy - n_event * (my - beta * mx) - beta * sx END AS car
FROM fitted""")

ABNORMAL_VOLUME_SQL = with_ctes(CURATED_PRICES_CTE, SECURITY_MASTER_CTE, INGESTED_RATES_CTE, """
days AS (SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY trade_date) AS day FROM curated_prices),
anchored AS (
    SELECT m.security_id, m.authority, r.obs_date, min(d.day) AS event_day
    FROM security_master m
    JOIN ingested_rates r ON r.authority = m.authority AND r.change_type IN ('Cut', 'Emergency Cut')
    JOIN days d ON d.security_id = m.security_id AND d.trade_date >= r.obs_date
    GROUP BY ALL
),
volumes AS (
    SELECT a.security_id, a.authority, a.obs_date,
           count(volume) FILTER (WHERE day >= event_day) AS n_event,
           count(volume) FILTER (WHERE day <= event_day - 11) AS n_base,
           avg(volume) FILTER (WHERE day >= event_day) AS mean_volume,
           median(volume) FILTER (WHERE day <= event_day - 11) AS base_median
    FROM anchored a JOIN days d ON d.security_id = a.security_id AND d.day BETWEEN a.event_day - 120 AND a.event_day + 10
    GROUP BY ALL
)""", body="""
SELECT *, CASE WHEN base_median <> 0 THEN mean_volume / base_median END AS abnormal_volume
FROM volumes WHERE n_event > 0 AND n_base > 0""")
