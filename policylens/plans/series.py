"""Jobs that fit a model to every security's own series."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.operators.prepare import select_events
from policylens.operators.series_models import drifting_betas, seasonal_parts, volatility_forecasts, volatility_spells
from policylens.plans.inputs import ingested_rates, security_master
from policylens.plans.market_model import known_pairs
from policylens.plans.prices import daily_returns, monthly_stats
from policylens.plans.securities import benchmark_paired_returns
from policylens.plans.study import HORIZONS

#: Random choices of months behind each p-value; its error is then about 0.003.
DRAWS = 20_000


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates at which each security's volatility changed lastingly, as the spells between."""
    return volatility_spells(daily_returns(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each security's volatility builds up and fades, and its next value."""
    return volatility_forecasts(daily_returns(spark, data_dir))


def time_varying_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each security's drifting exposure to its benchmark index."""
    return drifting_betas(known_pairs(benchmark_paired_returns(spark, data_dir)))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each security's monthly price as trend, season and remainder."""
    return seasonal_parts(monthly_stats(spark, data_dir))


def random_choice_p(pool: np.ndarray, chosen: np.ndarray, name: str) -> float:
    """Chance that the mean of as many months, chosen at random, lies as far from the
    pool's mean as that of the chosen ones.  ``name`` seeds the draws."""
    n = int(chosen.sum())
    distance = abs(pool[chosen].mean() - pool.mean()) - 1e-9
    draws = np.random.default_rng(zlib.crc32(name.encode())).random((DRAWS, len(pool)))
    picks = np.argpartition(draws, n - 1, axis=1)[:, :n]
    return float((np.abs(pool[picks].mean(1) - pool.mean()) >= distance).mean())


def compare_with_random_months(returns: DataFrame) -> DataFrame:
    """Per rate-setter and horizon, whether the months with a cut differ from the others.

    ``returns`` has one row per ``authority``, ``horizon_months`` and ``month``, with
    ``mean_return`` and ``cut``, so a group is as long as the calendar."""
    schema = "authority string, horizon_months int, n_months bigint, n_cuts bigint, pool_return double, cut_return double, p_value double"

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("month")
        pool, cut = table.column("mean_return").to_numpy(), table.column("cut").to_numpy(zero_copy_only=False).astype(bool)
        authority, horizon = (k.as_py() for k in key)
        row = (authority, horizon, len(pool), int(cut.sum()), pool.mean(), pool[cut].mean(), random_choice_p(pool, cut, f"{authority} {horizon}")) if cut.any() else None
        types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
        names = [part.split()[0] for part in schema.split(", ")]
        return pa.table({name: pa.array([row[k]] if row else [], types[k]) for k, name in enumerate(names)})

    return returns.groupBy("authority", "horizon_months").applyInArrow(run, schema)


def cut_return_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether returns after rate cuts differ from those after randomly chosen months.

    Each month's mean price is set beside those of the months before it, as far as the
    horizons reach, so prices are read once and never joined with themselves."""
    month = F.to_date(F.concat("year_month", F.lit("01")), "yyyyMMdd")
    levels = monthly_stats(spark, data_dir).select("security_id", month.alias("month"), "avg_close")
    # A month's price serves as the start of its own returns and as the end of earlier ones.
    ends = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon_months"), F.lit(e).alias("is_end")) for h in HORIZONS for e in (False, True)]))
    sides = levels.select("security_id", "month", "avg_close", ends.alias("side")).select(
        "security_id", "side.horizon_months", F.when(F.col("side.is_end"), F.add_months("month", -F.col("side.horizon_months"))).otherwise(F.col("month")).alias("month"),
        F.when(~F.col("side.is_end"), F.col("avg_close")).alias("start"), F.when(F.col("side.is_end"), F.col("avg_close")).alias("end"))
    per_security = sides.groupBy("security_id", "horizon_months", "month").agg(F.max("start").alias("start"), F.max("end").alias("end")).where(
        "start IS NOT NULL AND end IS NOT NULL").select("*", ((F.col("end") - F.col("start")) / F.col("start") * 100).alias("ret"))
    setters = security_master(spark, data_dir).select("security_id", "authority").where("authority IS NOT NULL")
    pool = per_security.join(setters, "security_id").groupBy("authority", "horizon_months", "month").agg(F.avg("ret").alias("mean_return"))
    cuts = select_events(ingested_rates(spark, data_dir)).select("authority", F.trunc("obs_date", "month").alias("month"), F.lit(True).alias("cut")).distinct()
    return compare_with_random_months(pool.join(cuts, ["authority", "month"], "left").withColumn("cut", F.coalesce("cut", F.lit(False))))
