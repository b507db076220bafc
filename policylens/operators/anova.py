"""One-way analysis of variance and Tukey-Kramer pairwise comparisons.

Both start from per-group moments (count, mean, within sum of squares), one
partial aggregation over the rows.  Everything after that works on the group
table, which holds one row per series and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policylens.functions.distributions import f_upper_p, studentized_range_q

_ALL = "_all"


def _keys(by: Sequence[str]) -> list[str]:
    return list(by) if by else [_ALL]


def _with_key(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.withColumn(_ALL, F.lit(0))


def group_moments(df: DataFrame, y: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Per series and group: ``n_g``, ``mean_g`` and ``ss_g`` (within sum of squares;
    0 for a one-row group), over rows where both value and group are present."""
    keys = _keys(by)
    rows = _with_key(df, by).filter(F.col(y).isNotNull() & F.col(group).isNotNull())
    return rows.groupBy(*keys, group).agg(
        F.count(F.lit(1)).alias("n_g"),
        F.avg(F.col(y).cast("double")).alias("mean_g"),
        (F.var_pop(F.col(y).cast("double")) * F.count(F.lit(1))).alias("ss_g"),
    )


def anova_oneway(df: DataFrame, y: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """``k``, ``n``, ``ss_between``, ``ss_within``, ``df_between``, ``df_within``,
    ``f_value`` and its upper-tail ``p_value`` per series.  F and p are NULL when
    either degree of freedom is 0 or the within sum of squares is 0."""
    keys = _keys(by)
    moments = group_moments(df, y, group, by)
    w = Window.partitionBy(*keys)
    n_total = F.sum("n_g").over(w)
    grand = F.sum(F.col("n_g") * F.col("mean_g")).over(w) / n_total
    dev = moments.withColumn("_between", F.col("n_g") * (F.col("mean_g") - grand) ** 2)
    out = dev.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.sum("n_g").alias("n"),
        F.sum("_between").alias("ss_between"),
        F.sum("ss_g").alias("ss_within"),
    )
    out = (out.withColumn("df_between", (F.col("k") - 1).cast("int"))
              .withColumn("df_within", (F.col("n") - F.col("k")).cast("bigint")))
    ok = (F.col("df_between") > 0) & (F.col("df_within") > 0) & (F.col("ss_within") > 0)
    f_value = F.when(ok, (F.col("ss_between") / F.col("df_between")) / (F.col("ss_within") / F.col("df_within")))
    out = out.withColumn("f_value", f_value).withColumn(
        "p_value", F.when(ok, f_upper_p("f_value", "df_between", "df_within")))
    cols = ["k", "n", "ss_between", "ss_within", "df_between", "df_within", "f_value", "p_value"]
    return out.select(*(list(by)), *cols)


def tukey_pairs(df: DataFrame, y: str, group: str, by: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """Every pair of groups ``a < b`` within a series: difference of means with
    Tukey-Kramer simultaneous ``1 - alpha`` limits,
    ``diff ± q(alpha; k, df_within) * sqrt(MSE / 2 * (1/n_a + 1/n_b))``."""
    keys = _keys(by)
    moments = group_moments(df, y, group, by)
    summary = moments.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"), F.sum("n_g").alias("n"), F.sum("ss_g").alias("ss_within"))
    summary = summary.withColumn("df_within", F.col("n") - F.col("k")).withColumn(
        "mse", F.when(F.col("df_within") > 0, F.col("ss_within") / F.col("df_within")))
    crit = (summary.filter(F.col("df_within") > 0).select("k", "df_within").distinct()
                   .withColumn("q_crit", studentized_range_q(F.lit(alpha), F.col("k"), F.col("df_within"))))
    summary = summary.join(crit, on=["k", "df_within"], how="left")
    a = moments.select(*keys, F.col(group).alias("group_a"), F.col("n_g").alias("n_a"), F.col("mean_g").alias("mean_a"))
    b = moments.select(*keys, F.col(group).alias("group_b"), F.col("n_g").alias("n_b"), F.col("mean_g").alias("mean_b"))
    pairs = a.join(b, on=keys).filter(F.col("group_a") < F.col("group_b")).join(summary, on=keys)
    half = F.col("q_crit") * F.sqrt(F.col("mse") / 2.0 * (1.0 / F.col("n_a") + 1.0 / F.col("n_b")))
    out = (pairs.withColumn("diff", F.col("mean_a") - F.col("mean_b"))
                .withColumn("_half", F.when(F.col("df_within") > 0, half))
                .withColumn("lower", F.col("diff") - F.col("_half"))
                .withColumn("upper", F.col("diff") + F.col("_half"))
                .withColumn("significant", (F.col("lower") > 0) | (F.col("upper") < 0))
                .withColumn("q_crit", F.when(F.col("df_within") > 0, F.col("q_crit"))))
    return out.select(*(list(by)), "group_a", "group_b", "n_a", "n_b", "diff", "q_crit", "lower", "upper",
                      "significant")
