"""Pearson and Spearman correlation over many series and variable pairs.

Pearson statistics come from one aggregation of ``regr_count``, ``regr_sxx``,
``regr_syy`` and ``regr_sxy`` per pair: each is a partial aggregate that only
sees rows where both variables are present, so the whole job is a single
partial/final aggregation however many rows there are.  The aggregated row is
then turned into one row per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policylens.functions.distributions import correlation_p_value
from policylens.operators.prepare import complete_cases


def pairs_of(xs: Sequence[str], ys: Sequence[str]) -> list[tuple[str, str]]:
    return [(x, y) for x in xs for y in ys]


def _r_from_sums(n: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    r = sxy / F.sqrt(sxx * syy)
    r = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), r)


def pearson_long(df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = (),
                 with_p: bool = True) -> DataFrame:
    """One row per ``by`` group and pair: ``x``, ``y``, ``n`` (rows where both are
    present), ``r`` (NULL below two rows or for a constant variable) and the
    two-sided ``p_value``."""
    keys = list(by)
    aggs = []
    for i, (x, y) in enumerate(pairs):
        xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
        aggs += [
            F.regr_count(yc, xc).alias(f"_n{i}"),
            F.regr_sxx(yc, xc).alias(f"_sxx{i}"),
            F.regr_syy(yc, xc).alias(f"_syy{i}"),
            F.regr_sxy(yc, xc).alias(f"_sxy{i}"),
        ]
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"_n{i}").alias("n"),
                 F.col(f"_sxx{i}").alias("sxx"), F.col(f"_syy{i}").alias("syy"), F.col(f"_sxy{i}").alias("sxy"))
        for i, (x, y) in enumerate(pairs)
    ])
    long = grouped.select(*keys, F.inline(rows))
    long = long.withColumn("r", _r_from_sums(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")))
    cols = [*keys, "x", "y", "n", "r"]
    if with_p:
        long = long.withColumn("p_value", correlation_p_value("r", "n"))
        cols.append("p_value")
    return long.select(*cols)


def pearson_pairwise(df: DataFrame, xs: Sequence[str], ys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Each pair on its own complete rows."""
    return pearson_long(df, pairs_of(xs, ys), by)


def pearson_listwise(df: DataFrame, xs: Sequence[str], ys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """All pairs on the rows complete in every listed variable."""
    return pearson_long(complete_cases(df, [*xs, *ys]), pairs_of(xs, ys), by)


def correlation_matrix(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Labelled square matrix in long form (``row_var``, ``col_var``, ``r``) on rows
    complete in all ``cols``; the diagonal is 1 wherever the variable varies."""
    keys = list(by)
    long = pearson_long(complete_cases(df, cols), [(a, b) for a in cols for b in cols], keys, with_p=False)
    r = F.when((F.col("x") == F.col("y")) & F.col("r").isNotNull(), F.lit(1.0)).otherwise(F.col("r"))
    return long.select(*keys, F.col("x").alias("row_var"), F.col("y").alias("col_var"), r.alias("r"))


def spearman_long(df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()) -> DataFrame:
    """Spearman correlation per pair: within each pair's complete rows, both
    variables are replaced by midranks and Pearson's r is taken on the ranks.

    Rows are unpivoted to one row per (pair, row); ranks are windows partitioned
    by ``by + pair``, so no window spans the whole table.  Incomplete pairs keep
    their row with NULL values: they sort last, so they never shift the ranks of
    complete rows, and the final aggregation skips them.  Every group and pair
    therefore appears (``n = 0`` when empty) and the input is read once."""
    keys = list(by)
    items = F.array(*[
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                 F.col(x).cast("double").alias("xv"), F.col(y).cast("double").alias("yv"))
        for x, y in pairs
    ])
    long = df.select(*keys, F.inline(items))
    ok = F.col("xv").isNotNull() & F.col("yv").isNotNull()
    long = long.select(*keys, "x", "y", F.when(ok, F.col("xv")).alias("xv"), F.when(ok, F.col("yv")).alias("yv"))
    part = [*keys, "x", "y"]
    order_x = Window.partitionBy(*part).orderBy(F.col("xv").asc_nulls_last())
    order_y = Window.partitionBy(*part).orderBy(F.col("yv").asc_nulls_last())
    ties_x = Window.partitionBy(*part, "xv")
    ties_y = Window.partitionBy(*part, "yv")
    ranked = (long
              .withColumn("rx", F.when(F.col("xv").isNotNull(),
                                       F.rank().over(order_x) + (F.count(F.lit(1)).over(ties_x) - 1) / 2.0))
              .withColumn("ry", F.when(F.col("yv").isNotNull(),
                                       F.rank().over(order_y) + (F.count(F.lit(1)).over(ties_y) - 1) / 2.0)))
    out = ranked.groupBy(*part).agg(
        F.count("rx").alias("n"),
        F.regr_sxx("ry", "rx").alias("sxx"), F.regr_syy("ry", "rx").alias("syy"),
        F.regr_sxy("ry", "rx").alias("sxy"))
    out = out.withColumn("r", _r_from_sums(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")))
    return out.withColumn("p_value", correlation_p_value("r", "n")).select(*part, "n", "r", "p_value")


def spearman_pairwise(df: DataFrame, xs: Sequence[str], ys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    return spearman_long(df, pairs_of(xs, ys), by)
