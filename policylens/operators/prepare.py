"""Filtering, sorting and packing helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policylens.functions.labels import CUT_TYPES, flag_significant as _flag


def select_events(df: DataFrame, type_col: str = "change_type", types: Sequence[str] = CUT_TYPES) -> DataFrame:
    """Rows whose type is in ``types``, compared exactly."""
    return df.filter(F.col(type_col).isin(list(types)))


def flag_significant(df: DataFrame, col: str = "basis_points", threshold: float = 25,
                     out: str = "significant_cut") -> DataFrame:
    """``out`` is 1 when ``abs(col) >= threshold``, otherwise 0 (NULL included)."""
    return df.withColumn(out, _flag(col, threshold))


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no NULL or NaN in any of ``cols``."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull()
        if dict(df.dtypes)[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = ok if cond is None else cond & ok
    return df.filter(cond) if cond is not None else df


def sort_by_time(df: DataFrame, time: str, by: Sequence[str] = ()) -> DataFrame:
    """Order by series keys and time (a range-partitioned global sort)."""
    return df.orderBy(*by, time)


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into an ``array<double>`` in the given order."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))
