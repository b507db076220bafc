"""Arithmetic and display-text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_change(new, old) -> Column:
    """``(new - old) / old * 100``; NULL when either is NULL or ``old`` is 0."""
    n, o = _c(new), _c(old)
    return F.try_divide(n - o, o) * F.lit(100.0)


def _round_half_away(c: Column, digits: int) -> Column:
    # Spark's round() on doubles rounds half away from zero (HALF_UP on the
    # decimal expansion), which is the convention the reports use.
    return F.round(c, digits)


def format_fixed(c, digits: int = 2) -> Column:
    """Number as text with exactly ``digits`` decimals (``4.00``); NULL stays NULL."""
    v = _round_half_away(_c(c).cast("double"), digits)
    return F.when(v.isNotNull(), F.format_string(f"%.{digits}f", v))


def format_signed_pct(c, digits: int = 2, missing: str = "N/A") -> Column:
    """Percent text with a sign for positive values: ``+3.25%``, ``-0.10%``,
    ``0.00%``; ``missing`` when NULL.  Values that round to zero print unsigned."""
    v = _round_half_away(_c(c).cast("double"), digits)
    body = F.format_string(f"%.{digits}f", F.abs(v))
    sign = F.when(v > 0, F.lit("+")).when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(v.isNull(), F.lit(missing)).otherwise(F.concat(sign, body, F.lit("%")))
