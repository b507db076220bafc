"""Classification and label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical change-type spellings of the rate tables.
CHANGE_TYPES = ("Hold", "Hike", "Cut", "Emergency Cut")
# Change types that count as cuts in the event studies.
CUT_TYPES = ("Cut", "Emergency Cut")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_change_type(c) -> Column:
    """Trim, squeeze inner white space to one space and match case-insensitively
    to a canonical change type; other text and NULL give NULL."""
    squeezed = F.lower(F.regexp_replace(F.regexp_replace(_c(c), r"^\s+|\s+$", ""), r"\s+", " "))
    out = F.lit(None).cast("string")
    expr = None
    for name in CHANGE_TYPES:
        cond = squeezed == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(out)


def classify_change(c, threshold: float = 0.25) -> Column:
    """Class of a rate change in percentage points: below ``-threshold``
    Significant Cut; below 0 Minor Cut; above ``threshold`` Significant Hike;
    above 0 Minor Hike; otherwise (0 or NULL) Hold."""
    x = _c(c)
    return (F.when(x < -threshold, "Significant Cut")
             .when(x < 0, "Minor Cut")
             .when(x > threshold, "Significant Hike")
             .when(x > 0, "Minor Hike")
             .otherwise("Hold"))


def significance_stars(p) -> Column:
    """``***`` below 0.001, ``**`` below 0.01, ``*`` below 0.05, empty otherwise;
    NULL when the p-value is NULL."""
    x = _c(p)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
             .when(x < 0.001, "***")
             .when(x < 0.01, "**")
             .when(x < 0.05, "*")
             .otherwise(""))


def direction_label(v) -> Column:
    """``positive`` above 0, ``negative`` below 0, ``N/A`` for NULL or 0."""
    x = _c(v)
    return F.when(x > 0, "positive").when(x < 0, "negative").otherwise("N/A")


def flag_significant(c, threshold: float = 25) -> Column:
    """1 when ``abs(c) >= threshold``, otherwise 0 (NULL included)."""
    return F.when(F.abs(_c(c)) >= threshold, F.lit(1)).otherwise(F.lit(0))
