"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def parse_date(c, fmt: str = "yyyy-MM-dd", strict: bool = True) -> Column:
    """Text to date; malformed or impossible text gives NULL.

    With ``strict`` (the default for ``yyyy-MM-dd``) the trimmed text must have
    exactly four, two and two digits, so ``2021-4-1`` is rejected as well as
    ``2021/04/01`` and ``2021-04-31``.
    """
    text = strip_space(c)
    parsed = F.try_to_date(text, fmt)
    if strict and fmt == "yyyy-MM-dd":
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), parsed)
    return parsed


def month_key(c) -> Column:
    """Date to ``yyyyMM`` text."""
    return F.date_format(_c(c), "yyyyMM")


_MONTHS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC"


def display_date(c) -> Column:
    """Date as two-digit day, upper-case English month and year: ``01MAR2020``.

    The month abbreviation comes from a fixed English list, so the result does
    not depend on the JVM locale."""
    d = _c(c)
    months = F.split(F.lit(_MONTHS), " ")
    return F.concat(
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
        F.element_at(months, F.month(d)),
        F.lpad(F.year(d).cast("string"), 4, "0"),
    )


def month_distance(later, earlier, whole: bool = True) -> Column:
    """Months between two dates.  With ``whole`` it counts month boundaries
    crossed, ``12 * years + months``, ignoring days; otherwise fractional months."""
    a, b = _c(later), _c(earlier)
    if whole:
        return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")
    return F.months_between(a, b, roundOff=False)
