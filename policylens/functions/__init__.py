"""Column expressions: dates, percent changes, labels, text formats and
probability functions.  All are built-in Spark expressions except the
studentized-range quantile, which is an Arrow-batched pandas UDF."""

from policylens.functions.dates import (
    display_date,
    month_distance,
    month_key,
    parse_date,
)
from policylens.functions.numeric import format_fixed, format_signed_pct, pct_change
from policylens.functions.labels import (
    canonical_change_type,
    classify_change,
    direction_label,
    significance_stars,
)
from policylens.functions.distributions import f_upper_p, t_two_sided_p, correlation_p_value

__all__ = [
    "canonical_change_type",
    "classify_change",
    "correlation_p_value",
    "direction_label",
    "display_date",
    "f_upper_p",
    "format_fixed",
    "format_signed_pct",
    "month_distance",
    "month_key",
    "parse_date",
    "pct_change",
    "significance_stars",
    "t_two_sided_p",
]
