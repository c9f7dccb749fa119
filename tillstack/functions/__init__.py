"""Column helpers shared by the operators."""

from tillstack.functions.columns import (
    add_seconds,
    clock_hm,
    clock_hms,
    clock_of_seconds,
    day_name,
    dec,
    md5_key,
    month_name,
    ratio,
    smallest_string,
    sunday_week_start,
    with_lineage,
)

__all__ = [
    "add_seconds",
    "clock_hm",
    "clock_hms",
    "clock_of_seconds",
    "day_name",
    "dec",
    "md5_key",
    "month_name",
    "ratio",
    "smallest_string",
    "sunday_week_start",
    "with_lineage",
]
