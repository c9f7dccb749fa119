"""Column expressions used across the operators.

All of them are Spark built-ins, so they stay inside whole-stage code
generation.  Clock strings are built from the parts of a ``timestamp_ntz``
rather than with ``date_format``, which would pass through the session time
zone and shift wall-clock times in a daylight-saving gap.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dec(precision: int, scale: int) -> str:
    """Spark SQL name of a decimal type."""
    return f"decimal({precision},{scale})"


def add_seconds(ts: Column, seconds: Column) -> Column:
    """``ts`` plus a whole number of seconds; null if either is null."""
    return F.timestamp_add("SECOND", seconds, ts)


def clock_hms(ts: Column) -> Column:
    """Wall-clock time of a timestamp as ``HH:mm:ss``."""
    return F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts))


def clock_hm(ts: Column) -> Column:
    """Wall-clock time of a timestamp as ``HH:mm``."""
    return F.format_string("%02d:%02d", F.hour(ts), F.minute(ts))


def clock_of_seconds(seconds: Column) -> Column:
    """Seconds since midnight as a ``HH:mm:ss`` clock, wrapping at 24 hours."""
    s = F.pmod(seconds, F.lit(86400))
    return F.format_string(
        "%02d:%02d:%02d", F.floor(s / 3600), F.floor(s / 60) % 60, s % 60
    )


def md5_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the columns as text joined by ``||``; a null is empty text."""
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("||", *parts))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded ``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def month_name(d: Column) -> Column:
    """Full English month name."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English day name."""
    return F.date_format(d, "EEEE")


def sunday_week_start(d: Column) -> Column:
    """The Sunday on or before ``d``."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def smallest_string(c: Column) -> Column:
    """Aggregate: the code-point-smallest non-null value (Spark compares strings by UTF-8 bytes)."""
    return F.min(c)


def as_decimal_literal(value: float | int | str | Decimal) -> Column:
    """A decimal literal, so arithmetic with decimal columns stays exact."""
    return F.lit(Decimal(str(value)))


def date_literal(value: str | _dt.date) -> Column:
    """A ``date`` literal from an ISO string or a ``date``."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def with_lineage(df: DataFrame, relation: str, loaded_at: Column | None = None) -> DataFrame:
    """Stamp each row with the load time and the name of the step that produced it."""
    loaded = loaded_at if loaded_at is not None else F.current_timestamp()
    return df.withColumns({"loaded_at": loaded, "source_relation": F.lit(relation)})
