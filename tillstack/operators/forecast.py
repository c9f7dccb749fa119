"""Daily demand forecast per item from earlier daily sales.

The forecast for an item on a weekday is the median of that item's units on
the same weekday over the last ``history_weeks`` weeks before the cutoff,
days without sales counting as zero, floored at zero.  The median minimises
absolute error and is robust to one unusual week, where repeating last week
is not.  Each (item, weekday) group holds at most ``history_weeks`` values,
so collecting them is bounded whatever the volume; the missing days are
padded with zeros instead of being generated as rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstack.functions.columns import date_literal

HORIZON_DAYS = 28
HISTORY_WEEKS = 8


def default_cutoff(daily_product: DataFrame, horizon_days: int = HORIZON_DAYS) -> Column:
    """``horizon_days`` before the last sale date, as a scalar subquery."""
    return F.date_sub(daily_product.select(F.max("sale_date")).scalar(), horizon_days)


def demand_forecast(
    daily_product: DataFrame,
    cutoff: str | _dt.date | None = None,
    horizon_days: int = HORIZON_DAYS,
    history_weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Units per item for each of the ``horizon_days`` days after ``cutoff``.

    Only sales before the cutoff are read.  Items are those sold in the
    ``history_weeks`` weeks before it.
    """
    cut = date_literal(cutoff) if cutoff is not None else default_cutoff(daily_product, horizon_days)
    history_days = 7 * history_weeks
    hist = daily_product.filter(
        (F.col("sale_date") < cut) & (F.col("sale_date") >= F.date_sub(cut, history_days))
    ).select("item_id", "sale_date", F.col("sold_qty").cast("double").alias("qty"))
    per_day = hist.groupBy("item_id", "sale_date").agg(F.sum("qty").alias("qty"))
    by_weekday = per_day.groupBy("item_id", F.weekday("sale_date").alias("wd")).agg(
        F.collect_list("qty").alias("values")
    )
    padded = F.array_sort(
        F.concat(F.col("values"), F.array_repeat(F.lit(0.0), F.lit(history_weeks) - F.size("values")))
    )
    mid = history_weeks // 2
    if history_weeks % 2 == 0:
        median = (F.element_at(padded, mid) + F.element_at(padded, mid + 1)) / 2
    else:
        median = F.element_at(padded, mid + 1)
    stats = by_weekday.select("item_id", "wd", F.greatest(median, F.lit(0.0)).alias("forecast_qty"))
    items = hist.select("item_id").distinct()
    days = items.select(
        "item_id",
        F.explode(F.sequence(F.date_add(cut, 1), F.date_add(cut, horizon_days))).alias("forecast_date"),
    ).withColumn("wd", F.weekday("forecast_date"))
    return days.join(stats, ["item_id", "wd"], "left").select(
        "item_id", "forecast_date", F.coalesce(F.col("forecast_qty"), F.lit(0.0)).alias("forecast_qty")
    )

