"""Calendar dimension and the period reports built on it.

The calendar is generated with ``explode(sequence(start, end))`` from the
earliest business date, a scalar subquery over the receipts, so it has one
row per day of the business span: its size follows the number of days, not
the data volume.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstack.functions.columns import date_literal, day_name, dec, month_name, ratio, sunday_week_start

SUM_MONEY = dec(28, 2)
SUM_QTY = dec(28, 3)
# Friday and Saturday, as day-of-week numbers with Sunday 0.
WEEKEND_DAYS = (5, 6)


def _run_time_now() -> Column:
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss").cast("timestamp_ntz")


def date_dimension(
    source: DataFrame,
    date_column: str = "recordingdate",
    week_start: str = "sunday",
    end_date: str | _dt.date | None = None,
    run_time: Column | None = None,
) -> DataFrame:
    """One row per day from the earliest date of ``date_column`` through ``end_date``.

    ``end_date`` defaults to today; a start after the end gives one row and an
    empty source none.  Weeks run Sunday to Saturday when ``week_start`` is
    ``sunday`` in any case, otherwise Monday to Sunday.  ``year_week`` is the
    ISO year and week whatever the week start.
    """
    spark = source.sparkSession
    start = source.select(F.min(F.to_date(F.col(date_column)))).scalar()
    end = date_literal(end_date) if end_date is not None else F.current_date()
    days = spark.range(1).select(F.explode(F.sequence(start, F.greatest(start, end))).alias("date_actual"))
    d = F.col("date_actual")
    dow = F.dayofweek(d) - 1
    if week_start.lower() == "sunday":
        week_start_date = sunday_week_start(d)
    else:
        week_start_date = F.date_sub(d, F.weekday(d))
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month_number"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day_number"),
        dow.alias("day_of_week_number"),
        day_name(d).alias("day_name"),
        F.quarter(d).alias("quarter"),
        week_start_date.alias("week_start_date"),
        F.date_add(week_start_date, 6).alias("week_end_date"),
        dow.isin(*WEEKEND_DAYS).alias("is_weekend"),
        F.format_string("%d-%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d)).alias("year_week"),
        (run_time if run_time is not None else _run_time_now()).alias("run_time"),
    )


def _period_sales(lines: DataFrame, *keys: Column) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.sum("line_total_inc_vat").alias("total_sales_amount"),
        F.sum("quantity").alias("total_units_sold"),
        F.count_distinct("document_id").alias("ticket_count"),
    )


def weekly_sales(sales_lines: DataFrame) -> DataFrame:
    """Amount, units, tickets and average ticket per Sunday-to-Saturday week."""
    lines = sales_lines.filter(F.col("receipt_date").isNotNull())
    agg = _period_sales(lines, sunday_week_start(F.col("receipt_date")).alias("week_start_date"))
    return agg.select(
        "week_start_date",
        F.date_add("week_start_date", 6).alias("week_end_date"),
        "total_sales_amount",
        "total_units_sold",
        "ticket_count",
        ratio(F.col("total_sales_amount"), F.col("ticket_count")).alias("avg_ticket_amount"),
    )


def monthly_sales(sales_lines: DataFrame) -> DataFrame:
    """Amount, units, tickets and average ticket per calendar month."""
    lines = sales_lines.filter(F.col("receipt_date").isNotNull())
    agg = _period_sales(
        lines, F.year("receipt_date").alias("year"), F.month("receipt_date").alias("month_number")
    )
    return agg.select(
        "year",
        "month_number",
        month_name(F.make_date("year", "month_number", F.lit(1))).alias("month_name"),
        "total_sales_amount",
        "total_units_sold",
        "ticket_count",
        ratio(F.col("total_sales_amount"), F.col("ticket_count")).alias("avg_ticket_amount"),
    )


def hourly_traffic(sales_lines: DataFrame) -> DataFrame:
    """Receipts and amount per weekday and hour of the print time.

    A receipt printed after midnight counts in the next day's early hours.
    ``days`` counts the distinct dates with that weekday and hour.
    """
    dt = F.col("receipt_datetime")
    lines = sales_lines.filter(dt.isNotNull())
    agg = lines.groupBy((F.dayofweek(dt) - 1).alias("day_of_week_number"), F.hour(dt).alias("hour")).agg(
        F.min(day_name(dt)).alias("day_name"),
        F.count_distinct("document_id").alias("receipts"),
        F.sum("line_total_inc_vat").alias("sales_amount"),
        F.count_distinct(F.to_date(dt)).alias("days"),
    )
    return agg.select(
        "day_of_week_number",
        "hour",
        "day_name",
        "receipts",
        "sales_amount",
        "days",
        ratio(F.col("receipts"), F.col("days")).alias("avg_receipts_per_day"),
    )


def _calendar_sales(calendar: DataFrame, daily_store: DataFrame) -> DataFrame:
    sales = daily_store.select(
        F.col("sale_date").alias("date_actual"),
        "total_sales_amount",
        "total_units_sold",
        "ticket_count",
        F.lit(True).alias("_has_sales"),
    )
    return calendar.join(sales, "date_actual", "left")


def calendar_insights(calendar: DataFrame, daily_store: DataFrame) -> DataFrame:
    """Mean daily sales per month, weekend and weekday days apart, closed days as zero."""
    j = _calendar_sales(calendar, daily_store)
    amount = F.coalesce(F.col("total_sales_amount"), F.lit(0).cast(SUM_MONEY))
    agg = j.groupBy("year", "month_number", "is_weekend").agg(
        F.count("*").alias("days"),
        F.count("_has_sales").alias("sales_days"),
        F.sum(amount).cast(SUM_MONEY).alias("total_sales_amount"),
    )
    return agg.select(
        "year",
        "month_number",
        "is_weekend",
        "days",
        "sales_days",
        "total_sales_amount",
        ratio(F.col("total_sales_amount"), F.col("days")).alias("avg_daily_sales"),
    )


def daily_sales_calendar(calendar: DataFrame, daily_store: DataFrame) -> DataFrame:
    """Daily sales on every calendar day, zero when closed, with trailing 7- and 28-day figures.

    The calendar has one row per day without gaps, so the trailing windows are
    row frames over the date order.
    """
    j = _calendar_sales(calendar, daily_store)
    amount = F.coalesce(F.col("total_sales_amount"), F.lit(0).cast(SUM_MONEY))
    units = F.coalesce(F.col("total_units_sold"), F.lit(0).cast(SUM_QTY))
    tickets = F.coalesce(F.col("ticket_count"), F.lit(0).cast("bigint"))
    base = j.select(
        "date_actual", "day_name", "is_weekend", "week_start_date",
        amount.alias("total_sales_amount"), units.alias("total_units_sold"), tickets.alias("ticket_count"),
    )
    w7 = Window.orderBy("date_actual").rowsBetween(-6, 0)
    w28 = Window.orderBy("date_actual").rowsBetween(-27, 0)
    return base.select(
        "*",
        F.sum("total_sales_amount").over(w7).cast(SUM_MONEY).alias("sales_7d"),
        F.sum("ticket_count").over(w7).alias("tickets_7d"),
        (F.sum("total_sales_amount").over(w28).cast("double") / F.count("*").over(w28)).alias("avg_daily_sales_28d"),
    )


def monthly_summary(sales_lines: DataFrame, shifts: DataFrame) -> DataFrame:
    """Monthly sales, tickets, returns, worked hours and sales per worked hour."""
    lines = sales_lines.filter(F.col("receipt_date").isNotNull())
    s = lines.groupBy(F.date_format("receipt_date", "yyyy-MM").alias("month")).agg(
        F.sum("line_total_inc_vat").alias("total_sales_amount"),
        F.count_distinct("document_id").alias("ticket_count"),
        F.sum(F.when(F.col("is_return") == 1, F.col("line_total_inc_vat"))).alias("return_amount"),
    )
    h = shifts.groupBy(F.date_format("shift_date", "yyyy-MM").alias("month")).agg(
        F.sum("shift_duration_hours").alias("worked_hours")
    )
    j = s.join(h, "month", "full_outer")
    amount = F.coalesce(F.col("total_sales_amount"), F.lit(0).cast(SUM_MONEY))
    hours = F.coalesce(F.col("worked_hours"), F.lit(0).cast(SUM_MONEY))
    tickets = F.coalesce(F.col("ticket_count"), F.lit(0).cast("bigint"))
    return j.select(
        "month",
        amount.alias("total_sales_amount"),
        tickets.alias("ticket_count"),
        ratio(amount, tickets).alias("avg_ticket_amount"),
        F.coalesce(F.col("return_amount"), F.lit(0).cast(SUM_MONEY)).alias("return_amount"),
        hours.alias("worked_hours"),
        ratio(amount, hours).alias("sales_per_worked_hour"),
    )
