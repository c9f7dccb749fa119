"""One job per report: read the raw tables at ``location`` and return the result.

Every job takes ``(spark, location)`` plus keyword parameters with the
business defaults and returns a lazy ``DataFrame``.  Jobs whose purpose is to
write (ingest, replication, warehouse build, exports, snapshots) live in
:mod:`tillstack.plans.warehouse` and return the small report of what they
wrote.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tillstack.operators import (
    approx,
    baskets,
    branches,
    calendar,
    forecast,
    inventory,
    matching,
    profiling,
    quality,
    returning,
    sales,
    segmentation,
    staging,
    workforce,
)
from tillstack.plans.models import Models
from tillstack.sources.tables import RAW_SCHEMAS, RAW_TABLES

DateLike = str | _dt.date | None


# staging -----------------------------------------------------------------

def clean_documents(spark: SparkSession, location: str) -> DataFrame:
    """Staged receipt headers."""
    return Models(spark, location).clean_documents


def clean_document_lines(spark: SparkSession, location: str) -> DataFrame:
    """Staged sold lines."""
    return Models(spark, location).clean_document_lines


def clean_payments(spark: SparkSession, location: str) -> DataFrame:
    """Staged payment rows."""
    return Models(spark, location).clean_payments


def clean_items(spark: SparkSession, location: str) -> DataFrame:
    """Staged product catalogue."""
    return Models(spark, location).clean_items


def clean_item_types(spark: SparkSession, location: str) -> DataFrame:
    """Staged product categories."""
    return Models(spark, location).clean_item_types


def enrich_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Store stock rows with product and category attributes."""
    return Models(spark, location).enrich_inventory


def clean_employees(spark: SparkSession, location: str) -> DataFrame:
    """Staged staff list."""
    return Models(spark, location).clean_employees


def clean_attendance(spark: SparkSession, location: str) -> DataFrame:
    """Staged clock punches."""
    return Models(spark, location).clean_attendance


def items_passthrough(spark: SparkSession, location: str) -> DataFrame:
    """Raw catalogue rows with an id, plus lineage."""
    return staging.items_passthrough(Models(spark, location).raw.pos_items)


def attendance_detail(spark: SparkSession, location: str) -> DataFrame:
    """Staged punches labelled IN, OUT or UNKNOWN with hour and minute of day."""
    return staging.attendance_detail(Models(spark, location).clean_attendance)


# sales -------------------------------------------------------------------

def payment_context(spark: SparkSession, location: str) -> DataFrame:
    """One payment summary per receipt."""
    return Models(spark, location).payment_context


def sales_line_items(spark: SparkSession, location: str) -> DataFrame:
    """The central sales line table."""
    return Models(spark, location).sales_line_items


def daily_product_sales(spark: SparkSession, location: str) -> DataFrame:
    """Units, amount, returned units and tickets per day and item."""
    return Models(spark, location).daily_product_sales


def daily_store_sales(spark: SparkSession, location: str) -> DataFrame:
    """Store amount, units and tickets per day."""
    return Models(spark, location).daily_store_sales


def daily_sales_report(spark: SparkSession, location: str) -> DataFrame:
    """Daily store sales with the average ticket, from raw receipts, lines and payments."""
    return Models(spark, location).daily_sales_report


def sales_fact(spark: SparkSession, location: str) -> DataFrame:
    """Line-grain sales fact with a hashed key."""
    return Models(spark, location).sales_fact


def sales_by_payment(spark: SparkSession, location: str) -> DataFrame:
    """Legacy view: every line repeated per valid payment row."""
    raw = Models(spark, location).raw
    return sales.sales_by_payment(raw.pos_documents, raw.documentlines, raw.receiptlines, raw.creditcardstypes)


def returns_by_item(spark: SparkSession, location: str) -> DataFrame:
    """Returned quantity and amount per return receipt and item."""
    return sales.returns_by_item(Models(spark, location).sales_line_items)


def daily_payment_mix(spark: SparkSession, location: str) -> DataFrame:
    """Receipts and amount per day, payment type and card brand."""
    m = Models(spark, location)
    return sales.daily_payment_mix(m.sales_line_items, m.raw.creditcardstypes)


def category_daily_sales(spark: SparkSession, location: str) -> DataFrame:
    """Units, amount and tickets per day and product category."""
    m = Models(spark, location)
    return sales.category_daily_sales(m.sales_line_items, m.clean_items, m.clean_item_types)


def item_profitability(spark: SparkSession, location: str) -> DataFrame:
    """Units, revenue, cost with VAT, gross profit and margin per item."""
    m = Models(spark, location)
    return sales.item_profitability(m.sales_line_items, m.clean_items)


def sales_line_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Raw lines that cannot reach the sales table, with the first reason."""
    m = Models(spark, location)
    return sales.sales_line_quarantine(m.raw.documentlines, m.clean_documents, m.payment_context)


def receipt_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Receipts whose header total disagrees with their lines or that have none."""
    m = Models(spark, location)
    return sales.receipt_reconciliation(m.clean_documents, m.clean_document_lines)


def approx_daily_tickets(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct receipts and items per day."""
    return approx.approx_daily_tickets(Models(spark, location).sales_line_items)


def ticket_size_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile of receipt value per month."""
    return approx.ticket_size_quantiles(Models(spark, location).sales_line_items)


def demand_forecast(spark: SparkSession, location: str, cutoff: DateLike = None) -> DataFrame:
    """Forecast daily units per item for the 28 days after the cutoff."""
    return forecast.demand_forecast(Models(spark, location).daily_product_sales, cutoff)


def customer_segmentation(spark: SparkSession, location: str) -> DataFrame:
    """Club members by how recently and how much they buy, guest cards apart."""
    m = Models(spark, location)
    return segmentation.customer_segmentation(m.shopper_receipts, m.raw.members)


def member_retention_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Members of each joining month who still buy in the months after, and for how much."""
    m = Models(spark, location)
    return segmentation.member_retention_cohorts(m.shopper_receipts, m.raw.members)


def member_return_forecast(spark: SparkSession, location: str, cutoff: DateLike = None) -> DataFrame:
    """The chance that each recent shopper buys again within 60 days of the cutoff."""
    return returning.member_return_forecast(Models(spark, location).shopper_receipts, cutoff)


def basket_affinity(spark: SparkSession, location: str, min_share: str = "0.0005") -> DataFrame:
    """Items that customers buy together, with support, confidence and lift."""
    return baskets.basket_affinity(Models(spark, location).sales_line_items, min_share)


def recover_line_items(spark: SparkSession, location: str) -> DataFrame:
    """Sold lines without a known item id, with the catalogue item of the same name."""
    raw = Models(spark, location).raw
    return matching.recover_line_items(raw.documentlines, raw.pos_items)


# branches ----------------------------------------------------------------

def till_closing(spark: SparkSession, location: str) -> DataFrame:
    """Receipt totals against the money taken by each payment method, per day and branch."""
    m = Models(spark, location)
    return branches.till_closing(m.clean_documents, m.raw.documents_continue, m.raw.receiptlines_continue)


def regional_weekly_summary(spark: SparkSession, location: str) -> DataFrame:
    """Each branch's weekly sales, share of the chain, rank and change on the week before."""
    m = Models(spark, location)
    return branches.regional_weekly_summary(m.sales_line_items, m.raw.documents_continue)


# inventory ---------------------------------------------------------------

def current_stock(spark: SparkSession, location: str) -> DataFrame:
    """System stock, counted stock and gap per item."""
    return Models(spark, location).current_stock


def product_velocity(spark: SparkSession, location: str, as_of: DateLike = None) -> DataFrame:
    """Recent units sold, daily rate, cover and velocity band per stocked item."""
    return Models(spark, location).product_velocity_as_of(as_of)


def stock_health(spark: SparkSession, location: str, as_of: DateLike = None) -> DataFrame:
    """Stock status per stocked item."""
    return inventory.stock_health(Models(spark, location).product_velocity_as_of(as_of))


def product_velocity_report(spark: SparkSession, location: str) -> DataFrame:
    """Reporting view of product velocity."""
    return inventory.product_velocity_report(Models(spark, location).product_velocity)


def inventory_risk_report(spark: SparkSession, location: str) -> DataFrame:
    """Items whose stock status is not healthy."""
    return inventory.inventory_risk_report(Models(spark, location).stock_health)


def inventory_listing(spark: SparkSession, location: str) -> DataFrame:
    """Legacy stock list with unit economics, sorted by item."""
    return inventory.inventory_listing(Models(spark, location).enrich_inventory)


def stock_lookup(spark: SparkSession, location: str, name: str = "Carrier bag") -> DataFrame:
    """Raw stock rows of the products with exactly this name."""
    raw = Models(spark, location).raw
    return inventory.stock_lookup(raw.inventory, raw.pos_items, name)


def inventory_valuation(spark: SparkSession, location: str) -> DataFrame:
    """Stock value at cost and at price per category."""
    m = Models(spark, location)
    return inventory.inventory_valuation(m.current_stock, m.clean_items, m.clean_item_types)


def product_performance(spark: SparkSession, location: str, top_n: int = 20) -> DataFrame:
    """Top sellers by amount with units, tickets and stock turnover."""
    m = Models(spark, location)
    return inventory.product_performance(m.sales_line_items, m.clean_items, m.raw.inventory, top_n)


# workforce ---------------------------------------------------------------

def work_shifts(spark: SparkSession, location: str) -> DataFrame:
    """Shifts paired from each employee's punches."""
    return Models(spark, location).work_shifts


def normalized_punches(spark: SparkSession, location: str) -> DataFrame:
    """Punches reduced to IN or OUT, one per employee, instant and direction."""
    return Models(spark, location).normalized_punches


def daily_employee_hours(spark: SparkSession, location: str) -> DataFrame:
    """Hours and shift count per employee and shift date."""
    return Models(spark, location).daily_employee_hours


def shift_fact(spark: SparkSession, location: str) -> DataFrame:
    """Shift fact with a hashed key."""
    return workforce.shift_fact(Models(spark, location).work_shifts)


def employee_productivity(spark: SparkSession, location: str) -> DataFrame:
    """Hours worked and attributed sales per hour, per employee and shift date."""
    m = Models(spark, location)
    return workforce.employee_productivity(m.work_shifts, m.sales_line_items)


def shift_overlaps(spark: SparkSession, location: str, zone: str | None = None) -> DataFrame:
    """Shifts that start before an earlier shift of the same employee ended."""
    return workforce.shift_overlaps(Models(spark, location).work_shifts, zone)


def unpaired_punches(spark: SparkSession, location: str) -> DataFrame:
    """In and out punches that form no shift."""
    m = Models(spark, location)
    return workforce.unpaired_punches(m.raw.fact_attendance_event, m.work_shifts)


def employee_hours_report(spark: SparkSession, location: str) -> DataFrame:
    """Monthly hours per employee."""
    return workforce.employee_hours_report(Models(spark, location).work_shifts)


def hourly_staffing(spark: SparkSession, location: str) -> DataFrame:
    """Receipts and sales against staff on duty per date and hour."""
    m = Models(spark, location)
    return workforce.hourly_staffing(m.work_shifts, m.sales_line_items)


# calendar and dimensions -------------------------------------------------

def date_dimension(
    spark: SparkSession, location: str, end_date: DateLike = None, week_start: str = "sunday"
) -> DataFrame:
    """Calendar from the first receipt date through ``end_date`` (default today)."""
    return Models(spark, location).date_dimension_until(end_date, week_start)


def weekly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Sales per Sunday-to-Saturday week."""
    return calendar.weekly_sales(Models(spark, location).sales_line_items)


def monthly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Sales per calendar month."""
    return calendar.monthly_sales(Models(spark, location).sales_line_items)


def hourly_traffic(spark: SparkSession, location: str) -> DataFrame:
    """Receipts and amount per weekday and hour."""
    return calendar.hourly_traffic(Models(spark, location).sales_line_items)


def calendar_insights(spark: SparkSession, location: str, end_date: DateLike = None) -> DataFrame:
    """Mean daily sales per month, weekend and weekday apart, closed days as zero."""
    m = Models(spark, location)
    return calendar.calendar_insights(m.date_dimension_until(end_date), m.daily_store_sales)


def daily_sales_calendar(spark: SparkSession, location: str, end_date: DateLike = None) -> DataFrame:
    """Daily sales on every calendar day with trailing 7- and 28-day figures."""
    m = Models(spark, location)
    return calendar.daily_sales_calendar(m.date_dimension_until(end_date), m.daily_store_sales)


def monthly_summary(spark: SparkSession, location: str) -> DataFrame:
    """Monthly sales, tickets, returns, worked hours and sales per worked hour."""
    m = Models(spark, location)
    return calendar.monthly_summary(m.sales_line_items, m.work_shifts)


def product_dimension(spark: SparkSession, location: str) -> DataFrame:
    """One row per catalogue item with a hashed key and category name."""
    return Models(spark, location).product_dimension


def employee_dimension(spark: SparkSession, location: str) -> DataFrame:
    """One row per known employee with a hashed key."""
    return Models(spark, location).employee_dimension


# data quality ------------------------------------------------------------

def null_checks(spark: SparkSession, location: str) -> DataFrame:
    """Not-null rules on the raw key and date columns."""
    return quality.null_checks(Models(spark, location).raw)


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Repeated values of keys that must be unique."""
    return quality.duplicate_keys(Models(spark, location).raw)


def orphan_keys(spark: SparkSession, location: str) -> DataFrame:
    """Child key values with no parent row."""
    return quality.orphan_keys(Models(spark, location).raw)


def accepted_values_check(spark: SparkSession, location: str) -> DataFrame:
    """0/1 flags holding any other value."""
    m = Models(spark, location)
    flags = (0, 1)
    return quality.accepted_values_check([
        ("clean_payments", m.clean_payments, "is_credit", flags),
        ("sales_line_items", m.sales_line_items, "is_credit", flags),
        ("sales_line_items", m.sales_line_items, "is_return", flags),
    ])


def source_data_tests(spark: SparkSession, location: str) -> DataFrame:
    """The sixteen declared tests on raw tables with failure counts."""
    return quality.source_data_tests(Models(spark, location).raw)


def duplicate_row_report(spark: SparkSession, location: str) -> DataFrame:
    """Exact repeated rows per raw table."""
    raw = Models(spark, location).raw
    return quality.duplicate_row_report({t: raw[t] for t in RAW_TABLES})


def data_freshness(
    spark: SparkSession, location: str, as_of: DateLike = None, max_age_days: int = 2
) -> DataFrame:
    """Latest business date of receipts and punches, its age and a stale flag."""
    raw = Models(spark, location).raw
    return quality.data_freshness(
        [
            ("pos_documents", raw.pos_documents, "recordingdate"),
            ("employeesattendance", raw.employeesattendance, "datesetting"),
        ],
        as_of,
        max_age_days,
    )


def range_checks(
    spark: SparkSession,
    location: str,
    low_date: DateLike = "2000-01-01",
    high_date: DateLike = None,
    max_abs_total: int = 100000,
) -> DataFrame:
    """Receipt headers with a date or total outside plausible bounds."""
    return quality.range_checks(Models(spark, location).raw.pos_documents, low_date, high_date, max_abs_total)


def late_receipts(spark: SparkSession, location: str) -> DataFrame:
    """Receipts loaded after receipts of a later business day."""
    return quality.late_receipts(Models(spark, location).clean_documents)


def profile_source_tables(spark: SparkSession, location: str) -> DataFrame:
    """Nulls, blanks, distinct values and skew of every column of the till's tables."""
    raw = Models(spark, location).raw
    return profiling.profile_tables({t: raw[t] for t in RAW_SCHEMAS})


def discover_join_keys(spark: SparkSession, location: str) -> DataFrame:
    """Which whole-number columns of the till's tables refer to which keys."""
    raw = Models(spark, location).raw
    return profiling.join_keys({t: raw[t] for t in RAW_SCHEMAS})


def table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Exact row count of every raw table, largest first."""
    raw = Models(spark, location).raw
    return quality.table_row_counts({t: raw[t] for t in RAW_TABLES})


def table_preview(spark: SparkSession, location: str, n: int = 5) -> DataFrame:
    """The first catalogue rows by item id."""
    return quality.table_preview(Models(spark, location).raw.pos_items, "item_id", n)
