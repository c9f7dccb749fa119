"""Each job against DuckDB SQL stating the same result over the same raw tables."""

from functools import partial

import pytest

from tests.oracle import compare, duck
from tillstack.plans import jobs
from tillstack.plans import expected_sql as ref

LINEAGE = {"loaded_at", "source_relation", "run_time"}

CASES = {
    "clean_documents": (jobs.clean_documents, ref.CLEAN_DOCUMENTS_SQL),
    "clean_document_lines": (jobs.clean_document_lines, ref.CLEAN_DOCUMENT_LINES_SQL),
    "clean_payments": (jobs.clean_payments, ref.CLEAN_PAYMENTS_SQL),
    "clean_items": (jobs.clean_items, ref.CLEAN_ITEMS_SQL),
    "clean_item_types": (jobs.clean_item_types, ref.CLEAN_ITEM_TYPES_SQL),
    "enrich_inventory": (jobs.enrich_inventory, ref.ENRICH_INVENTORY_SQL),
    "clean_employees": (jobs.clean_employees, ref.CLEAN_EMPLOYEES_SQL),
    "clean_attendance": (jobs.clean_attendance, ref.CLEAN_ATTENDANCE_SQL),
    "attendance_detail": (jobs.attendance_detail, ref.ATTENDANCE_DETAIL_SQL),
    "items_passthrough": (jobs.items_passthrough, ref.ITEMS_PASSTHROUGH_SQL),
    "payment_context": (jobs.payment_context, ref.PAYMENT_CONTEXT_SQL),
    "sales_line_items": (jobs.sales_line_items, ref.SALES_LINE_ITEMS_SQL),
    "daily_product_sales": (jobs.daily_product_sales, ref.DAILY_PRODUCT_SALES_SQL),
    "daily_store_sales": (jobs.daily_store_sales, ref.DAILY_STORE_SALES_SQL),
    "daily_sales_report": (jobs.daily_sales_report, ref.DAILY_SALES_REPORT_SQL),
    "sales_fact": (jobs.sales_fact, ref.SALES_FACT_SQL),
    "sales_by_payment": (jobs.sales_by_payment, ref.SALES_BY_PAYMENT_SQL),
    "returns_by_item": (jobs.returns_by_item, ref.RETURNS_BY_ITEM_SQL),
    "daily_payment_mix": (jobs.daily_payment_mix, ref.DAILY_PAYMENT_MIX_SQL),
    "category_daily_sales": (jobs.category_daily_sales, ref.CATEGORY_DAILY_SALES_SQL),
    "item_profitability": (jobs.item_profitability, ref.ITEM_PROFITABILITY_SQL),
    "sales_line_quarantine": (jobs.sales_line_quarantine, ref.SALES_LINE_QUARANTINE_SQL),
    "receipt_reconciliation": (jobs.receipt_reconciliation, ref.RECEIPT_RECONCILIATION_SQL),
    "current_stock": (jobs.current_stock, ref.CURRENT_STOCK_SQL),
    "product_velocity": (jobs.product_velocity, ref.PRODUCT_VELOCITY_SQL),
    "stock_health": (jobs.stock_health, ref.STOCK_HEALTH_SQL),
    "product_velocity_report": (jobs.product_velocity_report, ref.PRODUCT_VELOCITY_REPORT_SQL),
    "inventory_risk_report": (jobs.inventory_risk_report, ref.INVENTORY_RISK_REPORT_SQL),
    "inventory_listing": (jobs.inventory_listing, ref.INVENTORY_LISTING_SQL),
    "stock_lookup": (partial(jobs.stock_lookup, name="Carrier bag"), ref.STOCK_LOOKUP_SQL),
    "inventory_valuation": (jobs.inventory_valuation, ref.INVENTORY_VALUATION_SQL),
    "product_performance": (jobs.product_performance, ref.PRODUCT_PERFORMANCE_SQL),
    "work_shifts": (jobs.work_shifts, ref.WORK_SHIFTS_SQL),
    "normalized_punches": (jobs.normalized_punches, ref.NORMALIZED_PUNCHES_SQL),
    "daily_employee_hours": (jobs.daily_employee_hours, ref.DAILY_EMPLOYEE_HOURS_SQL),
    "shift_fact": (jobs.shift_fact, ref.SHIFT_FACT_SQL),
    "employee_productivity": (jobs.employee_productivity, ref.EMPLOYEE_PRODUCTIVITY_SQL),
    "unpaired_punches": (jobs.unpaired_punches, ref.UNPAIRED_PUNCHES_SQL),
    "employee_hours_report": (jobs.employee_hours_report, ref.EMPLOYEE_HOURS_REPORT_SQL),
    "hourly_staffing": (jobs.hourly_staffing, ref.HOURLY_STAFFING_SQL),
    "date_dimension": (partial(jobs.date_dimension, end_date="2024-12-31"), ref.DATE_DIMENSION_SQL),
    "weekly_sales": (jobs.weekly_sales, ref.WEEKLY_SALES_SQL),
    "monthly_sales": (jobs.monthly_sales, ref.MONTHLY_SALES_SQL),
    "hourly_traffic": (jobs.hourly_traffic, ref.HOURLY_TRAFFIC_SQL),
    "calendar_insights": (partial(jobs.calendar_insights, end_date="2024-12-31"), ref.CALENDAR_INSIGHTS_SQL),
    "daily_sales_calendar": (partial(jobs.daily_sales_calendar, end_date="2024-12-31"), ref.DAILY_SALES_CALENDAR_SQL),
    "monthly_summary": (jobs.monthly_summary, ref.MONTHLY_SUMMARY_SQL),
    "product_dimension": (jobs.product_dimension, ref.PRODUCT_DIMENSION_SQL),
    "employee_dimension": (jobs.employee_dimension, ref.EMPLOYEE_DIMENSION_SQL),
    "null_checks": (jobs.null_checks, ref.NULL_CHECKS_SQL),
    "duplicate_keys": (jobs.duplicate_keys, ref.DUPLICATE_KEYS_SQL),
    "orphan_keys": (jobs.orphan_keys, ref.ORPHAN_KEYS_SQL),
    "accepted_values_check": (jobs.accepted_values_check, ref.ACCEPTED_VALUES_CHECK_SQL),
    "source_data_tests": (jobs.source_data_tests, ref.SOURCE_DATA_TESTS_SQL),
    "duplicate_row_report": (jobs.duplicate_row_report, ref.DUPLICATE_ROW_REPORT_SQL),
    "data_freshness": (partial(jobs.data_freshness, as_of="2025-01-10"), ref.DATA_FRESHNESS_SQL),
    "range_checks": (partial(jobs.range_checks, high_date="2025-01-10"), ref.RANGE_CHECKS_SQL),
    "late_receipts": (jobs.late_receipts, ref.LATE_RECEIPTS_SQL),
    "table_row_counts": (jobs.table_row_counts, ref.TABLE_ROW_COUNTS_SQL),
    "table_preview": (jobs.table_preview, ref.TABLE_PREVIEW_SQL),
    "customer_segmentation": (jobs.customer_segmentation, ref.CUSTOMER_SEGMENTATION_SQL),
    "member_retention_cohorts": (jobs.member_retention_cohorts, ref.MEMBER_RETENTION_COHORTS_SQL),
    "basket_affinity": (jobs.basket_affinity, ref.BASKET_AFFINITY_SQL),
    "recover_line_items": (jobs.recover_line_items, ref.RECOVER_LINE_ITEMS_SQL),
    "till_closing": (jobs.till_closing, ref.TILL_CLOSING_SQL),
    "regional_weekly_summary": (jobs.regional_weekly_summary, ref.REGIONAL_WEEKLY_SUMMARY_SQL),
}

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections():
    from tests.conftest import data_root
    import os

    return {f: duck(os.path.join(data_root(), f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, connections, folder, name):
    from tests.conftest import data_root
    import os

    job, sql = CASES[name]
    df = job(spark, os.path.join(data_root(), folder))
    columns = [c for c in df.columns if c not in LINEAGE]
    compare(df, connections[folder], sql, columns)
