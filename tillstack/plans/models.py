"""The model graph as lazy DataFrames.

:class:`Models` reads the raw tables of one location and exposes every staged,
intermediate and mart model as a property.  Each property is a lazy
``DataFrame`` built from the properties it depends on, so asking for a report
yields one logical plan from the raw scans up, which Catalyst prunes and
optimises as a whole.  Nothing is computed or collected here.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tillstack.operators import calendar, dimensions, inventory, sales, segmentation, staging, workforce
from tillstack.sources.tables import RawTables


class Models:
    """Lazy access to every model built from the raw tables at ``location``.

    ``loaded_at`` pins the lineage timestamp; by default each query stamps its
    own start time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        loaded_at: Column | None = None,
        raw: RawTables | None = None,
    ):
        self.spark = spark
        self.location = location
        self.loaded_at = loaded_at
        self.raw = raw if raw is not None else RawTables(spark, location)

    # staging
    @cached_property
    def clean_documents(self) -> DataFrame:
        return staging.clean_documents(self.raw.pos_documents, self.loaded_at)

    @cached_property
    def clean_document_lines(self) -> DataFrame:
        return staging.clean_document_lines(self.raw.documentlines, self.loaded_at)

    @cached_property
    def clean_payments(self) -> DataFrame:
        return staging.clean_payments(self.raw.receiptlines, loaded_at=self.loaded_at)

    @cached_property
    def clean_items(self) -> DataFrame:
        return staging.clean_items(self.raw.pos_items, loaded_at=self.loaded_at)

    @cached_property
    def clean_item_types(self) -> DataFrame:
        return staging.clean_item_types(self.raw.itemtypes, self.loaded_at)

    @cached_property
    def enrich_inventory(self) -> DataFrame:
        return staging.enrich_inventory(
            self.raw.inventory, self.clean_items, self.clean_item_types, loaded_at=self.loaded_at
        )

    @cached_property
    def clean_employees(self) -> DataFrame:
        return staging.clean_employees(self.raw.employees, self.loaded_at)

    @cached_property
    def clean_attendance(self) -> DataFrame:
        return staging.clean_attendance(
            self.raw.employeesattendance, self.clean_employees, self.loaded_at
        )

    # sales
    @cached_property
    def payment_context(self) -> DataFrame:
        return sales.payment_context(self.clean_payments)

    @cached_property
    def sales_line_items(self) -> DataFrame:
        return sales.sales_line_items(
            self.clean_documents, self.clean_document_lines, self.payment_context, self.loaded_at
        )

    @cached_property
    def daily_product_sales(self) -> DataFrame:
        return sales.daily_product_sales(self.sales_line_items)

    @cached_property
    def daily_store_sales(self) -> DataFrame:
        return sales.daily_store_sales(self.sales_line_items)

    @cached_property
    def daily_sales_report(self) -> DataFrame:
        return sales.daily_sales_report(self.daily_store_sales)

    @cached_property
    def sales_fact(self) -> DataFrame:
        return sales.sales_fact(self.sales_line_items)

    @cached_property
    def shopper_receipts(self) -> DataFrame:
        return segmentation.shopper_receipts(self.clean_documents, self.raw.documents_continue)

    # inventory
    @cached_property
    def current_stock(self) -> DataFrame:
        return inventory.current_stock(self.raw.inventory)

    def product_velocity_as_of(self, as_of=None) -> DataFrame:
        return inventory.product_velocity(self.current_stock, self.daily_product_sales, as_of)

    @cached_property
    def product_velocity(self) -> DataFrame:
        return self.product_velocity_as_of()

    @cached_property
    def stock_health(self) -> DataFrame:
        return inventory.stock_health(self.product_velocity)

    # workforce
    @cached_property
    def work_shifts(self) -> DataFrame:
        return workforce.work_shifts(self.raw.fact_attendance_event)

    @cached_property
    def normalized_punches(self) -> DataFrame:
        return workforce.normalized_punches(self.clean_attendance)

    @cached_property
    def daily_employee_hours(self) -> DataFrame:
        return workforce.daily_employee_hours(self.work_shifts)

    # calendar and dimensions
    def date_dimension_until(self, end_date=None, week_start: str = "sunday") -> DataFrame:
        return calendar.date_dimension(self.raw.pos_documents, "recordingdate", week_start, end_date)

    @cached_property
    def date_dimension(self) -> DataFrame:
        return self.date_dimension_until()

    @cached_property
    def product_dimension(self) -> DataFrame:
        return dimensions.product_dimension(self.clean_items, self.clean_item_types)

    @cached_property
    def employee_dimension(self) -> DataFrame:
        return dimensions.employee_dimension(self.clean_employees, self.clean_attendance)
