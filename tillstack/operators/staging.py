"""Staging: typed, renamed and lightly cleaned copies of the raw till tables.

Each function keeps the rows its key allows and never removes duplicates;
repeated raw rows stay visible so that the quality reports can count them.
Every staged table carries two lineage columns, ``loaded_at`` (the run's start)
and ``source_relation`` (the producing step).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstack.functions.columns import (
    add_seconds,
    as_decimal_literal,
    clock_hms,
    clock_of_seconds,
    dec,
    with_lineage,
)

MONEY = dec(18, 2)
QTY = dec(18, 3)
VAT_MULTIPLIER = "1.18"
CREDIT_PAYMENT_CODE = 3
STORE_CARD_ID = 11
STORE_CARDS_GROUP = 3
IN_CODES = (1, 91)
OUT_CODES = (2, 92)
MANUAL_CODES = (91, 92)


def clean_documents(pos_documents: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Receipt headers with a business date, a print timestamp and a clock time.

    ``receipt_datetime`` is midnight of the business day plus ``printtime``
    seconds, so a receipt printed after midnight falls on the next calendar day
    while ``receipt_date`` keeps its business day.
    """
    d = pos_documents.filter(F.col("document_id").isNotNull())
    receipt_date = F.to_date("recordingdate")
    receipt_datetime = add_seconds(receipt_date.cast("timestamp_ntz"), F.col("printtime"))
    out = d.select(
        "document_id",
        receipt_date.alias("receipt_date"),
        receipt_datetime.alias("receipt_datetime"),
        F.when(receipt_datetime.isNotNull(), clock_hms(receipt_datetime)).alias("receipt_time"),
        F.col("documenttype").alias("document_type"),
        F.col("generaltotalincludevat").cast(MONEY).alias("total_amount_inc_vat"),
        F.col("s__sequence").alias("source_sequence"),
    )
    return with_lineage(out, "clean_documents", loaded_at)


def clean_document_lines(documentlines: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Sold lines that name both a document and an item; text and signs kept as stored."""
    out = documentlines.filter(
        F.col("document_id").isNotNull() & F.col("item_id").isNotNull()
    ).select(
        "document_id",
        "item_id",
        F.col("details").alias("item_name"),
        F.col("itemsqty").cast(QTY).alias("quantity"),
        F.col("totalperline_incvat").cast(MONEY).alias("line_total_inc_vat"),
    )
    return with_lineage(out, "clean_document_lines", loaded_at)


def clean_payments(
    receiptlines: DataFrame,
    credit_code: int = CREDIT_PAYMENT_CODE,
    loaded_at: Column | None = None,
) -> DataFrame:
    """Payment rows with a receipt id and a never-null 0/1 credit flag."""
    out = receiptlines.filter(F.col("receipt_id").isNotNull()).select(
        F.col("receipt_id").alias("document_id"),
        F.col("paymenttype").alias("payment_type"),
        F.when(F.col("paymenttype") == credit_code, 1).otherwise(0).alias("is_credit"),
        F.col("creditcardtype").alias("credit_card_type"),
        F.col("accountnumber_moreinfo").alias("account_number_moreinfo"),
    )
    return with_lineage(out, "clean_payments", loaded_at)


def clean_items(
    pos_items: DataFrame,
    vat: str | float = VAT_MULTIPLIER,
    loaded_at: Column | None = None,
) -> DataFrame:
    """Product catalogue with cost including VAT and unit profit.

    Both derived amounts are computed exactly from the stored decimals and
    rounded once to cents, halves away from zero, so profit can differ by a
    cent from price less the rounded cost.
    """
    multiplier = as_decimal_literal(vat)
    cost_vat = F.col("costperunit") * multiplier
    out = pos_items.filter(F.col("item_id").isNotNull()).select(
        "item_id",
        F.col("itemdesc").alias("item_name"),
        F.col("itemtype").alias("item_type_id"),
        F.col("costperunit").cast(MONEY).alias("cost_per_unit"),
        F.round(cost_vat, 2).cast(MONEY).alias("cost_per_unit_inc_vat"),
        F.col("price1").cast(MONEY).alias("sale_price"),
        F.round(F.col("price1") - cost_vat, 2).cast(MONEY).alias("profit_per_unit_inc_vat"),
    )
    return with_lineage(out, "clean_items", loaded_at)


def clean_item_types(itemtypes: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Product categories with a non-null id; a repeated id keeps every row."""
    out = itemtypes.filter(F.col("type_id").isNotNull()).select(
        F.col("type_id").alias("item_type_id"),
        F.col("typedesc").alias("item_type_name"),
    )
    return with_lineage(out, "clean_item_types", loaded_at)


def store_stock_rows(
    inventory: DataFrame,
    card_id: int = STORE_CARD_ID,
    cards_group: int = STORE_CARDS_GROUP,
) -> DataFrame:
    """Raw inventory rows of one stock card with a non-null item."""
    return inventory.filter(
        (F.col("card_id") == card_id)
        & (F.col("cardsgroup") == cards_group)
        & F.col("item_id").isNotNull()
    )


def enrich_inventory(
    inventory: DataFrame,
    items: DataFrame,
    item_types: DataFrame,
    card_id: int = STORE_CARD_ID,
    cards_group: int = STORE_CARDS_GROUP,
    loaded_at: Column | None = None,
) -> DataFrame:
    """Stock rows of one card with product and category attributes.

    ``items`` and ``item_types`` are the staged catalogue and categories.
    Unmatched rows stay with null attributes, and a category id listed twice
    yields one row per listing, exactly as a plain left lookup does.
    """
    stock = store_stock_rows(inventory, card_id, cards_group).select(
        "item_id",
        F.col("openinginventory").cast(QTY).alias("opening_inventory_qty"),
        F.col("inventorybalance").cast(QTY).alias("inventory_balance_qty"),
        F.col("countedinventory").cast(QTY).alias("counted_inventory_qty"),
    )
    it = items.select(
        "item_id",
        "item_name",
        "item_type_id",
        F.col("cost_per_unit").alias("unit_cost"),
        F.col("cost_per_unit_inc_vat").alias("unit_cost_inc_vat"),
        F.col("sale_price").alias("unit_sale_price"),
        "profit_per_unit_inc_vat",
    )
    types = item_types.select("item_type_id", F.col("item_type_name").alias("product_category_name"))
    out = (
        stock.join(it, "item_id", "left")
        .join(F.broadcast(types), "item_type_id", "left")
        .select(
            "item_id",
            "opening_inventory_qty",
            "inventory_balance_qty",
            "counted_inventory_qty",
            F.col("item_type_id").alias("product_category_id"),
            "product_category_name",
            "item_name",
            "unit_cost",
            "unit_cost_inc_vat",
            "unit_sale_price",
            "profit_per_unit_inc_vat",
        )
    )
    return with_lineage(out, "enrich_inventory", loaded_at)


def clean_employees(employees: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Staff list with a non-null id; an employee listed twice keeps both rows."""
    out = employees.filter(F.col("emplyeenumber").isNotNull()).select(
        F.col("emplyeenumber").alias("employee_id"),
        F.col("longname").alias("employee_name"),
    )
    return with_lineage(out, "clean_employees", loaded_at)


def clean_attendance(
    employeesattendance: DataFrame,
    employees: DataFrame,
    loaded_at: Column | None = None,
) -> DataFrame:
    """Clock punches with date, clock time, timestamp and employee name.

    The timestamp is ``datesetting`` itself, not truncated to midnight, plus
    ``hourtime`` seconds, while the clock time is built from ``hourtime`` alone.
    ``employees`` is the staged staff list; a name listed twice doubles the
    employee's punches and an unlisted employee keeps them with a null name.
    """
    punches = employeesattendance.filter(
        F.col("emplyee_id").isNotNull()
        & F.col("datesetting").isNotNull()
        & F.col("hourtime").isNotNull()
    ).select(
        F.col("emplyee_id").alias("employee_id"),
        F.to_date("datesetting").alias("attendance_date"),
        clock_of_seconds(F.col("hourtime")).alias("attendance_time"),
        add_seconds(F.col("datesetting"), F.col("hourtime")).alias("attendance_datetime"),
        F.col("movementtype").alias("movement_type"),
        F.col("attendancerecordingtype").alias("recording_type"),
        "front_office",
        "mark",
        "exceeded",
        F.col("s__sequence").alias("source_sequence"),
    )
    names = employees.select("employee_id", "employee_name")
    out = punches.join(names, "employee_id", "left").select(
        "employee_id",
        "employee_name",
        "attendance_date",
        "attendance_time",
        "attendance_datetime",
        "movement_type",
        "recording_type",
        "front_office",
        "mark",
        "exceeded",
        "source_sequence",
    )
    return with_lineage(out, "clean_attendance", loaded_at)


def items_passthrough(pos_items: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Raw catalogue rows that have an id, every raw column kept, plus lineage."""
    return with_lineage(pos_items.filter(F.col("item_id").isNotNull()), "items_passthrough", loaded_at)


def attendance_detail(attendance: DataFrame) -> DataFrame:
    """Staged punches labelled IN, OUT or UNKNOWN, with hour and minute of day.

    The hour and minute come from the punch's clock time (``attendance_time``),
    which is built from the seconds alone.
    """
    code = F.col("movement_type")
    hour = F.substring("attendance_time", 1, 2).cast("int")
    minute = F.substring("attendance_time", 4, 2).cast("int")
    base = [c for c in attendance.columns if c not in ("loaded_at", "source_relation")]
    return attendance.select(
        *base,
        F.when(code.isin(*IN_CODES), "IN").when(code.isin(*OUT_CODES), "OUT").otherwise("UNKNOWN").alias("action_type"),
        hour.alias("hour_of_day"),
        (hour * 60 + minute).alias("minute_of_day"),
        "loaded_at",
        "source_relation",
    )
