"""Inventory: current stock, sales velocity, stock health and stock reports.

Stock lives on stock cards; the store's own stock is one card and group
(parameters, defaults 11 and 3).  Velocity windows end at ``as_of``, which
defaults to the last business day with sales.  That default is a scalar
subquery, so it stays inside the plan and adds no join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstack.functions.columns import date_literal, dec
from tillstack.operators.sales import category_names
from tillstack.operators.staging import QTY, STORE_CARD_ID, STORE_CARDS_GROUP, store_stock_rows
from tillstack.sources.sinks import write_table

SUM_QTY = dec(28, 3)


def _zero_qty() -> Column:
    return F.lit(0).cast(SUM_QTY)

# Velocity bands on 30-day units: none <= 0, slow < 7, medium < 30, else fast.
SLOW_BELOW = 7
MEDIUM_BELOW = 30
# Stock status thresholds in days of cover.
STOCKOUT_RISK_BELOW_DAYS = 7
OVERSTOCK_ABOVE_DAYS = 90


def current_stock(
    inventory: DataFrame,
    card_id: int = STORE_CARD_ID,
    cards_group: int = STORE_CARDS_GROUP,
) -> DataFrame:
    """System stock, counted stock and their gap per item on the store's stock card."""
    rows = store_stock_rows(inventory, card_id, cards_group)
    agg = rows.groupBy("item_id").agg(
        F.sum(F.col("inventorybalance").cast(QTY)).alias("current_inventory_qty"),
        F.sum(F.col("countedinventory").cast(QTY)).alias("counted_inventory_qty"),
    )
    gap = (F.col("current_inventory_qty") - F.col("counted_inventory_qty")).cast(SUM_QTY)
    return agg.withColumn("inventory_gap_qty", gap)


def opening_stock(inventory: DataFrame, card_id: int = STORE_CARD_ID, cards_group: int = STORE_CARDS_GROUP) -> DataFrame:
    """Stock per item on the store's stock card before the first sale, as ``starting_qty``."""
    rows = store_stock_rows(inventory, card_id, cards_group)
    return rows.groupBy("item_id").agg(F.sum(F.col("openinginventory").cast(QTY)).alias("starting_qty"))


def _as_of_column(daily_product: DataFrame, as_of: str | _dt.date | None) -> Column:
    if as_of is not None:
        return date_literal(as_of)
    return daily_product.select(F.max("sale_date")).scalar()


def product_velocity(
    stock: DataFrame,
    daily_product: DataFrame,
    as_of: str | _dt.date | None = None,
) -> DataFrame:
    """Recent units sold, daily rate, days of cover and a velocity band per stocked item.

    Windows are ``(as_of - 7 days, as_of]`` and ``(as_of - 30 days, as_of]``.
    Sales are summed per item before they meet the stock table.
    """
    end = _as_of_column(daily_product, as_of)
    recent = daily_product.filter(
        (F.col("sale_date") > F.date_sub(end, 30)) & (F.col("sale_date") <= end)
    )
    sold = recent.groupBy("item_id").agg(
        F.sum(F.when(F.col("sale_date") > F.date_sub(end, 7), F.col("sold_qty")).otherwise(_zero_qty())).alias("s7"),
        F.sum("sold_qty").alias("s30"),
    )
    j = stock.select("item_id", "current_inventory_qty").join(sold, "item_id", "left")
    qty = F.col("current_inventory_qty")
    s30 = F.col("sold_qty_30d")
    return j.select(
        "item_id",
        "current_inventory_qty",
        F.coalesce(F.col("s7"), _zero_qty()).cast(SUM_QTY).alias("sold_qty_7d"),
        F.coalesce(F.col("s30"), _zero_qty()).cast(SUM_QTY).alias("sold_qty_30d"),
    ).select(
        "item_id",
        "current_inventory_qty",
        "sold_qty_7d",
        "sold_qty_30d",
        (s30.cast("double") / 30).alias("avg_daily_sales_30d"),
        F.when(qty > 0, s30.cast("double") / qty.cast("double")).alias("sales_inventory_ratio_30d"),
        F.when(s30 > 0, F.greatest(qty, F.lit(0)).cast("double") * 30 / s30.cast("double")).alias("days_of_cover_30d"),
        F.when(s30 <= 0, "none")
        .when(s30 < SLOW_BELOW, "slow")
        .when(s30 < MEDIUM_BELOW, "medium")
        .otherwise("fast")
        .alias("velocity_band"),
    )


def stock_health(velocity: DataFrame) -> DataFrame:
    """A stock status per item; the first rule that holds wins.

    Cover thresholds compare ``30 x stock`` with ``days x sold`` in exact
    decimals, so no rounding of the cover ratio decides a status.
    """
    qty = F.col("current_inventory_qty")
    s30 = F.col("sold_qty_30d")
    status = (
        F.when(qty <= 0, "out_of_stock")
        .when(s30 <= 0, "dead_stock")
        .when(qty * 30 < s30 * STOCKOUT_RISK_BELOW_DAYS, "stockout_risk")
        .when(qty * 30 > s30 * OVERSTOCK_ABOVE_DAYS, "overstock")
        .otherwise("healthy")
    )
    return velocity.select("item_id", status.alias("stock_status"), "current_inventory_qty", "days_of_cover_30d")


def product_velocity_report(velocity: DataFrame) -> DataFrame:
    """Reporting projection of product velocity."""
    return velocity.select(
        "item_id", "current_inventory_qty", "sold_qty_30d", "days_of_cover_30d", "velocity_band"
    )


def inventory_risk_report(health: DataFrame) -> DataFrame:
    """Items whose stock status is anything but healthy."""
    return health.filter(F.col("stock_status") != "healthy")


def inventory_snapshot(health: DataFrame, snapshot_date: str | _dt.date | Column) -> DataFrame:
    """Stock health stamped with a snapshot date, for the dated history."""
    d = snapshot_date if isinstance(snapshot_date, Column) else date_literal(snapshot_date)
    return health.select(
        d.alias("snapshot_date"), "item_id", "current_inventory_qty", "stock_status"
    )


def _snapshot_path(history_path: str, snapshot_date: str | _dt.date | None) -> str:
    """Folder of one date's partition; the null date has the name that Spark gives it."""
    return f"{history_path.rstrip('/')}/snapshot_date={snapshot_date or '__HIVE_DEFAULT_PARTITION__'}"


def store_snapshot(health: DataFrame, snapshot_date: str | _dt.date | None, history_path: str) -> int:
    """Store stock health as the history's partition of one date; returns the rows written.

    The partition itself is replaced, so one without rows leaves its date
    empty, and the other dates stay as they were.
    """
    rows = inventory_snapshot(health, F.lit(snapshot_date).cast("date")).drop("snapshot_date")
    return write_table(rows, _snapshot_path(history_path, snapshot_date))


def read_snapshot(spark: SparkSession, history_path: str, snapshot_date: str | _dt.date | None) -> DataFrame:
    """One date's stored snapshot."""
    rows = spark.read.parquet(_snapshot_path(history_path, snapshot_date))
    return rows.select(F.lit(snapshot_date).cast("date").alias("snapshot_date"), "item_id", "current_inventory_qty", "stock_status")


def inventory_listing(enriched: DataFrame) -> DataFrame:
    """Legacy stock list with unit economics under raw-style names, sorted by item."""
    return enriched.select(
        "item_id",
        F.col("opening_inventory_qty").alias("openinginventory"),
        F.col("inventory_balance_qty").alias("inventorybalance"),
        F.col("counted_inventory_qty").alias("countedinventory"),
        F.col("product_category_name").alias("category"),
        F.col("item_name").alias("itemdesc"),
        F.col("profit_per_unit_inc_vat").alias("profit_per_unit_incvat"),
        F.col("unit_cost").alias("cost"),
        F.col("unit_cost_inc_vat").alias("costperunit_incvat"),
        F.col("unit_sale_price").alias("sale_price"),
        F.col("product_category_id").alias("category_id"),
    ).orderBy(F.col("item_id").asc_nulls_last())


def stock_lookup(inventory: DataFrame, pos_items: DataFrame, name: str) -> DataFrame:
    """All raw stock rows, on any card, of the products whose name equals ``name`` exactly."""
    named = pos_items.filter(F.col("itemdesc") == F.lit(name)).select("item_id", "itemdesc")
    return inventory.join(named, "item_id", "inner").select(
        "item_id", "card_id", "cardsgroup", "openinginventory", "inventorybalance", "countedinventory", "itemdesc"
    )


def inventory_valuation(stock: DataFrame, items: DataFrame, item_types: DataFrame) -> DataFrame:
    """Stock value at cost and at shelf price per product category.

    Negative stock counts as zero.  Products are summed exactly and rounded
    once to cents, halves away from zero.
    """
    j = stock.select("item_id", "current_inventory_qty").join(
        items.select("item_id", "item_type_id", "cost_per_unit", "sale_price"), "item_id", "left"
    )
    on_hand = F.greatest(F.col("current_inventory_qty"), F.lit(0).cast(SUM_QTY))
    agg = j.groupBy("item_type_id").agg(
        F.count("*").alias("items"),
        F.sum(on_hand).cast(SUM_QTY).alias("stock_qty"),
        F.round(F.sum(on_hand * F.col("cost_per_unit")), 2).cast(dec(28, 2)).alias("value_at_cost"),
        F.round(F.sum(on_hand * F.col("sale_price")), 2).cast(dec(28, 2)).alias("value_at_price"),
        F.count_if(F.col("cost_per_unit").isNull()).alias("items_without_cost"),
    )
    return agg.join(F.broadcast(category_names(item_types)), "item_type_id", "left").select(
        "item_type_id", "item_type_name", "items", "stock_qty", "value_at_cost", "value_at_price", "items_without_cost"
    )


def product_performance(
    sales_lines: DataFrame,
    items: DataFrame,
    inventory: DataFrame,
    top_n: int = 20,
    card_id: int = STORE_CARD_ID,
    cards_group: int = STORE_CARDS_GROUP,
) -> DataFrame:
    """Best sellers by amount with units, tickets and stock turnover.

    Items are summed first, then the top ``top_n`` are taken with a
    per-partition top-k (``orderBy().limit()``), so only ``top_n`` rows per
    partition reach the final merge and the stock and name lookups.
    """
    per_item = (
        sales_lines.filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.sum("line_total_inc_vat").alias("sales_amount"),
            F.sum("quantity").alias("units"),
            F.count_distinct("document_id").alias("tickets"),
        )
    )
    top = per_item.orderBy(F.col("sales_amount").desc_nulls_last(), F.col("item_id").asc()).limit(top_n)
    stock = (
        store_stock_rows(inventory, card_id, cards_group)
        .groupBy("item_id")
        .agg(
            F.sum(F.col("openinginventory").cast(QTY)).alias("opening_qty"),
            F.sum(F.col("inventorybalance").cast(QTY)).alias("stock_qty"),
        )
    )
    j = top.join(items.select("item_id", "item_name"), "item_id", "left").join(stock, "item_id", "left")
    mean_stock = (F.col("opening_qty") + F.col("stock_qty")) / 2
    rank = F.row_number().over(Window.orderBy(F.col("sales_amount").desc_nulls_last(), F.col("item_id").asc()))
    return j.select(
        rank.cast("int").alias("sales_rank"),
        "item_id",
        "item_name",
        "sales_amount",
        "units",
        "tickets",
        "opening_qty",
        "stock_qty",
        F.when(mean_stock > 0, F.col("units").cast("double") / mean_stock.cast("double")).alias("turnover"),
    )
