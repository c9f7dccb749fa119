"""Sales: payment summaries, the central line table, daily aggregates and facts.

The central table is :func:`sales_line_items`: staged lines joined to their
staged header and to one payment summary per receipt.  All three inputs are
keyed by ``document_id``, so Spark shuffles each once on that key and the two
joins share one partitioning; the payment summary is itself an aggregate on
the same key and needs no extra exchange.  Aggregates below are written with
built-in functions so partial (map-side) aggregation runs before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstack.functions.columns import dec, md5_key, ratio, with_lineage

EXCLUDED_PAYMENT_MARKER = "2"
SUM_MONEY = dec(28, 2)
SUM_QTY = dec(28, 3)


def valid_payments(payments: DataFrame, excluded: str = EXCLUDED_PAYMENT_MARKER) -> DataFrame:
    """Staged payment rows that count: all but those marked exactly ``excluded``."""
    return payments.filter(~F.col("account_number_moreinfo").eqNullSafe(excluded))


def payment_context(payments: DataFrame, excluded: str = EXCLUDED_PAYMENT_MARKER) -> DataFrame:
    """One payment summary per receipt from its valid payment rows.

    A row is valid unless its marker is exactly ``excluded``; a null marker is
    valid.  The lowest payment type, the highest credit flag and the lowest
    card type are taken independently, so cash plus credit reads as type 1
    with the credit flag set.
    """
    return valid_payments(payments, excluded).groupBy("document_id").agg(
        F.min("payment_type").alias("payment_type"),
        F.max("is_credit").alias("is_credit"),
        F.min("credit_card_type").alias("credit_card_type"),
    )


def sales_line_items(
    documents: DataFrame,
    lines: DataFrame,
    payments_summary: DataFrame,
    loaded_at: Column | None = None,
) -> DataFrame:
    """Sold lines with their receipt header, payment summary and a return flag.

    ``documents`` and ``lines`` are staged headers and lines, and
    ``payments_summary`` is :func:`payment_context`.  A line needs a header and
    a valid payment; a header stored twice doubles its lines.  ``is_return``
    belongs to the receipt: 1 when the header total is negative.
    """
    header = documents.select(
        "document_id",
        "receipt_datetime",
        "receipt_date",
        F.col("receipt_time").alias("sale_time"),
        "document_type",
        F.col("total_amount_inc_vat").alias("receipt_total_inc_vat"),
        "source_sequence",
    )
    line = lines.select("document_id", "item_id", "item_name", "quantity", "line_total_inc_vat")
    out = (
        line.join(header, "document_id", "inner")
        .join(payments_summary, "document_id", "inner")
        .select(
            "document_id",
            "receipt_datetime",
            "receipt_date",
            "sale_time",
            "document_type",
            "item_id",
            "item_name",
            "quantity",
            "line_total_inc_vat",
            "receipt_total_inc_vat",
            "payment_type",
            "is_credit",
            "credit_card_type",
            F.when(F.col("receipt_total_inc_vat") < 0, 1).otherwise(0).alias("is_return"),
            "source_sequence",
        )
    )
    return with_lineage(out, "sales_line_items", loaded_at)


def daily_product_sales(sales_lines: DataFrame) -> DataFrame:
    """Units, amount, returned units and distinct receipts per business day and item."""
    is_return = F.col("is_return") == 1
    return sales_lines.groupBy(F.col("receipt_date").alias("sale_date"), "item_id").agg(
        F.sum("quantity").alias("sold_qty"),
        F.sum("line_total_inc_vat").alias("net_sales_amount"),
        F.sum(F.when(is_return, F.col("quantity")).otherwise(F.lit(0).cast(dec(18, 3)))).alias("return_qty"),
        F.count_distinct("document_id").alias("tickets_count"),
    )


def daily_store_sales(sales_lines: DataFrame) -> DataFrame:
    """Store amount, units and distinct receipts per business day; returns count as tickets."""
    return sales_lines.groupBy(F.col("receipt_date").alias("sale_date")).agg(
        F.sum("line_total_inc_vat").alias("total_sales_amount"),
        F.sum("quantity").alias("total_units_sold"),
        F.count_distinct("document_id").alias("ticket_count"),
    )


def daily_sales_report(daily_store: DataFrame) -> DataFrame:
    """Daily store sales with the unrounded average ticket (null for zero tickets)."""
    return daily_store.select(
        "sale_date",
        "total_sales_amount",
        "total_units_sold",
        "ticket_count",
        ratio(F.col("total_sales_amount"), F.col("ticket_count")).alias("avg_ticket_amount"),
    )


def sales_key(
    document_id: Column,
    item_id: Column,
    receipt_date: Column,
    source_sequence: Column,
    line_total: Column,
) -> Column:
    """MD5 of document, item, ``yyyy-MM-dd`` date, sequence and two-decimal amount joined by ``||``."""
    return md5_key(
        document_id,
        item_id,
        F.date_format(receipt_date, "yyyy-MM-dd"),
        source_sequence,
        line_total.cast(dec(18, 2)),
    )


SALES_FACT_COLUMNS = (
    "sales_key",
    "document_id",
    "receipt_datetime",
    "receipt_date",
    "item_id",
    "quantity",
    "net_sales_amount",
    "gross_sales_amount",
    "is_return",
    "payment_type",
    "is_credit",
    "source_sequence",
)


def sales_fact(sales_lines: DataFrame) -> DataFrame:
    """Line-grain fact with a hashed key; twin lines share a key and are never merged.

    ``gross_sales_amount`` repeats the whole receipt's total on each line, so it
    must not be summed across lines.
    """
    return sales_lines.select(
        sales_key(
            F.col("document_id"),
            F.col("item_id"),
            F.col("receipt_date"),
            F.col("source_sequence"),
            F.col("line_total_inc_vat"),
        ).alias("sales_key"),
        "document_id",
        "receipt_datetime",
        "receipt_date",
        "item_id",
        "quantity",
        F.col("line_total_inc_vat").alias("net_sales_amount"),
        F.col("receipt_total_inc_vat").alias("gross_sales_amount"),
        "is_return",
        "payment_type",
        "is_credit",
        "source_sequence",
    )


def returns_by_item(sales_lines: DataFrame) -> DataFrame:
    """Quantity and amount per return receipt and item, signs as stored."""
    return (
        sales_lines.filter(F.col("is_return") == 1)
        .groupBy("document_id", "item_id")
        .agg(
            F.sum("quantity").alias("return_qty"),
            F.sum("line_total_inc_vat").alias("return_amount"),
        )
    )


def _padded(n: Column) -> Column:
    return F.format_string("%02d", n)


def sales_by_payment(
    pos_documents: DataFrame,
    documentlines: DataFrame,
    receiptlines: DataFrame,
    creditcardstypes: DataFrame,
    excluded: str = EXCLUDED_PAYMENT_MARKER,
    credit_code: int = 3,
) -> DataFrame:
    """Legacy sales view over the raw tables: every line repeated per payment row.

    Lines with a null item stay.  Payments need a marker that is not null and
    not exactly ``excluded``.  The clock does not wrap: 90,000 seconds print as
    ``25:00``.  Because lines repeat per payment, amounts from this view must
    never be totalled.
    """
    pt = F.col("printtime")
    sale_time = F.when(
        pt.isNotNull(),
        F.concat(_padded(F.floor(pt / 3600)), F.lit(":"), _padded(F.floor(pt / 60) % 60)),
    )
    receipt_date = F.to_date("recordingdate")
    headers = pos_documents.filter(F.col("document_id").isNotNull()).select(
        "document_id",
        F.concat_ws(
            "",
            F.coalesce(receipt_date.cast("string"), F.lit("")),
            F.lit(" "),
            F.coalesce(sale_time, F.lit("")),
        ).alias("receiptdatetime"),
        receipt_date.alias("receiptdate"),
        sale_time.alias("sale_time"),
        "documenttype",
        F.col("generaltotalincludevat").alias("receipttotal_incvat"),
        F.col("s__sequence").alias("sourcedocumentsequence"),
    )
    lines = documentlines.filter(F.col("document_id").isNotNull()).select(
        "document_id",
        "item_id",
        F.col("details").alias("itemname"),
        F.col("itemsqty").alias("quantity"),
        F.col("totalperline_incvat").alias("linetotal_incvat"),
    )
    marker = F.col("accountnumber_moreinfo")
    pays = receiptlines.filter(
        F.col("receipt_id").isNotNull() & marker.isNotNull() & (marker != excluded)
    ).select(F.col("receipt_id").alias("document_id"), "paymenttype", "creditcardtype")
    cards = creditcardstypes.select("creditcardtype", "carddesc")
    return (
        headers.join(lines, "document_id")
        .join(pays, "document_id")
        .join(F.broadcast(cards), "creditcardtype", "left")
        .select(
            "document_id",
            "receiptdatetime",
            "receiptdate",
            "sale_time",
            "documenttype",
            "item_id",
            "itemname",
            "quantity",
            "linetotal_incvat",
            "receipttotal_incvat",
            "paymenttype",
            F.when(F.col("paymenttype") == credit_code, 1).otherwise(0).alias("iscredit"),
            "creditcardtype",
            "carddesc",
            F.when(F.col("receipttotal_incvat") < 0, 1).otherwise(0).alias("isreturn"),
            "sourcedocumentsequence",
        )
    )


def daily_payment_mix(sales_lines: DataFrame, creditcardstypes: DataFrame) -> DataFrame:
    """Receipts and amount per business day, payment type and card brand.

    Uses each receipt's single payment summary, so lines are never repeated
    per payment and a day's groups add up to its store total.
    """
    agg = sales_lines.groupBy(
        F.col("receipt_date").alias("sale_date"), "payment_type", "credit_card_type"
    ).agg(
        F.count_distinct("document_id").alias("ticket_count"),
        F.sum("line_total_inc_vat").alias("sales_amount"),
    )
    cards = creditcardstypes.select(
        F.col("creditcardtype").alias("credit_card_type"), F.col("carddesc").alias("card_desc")
    )
    return agg.join(F.broadcast(cards), "credit_card_type", "left").select(
        "sale_date", "payment_type", "credit_card_type", "card_desc", "ticket_count", "sales_amount"
    )


def category_names(item_types: DataFrame) -> DataFrame:
    """One name per category id: the code-point-smallest, so a repeated id cannot multiply rows."""
    return item_types.groupBy("item_type_id").agg(F.min("item_type_name").alias("item_type_name"))


def category_daily_sales(sales_lines: DataFrame, items: DataFrame, item_types: DataFrame) -> DataFrame:
    """Units, amount and distinct receipts per business day and product category.

    Lines of unknown or untyped items form the null category, so a day's
    categories add up to its store total.
    """
    typed = sales_lines.select(
        "receipt_date", "item_id", "document_id", "quantity", "line_total_inc_vat"
    ).join(items.select("item_id", "item_type_id"), "item_id", "left")
    agg = typed.groupBy(F.col("receipt_date").alias("sale_date"), "item_type_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("line_total_inc_vat").alias("sales_amount"),
        F.count_distinct("document_id").alias("ticket_count"),
    )
    return agg.join(F.broadcast(category_names(item_types)), "item_type_id", "left").select(
        "sale_date", "item_type_id", "item_type_name", "units", "sales_amount", "ticket_count"
    )


def item_profitability(sales_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Sold units, revenue, cost with VAT, gross profit and margin per catalogue item.

    Lines are summed per item before the catalogue join, so the hot items
    never reach the join as individual lines.
    """
    per_item = sales_lines.groupBy("item_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("line_total_inc_vat").alias("revenue"),
    )
    joined = per_item.join(
        items.select("item_id", "item_name", "cost_per_unit_inc_vat"), "item_id", "inner"
    )
    cost = F.col("units") * F.col("cost_per_unit_inc_vat")
    profit = F.col("revenue") - F.col("cost_inc_vat")
    return joined.select(
        "item_id", "item_name", "units", "revenue", cost.cast(dec(38, 5)).alias("cost_inc_vat")
    ).select(
        "item_id",
        "item_name",
        "units",
        "revenue",
        "cost_inc_vat",
        profit.cast(dec(38, 5)).alias("gross_profit"),
    ).withColumn(
        "margin_pct",
        F.when(
            (F.col("revenue") != 0) & F.col("gross_profit").isNotNull(),
            F.col("gross_profit").cast("double") / F.col("revenue").cast("double") * 100,
        ),
    )


def sales_line_quarantine(
    documentlines: DataFrame, documents: DataFrame, payments_summary: DataFrame
) -> DataFrame:
    """Raw lines that cannot reach the sales table, each with the first reason.

    Reasons in order: ``null_document``, ``null_item``, ``no_header``,
    ``no_valid_payment``.  Lines with a null document are set aside before the
    joins, so they cannot pile up in the single partition null keys hash to.
    """
    raw_cols = ["document_id", "item_id", "details", "itemsqty", "totalperline_incvat"]
    null_doc = documentlines.filter(F.col("document_id").isNull()).select(
        *raw_cols, F.lit("null_document").alias("reason")
    )
    keyed = documentlines.filter(F.col("document_id").isNotNull())
    headers = documents.select("document_id").distinct().withColumn("has_header", F.lit(True))
    paid = payments_summary.select("document_id").withColumn("has_payment", F.lit(True))
    flagged = keyed.join(headers, "document_id", "left").join(paid, "document_id", "left")
    reason = (
        F.when(F.col("item_id").isNull(), "null_item")
        .when(F.col("has_header").isNull(), "no_header")
        .when(F.col("has_payment").isNull(), "no_valid_payment")
    )
    rest = flagged.select(*raw_cols, reason.alias("reason")).filter(F.col("reason").isNotNull())
    return null_doc.unionByName(rest)


def receipt_reconciliation(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Receipts whose header total is null, has no lines, or differs from its lines' sum."""
    headers = documents.select(
        "document_id", F.col("total_amount_inc_vat").alias("header_total")
    ).distinct()
    sums = lines.groupBy("document_id").agg(
        F.sum("line_total_inc_vat").alias("lines_total"), F.count("*").alias("n_lines")
    )
    j = headers.join(sums, "document_id", "left").withColumn(
        "line_count", F.coalesce(F.col("n_lines"), F.lit(0).cast("bigint"))
    )
    diff = (F.col("header_total") - F.col("lines_total")).cast(SUM_MONEY)
    return j.filter(
        F.col("header_total").isNull()
        | (F.col("line_count") == 0)
        | (F.col("header_total") != F.col("lines_total"))
    ).select("document_id", "header_total", "lines_total", "line_count", diff.alias("difference"))
