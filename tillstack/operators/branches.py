"""Reports per branch: the daily till closing and the weekly summary for regional directors.

A receipt's branch is kept beside it in a table of its own, whose rows with
one document id are copies.  Lines and payments are summed per receipt before
they meet it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstack.functions.columns import dec, ratio, sunday_week_start

SUM_MONEY = dec(28, 2)
#: Amount columns of the till closing and the payment types they sum.
PAYMENT_COLUMNS = {"cash_amount": 1, "cheque_amount": 2, "credit_amount": 3, "voucher_amount": 4}


def first_headers(documents: DataFrame) -> DataFrame:
    """One row per receipt with the date and total of its earliest loaded header."""
    first = F.min_by(F.struct("receipt_date", "total_amount_inc_vat"), "source_sequence").alias("first")
    return documents.groupBy("document_id").agg(first).select("document_id", "first.*")


def receipt_branches(documents_continue: DataFrame) -> DataFrame:
    """The branch of each receipt."""
    return documents_continue.groupBy("document_id").agg(F.min("store_id").alias("store_id"))


def till_closing(documents: DataFrame, documents_continue: DataFrame, receiptlines_continue: DataFrame) -> DataFrame:
    """Receipt totals against the money taken by each payment method, per day and branch.

    Payments without a known receipt are kept under a null date and branch, so
    the amounts over all rows add up to the payment table's total.
    """
    receipts = first_headers(documents).join(receipt_branches(documents_continue), "document_id", "left").withColumn("known", F.lit(1))
    amount, kind = F.col("amount").cast(dec(18, 2)), F.col("paymenttype")
    other = F.coalesce(~kind.isin(*PAYMENT_COLUMNS.values()), F.lit(True))
    paid = receiptlines_continue.groupBy(F.col("receipt_id").alias("document_id")).agg(
        *(F.sum(F.when(kind == code, amount)).alias(name) for name, code in PAYMENT_COLUMNS.items()),
        F.sum(F.when(other, amount)).alias("other_amount"), F.lit(1).alias("paid"),
    )
    amounts = [*PAYMENT_COLUMNS, "other_amount"]
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(SUM_MONEY).alias(c)
    closed = (
        receipts.withColumnRenamed("total_amount_inc_vat", "receipts_total").join(paid, "document_id", "full_outer")
        .groupBy(F.col("receipt_date").alias("sale_date"), "store_id")
        .agg(
            F.count("known").alias("receipts"), F.count_if(F.col("known").isNotNull() & F.col("paid").isNull()).alias("unpaid_receipts"),
            total("receipts_total"), *(total(c) for c in amounts),
        )
    )
    difference = F.col("receipts_total") - sum((F.col(c) for c in amounts), F.lit(0).cast(SUM_MONEY))
    return closed.withColumn("difference", difference.cast(SUM_MONEY))


def _percent(part: Column, whole: Column) -> Column:
    return ratio(part.cast(dec(38, 2)) * 100, whole)


def regional_weekly_summary(sales_lines: DataFrame, documents_continue: DataFrame) -> DataFrame:
    """Each branch's weekly sales with its share of the chain, its rank and the change on the week before.

    Weeks run from Sunday to Saturday.  Lines without a branch form a row of
    their own.  The change is null unless the branch sold something the week before.
    """
    per_receipt = (
        sales_lines.filter(F.col("receipt_date").isNotNull())
        .groupBy("document_id", sunday_week_start(F.col("receipt_date")).alias("week_start_date"))
        .agg(F.sum("line_total_inc_vat").alias("sales_amount"))
    )
    weekly = (
        per_receipt.join(receipt_branches(documents_continue), "document_id", "left").groupBy("week_start_date", "store_id")
        .agg(F.sum("sales_amount").cast(SUM_MONEY).alias("sales_amount"), F.count("*").alias("tickets"))
    )
    amount, week = F.col("sales_amount"), Window.partitionBy("week_start_date")
    history = Window.partitionBy("store_id").orderBy("week_start_date")
    follows = F.lag("week_start_date").over(history) == F.date_sub("week_start_date", 7)
    before = F.when(follows & (F.lag(amount).over(history) > 0), F.lag(amount).over(history))
    ranked = week.orderBy(amount.desc_nulls_last(), F.col("store_id").asc_nulls_last())
    return weekly.select(
        "week_start_date", "store_id", "sales_amount", "tickets", _percent(amount, F.sum(amount).over(week)).alias("share_pct"),
        F.row_number().over(ranked).alias("sales_rank"), _percent(amount - before, before).alias("change_pct"),
    )
