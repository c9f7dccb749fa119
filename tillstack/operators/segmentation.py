"""Shoppers: club members by how recently and how much they buy.

A shopper is a club member with a dated receipt above zero; returns and voids
don't count.  The member whose card was shown is kept beside each receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstack.functions.columns import dec
from tillstack.operators.branches import first_headers

GUEST_CARD = 2
LOST_AFTER, AT_RISK_AFTER, NEW_WITHIN = 180, 60, 60


def shopper_receipts(documents: DataFrame, documents_continue: DataFrame) -> DataFrame:
    """Receipts that count for a shopper: ``(document_id, member_id, receipt_date, amount)``, one row each."""
    members = documents_continue.filter(F.col("member_id").isNotNull()).groupBy("document_id").agg(F.min("member_id").alias("member_id"))
    receipts = first_headers(documents).filter(F.col("receipt_date").isNotNull() & (F.col("total_amount_inc_vat") > 0))
    return receipts.join(members, "document_id").select("document_id", "member_id", "receipt_date", F.col("total_amount_inc_vat").alias("amount"))


def customer_segmentation(receipts: DataFrame, members: DataFrame) -> DataFrame:
    """One row per shopper with the first segment that holds.

    ``guest_card`` for a branch's card that cashiers swipe for guests; ``lost``
    and ``at_risk`` for those who last came more than 180 and 60 days before
    the last receipt of all; ``new`` for those whose first receipt is at most 60
    days old; ``top`` if fewer than a fifth of the remaining shoppers spend
    more; else ``regular``.

    The remaining shoppers are ranked within narrow ranges of spend, each
    starting where the counts of the ranges above it end, so no task sorts all.
    """
    shoppers = receipts.groupBy("member_id").agg(
        F.max("receipt_date").alias("last_purchase"), F.count("*").alias("receipts"),
        F.sum("amount").cast(dec(28, 2)).alias("spend"), F.min("receipt_date").alias("_first"),
    )
    guests = members.filter(F.col("cardkind") == GUEST_CARD).select("member_id", F.lit(True).alias("_guest")).distinct()
    as_of = receipts.select(F.max("receipt_date")).scalar()
    away, known = F.datediff(as_of, F.col("last_purchase")), F.datediff(as_of, F.col("_first"))
    early = (
        F.when(F.col("_guest"), "guest_card").when(away > LOST_AFTER, "lost").when(away > AT_RISK_AFTER, "at_risk").when(known <= NEW_WITHIN, "new")
    )
    # shoppers with a segment are in ranges of their own, whose counts don't matter
    spread = F.when(F.col("_early").isNotNull(), -1 - F.pmod(F.xxhash64("member_id"), F.lit(1024)))
    ranged = (
        shoppers.join(guests, "member_id", "left").withColumn("_early", early)
        .withColumn("_range", F.coalesce(spread, F.floor(F.log(F.col("spend").cast("double") + 1) * 1000)))
    )
    above = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.filter(F.col("_range") >= 0).groupBy("_range").agg(F.count("*").alias("_rows"))
    ranges = ranges.select("_range", F.coalesce(F.sum("_rows").over(above), F.lit(0)).alias("_above"), F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    richer = F.col("_above") + F.rank().over(Window.partitionBy("_range").orderBy(F.desc("spend"))) - 1
    late = F.when(richer * 5 < F.col("_all"), "top").otherwise("regular")
    return ranged.join(ranges, "_range", "left").select("member_id", "last_purchase", "receipts", "spend", F.coalesce("_early", late).alias("segment"))


def member_retention_cohorts(receipts: DataFrame, members: DataFrame) -> DataFrame:
    """Per joining month and month since: how many of its members buy, and for how much.

    Guest cards are left out, and so are receipts from before the joining month.
    """
    joined = members.filter(F.col("joindate").isNotNull() & ~F.col("cardkind").eqNullSafe(GUEST_CARD)).select("member_id", F.trunc("joindate", "month").alias("_month"))
    sizes = joined.groupBy("_month").agg(F.count("*").alias("members"))
    since = F.months_between(F.trunc("receipt_date", "month"), F.col("_month")).cast("int").alias("months_since")
    monthly = receipts.groupBy("member_id", F.trunc("receipt_date", "month").alias("receipt_date")).agg(F.sum("amount").alias("amount"))
    active = (
        monthly.join(joined, "member_id").select("_month", since, "amount").filter("months_since >= 0")
        .groupBy("_month", "months_since").agg(F.count("*").alias("active_members"), F.sum("amount").cast(dec(28, 2)).alias("sales_amount"))
    )
    return active.join(sizes, "_month").select(
        F.date_format("_month", "yyyy-MM").alias("cohort"), "months_since", "members", "active_members",
        (F.col("active_members") / F.col("members")).alias("retention"), "sales_amount",
    )
