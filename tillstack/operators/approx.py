"""Approximate statistics: distinct counts and quantiles with bounded error.

Both use Spark's mergeable sketches, so each task builds partial sketches
and only the sketches are shuffled.  Distinct counts use the Apache
DataSketches HLL sketch (``hll_sketch_agg``): it keeps exact hash coupons
while a group is small and switches to HyperLogLog registers only when it
grows, so small days are counted exactly and large days within a fraction
of a percent.  Quantiles use the Greenwald-Khanna summary behind
``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: 2^16 registers, relative standard error
# about 0.4% on large groups, so a 3% bound is more than seven standard errors.
HLL_LG_K = 16
# Quantile summary accuracy: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 50000


def approx_distinct(column: str, lg_k: int = HLL_LG_K):
    """Aggregate: estimated number of distinct non-null values of ``column``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_daily_tickets(sales_lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct receipts and distinct items per business day."""
    return (
        sales_lines.filter(F.col("receipt_date").isNotNull())
        .groupBy(F.col("receipt_date").alias("sale_date"))
        .agg(
            approx_distinct("document_id", lg_k).alias("approx_tickets"),
            approx_distinct("item_id", lg_k).alias("approx_items"),
        )
    )


def receipt_values(sales_lines: DataFrame) -> DataFrame:
    """One row per receipt with a business date: its month and the sum of its lines."""
    return (
        sales_lines.filter(F.col("receipt_date").isNotNull())
        .groupBy("document_id", F.date_format("receipt_date", "yyyy-MM").alias("month"))
        .agg(F.sum("line_total_inc_vat").alias("value"))
    )


def ticket_size_quantiles(sales_lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact receipt count and approximate median and 90th percentile of receipt value per month."""
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], accuracy)
    return (
        receipt_values(sales_lines)
        .groupBy("month")
        .agg(F.count("*").alias("receipts"), q.alias("_q"))
        .select("month", "receipts", F.col("_q")[0].alias("p50_ticket"), F.col("_q")[1].alias("p90_ticket"))
    )
