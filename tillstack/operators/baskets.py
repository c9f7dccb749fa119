"""Market baskets: which items are bought together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_affinity(sales_lines: DataFrame, min_share: str | float | Decimal = "0.0005") -> DataFrame:
    """Pairs of items found together in at least ``min_share`` of all baskets, with confidence and lift.

    A basket is a receipt that is no return.  Items that are too rare for any
    pair are taken out before pairs are made, and equal baskets are then
    treated as one.  At most (mean items per basket) / ``min_share`` items can
    remain, which bounds the broadcast list of them, the longest basket and the
    number of pairs that a single basket makes.
    """
    bought = sales_lines.filter(F.col("is_return") == 0).select("document_id", "item_id").distinct()
    all_baskets = bought.select(F.count_distinct("document_id")).scalar()
    often = F.col("baskets") >= F.lit(Decimal(str(min_share))) * all_baskets
    items = bought.groupBy("item_id").agg(F.count("*").alias("baskets")).filter(often)
    kept = (
        bought.join(F.broadcast(items), "item_id").groupBy("document_id").agg(F.sort_array(F.collect_list("item_id")).alias("items"))
        .filter(F.size("items") > 1).groupBy("items").agg(F.count("*").alias("n"))
    )
    firsts = kept.select("n", "items", F.posexplode("items").alias("place", "item_a"))
    pairs = firsts.select("n", "item_a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("item_b"))
    found = pairs.groupBy("item_a", "item_b").agg(F.sum("n").alias("baskets")).filter(often)

    of = lambda side: items.select(F.col("item_id").alias(f"item_{side}"), F.col("baskets").alias(f"baskets_{side}"))
    both, a, b = (F.col(c).cast("double") for c in ("baskets", "baskets_a", "baskets_b"))
    return found.join(of("a"), "item_a").join(of("b"), "item_b").select(
        "item_a", "item_b", "baskets", "baskets_a", "baskets_b",
        (both / a).alias("confidence_ab"), (both / b).alias("confidence_ba"), (both * all_baskets.cast("double") / (a * b)).alias("lift"),
    )
