"""Matching of sold lines with the catalogue by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(text: Column) -> Column:
    """Lower-case text with single spaces and none at its ends; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(text), "[ \\t\\r\\n]+", " ")), F.lit(""))


def recover_line_items(documentlines: DataFrame, pos_items: DataFrame) -> DataFrame:
    """Sold lines without a known item id, each with the catalogue item of the same name.

    Names match whatever their case and white space.  ``matches`` counts the
    catalogue rows with the line's name; only a single one is taken for the
    line's item, so an ambiguous name is never guessed.
    """
    known = pos_items.select("item_id").filter(F.col("item_id").isNotNull()).distinct()
    # lines without a name match nothing; a number of their own spreads them over the tasks of the join
    name = plain_name(F.col("details"))
    alone = F.when(name.isNull(), F.pmod(F.xxhash64("document_id", "item_id", "itemsqty"), F.lit(1024)))
    lost = documentlines.join(known, "item_id", "left_anti").select(*documentlines.columns, name.alias("_line"), alone.alias("_alone"))
    names = (
        pos_items.select("item_id", plain_name(F.col("itemdesc")).alias("_name")).filter(F.col("_name").isNotNull())
        .groupBy("_name").agg(F.count("*").alias("_rows"), F.max("item_id").alias("_item"), F.lit(None).cast("bigint").alias("_none"))
    )
    same = (F.col("_name") == F.col("_line")) & F.col("_none").eqNullSafe(F.col("_alone"))
    return lost.join(names, same, "left").select(
        *documentlines.columns, F.coalesce("_rows", F.lit(0).cast("bigint")).alias("matches"),
        F.when(F.col("_rows") == 1, F.col("_item")).alias("recovered_item_id"),
    )
