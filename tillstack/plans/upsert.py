"""Merge newly loaded receipts into a stored sales fact instead of rebuilding it.

The stored fact is a Parquet table partitioned by business month, next to a
one-row table holding the high-water mark: the largest header ``s__sequence``
already merged.  A merge

1. finds the receipts with a header row above the mark (new receipts and
   receipts loaded again),
2. builds the fact rows of these receipts alone,
3. finds the months they touch: those of the new rows, and those in which the
   stored fact holds rows of the same receipts, so a receipt loaded again with
   another date moves,
4. rewrites these months without the receipts' old rows and with the new ones,
5. advances the mark.

Other months keep their files.  Within a month, files are sorted by receipt,
and both the stored fact and the raw lines and payments are read through the
range of receipt ids in the batch, which Parquet's statistics turn into few
row groups when ids grow with time.  Merging the same input twice finds
nothing above the mark and changes nothing; a merge stopped before the mark
moved is redone whole.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstack.operators import sales, staging
from tillstack.sources.tables import RawTables

MONTH = "sale_month"
MARK_SCHEMA = T.StructType([T.StructField("high_water_mark", T.LongType())])


def mark_path(fact_path: str) -> str:
    return f"{fact_path.rstrip('/')}_mark"


def _fact_rows(headers: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    paid = sales.payment_context(staging.clean_payments(payments))
    return sales.sales_fact(sales.sales_line_items(staging.clean_documents(headers), staging.clean_document_lines(lines), paid))


def sales_fact_from(raw: RawTables, headers: DataFrame | None = None) -> DataFrame:
    """Sales fact over the raw tables, optionally with a subset of the header rows."""
    return _fact_rows(headers if headers is not None else raw.pos_documents, raw.documentlines, raw.receiptlines)


def _write(fact: DataFrame, fact_path: str, mode: str) -> None:
    """Replace the fact, or with mode ``dynamic`` only the months that ``fact`` has.

    Rows travel without their hashed keys, which take more room than all other
    columns and follow from them.
    """
    key = sales.sales_key(*map(F.col, ("document_id", "item_id", "receipt_date", "source_sequence", "net_sales_amount")))
    (
        fact.drop("sales_key")
        .withColumn(MONTH, F.trunc("receipt_date", "month"))
        .hint("rebalance", MONTH)
        .sortWithinPartitions(MONTH, "document_id")
        .withColumn("sales_key", key)
        .select(*sales.SALES_FACT_COLUMNS, MONTH)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .option("compression", "zstd")
        .partitionBy(MONTH)
        .parquet(fact_path)
    )


def _write_mark(spark: SparkSession, fact_path: str, mark: int | None) -> None:
    spark.createDataFrame([(mark,)], MARK_SCHEMA).write.mode("overwrite").parquet(mark_path(fact_path))


def store_sales_fact(spark: SparkSession, fact: DataFrame, fact_path: str, high_water_mark: int | None) -> None:
    """Write a full sales fact and its mark, replacing any stored copy."""
    _write(fact, fact_path, "static")
    _write_mark(spark, fact_path, high_water_mark)


def read_sales_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The stored fact with the sales-fact columns, month column dropped."""
    return spark.read.parquet(fact_path).select(*sales.SALES_FACT_COLUMNS)


def _is_among(months: set[_dt.date | None]) -> Column:
    return F.coalesce(F.col(MONTH).isin([m for m in months if m]), F.lit(None in months))


def merge_sales_fact(spark: SparkSession, raw: RawTables, fact_path: str) -> int:
    """Merge receipts loaded since the stored mark; returns how many receipts were merged."""
    mark = spark.read.parquet(mark_path(fact_path)).first()["high_water_mark"]
    above = raw.pos_documents if mark is None else raw.pos_documents.filter(F.col("s__sequence") > mark)
    batch = above.agg(
        F.max("s__sequence").alias("mark"), F.min("document_id").alias("first"), F.max("document_id").alias("last"),
        F.count_distinct("document_id").alias("receipts"),
    ).first()
    if not batch.receipts:
        return 0
    ids = above.select("document_id").distinct()

    def touched(rows: DataFrame, key: str = "document_id", how: str = "left_semi") -> DataFrame:
        return rows.filter(F.col(key).between(batch.first, batch.last)).join(ids.withColumnRenamed("document_id", key), key, how)

    month = F.trunc("receipt_date", "month").alias(MONTH)
    fresh = _fact_rows(touched(raw.pos_documents), touched(raw.documentlines), touched(raw.receiptlines, "receipt_id")).persist()
    stored = spark.read.parquet(fact_path)
    new, old = ({r[0] for r in rows.distinct().collect()} for rows in (fresh.select(month), touched(stored).select(MONTH)))
    kept = stored.filter(_is_among(new | old)).join(ids, "document_id", "left_anti")
    # a month that only loses rows may have none left, and so no part in the write
    emptied = old - new and old - new - {r[0] for r in kept.filter(_is_among(old - new)).select(MONTH).distinct().collect()}
    _write(kept.select(*sales.SALES_FACT_COLUMNS).unionByName(fresh), fact_path, "dynamic")
    for gone in emptied:
        fresh.limit(0).write.mode("overwrite").parquet(f"{fact_path.rstrip('/')}/{MONTH}={gone or '__HIVE_DEFAULT_PARTITION__'}")
    fresh.unpersist()
    _write_mark(spark, fact_path, batch.mark)
    return batch.receipts
