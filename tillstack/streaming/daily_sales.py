"""Daily sales report kept current while headers, lines and payments stream in.

The three raw tables arrive as append-only file streams, in any order and up
to weeks late.  Each micro-batch is summed up per receipt and landed.  It then
looks up what came earlier for its range of receipts and finds by how much
their days change: a line counts once its header and a valid payment are there.
No rows are held in memory between batches.

Each micro-batch adds its sums to the day rows, a small running table.  Run
again after a stop, it finds the same rows to add to, so nothing is counted
twice, and the checkpoint makes sure that nothing is lost.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstack.operators import sales, staging
from tillstack.streaming.common import BATCH, read_raw_stream, running_before, running_now, store_running, with_earlier_rows

DAYS = "sale_date date, total_sales_amount decimal(28,2), total_units_sold decimal(28,3), ticket_count bigint"
SUMS = ("total_sales_amount", "total_units_sold", "ticket_count")


def receipt_parts(headers: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """What each raw row adds to its receipt; works on streams and on tables."""
    headers = staging.clean_documents(headers).select("document_id", F.col("receipt_date").alias("sale_date"), F.lit(1).cast("bigint").alias("headers"))
    lines = staging.clean_document_lines(lines).select(
        "document_id", F.col("line_total_inc_vat").cast("decimal(28,2)").alias("amount"), F.col("quantity").cast("decimal(28,3)").alias("units"),
        F.lit(1).cast("bigint").alias("lines"),
    )
    paid = sales.valid_payments(staging.clean_payments(payments)).select("document_id", F.lit(1).cast("bigint").alias("payments"))
    return headers.unionByName(lines, allowMissingColumns=True).unionByName(paid, allowMissingColumns=True)


def summed_parts(parts: DataFrame) -> DataFrame:
    """The parts of each receipt in few rows: one for its lines and payments, and one for each day of its headers."""
    kept = {c: parts.schema[c].dataType for c in ("headers", "amount", "units", "lines", "payments")}
    sums = (F.sum(c).cast(kind).alias(c) for c, kind in kept.items())
    return parts.groupBy("document_id", "sale_date", F.col("headers").isNotNull().alias("is_header")).agg(*sums).drop("is_header")


def changes_since(parts: DataFrame, early: Column) -> DataFrame:
    """By how much the days of each receipt change through the parts that are not ``early``."""
    totals = lambda *columns: [F.sum(F.when(when, F.col(c))).alias(f"{c}_{at}") for c in columns for at, when in (("now", F.lit(True)), ("early", early))]
    receipts = parts.filter("headers IS NULL").groupBy("document_id").agg(*totals("amount", "units", "lines", "payments"))
    days = parts.filter("headers IS NOT NULL").groupBy("document_id", "sale_date").agg(*totals("headers"))
    counts = lambda at: F.coalesce((F.col(f"headers_{at}") > 0) & (F.col(f"lines_{at}") > 0) & (F.col(f"payments_{at}") > 0), F.lit(False))
    times = lambda c, at: F.col(f"{c}_{at}") * F.col(f"headers_{at}").cast("decimal(9,0)")
    change = lambda c: times(c, "now") - F.when(counts("early"), F.coalesce(times(c, "early"), F.lit(0))).otherwise(0)
    ticket = F.when(counts("early"), 0).otherwise(1).cast("bigint")
    return days.join(receipts, "document_id").filter(counts("now")).select(
        "sale_date", change("amount").cast("decimal(28,2)").alias("total_sales_amount"), change("units").cast("decimal(28,3)").alias("total_units_sold"),
        ticket.alias("ticket_count"),
    )


def daily_changes(headers: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """What the complete receipts of some tables add to their days."""
    return changes_since(receipt_parts(headers, lines, payments), F.lit(False))


def add_batch(spark: SparkSession, changes: DataFrame, batch_id: int, output: str) -> None:
    """Add a micro-batch to the day rows of the batch before it."""
    before = running_before(spark, output, DAYS, batch_id)
    days = before.unionByName(changes).groupBy("sale_date").agg(*(F.sum(c).cast(before.schema[c].dataType).alias(c) for c in SUMS))
    store_running(days, output, batch_id)


def process_batch(spark: SparkSession, parts: DataFrame, batch_id: int, output: str) -> None:
    """Land a micro-batch beside the output and add what it changes to the day rows."""
    known = with_earlier_rows(spark, summed_parts(parts), batch_id, f"{output.rstrip('/')}_receipts", "document_id")
    add_batch(spark, changes_since(known, F.col(BATCH) < batch_id), batch_id, output)


def start_daily_sales_stream(
    spark: SparkSession,
    headers_dir: str,
    lines_dir: str,
    payments_dir: str,
    output: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once all present files are processed."""
    read = functools.partial(read_raw_stream, spark, files_per_trigger=files_per_trigger)
    parts = receipt_parts(read(headers_dir, "pos_documents"), read(lines_dir, "documentlines"), read(payments_dir, "receiptlines"))
    writer = parts.writeStream.foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, output))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_sales_output(spark: SparkSession, output: str) -> DataFrame:
    """The streamed report as of the latest batch, columns in report order."""
    return sales.daily_sales_report(running_now(spark, output, DAYS))
