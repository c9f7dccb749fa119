"""Stock-out alerts raised as sales stream in.

Receipt headers and sold lines arrive as file streams in any order.  Each
micro-batch is landed and looks up what came earlier for its range of receipts:
a line counts in the batch in which the later of itself and its receipt's first
header arrives.  No rows are held in memory between batches.  Each micro-batch adds its units to a running table with
one row per item, returns counted back, and raises an alert for an item the
first time its starting stock less the units sold reaches zero or less.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstack.operators import staging
from tillstack.streaming.common import BATCH, read_raw_stream, running_before, running_now, store_running, with_earlier_rows

ALERT = (
    "starting_qty decimal(38,4), sold_qty decimal(38,4), remaining_qty decimal(38,4), "
    f"last_sale_datetime timestamp_ntz, {BATCH} bigint"
)
ITEMS = f"item_id bigint, sold_qty decimal(38,3), last_sale_datetime timestamp_ntz, alert struct<{ALERT.replace(' ', ': ').replace(',: ', ', ')}>"


def receipt_parts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Sold lines, and the time of each header in a row without an item."""
    times = staging.clean_documents(headers).select("document_id", F.col("receipt_datetime").alias("last_sale_datetime"))
    sold = staging.clean_document_lines(lines).select("document_id", "item_id", F.col("quantity").alias("sold_qty"))
    return sold.unionByName(times, allowMissingColumns=True)


def newly_sold(parts: DataFrame, batch_id: int) -> DataFrame:
    """Lines that a batch completes, with the time of their receipt; each counts once however many copies of its header come."""
    first = parts.filter("item_id IS NULL").groupBy("document_id").agg(F.min(F.struct(BATCH, "last_sale_datetime")).alias("first"))
    lines = parts.filter("item_id IS NOT NULL").drop("last_sale_datetime").join(first, "document_id")
    return lines.filter(F.greatest(BATCH, f"first.{BATCH}") == batch_id).select("item_id", "sold_qty", "first.last_sale_datetime")


def add_batch(spark: SparkSession, sold: DataFrame, batch_id: int, stock: DataFrame, output: str) -> None:
    """Add a micro-batch to the units sold per item, and alert for items that have just run out."""
    before = running_before(spark, output, ITEMS, batch_id)
    items = before.unionByName(sold, allowMissingColumns=True).groupBy("item_id").agg(
        F.sum("sold_qty").cast("decimal(38,3)").alias("sold_qty"), F.max("last_sale_datetime").alias("last_sale_datetime"),
        F.first("alert", ignorenulls=True).alias("alert"),
    )
    starting = stock.groupBy("item_id").agg(F.sum("starting_qty").alias("starting_qty"))
    remaining = F.col("starting_qty") - F.col("sold_qty")
    alert = F.struct("starting_qty", "sold_qty", remaining, "last_sale_datetime", F.lit(batch_id)).cast(before.schema["alert"].dataType)
    runs_out = F.when((F.col("starting_qty") > 0) & (remaining <= 0), alert)
    alerted = items.join(starting, "item_id", "left").select("item_id", "sold_qty", "last_sale_datetime", F.coalesce("alert", runs_out).alias("alert"))
    store_running(alerted, output, batch_id)


def process_batch(spark: SparkSession, parts: DataFrame, batch_id: int, stock: DataFrame, output: str) -> None:
    """Land a micro-batch beside the output and add the lines that it completes."""
    known = with_earlier_rows(spark, parts, batch_id, f"{output.rstrip('/')}_receipts", "document_id")
    add_batch(spark, newly_sold(known, batch_id), batch_id, stock, output)


def start_stockout_stream(
    spark: SparkSession,
    stock: DataFrame,
    headers_dir: str,
    lines_dir: str,
    output: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the alert stream over the header and line file streams.

    ``stock`` has ``item_id`` and ``starting_qty``, the stock before the first
    streamed sale.
    """
    read = functools.partial(read_raw_stream, spark, files_per_trigger=files_per_trigger)
    parts = receipt_parts(read(headers_dir, "pos_documents"), read(lines_dir, "documentlines"))
    writer = parts.writeStream.foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, stock, output))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts raised so far, one per item, with the batch that raised each."""
    return running_now(spark, output, ITEMS).filter("alert IS NOT NULL").select("item_id", "alert.*")
