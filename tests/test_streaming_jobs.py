"""The streaming jobs on small hand-made files that arrive out of order, with a restart."""

import os

from tests.rows import sales_tables
from tillstack.operators import sales, staging
from tillstack.streaming.daily_sales import add_batch, daily_changes, read_daily_sales_output, start_daily_sales_stream
from tillstack.streaming.stockout import read_alerts, start_stockout_stream


def _rows(df, cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


def test_daily_sales_stream_handles_lines_before_headers_and_a_restart(spark, scratch_dir):
    docs, lines, pays, _ = sales_tables(spark)
    src = {name: os.path.join(scratch_dir, "source", name) for name in ("h", "l", "p")}
    args = [os.path.join(scratch_dir, x) for x in ("output", "checkpoint")]

    def run():
        start_daily_sales_stream(spark, src["h"] + "/*", src["l"] + "/*", src["p"] + "/*", *args).awaitTermination()

    # First arrival: all lines and payments, but only the headers of receipts 1 to 3.
    lines.write.parquet(src["l"] + "/0")
    pays.write.parquet(src["p"] + "/0")
    docs.filter("document_id <= 3").write.parquet(src["h"] + "/0")
    run()
    # Late headers arrive after a restart.
    docs.filter("document_id > 3 or document_id is null").write.parquet(src["h"] + "/1")
    run()
    # A header that comes twice doubles its lines, a late line of a known receipt adds no ticket.
    twice, late = docs.filter("document_id = 1"), lines.filter("document_id = 4 and item_id = 2")
    twice.write.parquet(src["h"] + "/2")
    late.write.parquet(src["l"] + "/1")
    run()
    run()  # nothing new
    docs, lines = docs.union(twice), lines.union(late)
    batch = sales.daily_sales_report(
        sales.daily_store_sales(
            sales.sales_line_items(
                staging.clean_documents(docs),
                staging.clean_document_lines(lines),
                sales.payment_context(staging.clean_payments(pays)),
            )
        )
    )
    cols = ["sale_date", "total_sales_amount", "total_units_sold", "ticket_count", "avg_ticket_amount"]
    assert _rows(read_daily_sales_output(spark, args[0]), cols) == _rows(batch, cols)


def test_stockout_stream_goes_on_after_a_batch_without_alerts(spark, scratch_dir):
    docs, lines, _, _ = sales_tables(spark)
    src = {name: os.path.join(scratch_dir, "source", name) for name in ("h", "l")}
    alerts, checkpoint = (os.path.join(scratch_dir, x) for x in ("alerts", "checkpoint"))
    stock = lines.select("item_id").distinct().selectExpr("item_id", "cast(0.001 as decimal(19,4)) as starting_qty")
    docs.filter("document_id IS NULL").write.parquet(src["h"] + "/0")
    lines.filter("document_id IS NULL").write.parquet(src["l"] + "/0")
    start_stockout_stream(spark, stock, src["h"] + "/*", src["l"] + "/*", alerts, checkpoint).awaitTermination()
    assert read_alerts(spark, alerts).count() == 0
    docs.write.parquet(src["h"] + "/1")
    lines.write.parquet(src["l"] + "/1")
    start_stockout_stream(spark, stock, src["h"] + "/*", src["l"] + "/*", alerts, checkpoint).awaitTermination()
    assert read_alerts(spark, alerts).count() > 0


def test_a_daily_sales_batch_run_again_adds_nothing(spark, scratch_dir):
    docs, lines, pays, _ = sales_tables(spark)
    changes = daily_changes(docs, lines, pays)
    add_batch(spark, changes, 0, scratch_dir)
    once = read_daily_sales_output(spark, scratch_dir).collect()
    add_batch(spark, changes, 0, scratch_dir)
    assert read_daily_sales_output(spark, scratch_dir).collect() == once != []
    for _ in range(2):
        add_batch(spark, changes, 1, scratch_dir)
        assert [r.ticket_count for r in read_daily_sales_output(spark, scratch_dir).collect()] == [2 * r.ticket_count for r in once]


def test_sales_streams_hold_no_rows_in_memory_between_batches(spark, scratch_dir):
    docs, lines, pays, _ = sales_tables(spark)
    src = {name: os.path.join(scratch_dir, "source", name) for name in ("h", "l", "p")}
    for name, df in (("h", docs), ("l", lines), ("p", pays)):
        df.write.parquet(src[name] + "/0")
    h, l, p = (src[name] + "/*" for name in ("h", "l", "p"))
    stock = lines.selectExpr("item_id", "cast(1 as decimal(19,4)) as starting_qty")
    out = lambda name: os.path.join(scratch_dir, name)
    for query in (
        start_daily_sales_stream(spark, h, l, p, out("days"), out("days_checkpoint")),
        start_stockout_stream(spark, stock, h, l, out("alerts"), out("alerts_checkpoint")),
    ):
        query.awaitTermination()
        assert query.recentProgress and all(not progress.stateOperators for progress in query.recentProgress)
