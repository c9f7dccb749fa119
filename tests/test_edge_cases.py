"""Hand-worked cases for the rules that are easy to get wrong."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.rows import day, punches, raw, sales_tables
from tillstack.operators import calendar, inventory, sales, staging, workforce


def _staged(spark):
    docs, lines, pays, cards = sales_tables(spark)
    d = staging.clean_documents(docs)
    ln = staging.clean_document_lines(lines)
    ctx = sales.payment_context(staging.clean_payments(pays))
    return d, ln, ctx, docs, lines, pays, cards


def test_receipt_printed_after_midnight_keeps_its_business_day(spark):
    d, *_ = _staged(spark)
    rows = {r.document_id: r for r in d.collect()}
    assert rows[2].receipt_datetime == dt.datetime(2024, 1, 6, 1, 0, 0)
    assert rows[2].receipt_time == "01:00:00"
    assert rows[2].receipt_date == dt.date(2024, 1, 5)
    assert rows[4].receipt_datetime is None and rows[4].receipt_time is None
    assert None not in rows


def test_payment_summary_takes_each_aggregate_independently(spark):
    _, _, ctx, *_ = _staged(spark)
    rows = {r.document_id: r for r in ctx.collect()}
    assert (rows[1].payment_type, rows[1].is_credit, rows[1].credit_card_type) == (1, 1, 4)
    assert 3 not in rows
    assert rows[4].payment_type == 3


def test_sales_lines_need_header_and_valid_payment(spark):
    d, ln, ctx, *_ = _staged(spark)
    sli = sales.sales_line_items(d, ln, ctx)
    got = sorted((r.document_id, r.item_id, r.is_return) for r in sli.collect())
    assert got == [(1, 2, 0), (1, 2, 0), (1, 3, 0), (2, 3, 1), (4, 2, 0)]


def test_daily_aggregates(spark):
    d, ln, ctx, *_ = _staged(spark)
    sli = sales.sales_line_items(d, ln, ctx)
    dps = {(r.sale_date, r.item_id): (r.sold_qty, r.net_sales_amount, r.return_qty, r.tickets_count)
           for r in sales.daily_product_sales(sli).collect()}
    assert dps[(dt.date(2024, 1, 5), 2)] == (D("2.000"), D("21.00"), D("0.000"), 1)
    assert dps[(dt.date(2024, 1, 5), 3)] == (D("1.000"), D("-1.00"), D("-1.000"), 2)
    assert dps[(dt.date(2024, 1, 6), 2)] == (D("1.000"), D("8.00"), D("0.000"), 1)
    rep = {r.sale_date: r for r in sales.daily_sales_report(sales.daily_store_sales(sli)).collect()}
    r5 = rep[dt.date(2024, 1, 5)]
    assert (r5.total_sales_amount, r5.total_units_sold, r5.ticket_count, r5.avg_ticket_amount) == (D("20.00"), D("3.000"), 2, 10.0)
    r6 = rep[dt.date(2024, 1, 6)]
    assert (r6.total_sales_amount, r6.ticket_count, r6.avg_ticket_amount) == (D("8.00"), 1, 8.0)


def test_twin_lines_share_the_sales_key(spark):
    d, ln, ctx, *_ = _staged(spark)
    fact = sales.sales_fact(sales.sales_line_items(d, ln, ctx))
    keys = [r.sales_key for r in fact.filter((F.col("document_id") == 1) & (F.col("item_id") == 2)).collect()]
    assert keys == ["33aac9ed169bbe25fd524ca41f2fa27e"] * 2


def test_legacy_view_repeats_lines_per_payment_and_does_not_wrap_the_clock(spark):
    *_, docs, lines, pays, cards = _staged(spark)
    view = sales.sales_by_payment(docs, lines, pays, cards).collect()
    assert len(view) == 7
    r2 = [r for r in view if r.document_id == 2][0]
    assert r2.sale_time == "25:00" and r2.receiptdatetime == "2024-01-05 25:00"
    assert {r.carddesc for r in view if r.document_id == 1} == {None, "Isracard"}


def test_quarantine_gives_the_first_reason_and_covers_every_other_line(spark):
    d, ln, ctx, docs, lines, pays, cards = _staged(spark)
    q = sales.sales_line_quarantine(lines, d, ctx)
    reasons = sorted((r.document_id if r.document_id is not None else -1, r.reason) for r in q.collect())
    assert reasons == [(-1, "null_document"), (3, "no_valid_payment"), (4, "null_item"), (5, "no_valid_payment"), (99, "no_header")]
    assert q.count() + sales.sales_line_items(d, ln, ctx).count() == lines.count()


def test_vat_is_rounded_once(spark):
    items = raw(spark, "pos_items", [(7, "Tea", 1, D("1.25"), D("2.00")), (8, None, None, None, D("3.00"))])
    rows = {r.item_id: r for r in staging.clean_items(items).collect()}
    assert (rows[7].cost_per_unit_inc_vat, rows[7].profit_per_unit_inc_vat) == (D("1.48"), D("0.53"))
    assert rows[8].cost_per_unit_inc_vat is None and rows[8].profit_per_unit_inc_vat is None


def test_inventory_keeps_one_card_and_unknown_items(spark):
    inv = raw(spark, "inventory", [
        (7, 11, 3, D("5"), D("4"), None),
        (7, 12, 3, D("5"), D("4"), D("4")),
        (7, 11, 4, D("5"), D("4"), D("4")),
        (500, 11, 3, D("1"), D("1"), D("1")),
        (None, 11, 3, D("1"), D("1"), D("1")),
    ])
    items = staging.clean_items(raw(spark, "pos_items", [(7, "Tea", 1, D("1.25"), D("2.00"))]))
    types = staging.clean_item_types(raw(spark, "itemtypes", [(1, "Drinks"), (1, "Beverages"), (None, "x")]))
    rows = staging.enrich_inventory(inv, items, types).collect()
    assert sorted((r.item_id, r.product_category_name) for r in rows) == [(7, "Beverages"), (7, "Drinks"), (500, None)]
    stock = {r.item_id: r for r in inventory.current_stock(inv).collect()}
    assert stock[7].current_inventory_qty == D("4.000") and stock[7].counted_inventory_qty is None
    assert stock[7].inventory_gap_qty is None


def test_attendance_time_comes_from_seconds_but_timestamp_from_the_whole_date(spark):
    punches_raw = raw(spark, "employeesattendance", [
        (1, day("2024-01-05 01:00:00"), 3600, 1, 1, 0, 0, 0, 1),
        (2, day("2024-01-05"), 100, 2, 1, 0, 0, 0, 2),
        (None, day("2024-01-05"), 100, 2, 1, 0, 0, 0, 3),
    ])
    staff = staging.clean_employees(raw(spark, "employees", [(1, "Ann"), (1, "Anne")]))
    rows = staging.clean_attendance(punches_raw, staff).collect()
    one = [r for r in rows if r.employee_id == 1]
    assert len(one) == 2
    assert one[0].attendance_datetime == dt.datetime(2024, 1, 5, 2, 0, 0) and one[0].attendance_time == "01:00:00"
    assert [r.employee_name for r in rows if r.employee_id == 2] == [None]


def test_shift_pairing_rules(spark):
    shifts = {r.employee_id: r for r in workforce.work_shifts(punches(spark)).collect()}
    assert set(shifts) == {1, 2, 3, 4, 6}
    assert (shifts[1].shift_duration_minutes, shifts[1].shift_duration_hhmm, shifts[1].shift_duration_hours) == (510, "08:30", D("8.52"))
    assert (shifts[2].shift_duration_minutes, shifts[2].is_cross_midnight, shifts[2].is_manual_correction) == (480, 1, 1)
    assert (shifts[3].shift_start_time, shifts[3].shift_end_time, shifts[3].start_sequence) == ("09:00", "12:00", 6)
    assert (shifts[4].shift_duration_minutes, shifts[4].shift_duration_hhmm) == (7380, "123:00")
    assert shifts[6].shift_duration_minutes == 0


def test_unpaired_punches_are_the_rest(spark):
    p = punches(spark)
    unpaired = workforce.unpaired_punches(p, workforce.work_shifts(p))
    assert sorted((r.sourcesequence, r.issue) for r in unpaired.collect()) == [
        (5, "in_without_out"), (9, "out_without_in"), (12, "in_without_out"),
    ]


def test_calendar_weeks_and_iso_weeks(spark):
    src = raw(spark, "pos_documents", [(1, day("2020-12-30"), 1, 1, D("1"), 1)])
    sun = {r.date_actual: r for r in calendar.date_dimension(src, end_date="2025-01-02").collect()}
    mon = {r.date_actual: r for r in calendar.date_dimension(src, week_start="Monday", end_date="2025-01-02").collect()}
    d = dt.date
    cases = [
        (d(2021, 1, 3), 0, False, "2020-53", (d(2021, 1, 3), d(2021, 1, 9)), (d(2020, 12, 28), d(2021, 1, 3))),
        (d(2024, 1, 5), 5, True, "2024-01", (d(2023, 12, 31), d(2024, 1, 6)), (d(2024, 1, 1), d(2024, 1, 7))),
        (d(2024, 12, 30), 1, False, "2025-01", (d(2024, 12, 29), d(2025, 1, 4)), (d(2024, 12, 30), d(2025, 1, 5))),
    ]
    for date, dow, weekend, yw, sunday, monday in cases:
        r = sun[date]
        assert (r.day_of_week_number, r.is_weekend, r.year_week) == (dow, weekend, yw)
        assert (r.week_start_date, r.week_end_date) == sunday
        assert (mon[date].week_start_date, mon[date].week_end_date) == monday
    assert sun[d(2024, 1, 5)].day_name == "Friday" and sun[d(2024, 1, 5)].month_name == "January"
    assert len(sun) == (d(2025, 1, 2) - d(2020, 12, 30)).days + 1


def test_calendar_start_after_end_and_empty_source(spark):
    src = raw(spark, "pos_documents", [(1, day("2030-01-01"), 1, 1, D("1"), 1)])
    assert calendar.date_dimension(src, end_date="2024-12-31").count() == 1
    empty = raw(spark, "pos_documents", [(1, None, 1, 1, D("1"), 1)])
    assert calendar.date_dimension(empty, end_date="2024-12-31").count() == 0


def test_stock_status_compares_exact_ratios(spark):
    velocity = spark.createDataFrame(
        [
            (1, D("0.000"), D("5.000")),
            (2, D("10.000"), D("0.000")),
            (3, D("7.000"), D("30.000")),
            (4, D("7.000"), D("29.999")),
            (5, D("90.000"), D("30.000")),
            (6, D("90.001"), D("30.000")),
        ],
        "item_id long, current_inventory_qty decimal(28,3), sold_qty_30d decimal(28,3)",
    ).withColumn("days_of_cover_30d", F.lit(None).cast("double"))
    got = {r.item_id: r.stock_status for r in inventory.stock_health(velocity).collect()}
    assert got == {1: "out_of_stock", 2: "dead_stock", 3: "healthy", 4: "healthy", 5: "healthy", 6: "overstock"}
    risky = spark.createDataFrame([(7, D("6.999"), D("30.000"))], "item_id long, current_inventory_qty decimal(28,3), sold_qty_30d decimal(28,3)")
    risky = risky.withColumn("days_of_cover_30d", F.lit(None).cast("double"))
    assert inventory.stock_health(risky).first().stock_status == "stockout_risk"


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    from tillstack.plans import jobs

    def snapshot():
        out = {}
        for name in ("clean_documents", "work_shifts", "hourly_staffing", "clean_attendance"):
            df = getattr(jobs, name)(spark, sf0001).drop("loaded_at", "source_relation")
            out[name] = sorted(tuple(str(v) for v in r) for r in df.collect())
        return out

    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
