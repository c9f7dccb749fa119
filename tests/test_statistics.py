"""Approximate statistics against exact values, the forecast against its baseline,
and the split running maximums against a brute-force order."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import duck
from tests.rows import day
from tillstack.operators import approx, forecast, workforce
from tillstack.plans import jobs
from tillstack.plans import expected_sql as ref
from tillstack.plans.models import Models

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_counts_within_three_percent(spark, folder):
    loc = os.path.join(data_root(), folder)
    sli = Models(spark, loc).sales_line_items.filter(F.col("receipt_date").isNotNull())
    exact = sli.groupBy(F.col("receipt_date").alias("sale_date")).agg(
        F.count_distinct("document_id").alias("t"), F.count_distinct("item_id").alias("i")
    )
    j = approx.approx_daily_tickets(sli).join(exact, "sale_date", "full_outer")
    bad = j.filter(
        F.col("t").isNull() | F.col("approx_tickets").isNull()
        | (F.abs(F.col("approx_tickets") - F.col("t")) > 0.03 * F.col("t"))
        | (F.abs(F.col("approx_items") - F.col("i")) > 0.03 * F.col("i"))
    )
    assert bad.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_ticket_quantiles_within_two_percent_of_exact(spark, folder):
    loc = os.path.join(data_root(), folder)
    got = {r.month: r for r in jobs.ticket_size_quantiles(spark, loc).collect()}
    exact = duck(loc).sql("WITH " + ref.STAGED_CTES + """
        , r AS (SELECT document_id, strftime(receipt_date, '%Y-%m') AS month, sum(line_total_inc_vat) AS v
                FROM sales_line_items WHERE receipt_date IS NOT NULL GROUP BY 1, 2)
        SELECT month, count(*) AS n, CAST(quantile_disc(v, 0.5) AS DOUBLE) AS p50, CAST(quantile_disc(v, 0.9) AS DOUBLE) AS p90
        FROM r GROUP BY month""").fetchall()
    assert len(exact) == len(got)
    for month, n, p50, p90 in exact:
        g = got[month]
        assert g.receipts == n
        assert abs(g.p50_ticket - p50) <= 0.02 * abs(p50)
        assert abs(g.p90_ticket - p90) <= 0.02 * abs(p90)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_week_and_uses_only_earlier_sales(spark, folder):
    loc = os.path.join(data_root(), folder)
    dps = Models(spark, loc).daily_product_sales
    last = dps.agg(F.max("sale_date")).first()[0]
    cut = last - dt.timedelta(days=28)
    fc = forecast.demand_forecast(dps, cut)
    assert fc.filter(F.col("forecast_qty") < 0).count() == 0
    assert fc.agg(F.min("forecast_date"), F.max("forecast_date")).first() == (cut + dt.timedelta(days=1), last)
    # The forecast must not change when sales after the cutoff change.
    assert fc.exceptAll(forecast.demand_forecast(dps.filter(F.col("sale_date") < F.lit(cut)), cut)).count() == 0
    actual = dps.groupBy("item_id", F.col("sale_date").alias("forecast_date")).agg(
        F.sum(F.col("sold_qty").cast("double")).alias("actual")
    )
    naive = (
        dps.filter((F.col("sale_date") < F.lit(cut)) & (F.col("sale_date") >= F.lit(cut - dt.timedelta(days=7))))
        .groupBy("item_id", F.weekday("sale_date").alias("wd"))
        .agg(F.sum(F.col("sold_qty").cast("double")).alias("naive"))
    )
    scored = (
        fc.withColumn("wd", F.weekday("forecast_date"))
        .join(actual, ["item_id", "forecast_date"], "left")
        .join(naive, ["item_id", "wd"], "left")
        .agg(
            F.sum(F.abs(F.col("forecast_qty") - F.coalesce("actual", F.lit(0.0)))).alias("ours"),
            F.sum(F.abs(F.coalesce("naive", F.lit(0.0)) - F.coalesce("actual", F.lit(0.0)))).alias("base"),
        )
        .first()
    )
    assert scored.ours <= scored.base


def _brute_overlaps(rows):
    out = {}
    by_emp = {}
    for r in rows:
        by_emp.setdefault(r[0], []).append(r)
    for emp, shifts in by_emp.items():
        shifts.sort(key=lambda r: (r[2], r[1]))
        latest = None
        for r in shifts:
            if latest is not None and r[2] < latest:
                out[(emp, r[1])] = (latest, int((latest - r[2]).total_seconds() // 60))
            latest = r[3] if latest is None else max(latest, r[3])
    return out


def test_shift_overlaps_match_brute_force_for_an_imported_roster(spark):
    # A made-up roster with overlaps inside a day, across midnight and across several days.
    rows = [
        (1, 1, day("2024-01-01 08:00"), day("2024-01-01 12:00")),
        (1, 2, day("2024-01-01 11:00"), day("2024-01-01 13:00")),
        (1, 3, day("2024-01-01 12:30"), day("2024-01-01 12:45")),
        (1, 4, day("2024-01-01 22:00"), day("2024-01-03 06:00")),
        (1, 5, day("2024-01-02 09:00"), day("2024-01-02 10:00")),
        (1, 6, day("2024-01-03 06:00"), day("2024-01-03 07:00")),
        (1, 7, day("2024-01-03 05:59:30"), day("2024-01-03 06:30")),
        (2, 8, day("2024-01-01 08:00"), day("2024-01-01 09:00")),
        (2, 9, day("2024-01-01 08:00"), day("2024-01-01 08:30")),
    ]
    shifts = spark.createDataFrame(rows, "employee_id long, start_sequence long, shift_start_ts timestamp_ntz, shift_end_ts timestamp_ntz")
    got = {(r.employee_id, r.start_sequence): (r.overlapping_end, r.overlap_minutes) for r in workforce.shift_overlaps(shifts).collect()}
    assert got == _brute_overlaps(rows)
    assert workforce.shift_overlaps(shifts, zone="Asia/Jerusalem").count() == len(got)


def test_paired_shifts_never_overlap(spark, sf001):
    assert jobs.shift_overlaps(spark, sf001).count() == 0
