"""Round trips of the writing jobs: what is written reads back unchanged."""

import os

from pyspark import TaskContext
from pyspark.sql import functions as F

from tillstack.plans import jobs, warehouse
from tillstack.plans.models import Models
from tillstack.sources.sinks import export_csv, read_csv, write_table
from tillstack.sources.tables import RAW_TABLES, normalize_names, table_path


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_copies_every_table_and_reports_failures(spark, sf0001, scratch_dir):
    target = os.path.join(scratch_dir, "raw")
    report = {r.table_name: r for r in warehouse.ingest_pos_tables(spark, sf0001, target, skip=["employees"]).collect()}
    assert set(report) == set(RAW_TABLES) - {"employees"}
    for t in report:
        assert report[t].status == "loaded" and report[t].error is None
        assert _same(spark.read.parquet(table_path(target, t)), spark.read.parquet(table_path(sf0001, t)))
    bad = warehouse.ingest_pos_tables(spark, os.path.join(scratch_dir, "missing"), os.path.join(scratch_dir, "x"))
    assert {r.status for r in bad.collect()} == {"failed"}


def test_colliding_column_names_fail(spark):
    df = spark.createDataFrame([(1, 2)], "ID long, id long")
    try:
        normalize_names(df)
    except ValueError:
        return
    raise AssertionError("expected a collision")


def test_replicate_copies_every_table_found(spark, sf0001, scratch_dir):
    src, dst = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    warehouse.ingest_pos_tables(spark, sf0001, src).collect()
    report = warehouse.replicate_tables(spark, src, dst).collect()
    assert sorted(r.table_name for r in report) == sorted(RAW_TABLES)
    assert all(r.status == "loaded" for r in report)


def test_replicate_keeps_names_that_differ_in_case_apart(spark, scratch_dir):
    src, dst = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    spark.range(3).write.parquet(table_path(src, "Orders"))
    spark.range(5).write.parquet(table_path(src, "orders"))
    warehouse.replicate_tables(spark, src, dst).collect()
    assert {t: spark.read.parquet(table_path(dst, t)).count() for t in ("Orders", "orders")} == {"Orders": 3, "orders": 5}


def test_build_writes_each_model_and_rerun_is_the_same(spark, sf0001, scratch_dir):
    target = os.path.join(scratch_dir, "models")
    first = {r.model_name: r.row_count for r in warehouse.build_warehouse(spark, sf0001, target, "2024-12-31").collect()}
    assert len(first) == 15
    assert first["daily_sales_report"] == jobs.daily_sales_report(spark, sf0001).count()
    assert first["sales_line_items"] == jobs.sales_line_items(spark, sf0001).count()
    stored = spark.read.parquet(os.path.join(target, "daily_sales_report"))
    assert _same(stored, jobs.daily_sales_report(spark, sf0001))
    again = {r.model_name: r.row_count for r in warehouse.build_warehouse(spark, sf0001, target, "2024-12-31").collect()}
    assert again == first


def test_csv_export_reads_back_as_the_report(spark, sf0001, scratch_dir):
    report = jobs.daily_sales_report(spark, sf0001)
    n = export_csv(report, scratch_dir, "daily.csv")
    assert n == report.count()
    assert export_csv(report, scratch_dir, "daily.csv") == n
    back = read_csv(spark, os.path.join(scratch_dir, "daily.csv"))
    assert back.columns == report.columns
    text = report.select([F.col(c).cast("string").alias(c) for c in report.columns])
    assert _same(back, text)
    assert sorted(os.listdir(scratch_dir)) == ["daily.csv"] or all(not f.startswith("_export_") for f in os.listdir(scratch_dir))


def test_text_with_commas_quotes_and_newlines_survives_export(spark, scratch_dir):
    # Made-up names that need quoting.
    df = spark.createDataFrame([(1, 'a, "b"'), (2, "line\nbreak"), (3, None)], "id int, name string")
    assert export_csv(df, scratch_dir, "names.csv") == 3
    back = {r.id: r.name for r in read_csv(spark, os.path.join(scratch_dir, "names.csv")).collect()}
    assert back == {"1": 'a, "b"', "2": "line\nbreak", "3": None}


def test_snapshot_rerun_replaces_only_its_date(spark, sf0001, scratch_dir):
    hist = os.path.join(scratch_dir, "history")
    warehouse.inventory_snapshot(spark, sf0001, snapshot_date="2024-12-30", history_path=hist)
    warehouse.inventory_snapshot(spark, sf0001, snapshot_date="2024-12-31", history_path=hist)
    warehouse.inventory_snapshot(spark, sf0001, snapshot_date="2024-12-31", history_path=hist)
    stored = spark.read.parquet(hist)
    per_day = {str(r.snapshot_date): r["count"] for r in stored.groupBy("snapshot_date").count().collect()}
    n = Models(spark, sf0001).current_stock.count()
    assert per_day == {"2024-12-30": n, "2024-12-31": n}


def test_nightly_run_restarted_ends_like_one_clean_run(spark, sf0001, scratch_dir):
    target = os.path.join(scratch_dir, "nightly")
    first = sorted(tuple(r) for r in warehouse.nightly_run(spark, sf0001, target, "2024-12-31").collect())
    again = sorted(tuple(r) for r in warehouse.nightly_run(spark, sf0001, target, "2024-12-31").collect())
    assert first == again
    stages = {r[0] for r in first}
    assert stages == {"ingest", "build", "test", "export"}
    assert len([r for r in first if r[0] == "test"]) == 16


def test_nightly_run_fails_what_needs_a_failed_table_and_builds_the_rest(spark, sf0001, scratch_dir):
    source, target = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "nightly")
    warehouse.ingest_pos_tables(spark, sf0001, source, skip=["receiptlines"]).collect()
    warehouse.nightly_run(spark, sf0001, target, "2024-12-31").collect()
    second = warehouse.nightly_run(spark, source, target, "2024-12-31").collect()
    failed = {r.object_name for r in second if r.status == "failed" or (r.status == "fail" and r.row_count is None)}
    assert failed == {
        "receiptlines", "clean_payments", "sales_line_items", "daily_product_sales", "daily_store_sales", "sales_fact", "daily_sales_report",
        "receiptlines.receipt_id.not_null", "receiptlines.receipt_id.relationships",
        "daily_sales_summary.csv", "product_performance.csv", "calendar_business_insights.csv",
    }
    assert len(second) == 10 + 15 + 16 + 4


def test_nightly_exports_from_stored_models_equal_exports_from_raw_tables(spark, sf0001, scratch_dir):
    nightly = os.path.join(scratch_dir, "nightly")
    direct = os.path.join(scratch_dir, "direct")
    warehouse.nightly_run(spark, sf0001, nightly, "2024-12-31").collect()
    warehouse.csv_exports(spark, sf0001, direct, "2024-12-31").collect()
    for name in warehouse.EXPORT_FILES:
        a = read_csv(spark, os.path.join(nightly, "exports", name))
        b = read_csv(spark, os.path.join(direct, name))
        assert a.columns == b.columns
        assert _same(a, b), name


def test_csv_rows_are_computed_by_several_tasks(spark, scratch_dir):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    export_csv(spark.range(0, 40, 1, 4).select(task("id").alias("task")), scratch_dir, "tasks.csv")
    assert read_csv(spark, f"{scratch_dir}/tasks.csv").distinct().count() == 4


def test_written_tables_are_packed_with_zstd(spark, scratch_dir):
    write_table(spark.range(3), f"{scratch_dir}/t")
    assert [f for f in os.listdir(f"{scratch_dir}/t") if f.endswith(".zstd.parquet")]
