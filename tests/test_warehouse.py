"""The tested model build, discovery of source tables and the dated stock history."""

import os

import pytest
from pyspark.sql import functions as F

from tests.rows import D, day, raw
from tillstack.operators import inventory
from tillstack.plans import jobs, warehouse
from tillstack.sources.tables import read_source, table_path

LINEAGE = {"loaded_at", "source_relation", "run_time"}
TESTED = {
    "document_id", "item_id", "employee_id", "sales_key", "receipt_date", "sale_date", "shift_date",
    "attendance_date", "attendance_datetime", "snapshot_date", "date_actual",
}


def _same(a, b):
    columns = [F.round(c, 6).alias(c) if kind == "double" else c for c, kind in b.dtypes if c not in LINEAGE]
    a, b = a.select(columns), b.select(columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def built(spark, sf0001, tmp_path_factory):
    """A build over the smallest tables plus one made-up receipt without a date, and its report."""
    source, target = (str(tmp_path_factory.mktemp(n)) for n in ("source", "models"))
    warehouse.ingest_pos_tables(spark, sf0001, source, skip=["pos_documents"]).collect()
    undated = raw(spark, "pos_documents", [(10**12, None, None, 1, None, 10**12)])
    read_source(spark, sf0001, "pos_documents").union(undated).write.parquet(table_path(source, "pos_documents"))
    report = warehouse.build_and_test_models(spark, source, target, "2024-12-31")
    return source, target, {r.model_name: r for r in report.collect()}


def test_every_stored_table_equals_its_query(spark, built):
    source, target, report = built
    assert len(report) == 29
    for name in (*warehouse.BUILD_ORDER, *warehouse.MART_ORDER):
        stored = spark.read.parquet(f"{target}/{name}")
        assert report[name].row_count == stored.count()
        if name != "inventory_snapshot":
            options = {"end_date": "2024-12-31"} if name == "date_dimension" else {}
            assert _same(stored, getattr(jobs, name)(spark, source, **options)), name


def test_failures_are_those_of_the_stored_rows(spark, built):
    _, target, report = built
    assert report["sales_line_quarantine"].failures is None
    for name in {*report} - {"sales_line_quarantine"}:
        stored = spark.read.parquet(f"{target}/{name}")
        tested = TESTED & set(stored.columns) | ({"item_type_id"} if name == "clean_item_types" else set())
        nulls = stored.agg(*(F.count_if(F.col(c).isNull()) for c in tested)).first()
        assert report[name].failures == sum(nulls), name
    assert report["clean_documents"].failures >= 1


def test_a_model_that_cannot_be_built_fails_the_job_after_the_others(spark, sf0001, scratch_dir):
    source, target = f"{scratch_dir}/source", f"{scratch_dir}/models"
    warehouse.ingest_pos_tables(spark, sf0001, source, skip=["itemtypes"]).collect()
    with pytest.raises(RuntimeError, match="clean_item_types, enrich_inventory;"):
        warehouse.build_warehouse(spark, source, target, "2024-12-31")
    assert spark.read.parquet(f"{target}/daily_sales_report").count() > 0


def test_every_table_at_the_source_is_found(spark, scratch_dir):
    source, target = f"{scratch_dir}/source", f"{scratch_dir}/target"
    rows = spark.createDataFrame([(1, [b"x"], day("2024-02-01")), (1, [b"x"], day("2024-02-01"))], "ID long, Parts array<binary>, At timestamp_ntz")
    for name in ("New Table", "orders", "Orders", "VW_POS_Cash_Receipts"):
        rows.write.parquet(table_path(source, name))
    with_case = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    spark.range(1).selectExpr("id", "id AS ID").write.parquet(table_path(source, "twice"))
    spark.conf.set("spark.sql.caseSensitive", with_case)
    report = {r.table_name: (r.status, r.row_count) for r in warehouse.ingest_discovered_tables(spark, source, target).collect()}
    assert report == {"New Table": ("loaded", 2), "orders": ("failed", None), "Orders": ("failed", None), "twice": ("failed", None)}
    copied = spark.read.parquet(table_path(target, "new table"))
    assert copied.dtypes == [("id", "bigint"), ("parts", "array<binary>"), ("at", "timestamp_ntz")] and copied.count() == 2
    assert os.listdir(target) == ["new table.parquet"]
    rows.write.parquet(table_path(source, "later"))
    later = warehouse.ingest_discovered_tables(spark, source, target, skip=["ORDERS", "twice"]).collect()
    assert {r.table_name for r in later} == {"New Table", "later", "VW_POS_Cash_Receipts"}


def test_a_snapshot_without_rows_empties_only_its_date(spark, scratch_dir):
    health = spark.createDataFrame([(1, "healthy", D("2"))], "item_id long, stock_status string, current_inventory_qty decimal(28,3)")
    for date, rows in (("2024-01-01", health), ("2024-01-02", health), ("2024-01-02", health.limit(0)), (None, health)):
        inventory.store_snapshot(rows, date, scratch_dir)
    assert [str(r.snapshot_date) for r in spark.read.parquet(scratch_dir).orderBy("snapshot_date").collect()] == ["None", "2024-01-01"]
    assert inventory.read_snapshot(spark, scratch_dir, "2024-01-02").count() == 0
    assert str(inventory.read_snapshot(spark, scratch_dir, "2024-01-01").first().snapshot_date) == "2024-01-01"
