"""Plan shape: every job stays in the JVM and joins on keys."""

import contextlib
import inspect
import io

import pytest

from tests.rows import sales_tables
from tillstack.operators import profiling
from tillstack.plans import jobs
from tillstack.sources import tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "location"]
)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_udf_or_nested_loop_join(spark, sf0001, name):
    kwargs = {"name": "Carrier bag"} if name == "stock_lookup" else {}
    plan = _plan(getattr(jobs, name)(spark, sf0001, **kwargs))
    assert not [op for op in FORBIDDEN if op in plan], plan
    # A scan is shuffled for a join or an aggregate only, however few splits it has.
    assert "REPARTITION_BY" not in plan, plan


def test_sales_scan_reads_only_the_columns_it_needs(spark, sf0001):
    plan = _plan(jobs.daily_store_sales(spark, sf0001))
    assert "ReadSchema: struct<document_id:bigint,item_id:bigint,itemsqty:decimal(19,4),totalperline_incvat:decimal(19,4)>" in plan
    assert "PushedFilters: [IsNotNull(document_id), IsNotNull(item_id)]" in plan


def test_larger_tables_are_dealt_to_more_partitions(spark, scratch_dir, monkeypatch):
    session, number = spark.newSession(), "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    sales_tables(session)[0].write.parquet(tables.table_path(scratch_dir, "pos_documents"))
    tables.read_source(session, scratch_dir, "pos_documents")
    assert session.conf.get(number, None) == spark.conf.get(number, None)
    monkeypatch.setattr(tables, "PARTITION_BYTES", 50)
    tables.read_source(session, scratch_dir, "pos_documents")
    many = int(session.conf.get(number))
    assert many > int(session.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(tables, "PARTITION_BYTES", 1 << 30)
    tables.read_source(session, scratch_dir, "pos_documents")
    assert int(session.conf.get(number)) == many


def test_tasks_read_bounded_shares_unless_the_session_says_otherwise(spark, scratch_dir):
    session = spark.newSession()
    sales_tables(session)[0].write.parquet(tables.table_path(scratch_dir, "pos_documents"))
    shuffled, scanned = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"
    session.conf.set(shuffled, "5m")
    tables.read_source(session, scratch_dir, "pos_documents")
    assert (session.conf.get(shuffled), session.conf.get(scanned)) == ("5m", "16m")


def test_columns_are_matched_without_joining_their_values(spark):
    frames = {name: spark.createDataFrame([(1,), (2,)], "id long") for name in ("orders", "lines")}
    assert "Join [value" not in _plan(profiling.join_keys(frames))
