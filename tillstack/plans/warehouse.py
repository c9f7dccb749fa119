"""Jobs that write: ingest, replication, the nightly model build and exports.

Each writes whole tables with Spark's overwrite mode, so a rerun (or a run
restarted after a stop) ends with exactly the tables of one clean run.  Each
returns a small report ``DataFrame`` with one row per table, model, rule or
file; only those report rows, never table data, pass through the driver.
"""

from __future__ import annotations

import datetime as _dt
import functools
import logging
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstack.operators import calendar, dimensions, inventory, quality, sales, staging, workforce
from tillstack.plans.models import Models
from tillstack.sources.sinks import export_csv, list_tables, output_root, write_table
from tillstack.sources.tables import RAW_TABLES, RawTables, normalize_names, read_source, table_path

log = logging.getLogger(__name__)

DateLike = str | _dt.date | None

LOAD_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error", T.StringType()),
])
MODEL_REPORT = T.StructType([T.StructField("model_name", T.StringType()), T.StructField("row_count", T.LongType())])
TESTED_REPORT = T.StructType([*MODEL_REPORT.fields, T.StructField("failures", T.LongType())])
FILE_REPORT = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("row_count", T.LongType())])
RUN_REPORT = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def default_target(spark: SparkSession, job: str) -> str:
    """Where a job writes when no target is given: a folder named for it in the session's warehouse."""
    return f"{output_root(spark)}/tillstack/{job}"


def _error_text(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def _copy_tables(
    spark: SparkSession,
    tables: Iterable[str],
    read: Callable[[str], DataFrame],
    target: str,
    rename: Callable[[str], str] = str,
) -> DataFrame:
    """Copy tables one by one; a table that fails is reported under its source name and the others go on."""
    rows = []
    for table in tables:
        try:
            rows.append((table, "loaded", write_table(read(table), table_path(target, rename(table))), None))
        except Exception as exc:
            rows.append((table, "failed", None, _error_text(exc)))
    return spark.createDataFrame(rows, LOAD_REPORT)


def _raise_failed(kind: str, rows: Iterable[tuple[str, str, int | None]]) -> None:
    """Fail a job whose report has no status column once everything else is done."""
    if failed := [name for name, status, _ in rows if status != "ok"]:
        raise RuntimeError(f"{kind} not written: {', '.join(failed)}; the log has the reasons")


def ingest_pos_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    skip: Iterable[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Copy every raw till table from ``source`` into the warehouse at ``target``.

    Each table is read with its declared schema (names lower-cased, columns
    cast on entry) and replaces its earlier copy.  A table that fails to read
    or write is reported as failed and the others still load.
    """
    target = target or default_target(spark, "raw")
    skipped = {s.lower() for s in skip}
    tables = [t for t in RAW_TABLES if t.lower() not in skipped]
    return _copy_tables(spark, tables, lambda t: read_source(spark, source, t, fmt), target, str.lower)


def ingest_discovered_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    skip: Iterable[str] = ("vw_pos_cash_receipts",),
) -> DataFrame:
    """Copy every table found at ``source``, known or not, into the warehouse at ``target``.

    No schema is declared: values and types stay as they are, repeated rows
    too, while table and column names become lower case.  Tables whose names
    differ only in case would overwrite each other, so all of them fail, as
    does a table with two such columns.  Names in ``skip`` match in any case.
    """
    target = target or default_target(spark, "discovered")
    skipped = {s.lower() for s in skip}
    tables = [t for t in list_tables(spark, source) if t.lower() not in skipped]
    named = Counter(t.lower() for t in tables)

    def read(table: str) -> DataFrame:
        if named[table.lower()] > 1:
            raise ValueError(f"{named[table.lower()]} tables share the lower-case name {table.lower()}")
        return normalize_names(spark.read.parquet(table_path(source, table)))

    return _copy_tables(spark, tables, read, target, str.lower)


def replicate_tables(
    spark: SparkSession,
    source: str,
    target: str,
    tables: Iterable[str] | None = None,
) -> DataFrame:
    """Copy every table found in ``source`` to ``target`` under the same name, rows unchanged."""
    names = list(tables) if tables is not None else list_tables(spark, source)
    return _copy_tables(spark, names, lambda t: spark.read.parquet(table_path(source, t)), target)


BUILD_ORDER = (
    "clean_documents",
    "clean_document_lines",
    "clean_payments",
    "clean_items",
    "clean_item_types",
    "enrich_inventory",
    "clean_employees",
    "clean_attendance",
    "sales_line_items",
    "daily_product_sales",
    "daily_store_sales",
    "work_shifts",
    "date_dimension",
    "sales_fact",
    "daily_sales_report",
)

MART_ORDER = (
    "returns_by_item",
    "current_stock",
    "product_velocity",
    "stock_health",
    "normalized_punches",
    "daily_employee_hours",
    "product_dimension",
    "employee_dimension",
    "inventory_snapshot",
    "shift_fact",
    "product_velocity_report",
    "inventory_risk_report",
    "employee_productivity",
    "sales_line_quarantine",
)
LISTINGS = ("inventory_listing", "items_passthrough", "attendance_detail")


def build_models(
    spark: SparkSession,
    location: str,
    target: str,
    end_date: DateLike = None,
    loaded_at: _dt.datetime | None = None,
    available: Iterable[str] = RAW_TABLES,
    names: Iterable[str] = BUILD_ORDER,
) -> list[tuple[str, str, int | None]]:
    """Write the models ``names`` in this order; returns ``(model, status, rows)``.

    Every model is read back from its written table by the models that use
    it, so each is computed once and later plans start from stored data.  A
    model fails, and is logged, if it needs a raw table that is not
    ``available`` or a model that failed in this run; the others are built.
    """
    stamp = F.lit(loaded_at or _dt.datetime.now(_dt.timezone.utc)).cast("timestamp")
    raw = RawTables(spark, location, available=available)
    built: dict[str, DataFrame] = {}

    def stored(name: str) -> DataFrame:
        return built[name]

    recipes = {
        "clean_documents": lambda: staging.clean_documents(raw.pos_documents, stamp),
        "clean_document_lines": lambda: staging.clean_document_lines(raw.documentlines, stamp),
        "clean_payments": lambda: staging.clean_payments(raw.receiptlines, loaded_at=stamp),
        "clean_items": lambda: staging.clean_items(raw.pos_items, loaded_at=stamp),
        "clean_item_types": lambda: staging.clean_item_types(raw.itemtypes, stamp),
        "enrich_inventory": lambda: staging.enrich_inventory(
            raw.inventory, stored("clean_items"), stored("clean_item_types"), loaded_at=stamp
        ),
        "clean_employees": lambda: staging.clean_employees(raw.employees, stamp),
        "clean_attendance": lambda: staging.clean_attendance(raw.employeesattendance, stored("clean_employees"), stamp),
        "sales_line_items": lambda: sales.sales_line_items(
            stored("clean_documents"),
            stored("clean_document_lines"),
            sales.payment_context(stored("clean_payments")),
            stamp,
        ),
        "daily_product_sales": lambda: sales.daily_product_sales(stored("sales_line_items")),
        "daily_store_sales": lambda: sales.daily_store_sales(stored("sales_line_items")),
        "work_shifts": lambda: workforce.work_shifts(raw.fact_attendance_event),
        "date_dimension": lambda: calendar.date_dimension(raw.pos_documents, end_date=end_date),
        "sales_fact": lambda: sales.sales_fact(stored("sales_line_items")),
        "daily_sales_report": lambda: sales.daily_sales_report(stored("daily_store_sales")),
        "returns_by_item": lambda: sales.returns_by_item(stored("sales_line_items")),
        "current_stock": lambda: inventory.current_stock(raw.inventory),
        "product_velocity": lambda: inventory.product_velocity(stored("current_stock"), stored("daily_product_sales")),
        "stock_health": lambda: inventory.stock_health(stored("product_velocity")),
        "normalized_punches": lambda: workforce.normalized_punches(stored("clean_attendance")),
        "daily_employee_hours": lambda: workforce.daily_employee_hours(stored("work_shifts")),
        "product_dimension": lambda: dimensions.product_dimension(stored("clean_items"), stored("clean_item_types")),
        "employee_dimension": lambda: dimensions.employee_dimension(stored("clean_employees"), stored("clean_attendance")),
        "inventory_snapshot": lambda: stored("stock_health"),
        "shift_fact": lambda: workforce.shift_fact(stored("work_shifts")),
        "product_velocity_report": lambda: inventory.product_velocity_report(stored("product_velocity")),
        "inventory_risk_report": lambda: inventory.inventory_risk_report(stored("stock_health")),
        "employee_productivity": lambda: workforce.employee_productivity(stored("work_shifts"), stored("sales_line_items")),
        "sales_line_quarantine": lambda: sales.sales_line_quarantine(
            raw.documentlines, stored("clean_documents"), sales.payment_context(stored("clean_payments"))
        ),
        "inventory_listing": lambda: inventory.inventory_listing(stored("enrich_inventory")),
        "items_passthrough": lambda: staging.items_passthrough(raw.pos_items, stamp),
        "attendance_detail": lambda: staging.attendance_detail(stored("clean_attendance")),
    }

    def snapshot(health: DataFrame, path: str) -> int:
        return inventory.store_snapshot(health, stored("daily_product_sales").agg(F.max("sale_date")).first()[0], path)

    results = []
    for name in names:
        path = f"{target.rstrip('/')}/{name}"
        try:
            count = (snapshot if name == "inventory_snapshot" else write_table)(recipes[name](), path)
            built[name] = spark.read.parquet(path)
            results.append((name, "ok", count))
        except Exception:
            log.exception("Model %s was not built", name)
            results.append((name, "failed", None))
    return results


def build_warehouse(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    end_date: DateLike = None,
) -> DataFrame:
    """The nightly model build: fifteen staged, intermediate and mart tables.

    ``end_date`` closes the calendar (default today).  Returns one row per
    model with the rows written.  If a model cannot be built, the others are,
    and then the job fails.
    """
    built = build_models(spark, location, target or default_target(spark, "models"), end_date)
    _raise_failed("models", built)
    return spark.createDataFrame([(name, count) for name, _, count in built], MODEL_REPORT)


def stored_model_tests(spark: SparkSession, target: str, names: Iterable[str]) -> DataFrame:
    """The declared tests of the models ``names``, run on their tables in ``target``.

    One row per rule: ``(model_name, column_name, rule, failures)``.  Row-level
    rules on one table share a scan of the columns they name.
    """
    declared = {name: rules for name, *rules in MODEL_RULES}
    stored = {name: spark.read.parquet(f"{target.rstrip('/')}/{name}") for name in names if name in declared}
    return functools.reduce(DataFrame.unionByName, (quality.model_tests(name, df, *declared[name]) for name, df in stored.items()))


def build_and_test_models(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    end_date: DateLike = None,
) -> DataFrame:
    """Build every declared model and the quarantine as stored tables, then test what was stored.

    Returns the rows stored and the failures of all its tests per model;
    ``failures`` is null for a table without tests.  The inventory snapshot
    adds to its dated history, every other table is replaced.  If a model
    cannot be built, the others are built and tested, and then the job fails.
    """
    target = target or default_target(spark, "tested_models")
    built = build_models(spark, location, target, end_date, names=BUILD_ORDER + MART_ORDER)
    tests = stored_model_tests(spark, target, [name for name, status, _ in built if status == "ok"])
    failures = dict(tests.groupBy("model_name").agg(F.sum("failures")).collect())
    log.info("Failed tests by model: %s", {name: n for name, n in failures.items() if n})
    _raise_failed("models", built)
    return spark.createDataFrame([(name, count, failures.get(name)) for name, _, count in built], TESTED_REPORT)


EXPORT_FILES = (
    "daily_sales_summary.csv",
    "employee_shift_hours.csv",
    "product_performance.csv",
    "calendar_business_insights.csv",
)


def export_reports(
    spark: SparkSession,
    location: str,
    folder: str,
    end_date: DateLike = None,
    top_n: int = 20,
    models_dir: str | None = None,
    models: Iterable[str] = BUILD_ORDER,
    available: Iterable[str] = RAW_TABLES,
) -> list[tuple[str, str, int | None]]:
    """Write the four report files; returns ``(file, status, data lines)``.

    With ``models_dir`` (a folder written by :func:`build_models`) the reports
    start from the stored models instead of recomputing them from the raw
    tables at ``location``.  Only ``models`` and the ``available`` raw tables
    are read; a report that needs another one fails and is logged.
    """
    m = Models(spark, location, raw=RawTables(spark, location, available=available))
    if models_dir is not None:
        names = ("daily_sales_report", "work_shifts", "sales_line_items", "clean_items", "date_dimension", "daily_store_sales")
        source = {n: (lambda n=n: spark.read.parquet(f"{models_dir.rstrip('/')}/{n}")) for n in names if n in set(models)}
    else:
        source = {
            "daily_sales_report": lambda: m.daily_sales_report,
            "work_shifts": lambda: m.work_shifts,
            "sales_line_items": lambda: m.sales_line_items,
            "clean_items": lambda: m.clean_items,
            "date_dimension": lambda: m.date_dimension_until(end_date),
            "daily_store_sales": lambda: m.daily_store_sales,
        }
    reports = {
        "daily_sales_summary.csv": lambda: source["daily_sales_report"](),
        "employee_shift_hours.csv": lambda: workforce.employee_hours_report(source["work_shifts"]()),
        "product_performance.csv": lambda: inventory.product_performance(
            source["sales_line_items"](), source["clean_items"](), m.raw.inventory, top_n
        ),
        "calendar_business_insights.csv": lambda: calendar.calendar_insights(
            source["date_dimension"](), source["daily_store_sales"]()
        ),
    }
    out = []
    for file_name in EXPORT_FILES:
        try:
            out.append((file_name, "ok", export_csv(reports[file_name](), folder, file_name)))
        except Exception:
            log.exception("Report %s was not written", file_name)
            out.append((file_name, "failed", None))
    return out


def csv_exports(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    end_date: DateLike = None,
) -> DataFrame:
    """Write the four nightly report files as UTF-8 CSV with a header, replacing earlier files.

    If a report cannot be written, the others are, and then the job fails.
    """
    written = export_reports(spark, location, target or default_target(spark, "exports"), end_date)
    _raise_failed("reports", written)
    return spark.createDataFrame([(name, lines) for name, _, lines in written], FILE_REPORT)


def nightly_run(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    end_date: DateLike = None,
) -> DataFrame:
    """Ingest, build, test and export in order, with one status row per item.

    Models and tests read the freshly ingested copy, and the exports start
    from the models just built.  Whatever needs a table or model that failed
    in this run fails too, even if an earlier run left a copy of it.  Test
    results are stored with the run.  Every step replaces what it writes, so a
    run stopped part way and started again ends like one clean run.
    """
    root = (target or default_target(spark, "nightly")).rstrip("/")
    raw_dir, models_dir, tests_dir, export_dir = (f"{root}/{p}" for p in ("raw", "models", "tests", "exports"))
    rows: list[tuple[str, str, str, int | None]] = []
    ingested = ingest_pos_tables(spark, location, raw_dir).collect()
    loaded = [r.table_name for r in ingested if r.status == "loaded"]
    for r in ingested:
        rows.append(("ingest", r.table_name, "ok" if r.status == "loaded" else "failed", r.row_count))
    models = build_models(spark, raw_dir, models_dir, end_date, available=loaded)
    for name, status, count in models:
        rows.append(("build", name, status, count))
    tests = quality.source_data_tests(RawTables(spark, raw_dir, available=loaded))
    write_table(tests, tests_dir)
    for r in spark.read.parquet(tests_dir).collect():
        rows.append(("test", f"{r.table_name}.{r.column_name}.{r.rule}", "pass" if r.passed else "fail", r.failures))
    built = [name for name, status, _ in models if status == "ok"]
    for file_name, status, count in export_reports(spark, raw_dir, export_dir, end_date, models_dir=models_dir, models=built, available=loaded):
        rows.append(("export", file_name, status, count))
    return spark.createDataFrame(rows, RUN_REPORT)


def inventory_snapshot(
    spark: SparkSession,
    location: str,
    snapshot_date: DateLike = None,
    as_of: DateLike = None,
    history_path: str | None = None,
) -> DataFrame:
    """Store today's stock health in the dated history and return the snapshot as stored.

    ``snapshot_date`` defaults to ``as_of``, which defaults to the last sale
    date.  A rerun replaces only its own date, also when it has no rows.
    """
    m = Models(spark, location)
    history = history_path or default_target(spark, "inventory_snapshot")
    day = snapshot_date or as_of or m.daily_product_sales.agg(F.max("sale_date")).first()[0]
    inventory.store_snapshot(inventory.stock_health(m.product_velocity_as_of(as_of)), day, history)
    return inventory.read_snapshot(spark, history, day)


MODEL_RULES: tuple[tuple[str, tuple[str, ...], tuple[str, ...], tuple[tuple[str, tuple], ...]], ...] = (
    # (model, not-null columns, unique columns, accepted values)
    ("inventory_listing", ("item_id",), (), ()),
    ("items_passthrough", ("item_id", "loaded_at"), ("item_id",), ()),
    ("attendance_detail", ("attendance_date", "attendance_datetime", "employee_id"), (), ()),
    ("clean_documents", ("document_id", "receipt_date"), (), ()),
    ("clean_document_lines", ("document_id", "item_id"), (), ()),
    ("clean_payments", ("document_id",), (), (("is_credit", (0, 1)),)),
    ("clean_items", ("item_id",), ("item_id",), ()),
    ("enrich_inventory", ("item_id",), (), ()),
    ("clean_attendance", ("employee_id", "attendance_date", "attendance_datetime"), (), ()),
    ("clean_employees", ("employee_id",), (), ()),
    ("clean_item_types", ("item_type_id",), (), ()),
    ("sales_line_items", ("document_id", "receipt_date", "item_id"), (), (("is_credit", (0, 1)), ("is_return", (0, 1)))),
    ("daily_product_sales", ("sale_date", "item_id"), (), ()),
    ("daily_store_sales", ("sale_date",), (), ()),
    ("returns_by_item", ("document_id", "item_id"), (), ()),
    ("current_stock", ("item_id",), (), ()),
    ("stock_health", ("item_id",), (), ()),
    ("product_velocity", ("item_id",), (), ()),
    ("normalized_punches", ("employee_id", "attendance_datetime"), (), ()),
    ("work_shifts", ("employee_id", "shift_date"), (), ()),
    ("daily_employee_hours", ("shift_date", "employee_id"), (), ()),
    ("date_dimension", ("date_actual",), ("date_actual",), ()),
    ("product_dimension", ("item_id",), (), ()),
    ("employee_dimension", ("employee_id",), (), ()),
    ("sales_fact", ("sales_key", "receipt_date", "item_id"), (), ()),
    ("inventory_snapshot", ("snapshot_date", "item_id"), (), ()),
    ("shift_fact", ("employee_id", "shift_date"), (), ()),
    ("daily_sales_report", ("sale_date",), (), ()),
    ("product_velocity_report", ("item_id",), (), ()),
    ("inventory_risk_report", ("item_id",), (), ()),
    ("employee_productivity", ("employee_id", "shift_date"), (), ()),
)


def model_data_tests(spark: SparkSession, location: str, target: str | None = None, end_date: DateLike = None) -> DataFrame:
    """The fifty-six declared not-null, unique and accepted-value tests on the models.

    The models are built first and the tests run on what was stored.  One row
    per rule: ``(model_name, column_name, rule, failures, passed)``.
    """
    target = target or default_target(spark, "model_tests")
    names = [n for n in BUILD_ORDER + MART_ORDER + LISTINGS if n in {rule[0] for rule in MODEL_RULES}]
    _raise_failed("models", build_models(spark, location, target, end_date, names=names))
    return quality.with_passed(stored_model_tests(spark, target, names))
