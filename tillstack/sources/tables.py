"""Declared schemas of the raw till tables and the readers that enforce them.

Raw tables arrive with whatever types the exporting tool inferred.  Every read
goes through :func:`read_source`, which lower-cases column names, keeps only the
declared columns and casts each one to its declared type, so a later step never
sees a double where it expects an id.  Missing columns fail at analysis time;
extra columns are ignored and pruned from the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstack.sources.sinks import hadoop_fs

#: Stored bytes of a table for each partition of the shuffles that read it.
PARTITION_BYTES = 4 << 20
#: How much one task reads from shuffles and from files.
TASK_BYTES = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m", "spark.sql.files.maxPartitionBytes": "16m"}

MONEY_RAW = T.DecimalType(19, 4)
QTY_RAW = T.DecimalType(19, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Column names and spellings are the till database's own, typos included.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "pos_documents": _schema(
        ("document_id", T.LongType()),
        ("recordingdate", T.TimestampNTZType()),
        ("printtime", T.IntegerType()),
        ("documenttype", T.IntegerType()),
        ("generaltotalincludevat", MONEY_RAW),
        ("s__sequence", T.LongType()),
    ),
    "documentlines": _schema(
        ("document_id", T.LongType()),
        ("item_id", T.LongType()),
        ("details", T.StringType()),
        ("itemsqty", QTY_RAW),
        ("totalperline_incvat", MONEY_RAW),
    ),
    "receiptlines": _schema(
        ("receipt_id", T.LongType()),
        ("paymenttype", T.IntegerType()),
        ("creditcardtype", T.IntegerType()),
        ("accountnumber_moreinfo", T.StringType()),
    ),
    "creditcardstypes": _schema(
        ("creditcardtype", T.IntegerType()),
        ("carddesc", T.StringType()),
    ),
    "pos_items": _schema(
        ("item_id", T.LongType()),
        ("itemdesc", T.StringType()),
        ("itemtype", T.IntegerType()),
        ("costperunit", MONEY_RAW),
        ("price1", MONEY_RAW),
    ),
    "itemtypes": _schema(
        ("type_id", T.IntegerType()),
        ("typedesc", T.StringType()),
    ),
    "inventory": _schema(
        ("item_id", T.LongType()),
        ("card_id", T.IntegerType()),
        ("cardsgroup", T.IntegerType()),
        ("openinginventory", QTY_RAW),
        ("inventorybalance", QTY_RAW),
        ("countedinventory", QTY_RAW),
    ),
    "employees": _schema(
        ("emplyeenumber", T.LongType()),
        ("longname", T.StringType()),
    ),
    "employeesattendance": _schema(
        ("emplyee_id", T.LongType()),
        ("datesetting", T.TimestampNTZType()),
        ("hourtime", T.IntegerType()),
        ("movementtype", T.IntegerType()),
        ("attendancerecordingtype", T.IntegerType()),
        ("front_office", T.IntegerType()),
        ("mark", T.IntegerType()),
        ("exceeded", T.IntegerType()),
        ("s__sequence", T.LongType()),
    ),
    "fact_attendance_event": _schema(
        ("employee_id", T.LongType()),
        ("employee_name", T.StringType()),
        ("movementtype", T.IntegerType()),
        ("attendancedatetime", T.TimestampNTZType()),
        ("sourcesequence", T.LongType()),
    ),
    "documents_continue": _schema(
        ("document_id", T.LongType()),
        ("store_id", T.LongType()),
        ("member_id", T.LongType()),
    ),
    "receiptlines_continue": _schema(
        ("receipt_id", T.LongType()),
        ("paymenttype", T.IntegerType()),
        ("amount", MONEY_RAW),
    ),
    "members": _schema(
        ("member_id", T.LongType()),
        ("joindate", T.TimestampNTZType()),
        ("cardkind", T.IntegerType()),
    ),
    "deliveries": _schema(
        ("delivery_id", T.LongType()),
        ("item_id", T.LongType()),
        ("deliverytime", T.TimestampNTZType()),
        ("quantity", QTY_RAW),
        ("costperunit", MONEY_RAW),
    ),
}

# The tables that are copied to the warehouse and covered by the table reports.
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)[:10]


def table_path(location: str, table: str) -> str:
    """Path of one table inside a location: ``<location>/<table>.parquet``."""
    return f"{location.rstrip('/')}/{table}.parquet"


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names that collide raise ``ValueError``."""
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {original!r} collide as {low!r}")
        seen[low] = original
    return df.toDF(*lowered)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns of ``schema`` from ``df``, each cast to its type."""
    df = normalize_names(df)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def spread_shuffles(spark: SparkSession, path: str) -> None:
    """Let shuffles deal rows to more partitions the larger the table at ``path`` is.

    With a fixed number of partitions a task sorts and groups ever more rows in
    memory.  Till tables are sets of small numbers that need about fifty times
    their compressed size there, so adaptive execution joins small partitions
    again only up to 8 MB, and a scan task reads up to 16 MB, unless the session
    says otherwise.  The number is only ever raised.
    """
    fs, jpath = hadoop_fs(spark, path)
    size = sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(jpath) or [])
    number = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    needed = -(-size // PARTITION_BYTES)
    if needed > int(spark.conf.get(number, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(number, str(needed))
    for target, most in TASK_BYTES.items():
        if spark.conf.get(target, None) is None:
            spark.conf.set(target, most)


def read_source(
    spark: SparkSession,
    location: str,
    table: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Full scan of a raw table with its declared schema.

    ``fmt`` is any Spark file source (``parquet`` by default).  For a database
    source use :func:`read_jdbc` and pass the result through :func:`conform`.
    """
    path = table_path(location, table)
    rows = spark.read.format(fmt).options(**(options or {})).load(path)
    spread_shuffles(spark, path)
    return conform(rows, RAW_SCHEMAS[table])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a raw table over JDBC, split into ``num_partitions`` parallel range reads.

    Without a partition column the read is one task, so large tables should
    always name their numeric key and its bounds.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    schema = RAW_SCHEMAS.get(table.lower())
    return conform(df, schema) if schema is not None else normalize_names(df)


class RawTables:
    """Lazy access to the raw tables of one location, each read once per instance.

    With ``available`` only those tables are read; asking for another one is an error.
    """

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet", available: Iterable[str] = tuple(RAW_SCHEMAS)):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self.available = frozenset(available)
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self.available:
            raise LookupError(f"raw table {table} is not available")
        if table not in self._cache:
            self._cache[table] = read_source(self.spark, self.location, table, self.fmt)
        return self._cache[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table in RAW_SCHEMAS:
            return self[table]
        raise AttributeError(table)
