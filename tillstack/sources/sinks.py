"""Writers: replaced tables, dated partitions and single-file CSV exports.

Paths go through Hadoop's ``FileSystem`` API, so the same calls work on a
local disk, HDFS or an object store.  Nothing here deletes a path it did
not create in the same call: tables are replaced by Spark's overwrite mode
and a CSV export is copied over its earlier version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


# UTF-8 with a header line; quotes inside values are doubled, as spreadsheets expect.
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"'}


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop ``FileSystem`` of ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def output_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where jobs write when no target is given."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> int:
    """Replace the table at ``path`` with ``df``; returns the rows written.

    The count is observed while the rows are written, so the table is not
    read again to count it.  Parquet is packed with zstd: hashed keys and
    texts then take about half the room.
    """
    observed = Observation("rows_written")
    writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(observed.get["rows"])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 5000) -> None:
    """Replace a database table with ``df``, inserting in batches of ``batch_size`` rows."""
    writer = df.write.mode("overwrite").format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def list_tables(spark: SparkSession, location: str, suffix: str = ".parquet") -> list[str]:
    """Names of the tables stored in ``location`` as ``<name><suffix>`` entries."""
    fs, jpath = hadoop_fs(spark, location)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.endswith(suffix) and not name.startswith(("_", ".")):
            names.append(name[: -len(suffix)])
    return sorted(names)


def export_csv(df: DataFrame, folder: str, file_name: str) -> int:
    """Write ``df`` as one UTF-8 CSV file with a header, replacing an earlier file.

    Spark writes the rows into a fresh work folder beside the target; the one
    part file is then copied over ``<folder>/<file_name>`` and the work folder,
    made by this call, is removed.  Returns the number of data lines written.
    Reports are small, so one file (one writing task) is the format users
    expect; the rows are computed in parallel and shuffled to that task, so
    the order of a report spread over several partitions is not kept.
    """
    spark = df.sparkSession
    work = f"{folder.rstrip('/')}/_export_{uuid.uuid4().hex}"
    observed = Observation("lines_written")
    (
        df.observe(observed, F.count(F.lit(1)).alias("rows"))
        .repartition(1)
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .csv(work)
    )
    fs, work_path = hadoop_fs(spark, work)
    parts = [s.getPath() for s in fs.listStatus(work_path) if s.getPath().getName().startswith("part-")]
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if parts:
        jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], fs, target, False, True, conf)
    else:
        out = fs.create(target, True)
        out.write(bytearray((",".join(df.columns) + "\n").encode("utf-8")))
        out.close()
    fs.delete(work_path, True)
    return int(observed.get["rows"])


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back a file written by :func:`export_csv`, every column as text."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
