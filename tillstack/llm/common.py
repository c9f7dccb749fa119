"""What several corpus operators share: words, folds, stored intermediate tables, ranks within groups."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def byte_strings(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of a text column; null counts as empty. `bytes.split()` then gives the words
    and `bytes.lower()` lower-cases A-Z alone."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about `max_bytes`, or are one long text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch[column]).fill_null(0).to_pylist()
        start = held = 0
        for row, length in enumerate(lengths):
            if held and held + length > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length
        yield batch.slice(start)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Join batches whose rows lie together by `column`, so that each table ends with the last row of a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[column].to_pylist()
        last = len(keys)
        while last and keys[last - 1] == keys[-1]:
            last -= 1
        if last or (held and held[-1][column][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit integers over their whole range, each to another one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered for the most recent million."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text leaves `fold` when divided by `folds`; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder, which the driver and all executors share.

    A session on one machine that has none gets a temporary one; on a cluster that is an error.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if folder is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured is None and not (context.master == "local" or context.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="checkpoints-"))
        folder = context.getCheckpointDir()
    return folder


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, which cuts its lineage.

    A lost executor then costs no recomputation, and a table that is used twice is computed once.
    """
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_rank(df: DataFrame, keys: Sequence[str], ids: Sequence[str], seed: int = 0, spread: int = 256) -> DataFrame:
    """Add `rank`, counted from 0 within `keys` in the order of a seeded hash of `ids`.

    A group is ranked in `spread` ranges of the hash at once, each starting where the counts of
    the ranges before it end, so a group with a third of all rows is not sorted in one task.
    """
    order = F.xxhash64(F.lit(seed), *ids)
    parted = df.withColumn("_order", order).withColumn("_range", F.pmod(F.shiftright("_order", 40), F.lit(spread)))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parted.groupBy(*keys, "_range").agg(F.count("*").alias("_rows"))
        .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    )
    within = Window.partitionBy(*keys, "_range").orderBy("_order", *ids)
    same = [F.col(f"row.{k}").eqNullSafe(F.col(f"start.{k}")) for k in (*keys, "_range")]
    return (
        parted.withColumn("_row", F.row_number().over(within)).alias("row")
        .join(starts.alias("start"), same)
        .select("row.*", (F.col("start._start") + F.col("row._row") - 1).alias("rank"))
        .drop("_order", "_range", "_row")
    )


def schema_with(df: DataFrame, more: str) -> StructType:
    """The table's schema followed by the columns of a DDL string."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """The `used` columns, with all others in one column, so that no name clashes with those a step adds."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in used] or [F.lit(0).alias("none")]
    return df.select(*used, F.struct(*others).alias("set aside"))


def brought_back(df: DataFrame, like: DataFrame) -> DataFrame:
    """Undo :func:`set_aside`: the columns of `like`, in their order."""
    aside = df.schema["set aside"].dataType.names
    return df.select(*(F.col("set aside")[c].alias(c) if c in aside else F.col(c) for c in like.columns))
