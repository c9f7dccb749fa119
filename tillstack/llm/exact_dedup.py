"""Exact duplicates through a minimal perfect hash over the distinct digests known so far.

Digests are dealt to buckets. Each bucket's distinct digests get a minimal perfect hash: levels of
bit arrays in which a key owns the bit that no other key of its level hits, so n keys fill n slots.
A slot holds the full digest and the row that stays. A lookup compares all bytes of the digest, so a
text that is not in the index is never taken for a repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstack.llm.common import byte_strings, schema_with, slices, stored

#: Stands for a null doc_id in an index.
NO_ID = -(2**63)
INDEX_SCHEMA = "bucket long, levels binary, level_bits array<long>, digests binary, keep_ids array<long>, group_sizes array<long>"


def _positions(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Where 64-bit keys fall in a level of so many bits."""
    x = keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(bits)).astype(np.int64)


def build_hash(keys: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Bits of all levels, one after another, and each level's length, for distinct 64-bit keys."""
    levels: list[np.ndarray] = []
    while len(keys):
        bits = 2 * len(keys)
        at = _positions(keys, len(levels), bits)
        alone = np.bincount(at, minlength=bits) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return np.concatenate(levels) if levels else np.zeros(0, bool), [len(x) for x in levels]


def slots(keys: np.ndarray, levels: np.ndarray, level_bits: list[int]) -> np.ndarray:
    """Each key's slot: the number of set bits before its own. -1 where no level has a bit for it."""
    before = np.cumsum(levels) - levels
    found, start = np.full(len(keys), -1, np.int64), 0
    for level, bits in enumerate(level_bits):
        open_keys = np.flatnonzero(found < 0)
        at = start + _positions(keys[open_keys], level, bits)
        hit = levels[at]
        found[open_keys[hit]] = before[at[hit]]
        start += bits
    return found


def _digest_array(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 32)


def _keys(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests[:, 8:16]).view("<u8").ravel()


def with_digest(docs: DataFrame) -> DataFrame:
    """Add `digest`: sha256 of the text with A-Z lower-cased, null counting as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.append_column("digest", pa.array([hashlib.sha256(t.lower()).digest() for t in byte_strings(batch["text"])]))

    return docs.mapInArrow(digest, schema_with(docs, "digest binary"))


def _bucket(buckets: int):
    """The bucket of a digest, from its first four bytes."""
    return F.pmod(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), F.lit(buckets))


def build_index(groups: DataFrame, buckets: int) -> DataFrame:
    """Index distinct digests: `groups` has digest, keep_id and group_size. One row for each bucket."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        digests = _digest_array(rows["digest"].tolist())
        levels, bits = build_hash(_keys(digests))
        order = np.argsort(slots(_keys(digests), levels, bits))
        return pd.DataFrame([{
            "bucket": rows["bucket"].iloc[0], "levels": np.packbits(levels).tobytes(), "level_bits": bits, "digests": digests[order].tobytes(),
            "keep_ids": rows["keep_id"].to_numpy()[order], "group_sizes": rows["group_size"].to_numpy()[order],
        }])

    return groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInPandas(build, INDEX_SCHEMA)


def look_up(rows: DataFrame, index: DataFrame, buckets: int, rows_per_task: int = 10_000) -> DataFrame:
    """Add keep_id and group_size to rows with a digest, null where the index lacks the digest, and `first`:
    whether no earlier row of the same digest had the same doc_id.

    A bucket with many rows is split by doc_id, and its part of the index goes to every split, so
    a text with a third of all rows is looked up by many tasks.
    """
    rows = rows.withColumn("bucket", _bucket(buckets))
    splits = rows.groupBy("bucket").agg(F.ceil(F.count("*") / (3 * rows_per_task)).alias("splits"))
    large = {r["bucket"]: r["splits"] for r in splits.filter("splits > 1").collect()}  # those that a very frequent text falls in
    count = F.coalesce(F.create_map(*(F.lit(x) for kv in large.items() for x in kv))[F.col("bucket")], F.lit(1)) if large else F.lit(1)
    rows = rows.withColumn("split", F.pmod(F.xxhash64("doc_id"), count))
    index = index.withColumn("split", F.explode(F.sequence(F.lit(0).cast("long"), count.cast("long") - 1)))
    columns = [c for c in rows.columns if c not in ("bucket", "split")]
    schema = schema_with(rows.select(columns), "keep_id long, group_size long, first boolean")

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        out, n = left.select(columns), left.num_rows
        keep, size = np.zeros(n, np.int64), np.zeros(n, np.int64)
        known = np.zeros(n, bool)
        if n and right.num_rows:
            part = {name: right[name][0].as_py() for name in ("levels", "level_bits", "digests")}
            levels = np.unpackbits(np.frombuffer(part["levels"], np.uint8))[: sum(part["level_bits"])].astype(bool)
            mine, theirs = _digest_array(out["digest"].to_pylist()), np.frombuffer(part["digests"], np.uint8).reshape(-1, 32)
            at = slots(_keys(mine), levels, part["level_bits"])
            known = (at >= 0) & (theirs[at] == mine).all(axis=1)
            keep = right["keep_ids"].combine_chunks().values.to_numpy(zero_copy_only=False)[at]
            size = right["group_sizes"].combine_chunks().values.to_numpy(zero_copy_only=False)[at]
        first = ~pd.DataFrame({"id": out["doc_id"].to_pandas(), "digest": out["digest"].to_pandas()}).duplicated().to_numpy(dtype=bool)
        for name, values in (("keep_id", keep), ("group_size", size)):
            out = out.append_column(name, pa.array(values, pa.int64(), mask=~known | (values == NO_ID)))
        return out.append_column("first", pa.array(first, pa.bool_()))

    return rows.groupBy("bucket", "split").cogroup(index.groupBy("bucket", "split")).applyInArrow(find, schema)


def deduplicate(rows: DataFrame, digests_per_bucket: int = 100_000, rows_per_task: int = 10_000) -> DataFrame:
    """Group rows with equal digests; the largest doc_id stays.

    `rows` has doc_id and digest (see `with_digest`). Adds keep_id (the row that stays), group_size
    and kept. The index holds every distinct digest, and the lookup tells what is a repeat. Of repeated rows with the winning doc_id one stays. A null doc_id stays only where its
    group has no other id. An empty table stays empty.
    """
    digests = stored(rows.select("doc_id", "digest"))
    groups = stored(
        digests.groupBy("digest").agg(F.coalesce(F.max("doc_id").cast("long"), F.lit(NO_ID)).alias("keep_id"), F.count("*").alias("group_size"))
    )
    buckets = max(groups.count() // digests_per_bucket, digests.count() // rows_per_task) + 1
    found = look_up(rows, build_index(groups, buckets), buckets, rows_per_task)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & F.col("first")).drop("first")


def new_texts(rows: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Drop rows whose digest an index of earlier texts holds, and group the others among themselves."""
    fresh = look_up(rows, index, buckets).filter("group_size IS NULL").select(rows.columns)
    return deduplicate(stored(fresh))
