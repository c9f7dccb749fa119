"""Remove passages that occur earlier in the corpus, through suffix trees built part by part.

Two equal windows of 20 words are two suffixes that meet in an internal node at depth 20 or more of
the corpus's suffix tree. The tree is never built whole:

* Partition. Every window is filed under the eight-word prefix of one of its suffixes, the one whose
  hash is least, so equal windows share it and neighbouring windows mostly do too. Windows in a row that
  share it travel as one segment of text. Prefixes that occur once cannot lie above a deep node and are
  left out. A prefix with more segments than fit a task is lengthened to the whole window.
* Subtrees. Within a part, nodes are named at depths 1, 2, 4, 8, 16 and 20 from the names of the two
  halves. A node at full depth with several leaves is a repeat; its leaf that starts first stays.

Equal segments are reduced to the first of them before the subtrees are built, so a passage that a third
of all documents share is one segment there; its other occurrences are repeats as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstack.llm.common import MIX, WordHashes, byte_strings, mixed, slices, stored

PREFIX = 8
#: Slots of the table that tells repeated prefixes from others; prefixes that share a slot only cost work.
SLOTS = 1 << 26
NO_ID = 2**63 - 1


def runs(names: np.ndarray, length: int) -> np.ndarray:
    """Names of all runs of `length` words, from the names of single words, by doubling."""
    done, total, rest = 0, None, names
    for bit in range(length.bit_length()):
        if length >> bit & 1:
            part = rest[done : len(rest)] if total is not None else rest
            total = rest if total is None else mixed(total[: len(part)] * MIX + part[: len(total)])
            done += 1 << bit
        if length >> (bit + 1):
            step = 1 << bit
            rest = mixed(rest[:-step] * MIX + rest[step:]) if len(rest) > step else rest[:0]
    return total[: max(0, len(names) - length + 1)]


def segments(names: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and prefix of each segment of a text."""
    if len(names) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    prefixes = runs(names, PREFIX)
    choice = np.lib.stride_tricks.sliding_window_view(prefixes, window - PREFIX + 1).argmin(1) + np.arange(len(names) - window + 1)
    first = np.flatnonzero(np.r_[True, choice[1:] != choice[:-1]])
    return first, np.diff(np.r_[first, len(choice)]), prefixes[choice[first]]


def _names(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def repeated_prefixes(docs: DataFrame, window: int) -> np.ndarray:
    """A bit for each slot: whether a prefix in it has several segments in the corpus."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            found = [segments(_names(t.split(), hashes), window)[2] for t in byte_strings(batch["text"])]
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["prefix", "n"])

    counts = docs.select("text").mapInArrow(prefixes, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    slots = counts.filter("n > 1").select(F.pmod("prefix", F.lit(SLOTS)).cast("int").alias("slot")).distinct()
    found = np.zeros(SLOTS, bool)
    found[slots.toArrow()["slot"].to_numpy()] = True  # at most one row for each slot
    return np.packbits(found, bitorder="little")


def _later_windows(texts: list[bytes], windows: np.ndarray, order: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaves of the subtrees over some segments that are not the first of their node: segment and window in it.

    `order` ranks the segments by where they start; equal places of the corpus never come twice.
    """
    hashes = WordHashes()
    names = [_names(t.split(b" "), hashes) for t in texts]
    lengths = np.fromiter(map(len, names), np.int64, len(names))
    starts = np.cumsum(lengths) - lengths
    deep = runs(np.concatenate(names), window)
    segment = np.repeat(np.arange(len(texts)), windows)
    inside = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    node = deep[starts[segment] + inside]
    leaves = np.lexsort((inside, order[segment], node))
    later = leaves[1:][node[leaves[1:]] == node[leaves[:-1]]]
    return segment[later], inside[later]


def repeated_windows(docs: DataFrame, window: int = 20, segments_per_task: int = 30_000) -> DataFrame:
    """Windows that also start earlier, as rows (place, mark, starts): a document's id and text hash, and word positions."""
    wanted = repeated_prefixes(docs, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in slices(batches, "text"):
            rows = []
            if len(seen) > 400_000:
                seen.clear()
            for place, mark, text in zip(batch["place"].to_pylist(), batch["mark"].to_pylist(), byte_strings(batch["text"]), strict=True):
                words = text.split()
                names = _names(words, hashes)
                first, number, prefix = segments(names, window)
                slot = (prefix % np.uint64(SLOTS)).astype(np.int64)
                kept = (wanted[slot >> 3] >> (slot & 7) & 1).astype(bool)
                for at, n, key in zip(first[kept].tolist(), number[kept].tolist(), prefix[kept].view(np.int64).tolist(), strict=True):
                    passage = b" ".join(words[at : at + n + window - 1])
                    content = hashlib.blake2b(passage, digest_size=12).digest()
                    rows.append((key, content, place, mark, at, n, None if content in seen else passage))
                    seen.add(content)  # equal segments that follow each other soon carry their text once
            if rows:
                kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                names = ("prefix", "content", "place", "mark", "start", "windows", "passage")
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    found = stored(docs.mapInArrow(cut, "prefix long, content binary, place long, mark long, start long, windows long, passage binary"))
    firsts = stored(found.groupBy("prefix", "content").agg(
        F.min(F.struct("place", "mark", "start")).alias("first"), F.first("windows").alias("windows"), F.max("passage").alias("passage"), F.count("*").alias("n"),
    ))
    number = firsts.count() // segments_per_task + 1
    crowded = [r["prefix"] for r in firsts.groupBy("prefix").count().filter(F.col("count") > segments_per_task).select("prefix").collect()]

    def lengthen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every window of a segment by itself, filed under all its words."""
        for batch in batches:
            rows = []
            for content, first, text in zip(*(batch[c].to_pylist() for c in ("content", "first", "passage")), strict=True):
                words = text.split(b" ")
                for k in range(len(words) - window + 1):
                    part = b" ".join(words[k : k + window])
                    rows.append((int.from_bytes(hashlib.blake2b(part, digest_size=7).digest(), "little"), content, first | {"start": first["start"] + k}, 1, part, k))
            yield pa.RecordBatch.from_pylist([dict(zip(("prefix", "content", "first", "windows", "passage", "skipped"), r, strict=True)) for r in rows], schema=pa.schema([*(batch.schema.field(c) for c in ("prefix", "content", "first", "windows", "passage")), ("skipped", pa.int64())]))

    columns = ["prefix", "content", "first", "windows", "passage"]
    parts = firsts.filter(~F.col("prefix").isin(crowded)).select(*columns, F.lit(0).cast("long").alias("skipped"))
    if crowded:
        longer = firsts.filter(F.col("prefix").isin(crowded)).select(columns)
        parts = parts.unionAll(longer.mapInArrow(lengthen, parts.schema))

    def subtree(table: pa.Table) -> pa.Table:
        first = table["first"].combine_chunks()
        place, mark, start = (first.field(k).to_numpy(zero_copy_only=False) for k in range(3))
        order = np.empty(len(place), np.int64)
        order[np.lexsort((start, mark, place))] = np.arange(len(place))
        segment, inside = _later_windows(table["passage"].to_pylist(), table["windows"].to_numpy(), order, window)
        return pa.table({"content": table["content"].take(pa.array(segment)), "prefix": table["prefix"].take(pa.array(segment)), "later": table["skipped"].to_numpy()[segment] + inside})

    later = (
        parts.groupBy(F.pmod(F.xxhash64("prefix"), F.lit(number)).alias("part")).applyInArrow(subtree, "content binary, prefix long, later long")
        .groupBy("content").agg(F.collect_list("later").alias("later"))
    )
    known = firsts.select("content", "first", F.col("n").alias("copies")).join(later, "content", "left").filter("later IS NOT NULL OR copies > 1")
    is_first = F.struct("place", "mark", "start") == F.col("first")
    inside = F.when(is_first, F.coalesce("later", F.array().cast("array<long>"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("windows") - 1))
    marked = found.drop("passage").join(known, "content").withColumn("inside", inside).filter(F.size("inside") > 0)
    return marked.groupBy("place", "mark").agg(F.flatten(F.collect_list(F.transform("inside", lambda k: F.col("start") + k))).alias("starts"))


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from each text every word covered by a window of words that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or before in the same one. Returns doc_id, n_words,
    n_removed and kept, the words that stay joined by one space. All windows are judged on the texts as
    given. Null and empty texts have no words. Repeated rows count as one document and get the same result;
    different texts with one doc_id are ordered by a hash, and a null doc_id comes last.
    """
    own = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("place"), F.xxhash64("text").alias("mark"))
    repeats = repeated_windows(own.select("place", "mark", "text"), window)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, removed, kept = [], [], []
            for text, starts in zip(byte_strings(batch["text"]), batch["starts"], strict=True):
                words = text.split()
                sizes.append(len(words))
                if starts.is_valid:
                    covered = np.zeros(len(words) + 1, np.int64)
                    at = np.unique(starts.values.to_numpy())
                    covered[at] += 1
                    np.subtract.at(covered, at + window, 1)
                    stay = np.cumsum(covered[:-1]) == 0
                    words = [words[k] for k in np.flatnonzero(stay)]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return own.join(repeats, ["place", "mark"], "left").select("doc_id", "text", "starts").mapInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, kept string")
