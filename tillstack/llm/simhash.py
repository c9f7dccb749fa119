"""Near-duplicate documents by 64-bit similarity fingerprints that differ in few bits.

Each bit of a fingerprint is the majority vote of the hashes of a document's runs of words, so similar texts
have fingerprints a few bits apart. Pairs of these are found through anchors, the words of a covering code:

* The 64 bits are cut into three blocks. Of four differing bits at least two share a block, so without one
  of the blocks two linked fingerprints differ in two bits at most. Each pair of blocks has its own anchors.
* An anchor is a pair of words of the binary Golay code, one for either block. Every possible block has
  one code word within three bits, its covering radius.
* The point halfway between two linked fingerprints is one bit away from both. A fingerprint is therefore
  filed under the anchors of all points up to one bit away, that is, under every anchor within the covering
  radius plus half the distance. Two linked ones then share the anchor of the point between them.

Fingerprints are compared under each anchor alone. Equal ones are filed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstack.llm.common import byte_strings, slices, stored, whole_groups
from tillstack.llm.near_dedup import components

SHINGLE, SEED = 4, 42
#: Bits that may differ, and the widths of the three blocks.
DISTANCE, WIDTHS = 4, (22, 21, 21)


def fingerprint(text: bytes, piece: int = 1 << 16) -> int:
    """The fingerprint of a UTF-8 text; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = min(SHINGLE, len(words)) - 1
    starts, ends, joined = starts[: len(starts) - last], ends[last:], b" ".join(words)
    votes = np.zeros(64, np.int64)
    for k in range(0, len(starts), piece):
        spans = zip(starts[k : k + piece].tolist(), ends[k : k + piece].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view(np.uint64)[0])


def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of every 12-bit message, and by syndrome the error in the message part.

    The code is generated by x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
    """
    check = np.arange(1 << 12, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        check ^= (check >> bit & 1) * (0xAE3 << bit - 11)
    single = 1 << np.arange(23, dtype=np.int64)
    pairs = np.r_[0, single, np.array([a | b for a in single for b in single if a < b])]
    errors = np.unique((pairs[:, None] | np.r_[0, single]).ravel())  # all of up to three bits
    table = np.zeros(1 << 11, np.int64)
    table[check[errors >> 11] ^ errors & 2047] = errors >> 11
    return check, table


CHECK, ERROR = _golay()


def code_word(block: np.ndarray) -> np.ndarray:
    """The message, of 12 bits, of the code word within three bits of each block of up to 23 bits."""
    return block >> 11 ^ ERROR[CHECK[block >> 11] ^ block & 2047]


def anchors(marks: np.ndarray, home: bool = False) -> np.ndarray:
    """For each fingerprint a sorted row of the anchors it is filed under, repeats included; with `home` its own alone."""
    starts = np.cumsum([0, *WIDTHS])
    blocks = [(marks >> np.uint64(s)).astype(np.int64) & (1 << w) - 1 for s, w in zip(starts, WIDTHS, strict=False)]
    words = []  # by block: the code words of the block itself and of all blocks one bit away
    for block, width in zip(blocks, WIDTHS, strict=True):
        words.append(code_word(block[:, None] ^ np.r_[0, 1 << np.arange(0 if home else width)]))
    found = []
    for number, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        pairs = np.concatenate([words[a] << 12 | words[b][:, :1], words[a][:, :1] << 12 | words[b][:, 1:]], axis=1)
        found.append(pairs | number << 24)
    return np.sort(np.concatenate(found, axis=1), axis=1)


def _walked(marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join everything within reach, one for each fingerprint reached."""
    left, reached = marks, []
    while len(left):
        if not reached:
            reached, left = [left[-1]], left[:-1]
        near = np.bitwise_count(left ^ (mark := reached.pop())) <= DISTANCE
        yield left[near], np.full(near.sum(), mark)
        reached.extend(left[near])
        left = left[~near]


def links(cells: np.ndarray, marks: np.ndarray, few: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Enough pairs of close fingerprints with equal, adjacent cells to connect all that are linked there."""
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])
    found = [pair for start, size in zip(starts[sizes > few], sizes[sizes > few], strict=True) for pair in _walked(marks[start : start + size])]
    small = np.repeat(sizes <= few, sizes)
    cells, marks = cells[small], marks[small]
    for step in range(1, few):
        near = (cells[step:] == cells[:-step]) & (np.bitwise_count(marks[step:] ^ marks[:-step]) <= DISTANCE)
        found.append((marks[step:][near], marks[:-step][near]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, mark): each document's fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            marks = np.array([fingerprint(t) for t in byte_strings(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks.view(np.int64))], ["doc_id", "mark"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, mark long")


def _filed(marks: DataFrame, home: bool) -> DataFrame:
    """(anchor, mark) for the anchors of each fingerprint, or for those of the fingerprint itself alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["mark"].to_numpy().view(np.uint64)
            found = anchors(own, home)
            new = np.c_[np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1]]
            columns = [found[new], np.repeat(own.view(np.int64), new.sum(1))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "mark"])

    return marks.select("mark").mapInArrow(run, "anchor long, mark long")


def near_fingerprints(docs: DataFrame, crowd: int = 2000) -> DataFrame:
    """Group documents linked, directly or through others, by fingerprints that differ in at most 4 of 64 bits.

    `docs` has doc_id and text; other columns are ignored. Words are lower-cased in A-Z alone. The hashes are
    XXH64 with seed 42 of all runs of four words, repeats included, or of a shorter text's only run. A text
    without words, or a null one, has the fingerprint zero and is linked like any other.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of the group. Rows that
    repeat a doc_id each count; a null doc_id is never the smallest.

    An anchor that more than `crowd` fingerprints have for their own is worked on in parts: every pair of
    parts meets in a task of its own.
    """
    found = stored(fingerprints(docs))
    marks = stored(found.groupBy("mark").agg(F.min("doc_id").alias("first")))
    parts = F.ceil(F.col("count") / crowd).cast("long")
    crowded = _filed(marks, home=True).groupBy("anchor").count().filter(F.col("count") > crowd).select("anchor", parts.alias("parts"))
    parts, part = F.coalesce("parts", F.lit(1).cast("long")), F.pmod(F.xxhash64("mark"), F.coalesce("parts", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    pair = F.least("part", "other") * parts + F.greatest("part", "other")
    cells = (
        _filed(marks, home=False).join(crowded, "anchor", "left").select("*", part.alias("part"), other.alias("other"))
        .select((pair * (1 << 26) + F.col("anchor")).alias("cell"), "mark").repartition("cell").sortWithinPartitions("cell")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            found = links(table["cell"].to_numpy(), table["mark"].to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(side.view(np.int64)) for side in found], ["a", "b"])

    labels = components(cells.mapInArrow(compare, "a long, b long"))
    nodes = stored(marks.join(labels, marks["mark"] == labels["node"], "left").select("mark", "first", F.coalesce("component", "mark").alias("component")))
    groups = nodes.join(nodes.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("mark", "component_id")
    digits = F.lpad(F.lower(F.hex("mark")), 16, "0")
    return found.join(groups, "mark").select("doc_id", digits.alias("fingerprint"), "component_id")
