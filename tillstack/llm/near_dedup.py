"""Near-duplicate documents: every pair whose sets of word shingles have a Jaccard similarity of 0.8 or more.

A parity sketch keeps, for each bit, whether an odd number of shingles hash to it. Two sketches differ
in at most as many bits as their sets have different members, and similar sets of sizes a and b have at
most (a + b) / 9 of those. Two uses follow:

* Candidates. A long, sparse sketch is cut into blocks. Each differing shingle spoils one block, so
  similar sets agree on all but n / 4 of the blocks that hold anything, n being either size. Of any n / 4 + 1
  blocks of a set, in an order that all sets share, similar sets therefore have one in common. The order is
  by how many sets hold a block, rarest first. Blocks that no other set holds need not be looked at: a set
  with more than n / 4 of them is similar to none. The number of blocks follows the size band, and a set near
  the lower end of its band also has blocks in the band below.
* Pruning. A short sketch dismisses most candidates before their sets are fetched and compared exactly.

Sets under one block are not paired with each other but with the first of them, their hub. Where that leaves
several components under a block, its sets are described by how they differ from the hub. Two sets differ in
just what their differences from a third one do not share. So differences that are large must overlap for their
sets to be similar, and sets are compared where rare parts of their differences meet. Many copies of one text,
each changed in its own way, thus never meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstack.llm.common import MIX, WordHashes, byte_strings, mixed, slices, stored

SHINGLE = 5
#: Sets with fewer shingles have a block for each; larger ones have two shingles a block at most on average.
SINGLE = 64
#: Words of 64 bits in a short sketch.
SKETCH = 16


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Distinct hashes of all runs of five words; of the whole text if it has fewer."""
    words = text.lower().split()
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(SHINGLE, len(words))
    total = np.full(max(0, len(words) - length + 1) if length else 0, length, np.uint64)
    for k in range(length):
        total = total * MIX + found[k : len(found) - length + k + 1]
    return np.unique(mixed(total))


def fingerprint(found: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(mixed(found + MIX))) >> 1  # a positive long


def _band_starts() -> list[int]:
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, starts[-1] * 8 // 5))
    return starts


BANDS = np.array(_band_starts())


def block_keys(found: np.ndarray) -> list[np.ndarray]:
    """Keys of all blocks that hold anything: those of the set's own size band, then those of the one below if it counts."""
    size = len(found)
    band, keys = int(np.searchsorted(BANDS, size, "right")) - 1, []
    for scheme in (band, band - 1) if band and 4 * size <= 5 * (int(BANDS[band]) - 1) else (band,):
        parity = mixed(found + np.uint64((scheme + 1) * int(MIX) % 2**64))
        if BANDS[scheme] >= SINGLE:
            place = mixed(parity) % np.uint64(int(BANDS[scheme + 1]) * 5 // 8)
            order = np.argsort(place)
            place = place[order]
            parity = np.bitwise_xor.reduceat(parity[order], np.flatnonzero(np.r_[True, place[1:] != place[:-1]]))
        keys.append(parity)
    return keys


def short_sketch(found: np.ndarray) -> np.ndarray:
    bits = np.bincount((mixed(found) % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _sets(docs: DataFrame, make, schema: str) -> DataFrame:
    """Apply `make(doc_ids, shingle sets)`, which gives columns, to all documents."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            columns = make(batch["doc_id"], [shingles(t, hashes) for t in byte_strings(batch["text"])])
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _longs(values) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def described_sets(docs: DataFrame) -> DataFrame:
    """A row for each document: doc_id, text_hash, the set's size, its fingerprint `node` (null if empty) and short sketch."""
    names = ["doc_id", "text_hash", "size", "node", "sketch"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            found = [shingles(t, hashes) for t in byte_strings(batch["text"])]
            columns = [[len(x) for x in found], [fingerprint(x) if len(x) else None for x in found], [short_sketch(x) for x in found]]
            kinds = pa.int64(), pa.int64(), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], *map(pa.array, columns, kinds)], names)

    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return texts.mapInArrow(describe, "doc_id long, text_hash long, size long, node long, sketch array<long>")


def shared_blocks(docs: DataFrame) -> DataFrame:
    """(key, node): the blocks under which similar sets meet, at least two sets under each.

    A set in two size bands is two rows of `tag`, which is twice the node, plus one for the band below.
    """

    def cut(_, found):
        unique = {fingerprint(x): x for x in found if len(x)}  # copies within a batch are filed once
        cuts = [(2 * node + below, keys, len(x)) for node, x in unique.items() for below, keys in enumerate(block_keys(x))]
        sizes = [len(keys) for _, keys, _ in cuts]
        # how many shared blocks a set may have and still be similar to none
        spare = [number - size // 4 - 1 for number, (_, _, size) in zip(sizes, cuts, strict=True)]
        tags = np.array([tag for tag, _, _ in cuts], np.uint64)
        return [_longs(np.concatenate([*(keys for _, keys, _ in cuts), np.zeros(0, np.uint64)])), _longs(np.repeat(tags, sizes)), pa.array(np.repeat(np.array(spare, np.int32), sizes))]

    under = Window.partitionBy("key")
    blocks = _sets(docs, cut, "key long, tag long, spare int").select("*", F.count("*").over(under).alias("n"), F.min("tag").over(under).alias("least"), F.max("tag").over(under).alias("most"))
    return _rarest(blocks.filter("least != most"), "key", "tag").select("key", F.shiftrightunsigned("tag", 1).alias("node"))


def _rarest(shared: DataFrame, part: str, *owner: str) -> DataFrame:
    """Of each owner's parts, all but the `spare` most frequent ones by their count `n`: rows of the owner, a part and how many `left` have its count or a higher one."""
    parts = shared.groupBy(*owner).agg(F.collect_set(F.struct("n", part)).alias("parts"), F.first("spare").alias("spare"))
    first = F.slice(F.sort_array("parts"), 1, F.size("parts") - F.col("spare"))
    return parts.filter(F.size("parts") > F.col("spare")).select(*owner, F.size("parts").alias("all"), F.posexplode(first).alias("place", "one")).select(*owner, f"one.{part}", (F.col("all") - F.col("place")).alias("left"))


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of links (a, b) with the smallest node they reach: rows (node, component).

    Alternates two steps until nothing changes: every node's larger neighbours, then its smaller
    ones, are linked to its smallest neighbour instead. A node's neighbours are never gathered.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a")
        edges = stored(joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(joined.select("a", F.col("least").alias("b"))).filter("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now


def _members(nodes: DataFrame, docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The whole sets of some nodes, from one document of each: rows (node, members)."""
    wanted = nodes.join(sketches, "node").select("text_hash", F.col("doc_id").alias("id"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    chosen = texts.join(wanted, (F.xxhash64("text") == F.col("text_hash")) & F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    make = lambda _, found: [pa.array([fingerprint(x) for x in found], pa.int64()), pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))]
    return _sets(chosen, make, "node long, members array<long>").dropDuplicates(["node"])


def _similar(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of set fingerprints whose sets are at least `percent` per cent similar."""
    bits: Column = sum((F.bit_count(F.col("x.sketch")[k].bitwiseXOR(F.col("y.sketch")[k])) for k in range(SKETCH)), F.lit(0))
    most = F.floor((F.col("x.size") + F.col("y.size")) * (100 - percent) / (100 + percent))
    near = (
        pairs.alias("p").join(sketches.alias("x"), F.col("p.a") == F.col("x.node")).join(sketches.alias("y"), F.col("p.b") == F.col("y.node"))
        .filter((bits <= most) & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))).select("a", "b")
    )
    common = F.size(F.array_intersect("x.members", "y.members"))
    return stored(
        near.alias("p").join(sets.alias("x"), F.col("p.a") == F.col("x.node")).join(sets.alias("y"), F.col("p.b") == F.col("y.node"))
        .select("a", "b", common.alias("common"), (F.size("x.members") + F.size("y.members")).alias("sizes"))
        .filter(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b")
    )


def _across(filed: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) of the best-linked set under each block, and pairs that may be links across components.

    Let x and y differ from the best-linked set h in X and Y. Similar sets differ in at most a share q of the
    sum of their sizes. If y is similar to h and x is not, similar x and y have more than (|Y| + q (|h| - |y|)) / 2
    members of X and Y in common. In any case they have one, and all but |x| (100 - percent) / percent of X.
    The rarest member in common also tells how many more there can be, which must make up for |X| + |Y|.
    """
    marked = filed.select("key", "node").join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    number = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    marked = marked.join(number, "node", "left")
    blocks = marked.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.max(F.struct(F.coalesce("links", F.lit(0)), "node")).alias("best"))
    groups = marked.join(blocks.filter("least != most").select("key", F.col("best.node").alias("hub")), "key").select("hub", "node", "component").filter("node != hub").distinct()
    own, others = F.size("x.members"), F.size("h.members")
    apart = groups.alias("g").join(sets.alias("x"), F.col("g.node") == F.col("x.node")).join(sets.alias("h"), F.col("g.hub") == F.col("h.node")).select(
        "g.*", own.alias("own"), others.alias("others"), F.concat(F.array_except("x.members", "h.members"), F.array_except("h.members", "x.members")).alias("apart"))
    number, q = F.size("apart"), (100 - percent) / (100 + percent)
    apart = stored(apart.withColumn("linked", (100 + percent) * number <= (100 - percent) * (F.col("own") + F.col("others"))))
    # rounding must not add to what is spared
    spare = F.when(F.col("linked"), F.floor((number + q * (F.col("others") - F.col("own"))) / 2 - 1e-6)).otherwise(number - F.floor(F.col("own") * (100 - percent) / percent) - 1)
    parts = apart.select("hub", "node", "component", "linked", F.greatest(spare, F.lit(0)).cast("int").alias("spare"), F.explode("apart").alias("part"), (number - q * F.col("own")).alias("excess"))
    counts = parts.groupBy("hub", "part").agg(F.count("*").alias("n")).filter("n > 1")
    met = stored(_rarest(parts.join(counts, ["hub", "part"]), "part", "hub", "node", "component", "linked", "excess"))
    pairs = (
        met.alias("x").join(met.alias("y"), ["hub", "part"]).filter("x.node < y.node AND x.component != y.component AND NOT (x.linked AND y.linked)")
        .filter(2 * F.least("x.left", "y.left") >= F.col("x.excess") + F.col("y.excess") - 1e-6)
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    )
    return apart.filter("linked").select(F.col("hub").alias("a"), F.col("node").alias("b")), stored(pairs)


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents linked, directly or through others, by a Jaccard similarity of `percent` per cent.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the group. `percent` is at
    least 80. Texts without words, and null ones, are linked with nothing. Repeated rows share a group.
    Two different sets of 64-bit hashes are taken for one with a chance of one in 2^63.
    """
    if percent < 80:
        raise ValueError("the blocks are laid out for similarities of at least 80 per cent")
    described = stored(described_sets(docs))
    one = F.min(F.struct("text_hash", "doc_id", "size", "sketch")).alias("one")
    sketches = stored(described.filter("node IS NOT NULL").groupBy("node").agg(one).select("node", "one.*"))
    filed = stored(shared_blocks(docs))
    # blocks that hold the same sets count once
    alike = filed.groupBy("key").agg(F.bit_xor(F.xxhash64("node")).alias("sets"))
    filed = stored(filed.join(alike, "key").select(F.col("sets").alias("key"), "node").distinct())
    filed = stored(filed.join(filed.groupBy("key").agg(F.min("node").alias("hub")), "key"))
    sets = stored(_members(filed.select("node").distinct(), docs, sketches))
    tested = filed.filter("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = _similar(tested, sketches, sets, percent)
    best, pairs = _across(filed, links, sets, percent)
    labels = stored(components(links.unionAll(best).unionAll(_similar(pairs, sketches, sets, percent))))
    nodes = described.groupBy("node").agg(F.min("doc_id").alias("first")).join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = nodes.join(firsts, "component").select("node", "component_id")
    return described.join(groups, "node", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
