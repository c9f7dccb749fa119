"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions. Each decision has a context tree over the bytes before it, with a
Krichevsky-Trofimov estimate at every depth, and the weighted probability mixes all depths. Its block
probabilities depend on counts alone, so the trees are computed from the counts of all training texts at
once; a frozen tree then gives each byte its probability after its context.

The corpus decides how large the tree is, so it is never held whole. Texts are dealt to blocks. A block
lists its distinct runs of context and byte, the tree is weighted in parts that share the last two context
bytes, and each block gets back the probabilities of its own runs. Blocks and tree meet in cells: each holds
one slice of the hashed runs of every block, packed, so that runs do not travel as single rows.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstack.llm.common import WordHashes, byte_strings, mixed, slices, stored

#: Bytes of context; a run of context and byte fits a 64-bit integer.
DEPTH = 5
#: Marks both ends of a text; no UTF-8 text holds this byte.
EDGE = b"\xff"
#: Tells the keys of words from those of runs: read as signed integers, they are negative.
WORD = np.uint64(1 << 63)


def byte_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The runs of all texts, one for each byte and one for the end of each text, and every text's number of them."""
    joined = np.frombuffer(EDGE * DEPTH + b"".join(t + EDGE * DEPTH for t in texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    found = np.zeros(len(joined) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        found = (found << 8) | joined[k : len(joined) - DEPTH + k]
    keep = np.ones(len(found), bool)
    ends = np.cumsum(lengths + DEPTH - 1)
    for k in range(1, DEPTH):
        keep[ends - k] = False
    return found[keep], lengths


def log_gamma(x: np.ndarray) -> np.ndarray:
    """log of the gamma function for x >= 0.5, by Stirling's series after six steps up."""
    up = x + 6
    series = (up - 0.5) * np.log(up) - up + 0.5 * math.log(2 * math.pi) + 1 / (12 * up) - 1 / (360 * up**3) + 1 / (1260 * up**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class Level:
    """Decisions after contexts of one depth: key (context and earlier bits), counts and weighted log-probability."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.keys, self.at = np.unique(keys, return_inverse=True)
        self.zeros, self.ones = (np.bincount(self.at, x, len(self.keys)) for x in (zeros, ones))
        own = log_estimate(self.zeros, self.ones)
        self.weighted = own if below is None else np.logaddexp(own, np.bincount(self.at, below, len(self.keys))) - math.log(2)
        self.own_share = np.exp(own - math.log(2) - self.weighted) if below is not None else np.ones(len(self.keys))


def decisions(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run its eight decisions: keys of full depth, and the bits chosen."""
    byte, shift = (runs & 255)[:, None], np.arange(8)
    return (((runs >> 8) << 8)[:, None] | (1 << shift) | (byte >> (8 - shift))).ravel(), (byte >> (7 - shift) & 1).ravel()


def shallower(keys: np.ndarray, depth: int) -> np.ndarray:
    """Keys after only the last `depth` bytes of context."""
    return keys & ((1 << (8 * depth + 8)) - 1)


def levels(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deepest: int, last: int, below: np.ndarray | None = None) -> list[Level]:
    """Levels from depth `deepest` up to `last`."""
    found: list[Level] = []
    for depth in range(deepest, last - 1, -1):
        found.append(Level(shallower(keys, depth), zeros, ones, below))
        keys, zeros, ones, below = found[-1].keys, found[-1].zeros, found[-1].ones, found[-1].weighted
    return found


def log_probabilities(runs: np.ndarray, bottom: list[Level], top: list[Level]) -> np.ndarray:
    """log10 of each run's probability; a context without counts leaves the decision to the one above it."""
    keys, bits = decisions(runs)
    chance = np.full(len(keys), 0.5)
    seen = np.zeros(len(keys), bool)
    for depth, level in zip(range(DEPTH, -1, -1), [*bottom, *top], strict=True):
        at = np.searchsorted(level.keys, shallower(keys, depth)).clip(max=max(0, len(level.keys) - 1))
        total = level.zeros[at] + level.ones[at]
        own = (np.where(bits == 1, level.ones[at], level.zeros[at]) + 0.5) / (total + 1)
        share = np.where(seen, level.own_share[at], 1.0)
        chance = np.where(total > 0, share * own + (1 - share) * chance, chance)
        seen |= total > 0
    return np.log10(chance).reshape(-1, 8).sum(1)


def text_keys(texts: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words and ends of texts, every text's number of them, and the same for its byte runs."""
    tokens = [[*t.lower().split(), b""] for t in texts]
    numbers = np.fromiter(map(len, tokens), np.int64, len(tokens))
    words = np.fromiter(map(hashes.__getitem__, chain.from_iterable(tokens)), np.uint64, int(numbers.sum()))
    return (words | WORD).view(np.int64), numbers, *byte_runs([b" ".join(t[:-1]) for t in tokens])


def unpacked(column: pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    """All numbers of a column of packed arrays."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its counts."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    del order
    starts = np.flatnonzero(np.append(np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(n, starts, dtype=np.int64)


class Tally:
    """Counts of keys that arrive in pieces. Pieces are added up before they outgrow what is already summed."""

    def __init__(self):
        self.keys, self.n, self.waiting = np.zeros(0, np.int64), np.zeros(0, np.int32), []

    def add(self, found: np.ndarray, weight: int) -> None:
        """Count each of the keys found `weight` times."""
        tally = pc.value_counts(pa.array(found))
        self.waiting.append((tally.field("values").to_numpy(), (tally.field("counts").to_numpy() * weight).astype(np.int32)))
        if sum(len(keys) for keys, _ in self.waiting) > max(len(self.keys), 1 << 20):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """All distinct keys in order and their counts."""
        keys, n = (np.concatenate(parts) for parts in zip((self.keys, self.n), *self.waiting, strict=True))
        self.waiting = []
        self.keys, n = summed(keys, n)
        self.n = n.astype(np.int32)
        return self.keys, n


def score_texts(docs: DataFrame, block_bytes: int = 16_000_000) -> DataFrame:
    """Score whole texts with a model learned from the rows whose `held_out` is false.

    `docs` has doc_id, text and held_out. A text counts as its words, A-Z in lower case, joined by one space, and
    an end. Returns doc_id, held_out, n_tokens (words and the end), n_known (those met in training), train_tokens,
    base_score (log10 probability by word counts with one added to each), score (log10 probability by the
    context trees) and bits_per_byte, the code length. Null and empty texts are an end alone. Repeated rows are
    trained on and scored each. Without training rows every decision has probability one half.

    A task holds one block of about `block_bytes` of text. Words are counted by 63 bits of their hash.
    """
    blocks = int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    parted = docs.select("doc_id", "text", "held_out", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).alias("block"))

    def count(table: pa.Table) -> pa.Table:
        hashes, tally = WordHashes(), Tally()
        for batch in slices(table.to_batches(), "text", 1_000_000):
            words, numbers, runs, lengths = text_keys(byte_strings(batch["text"]), hashes)
            trained = ~batch["held_out"].to_numpy(zero_copy_only=False).astype(bool)
            for found, each in ((words, numbers), (runs, lengths)):
                known = np.repeat(trained, each)
                tally.add(found[known], 1)
                tally.add(found[~known], 0)
        distinct, n = tally.total()
        cell = (mixed(distinct.view(np.uint64)) % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(cell, kind="stable")
        starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
        rows = [(distinct[at].tobytes(), n[at].tobytes()) for at in np.split(order, starts[1:])]
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(rows), pa.int64()), "cell": cell[order][starts],
            "keys": pa.array([r[0] for r in rows], pa.binary()), "n": pa.array([r[1] for r in rows], pa.binary()),
        })

    counted = stored(parted.groupBy("block").applyInArrow(count, "block long, cell long, keys binary, n binary"))

    def add(table: pa.Table) -> pa.Table:
        keys, n = summed(unpacked(table["keys"]), unpacked(table["n"]))
        return pa.table({"cell": np.full(len(keys), table["cell"][0].as_py(), np.int64), "key": keys, "n": n})

    totals = stored(counted.select("cell", "keys", "n").groupBy("cell").applyInArrow(add, "cell long, key long, n long"))
    words = totals.filter("key < 0")
    runs = totals.filter("key >= 0").withColumn("part", F.pmod(F.xxhash64(F.expr("shiftright(key, 8) & 65535")), F.lit(blocks)))
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()

    def subtrees(rows: pd.DataFrame) -> list[Level]:
        keys, bits = decisions(rows["key"].to_numpy())
        n = np.repeat(rows["n"].to_numpy(), 8)
        return levels(keys, n * (1 - bits), n * bits, DEPTH, 2)

    def summary(rows: pd.DataFrame) -> pd.DataFrame:
        root = subtrees(rows)[-1]
        return pd.DataFrame({"key": shallower(root.keys, 1), "zeros": root.zeros, "ones": root.ones, "below": root.weighted})

    sums = runs.filter("n > 0").groupBy("part").applyInPandas(summary, "key long, zeros double, ones double, below double")
    # at most 256 times 255 decisions follow a single byte
    above = sums.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toPandas()
    top = levels(*(above[c].to_numpy() for c in ("key", "zeros", "ones")), 1, 0, above["below"].to_numpy())

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.full(len(rows), 8 * math.log10(0.5))
        if len(top[-1].keys):
            bottom = subtrees(rows if (rows["n"] > 0).any() else rows.assign(n=0))
            found = log_probabilities(rows["key"].to_numpy(), bottom, top)
        return pd.DataFrame({"cell": rows["cell"], "key": rows["key"], "value": found})

    weighed = runs.groupBy("part").applyInPandas(weigh, "cell long, key long, value double")
    model = weighed.unionAll(words.select("cell", "key", F.col("n").cast("double")))

    def answer(left: pa.Table, right: pa.Table) -> pa.Table:
        order = np.argsort(right["key"].to_numpy())
        keys, values = right["key"].to_numpy()[order], right["value"].to_numpy()[order]
        found = [values[np.searchsorted(keys, np.frombuffer(k, np.int64))].tobytes() for k in left["keys"].to_pylist()]
        return pa.table({"block": left["block"], "keys": left["keys"], "values": pa.array(found, pa.binary())})

    answers = counted.select("block", "cell", "keys").groupBy("cell").cogroup(model.groupBy("cell")).applyInArrow(answer, "block long, keys binary, values binary")

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        keys, values = unpacked(right["keys"]), unpacked(right["values"], np.float64)
        order = np.argsort(keys)
        keys, values = keys[order], values[order]

        def looked_up(found: np.ndarray) -> np.ndarray:
            coded = pc.dictionary_encode(pa.array(found))
            return values[np.searchsorted(keys, coded.dictionary.to_numpy())][coded.indices.to_numpy()]

        floor = math.log10(train_tokens + distinct + 1)
        hashes, out = WordHashes(), []
        for batch in slices(left.to_batches(), "text", 1_000_000):
            words, numbers, runs, lengths = text_keys(byte_strings(batch["text"]), hashes)
            known, each = looked_up(words), looked_up(runs)
            first = np.cumsum(numbers) - numbers
            total = np.add.reduceat(each, np.cumsum(lengths) - lengths)
            out.append(pa.table({
                "doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": numbers, "n_known": np.add.reduceat((known > 0).astype(np.int64), first),
                "train_tokens": np.full(len(numbers), train_tokens, np.int64), "base_score": np.add.reduceat(np.log10(known + 1) - floor, first),
                "score": total, "bits_per_byte": -total / math.log10(2) / lengths,
            }))
        return pa.concat_tables(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return parted.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
