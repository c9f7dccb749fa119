"""Repair of conversations: the cheapest edits that make user and assistant take turns.

A repaired conversation has roles that follow one pattern: an optional system turn, then pairs of a user and
an assistant turn. A table over four states (nothing yet, after the system turn, after a user, after an
assistant) gives the cost of finishing from each of them. Differences between the four costs stay small, so
only a few dozen such cost vectors exist once their least cost is taken off. `Tables` therefore knows the
vector before every possible block of `BLOCK` turns for each vector after it. Conversations are read
backwards, a block at a time, by looking these up. The edits are then traced forwards: the vectors inside
each block are looked up once more, and at every turn the first letter among the cheapest edits wins, which
settles ties exactly.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstack.llm.common import whole_groups

BLOCK = 4
KEEP, REROLE, DELETE, INSERT, COMPLETE = 0, 3, 4, 3, 3
#: What comes after each state when a turn of the other speaker is added, and what has to be added at the end.
OTHER, ENDINGS = (2, 2, 3, 2), ("", "II", "I", "")
#: Where keeping a system, user or assistant turn leads from each state, -1 if it can't be kept.
AFTER = {"s": (1, -1, -1, -1), "u": (2, 2, -1, 2), "a": (-1, -1, 3, -1), "": (-1, -1, -1, -1)}
#: Kinds of turns: none (fills up blocks), one to be deleted, then each initial, whole or cut short.
GAP, DROP = 0, 1
KINDS = [(role, cut) for role in AFTER for cut in (False, True)]
SYMBOLS = 2 + len(KINDS)


def _edits(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next state) of every edit of a turn, by letter."""
    yield "D", DELETE, state
    if symbol > DROP:
        role, cut = KINDS[symbol - 2]
        if AFTER[role][state] >= 0:
            yield "K", KEEP + COMPLETE * cut, AFTER[role][state]
        yield "R", REROLE + COMPLETE * cut, OTHER[state]


def _before(symbol: int, after: tuple[int, ...]) -> list[int]:
    """Costs of finishing from each state before a turn, given those after it."""
    if symbol == GAP:
        return list(after)
    costs = [min(cost + after[to] for _, cost, to in _edits(symbol, state)) for state in range(4)]
    for _ in range(3):  # turns may be inserted before this one
        costs = [min(costs[state], INSERT + costs[OTHER[state]]) for state in range(4)]
    return costs


class Tables:
    """All cost vectors, and the steps between them by turn and by block of turns."""

    def __init__(self) -> None:
        number = {tuple(INSERT * len(e) for e in ENDINGS): 0}  # the vector at the end of a conversation
        steps, costs = [], []
        for vector in (found := list(number)):
            steps.append([])
            costs.append([])
            for symbol in range(SYMBOLS):
                before = _before(symbol, vector)
                least = tuple(c - min(before) for c in before)
                if least not in number:
                    number[least] = len(found)
                    found.append(least)
                steps[-1].append(number[least])
                costs[-1].append(min(before))
        self.vectors, self.step, cost = np.array(found), np.array(steps), np.array(costs)
        self.block, self.block_cost = self.step, cost
        for _ in range(BLOCK - 1):  # a turn before the blocks known so far
            longer = self.step[self.block].transpose(0, 2, 1)
            more = self.block_cost[:, None, :] + cost[self.block].transpose(0, 2, 1)
            self.block, self.block_cost = longer.reshape(len(found), -1), more.reshape(len(found), -1)
        # by vector after a turn, turn and state: the letters up to and with that turn, and the next state
        self.letters, self.next = np.full((len(found), SYMBOLS, 4), "", object), np.tile(np.arange(4), (len(found), SYMBOLS, 1))
        for v, vector in enumerate(found):
            for symbol in range(1, SYMBOLS):
                for state in range(4):
                    self.letters[v, symbol, state], self.next[v, symbol, state] = self._traced(symbol, state, vector)

    @staticmethod
    def _traced(symbol: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
        before, letters = _before(symbol, after), ""
        while True:
            options = [(letter, to, cost + after[to]) for letter, cost, to in _edits(symbol, state)]
            options.append(("I", OTHER[state], INSERT + before[OTHER[state]]))
            letter, to, _ = min(o for o in options if o[2] == before[state])
            letters, state = letters + letter, to
            if letter != "I":
                return letters, state


@functools.cache
def tables() -> Tables:
    return Tables()


def cheapest_edits(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and letters of the cheapest edits of conversations that begin at `starts` and follow each other."""
    t = tables()
    lengths = np.diff(np.r_[starts, len(symbols)])
    blocks = -(-lengths // BLOCK)
    order = np.argsort(-blocks, kind="stable")  # the first ones are those that still have blocks
    counts, begins, ends = blocks[order], starts[order], (starts + lengths)[order]
    padded = np.r_[np.zeros(BLOCK, symbols.dtype), symbols].astype(np.int64)

    def turns(active: int, k: int) -> np.ndarray:
        """The k-th block from the end of each of the first conversations, gaps before their first turns."""
        at = ends[:active, None] - BLOCK * (k + 1) + np.arange(BLOCK)
        return np.where(at >= begins[:active, None], padded[at + BLOCK], GAP)

    vector, cost, after = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), []
    for k in range(int(counts[0]) if len(counts) else 0):
        active = int(np.searchsorted(-counts, -k))
        code = turns(active, k) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
        after.append(vector[:active].astype(np.uint16))
        cost[:active] += t.block_cost[vector[:active], code]
        vector[:active] = t.block[vector[:active], code]
    cost += t.vectors[vector, 0]

    state, found = np.zeros(len(starts), np.int64), np.full(len(symbols), "", object)
    for k in range(len(after) - 1, -1, -1):
        active = len(after[k])
        block, inside = turns(active, k), [after[k].astype(np.int64)]
        for j in range(BLOCK - 1, 0, -1):
            inside.append(t.step[inside[-1], block[:, j]])
        for j in range(BLOCK):
            choice = inside[BLOCK - 1 - j], block[:, j], state[:active]
            at = ends[:active] - BLOCK * (k + 1) + j
            real = block[:, j] != GAP
            found[at[real]] = t.letters[choice][real]
            state[:active] = t.next[choice]
    audits = [""] * len(starts)
    for place, conversation in enumerate(order.tolist()):
        start = starts[conversation]
        audits[conversation] = "".join(found[start : start + lengths[conversation]]) + ENDINGS[state[place]]
    back = np.empty_like(cost)
    back[order] = cost
    return back, audits


#: How turns follow each other, and what counts as white space.
ORDER = ["conv_id", "turn", "role", "head", "digest"]
WHITE = " \t\n\v\f\r"


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with null roles and texts as one space, and what puts turns with the same number in order."""
    text = F.coalesce("text", F.lit(" "))
    return conversations.select(
        "conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
        F.substring(text, 1, 32).alias("head"), F.md5(text.cast("binary")).alias("digest"),
    )


def conversation_repairs(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    `conversations` has conv_id, turn, role and text; other columns are ignored. A null role or text counts
    as one space, a null conv_id as a conversation of its own. Turns are taken by number, null first; those
    with the same number by role, then by the text's first 32 characters, then by its digest.

    Faults, of which a turn's first counts: `blank` (nothing but white space), `duplicate` (role and text
    occurred earlier), `truncated` (does not end in one of .!?). Further `gaps`, the missing turn numbers
    between the least and the largest, and `illegal`, neighbours whose roles can't follow each other.

    `audit` has a letter for each edit, in order: K keeps a turn, R (3) gives it the role of the other
    speaker, D (4) deletes it, which blank and duplicate ones need, and I (3) inserts an empty turn. A
    truncated turn that stays costs 3 more. Of the cheapest edits, the first by letters are given; `cost`
    is their sum.

    One task reads all of a conversation, but only a few bytes a turn and not its texts.
    """
    same, ordered = Window.partitionBy("conv_id", "role", "digest").orderBy(*ORDER), Window.partitionBy("conv_id").orderBy(*ORDER)
    pair = F.concat(F.lag("initial").over(ordered), F.col("initial"))
    last = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    kind = sum((F.when((F.col("initial") == role) & (F.col("cut") == cut), F.lit(2 + k)).otherwise(0) for k, (role, cut) in enumerate(KINDS) if role), F.lit(0))
    other = F.when(F.col("cut"), SYMBOLS - 1).otherwise(SYMBOLS - 2)
    flagged = (
        _turns(conversations)
        .withColumn("last", last).withColumn("blank", F.col("last") == "").withColumn("cut", ~F.col("last").isin(".", "!", "?"))
        .withColumn("initial", F.substring("role", 1, 1)).drop("text", "last").repartition("conv_id")
        .withColumn("repeated", F.row_number().over(same) > 1)
        .withColumn("missing", F.greatest(F.col("turn") - F.lag("turn").over(ordered) - 1, F.lit(0)))
        .withColumn("illegal", ~pair.isin("su", "ua", "au"))
        .withColumn("symbol", F.when(F.col("blank") | F.col("repeated"), DROP).when(kind > 0, kind).otherwise(other))
        .sortWithinPartitions(*ORDER)
        .select("conv_id", *(F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in ("missing", "blank", "repeated", "cut", "illegal", "symbol")))
    )
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "conv_id"):
            ids = table["conv_id"].to_pylist()
            starts = np.array([k for k in range(len(ids)) if not k or ids[k] != ids[k - 1]])
            missing, blank, repeated, cut, illegal, symbol = (table[k].to_numpy() for k in range(1, 7))
            sums = [missing, blank, (1 - blank) * repeated, (1 - blank) * (1 - repeated) * cut, illegal]
            cost, audits = cheapest_edits(symbol, starts)
            columns = [table["conv_id"].take(pa.array(starts)).combine_chunks(), *(pa.array(np.add.reduceat(s, starts)) for s in sums), pa.array(cost), pa.array(audits, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", *counts, "cost", "audit"])

    kept = flagged.schema["conv_id"].dataType.simpleString()
    return flagged.mapInArrow(repair, f"conv_id {kept}, {', '.join(f'{c} long' for c in counts)}, cost long, audit string")


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that the repairs leave: conv_id, place (from 0), role and text.

    `repairs` comes from :func:`conversation_repairs` over the same turns. Each task reads its conversations
    as a stream, first the letters, then the turns, so texts do not gather in memory. Rows of a
    conversation stay together and in order.
    """
    letters = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), F.lit("").alias("head"), F.lit("").alias("digest"), "audit")
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    stream = letters.unionByName(turns).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:]).select("conv_id", "role", "text", "audit")
    kept = stream.schema["conv_id"].dataType

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, place, speaker = "", 0, 0, ()
        for batch in batches:
            out: list[tuple] = []

            def insert(conversation) -> None:
                nonlocal at, place
                while at < len(edits) and edits[at] == "I":
                    out.append((conversation, place, speaker[place % 2], ""))
                    at, place = at + 1, place + 1

            for conversation, role, text, audit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if audit is not None:
                    # an odd number of turns begins with the system turn
                    odd = (len(audit) - audit.count("D")) % 2
                    edits, at, place, speaker = audit, 0, 0, ("assistant", "user") if odd else ("user", "assistant")
                else:
                    letter, at = edits[at], at + 1
                    if letter != "D":
                        out.append((conversation, place, role if letter == "K" else speaker[place % 2], text))
                        place += 1
                insert(conversation)
            columns = list(zip(*out, strict=True)) or [()] * 4
            types = batch["conv_id"].type, pa.int64(), pa.string(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "place", "role", "text"])

    return stream.mapInArrow(edit, f"conv_id {kept.simpleString()}, place long, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256, in lower-case hex, of each conversation's `role:text` lines in order of place, as (conv_id, sha256).

    Like :func:`repaired_turns`, it reads each conversation as a stream.
    """
    stream = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    kept = stream.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest, types = None, None, ()
        for batch in batches:
            done, types = [], (batch["conv_id"].type, pa.string())
            for current, place, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if digest:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = current, hashlib.sha256()
                digest.update(f"\n{line}".encode() if place else line.encode())
            yield finished(done, types)
        if digest:
            yield finished([(conversation, digest.hexdigest())], types)

    def finished(done: list[tuple], types: tuple) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [(), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "sha256"])

    return stream.mapInArrow(digest, f"conv_id {kept}, sha256 string")
