"""Mix sources to target weights: how many words to take of each document.

Documents are counted by source and exact length. A source is taken whole as often as its target
allows; what is left of the target is a subset-sum problem over the length counts. Most of it is met
by the same share of every length, and a bounded-knapsack dynamic programme fits the last words.
The documents of each length are then chosen by a seeded order, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstack.llm.common import WORD_PATTERN, schema_with, stored, with_rank


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add `target` to one row per source (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share the total size by
    them. No target exceeds `most` times its source's size; the excess is shared among the others.
    The capped sources are the first when ordered by size per weight, which one running sum finds.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most)
    upto = Window.orderBy("_ratio", "_place").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("_ratio", "_place").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sources.withColumn("_place", place).withColumn("_weight", weight).withColumn("_ratio", limit / F.col("_weight"))
        # words per weight if this source and all after it are not capped, and those before it are
        .withColumn("_level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(upto), F.lit(0.0))) / F.sum("_weight").over(rest))
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_place", "_level"))).over(everything)["_level"])
        .withColumn("target", F.coalesce(F.least(limit, F.col("_level") * F.col("_weight")), limit))
        .drop("_place", "_weight", "_ratio", "_level")
    )


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0, cells: int = 200_000) -> np.ndarray:
    """How many items of each length to take so that their lengths sum to `budget`, or come nearest below.

    The dynamic programme fits the last `cells` words of the budget. What exceeds them is met first, by
    an equal share of every length and then single items in a seeded order.
    """
    total = int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    taken = (counts * (max(0, budget - cells) / total)).astype(np.int64)
    left = int(budget - taken @ lengths)
    order = np.random.default_rng(seed).permutation(len(lengths))
    order = order[lengths[order] > 0]
    for k in order:
        if left - lengths[k] >= cells and counts[k] > taken[k]:
            taken[k] += 1
            left -= int(lengths[k])
    # item[s]: the group of items that first reached the sum s; a group holds 1, 2, 4, ... items of one length
    item, groups = np.full(left + 1, -1), []
    reached = np.zeros(left + 1, bool)
    reached[0] = True
    for k in order:
        spare, size = int(counts[k] - taken[k]), 1
        while spare and lengths[k] * min(size, spare) <= left and not reached[left]:
            size = min(size, spare)
            step = int(lengths[k]) * size
            new = np.flatnonzero(reached[:-step] & ~reached[step:]) + step
            reached[new], item[new] = True, len(groups)
            groups.append((k, size, step))
            spare, size = spare - size, size * 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        k, size, step = groups[item[at]]
        taken[k] += size
        at -= step
    return taken


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 0) -> DataFrame:
    """For every document the words that the mix takes, as whole repetitions of it.

    Returns doc_id, size (words), source_size, target (of its source) and taken: `size` times 0 up to
    `most` rounded up. Null and empty texts have size 0; null sources form one source. Repeated rows
    are documents of their own. An empty table gives an empty result.
    """
    rows = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")))
    counts = rows.groupBy("source", "size").agg(F.count("*").alias("docs"))
    targets = source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")), weights, most)

    def choose(lengths: pd.DataFrame) -> pd.DataFrame:
        target, whole = lengths["target"].iloc[0], int(lengths["source_size"].iloc[0])
        repeats = min(int(target // whole), int(most)) if whole else 0
        lengths = lengths.sort_values("size")
        extra = fit_budget(lengths["size"].to_numpy(), lengths["docs"].to_numpy(), round(target) - repeats * whole, seed)
        return lengths.assign(repeats=repeats, extra=extra if repeats < most else 0)

    # one row for each length that a source has, so a group stays small however many documents it counts
    joined = counts.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).select("c.*", "t.source_size", "t.target")
    schema = schema_with(joined, "repeats long, extra long")
    plan = joined.groupBy("source").applyInPandas(choose, schema)
    ranked = with_rank(rows, ["source", "size"], ["doc_id"], seed)
    return (
        ranked.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.size") == F.col("p.size")))
        .select("r.doc_id", "r.size", "p.source_size", "p.target", (F.col("r.size") * (F.col("p.repeats") + (F.col("r.rank") < F.col("p.extra")).cast("long"))).alias("taken"))
    )
