"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are exact integer inner products, yet the work runs in float32 matrix products. Vectors are turned
into integers and reduced modulo several small primes. Products of such residues stay below 2^24, where
float32 counts exactly, and the residues of a score give the signed score back by Chinese remaindering.

Anchors are compared with all rows block by block. Each block gives a bounded number of its best rows to
every anchor, and a window over these picks the final ones.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstack.llm.common import stored

#: Residues lie within half a prime of zero, so products over this many dimensions stay below 2^24.
LARGEST_PRIME, DIMENSIONS = 509, 256


def primes_for(largest: int) -> list[int]:
    """Primes, descending, whose product tells all scores from -largest to largest apart."""
    found: list[int] = []
    for n in range(LARGEST_PRIME, 2, -1):
        if math.prod(found) > 2 * largest:
            break
        if all(n % k for k in range(2, math.isqrt(n) + 1)):
            found.append(n)
    return found


def residues(vectors: np.ndarray, prime: int) -> np.ndarray:
    """Integer vectors modulo a prime, shifted to lie around zero, as float32."""
    return ((vectors + prime // 2) % prime - prime // 2).astype(np.float32)


def scores(left: np.ndarray, right: np.ndarray, primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices."""
    result, base = np.zeros((len(left), len(right)), np.int64), 1
    for prime in primes:
        a, b = residues(left, prime), residues(right, prime)
        product = np.zeros_like(result)
        for k in range(0, left.shape[1], DIMENSIONS):
            product += (a[:, k : k + DIMENSIONS] @ b[:, k : k + DIMENSIONS].T).astype(np.int64)
        # the next digit of the score in the mixed base of the primes so far
        result += base * ((product - result) % prime * pow(base, -1, prime) % prime)
        base *= prime
    return np.where(result > base // 2, result - base, result)


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _ranked(score: np.ndarray, usable: np.ndarray) -> np.ndarray:
    """Sort keys of every row of scores: higher scores first, then earlier columns; unusable columns last."""
    return np.sort(np.where(usable, -score * score.shape[1] + np.arange(score.shape[1]), np.iinfo(np.int64).max), axis=1)


def _best_positives(anchors: pa.Table, rows: pa.Table, primes: list[int], number: int) -> pa.Table:
    score = scores(_matrix(anchors["vector"], anchors["size"][0].as_py()), _matrix(rows["vector"], rows["size"][0].as_py()), primes)
    ids, own = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
    same = (anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()) & (own[:, None] != ids)
    best = _ranked(score, same)[:, :number]
    anchor, place = np.nonzero(best != np.iinfo(np.int64).max)
    column = best[anchor, place] % len(ids)
    return pa.table({"anchor_id": own[anchor], "positive_id": ids[column], "positive_score": score[anchor, column]})


def _best_negatives(anchors: pa.Table, rows: pa.Table, primes: list[int], number: int, percent: tuple[int, int]) -> pa.Table:
    score = scores(_matrix(anchors["vector"], anchors["size"][0].as_py()), _matrix(rows["vector"], rows["size"][0].as_py()), primes)
    ids, width = rows["vec_id"].to_numpy(), rows.num_rows
    ranked = _ranked(score, anchors["label"].to_numpy()[:, None] != rows["label"].to_numpy())
    found = []
    for k, (anchor, positives) in enumerate(zip(anchors["vec_id"].to_pylist(), anchors["positives"].to_pylist(), strict=True)):
        for positive in positives:
            low, high = (share * positive["score"] for share in percent)
            # the scores from low / 100 to high / 100 are a run of the sorted keys
            start = np.searchsorted(ranked[k], -(high // 100) * width)
            end = np.searchsorted(ranked[k], (low // -100 + 1) * width) if low <= high else start
            column = ranked[k, start : min(end, start + number)] % width
            found += zip([anchor] * len(column), [positive["id"]] * len(column), [positive["score"]] * len(column), ids[column].tolist(), score[k, column].tolist())
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else [[]] * 5)], names)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    rows_per_block: int = 4096,
    anchors_per_block: int = 1024,
) -> DataFrame:
    """For each anchor and positive the best-scoring rows of other labels within a window below the positive.

    `vectors` has vec_id, embedding and label; other columns are ignored. A component x counts as
    floor(scale * x), and two rows score the integer inner product of these. An anchor's positives are
    the `positives` best-scoring other rows of its label. A negative's score lies between the two
    percentages of the positive's, both included. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows
    with a null id, label or vector, or a null or non-finite component, take no part. Of rows with the same
    id, the one with the least label and vector counts. Only vectors of equal length are compared. Raises
    ValueError if a score could exceed 2^48.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))
    usable = stored(
        vectors.select("vec_id", "embedding", "label", is_anchor.alias("is_anchor"))
        .filter(f"vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND {finite}")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct("label", whole.alias("vector"), "is_anchor")).alias("row"))
        .select("vec_id", "row.*", F.size("row.vector").alias("size"))
    )
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows, anchors, largest = usable.agg(F.count("*"), F.count_if("is_anchor"), F.max(norm)).first()
    largest = largest or 0.0
    if largest > 2**48:
        raise ValueError(f"scores could reach {largest:.3g}; use a smaller scale")
    primes = primes_for(math.ceil(largest * (1 + 1e-9)))

    # every block of anchors meets every block of rows once
    row_blocks, anchor_blocks = max(1, -(-rows // rows_per_block)), max(1, -(-anchors // anchors_per_block))
    block = lambda number: F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    key = ["size", "row_block", "anchor_block"]
    dealt = usable.drop("is_anchor").withColumn("row_block", block(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    asked = usable.filter("is_anchor").drop("is_anchor").withColumn("anchor_block", block(anchor_blocks))

    def compare(anchors: DataFrame, best, schema: str) -> DataFrame:
        names = [c.split()[0] for c in schema.split(", ")]

        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            if left.num_rows and right.num_rows:
                return best(left, right.sort_by("vec_id"), primes).select(names)
            return pa.table([pa.array([], pa.int64())] * len(names), names)

        spread = anchors.withColumn("row_block", every(row_blocks))
        spread = spread.toDF(*spread.columns)  # columns of its own, as both sides stem from one table
        return spread.groupBy(*key).cogroup(dealt.groupBy(*key)).applyInArrow(run, schema)

    near = compare(asked, functools.partial(_best_positives, number=positives), "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= positives)
    chosen = stored(chosen.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")))

    asked = asked.join(chosen.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = compare(
        asked, functools.partial(_best_negatives, number=negatives, percent=percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
