"""Approximate nearest neighbours by Euclidean distance, abandoning candidates early.

Vectors are dealt to the list of their nearest centroid. A query scans the lists whose centroids are
nearest to it; how many is learned from some queries whose true neighbours are found among all rows,
since clustered vectors need few lists and evenly spread ones nearly all. All vectors are rotated at random first, which spreads their differences evenly over
the dimensions: the distance over a block of dimensions then estimates the whole one, and a
hypothesis test drops candidates that are surely too far after every block. Those that remain are
measured exactly on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstack.llm.common import stored


def centroids(sample: np.ndarray, lists: int, seed: int = 0, rounds: int = 10) -> np.ndarray:
    """k-means centres of a sample; a centre that loses all its vectors stays where it is."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        nearest = _by_distance(sample, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _by_distance(vectors: np.ndarray, centres: np.ndarray, number: int) -> np.ndarray:
    """The `number` nearest centres of each vector, in any order."""
    distances = (centres**2).sum(1) - 2 * vectors @ centres.T
    return np.argpartition(distances, number - 1, axis=1)[:, :number] if number < len(centres) else np.tile(np.arange(len(centres)), (len(vectors), 1))


def scan(query: np.ndarray, rotated_query: np.ndarray, vectors: np.ndarray, rotated: np.ndarray, number: int, block: int = 16, doubt: float = 2.1) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the `number` nearest vectors and their distances, ties to earlier rows.

    `doubt` is how many standard errors a partial distance must exceed the present limit by before
    its candidate is dropped.
    """
    size = vectors.shape[1]
    head = min(len(vectors), 4 * number)
    first = ((rotated[:head] - rotated_query) ** 2).sum(1)
    # rotation rounds copies of one vector apart, by far less than this share of its length
    limit = (math.sqrt(np.partition(first, number - 1)[number - 1]) + 1e-12 * np.linalg.norm(query)) ** 2 * (1 + 1e-9) if head >= number else np.inf
    alive, partial = np.arange(len(vectors)), np.zeros(len(vectors))
    for start in range(0, size, block):
        end = min(start + block, size)
        partial = partial + ((rotated[alive, start:end] - rotated_query[start:end]) ** 2).sum(1)
        allowed = limit * (end / size * (1 + doubt / math.sqrt(end)) ** 2 if end < size else 1)
        near = partial <= allowed
        alive, partial = alive[near], partial[near]
    exact = np.sqrt(((vectors[alive] - query) ** 2).sum(1))
    best = np.lexsort((alive, exact))[:number]
    return alive[best], exact[best]


def lists_needed(rows: DataFrame, asked: np.ndarray, ids: np.ndarray, centres: np.ndarray, number: int, recall: float) -> int:
    """How many lists a query must scan for the share `recall` of its true neighbours to lie in them.

    `rows` has vec_id, embedding and list. The vectors `asked`, with their ids, are compared with every row.
    """

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                distances = (own**2).sum(1) - 2 * asked @ own.T + (asked**2).sum(1)[:, None]
                distances[ids[:, None] == batch["vec_id"].to_numpy()] = np.inf
                kept = min(number, batch.num_rows)
                at = np.argpartition(distances, kept - 1, axis=1)[:, :kept]
                query = np.repeat(np.arange(len(asked), dtype=np.int32), kept)
                found = [query, batch["list"].to_numpy()[at.ravel()], distances[query, at.ravel()]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query", "list", "distance"])

    found = rows.mapInArrow(closest, "query int, list int, distance double").filter("distance < double('Infinity')")
    first = F.row_number().over(Window.partitionBy("query").orderBy("distance"))
    true = found.withColumn("place", first).filter(F.col("place") <= number).select("query", "list").toPandas()
    if true.empty:
        return 1
    order = np.argsort((centres**2).sum(1) - 2 * asked @ centres.T, axis=1)
    places = np.argsort(order, axis=1)[true["query"], true["list"]]
    return int(np.quantile(places, recall, method="higher")) + 1


def nearest(
    vectors: DataFrame, is_query, number: int = 10, per_list: int = 500, recall: float = 0.98, trials: int = 200, sample: int = 20_000, rows_per_task: int = 20_000, seed: int = 0
) -> DataFrame:
    """The `number` nearest other rows of every row for which the column `is_query` holds.

    `vectors` has vec_id and embedding. Returns query_id, rank (from 1), vec_id and score, the exact
    distance. Every usable row is indexed; null and zero vectors, vectors with null or non-finite
    components and those of another length than most of the sample are left out, and null ids too.
    Centroids, one for about `per_list` rows, are fitted on at most `sample` rows, and so number at
    most an eighth of that. A query scans 8 lists at least, and as many as `trials` queries needed to find the
    share `recall` of their true neighbours. A list with more than
    `rows_per_task` rows, such as one with a very frequent vector, is scanned in parts.
    """
    usable = stored(
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("is_query"))
        .filter("vec_id IS NOT NULL AND embedding IS NOT NULL AND size(embedding) > 0")
        .filter("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)")
    )
    result = "query_id long, rank int, vec_id long, score double"
    known = usable.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(sample).select("embedding").toArrow()["embedding"].to_pylist()
    if not known:
        return vectors.sparkSession.createDataFrame([], result)
    size = int(np.bincount([len(v) for v in known]).argmax())
    known = np.array([v for v in known if len(v) == size])
    usable = usable.filter(F.size("embedding") == size)
    lists = int(np.clip(usable.count() // per_list, 1, max(1, len(known) // 8)))
    centres = centroids(known, lists, seed)
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]

    def deal(number_of_lists: int):
        def to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    flat = batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                    yield batch.append_column("lists", pa.array(_by_distance(flat, centres, number_of_lists).tolist(), pa.list_(pa.int32())))

        return to_lists

    columns = "vec_id long, embedding array<double>, lists array<int>"
    rows = usable.select("vec_id", "embedding").mapInArrow(deal(1), columns).select("vec_id", "embedding", F.col("lists")[0].alias("list"))
    rows = stored(rows)
    tried = usable.filter("is_query").orderBy(F.xxhash64(F.lit(seed + 1), "vec_id"), "vec_id").limit(trials).select("vec_id", "embedding").toPandas()
    if tried.empty:
        return vectors.sparkSession.createDataFrame([], result)
    probes = min(lists, 8)
    if lists > probes:
        probes = max(probes, lists_needed(rows, np.stack(tried["embedding"]), tried["vec_id"].to_numpy(), centres, number, recall))
    large = {r["list"]: -(-r["count"] // rows_per_task) for r in rows.groupBy("list").count().filter(F.col("count") > rows_per_task).collect()}
    parts = F.coalesce(F.create_map(*(F.lit(x) for kv in large.items() for x in kv))[F.col("list")], F.lit(1)) if large else F.lit(1)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts))
    queries = (
        usable.filter("is_query").select("vec_id", "embedding").mapInArrow(deal(probes), columns)
        .select("vec_id", "embedding", F.explode("lists").alias("list"))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1)))
    )

    def search(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(asked):
            candidates = candidates.sort_values("vec_id")
            ids, own = candidates["vec_id"].to_numpy(), np.stack(candidates["embedding"])
            turned = own @ rotation
            for query_id, query in zip(asked["vec_id"], asked["embedding"], strict=True):
                at, distance = scan(query, query @ rotation, own, turned, number + 1)
                other = ids[at] != query_id
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at][other][:number], "score": distance[other][:number]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = rows.groupBy("list", "part").cogroup(queries.groupBy("list", "part")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= number).select("query_id", "rank", "vec_id", "score")
