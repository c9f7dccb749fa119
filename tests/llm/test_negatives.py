"""Hard negatives against plain Python."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstack.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, size int, anchor_id string"


def made_up_vectors():
    chance = random.Random(2)
    vector = lambda: [chance.uniform(-0.4, 1) for _ in range(6)]
    rows = [(k, vector(), chance.choice([1, 1, 2, None])) for k in range(150)]
    rows += [(200 + k, rows[3][1], 1 + k % 2) for k in range(40)]  # ties
    rows += [(300, None, 1), (301, [1.0, None], 1), (302, [math.nan] * 6, 1), (303, [math.inf] * 6, 1), (304, [], 1), (305, [0.0] * 6, 1), (None, vector(), 1)]
    rows += [(310, [0.5, 0.5], 1), (311, [0.5, 0.75], 1), (312, [0.5, 0.25], 2)]
    return [(*r, 0, "x") for r in [*rows, rows[0]]]


def expected(rows, anchors, positives, count):
    whole = {r[0]: ([math.floor(256 * np.float64(np.float32(x))) for x in r[1]], r[2]) for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])}
    found = []
    for anchor in filter(anchors, whole):
        vector, label = whole[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), key, other) for key, (v, other) in whole.items() if key != anchor and len(v) == len(vector))
        for positive, key, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and -30 * positive <= -100 * s[0] <= -90 * positive][:count]
            found += [(anchor, key, rank, other, -positive, -score) for rank, (score, other, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 7])
def test_negatives_match_plain_python(spark, block):
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, 3, 4, rows_per_block=block, anchors_per_block=block)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda k: k % 10 == 0, 3, 4) != []
    assert negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_scores_are_exact_for_large_and_long_vectors():
    chance = np.random.default_rng(1)
    left, right = (chance.integers(-(2**18), 2**18, (9, 700)) for _ in range(2))
    exact = left @ right.T
    assert (negatives.scores(left, right, negatives.primes_for(int(abs(exact).max()))) == exact).all()


def test_scores_beyond_the_range_are_refused(spark):
    vectors = spark.createDataFrame([(0, [1e30], 1, 0, "x")], SCHEMA)
    with pytest.raises(ValueError, match="smaller scale"):
        negatives.hard_negatives(vectors, F.lit(True))
