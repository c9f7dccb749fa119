"""Groups of near copies around the similarity at which they link, on made-up texts, against brute force."""

import itertools
import random

import pytest

from tillstack.llm import near_dedup


def edited_copies(seed: int, number: int, length: int) -> list[str]:
    """Copies of invented texts, each with its own edits: words replaced, put in, left out, or cut off at the end."""
    chance = random.Random(seed)
    word = lambda: "".join(chance.choices("abcdefghij", k=5))
    base, other = [word() for _ in range(length)], [word() for _ in range(length)]
    texts = []
    for _ in range(number):
        text = list(base) if chance.random() < 0.8 else base[: length // 2] + other[length // 2 :]
        for _ in range(chance.randrange(length // 15)):
            place = chance.randrange(len(text))
            text[place : place + chance.randrange(2)] = [word()] * chance.randrange(2)
        texts.append(" ".join(text[: len(text) - chance.choice((0, 0, length // 10))]))
    return texts


@pytest.mark.parametrize("number, length", [(250, 130), (120, 30)])
def test_edited_copies_group_as_by_brute_force(spark, number, length):
    texts = edited_copies(number, number, length)
    words = [t.split() for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in words]
    group = list(range(number))

    def top(k: int) -> int:
        while group[k] != k:
            k = group[k]
        return k

    for a, b in itertools.combinations(range(number), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            first, second = sorted((top(a), top(b)))
            group[second] = first
    wanted = {k: (len(sets[k]), top(k)) for k in range(number)}
    assert 1 < len({top(k) for k in range(number)}) < number
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == wanted
