"""Similarity fingerprints and their groups against plain Python."""

import random

import pytest
import xxhash

from tillstack.llm import simhash


def made_up_texts():
    """Invented words: many near copies of two texts, short texts, null and blank ones, a very long word."""
    chance = random.Random(3)
    words = ["".join(chance.choices("abcdefghij", k=5)) for _ in range(300)]
    texts = [" ".join(chance.choices(words, k=chance.randrange(1, 80))) for _ in range(60)]
    for base in (chance.choices(words, k=400), chance.choices(words, k=150)):
        for _ in range(60):
            near = list(base)
            near[chance.randrange(len(near))] = "Edited"
            texts.append(" ".join(near))
    texts += [None, "", " \v ", "one", "ONE", "one\ttwo", "ä" * 100_000, "Ä b c d e", "ä b c d e"]
    return [(k, text, "x", 0) for k, text in enumerate(texts)] + [(3, texts[3], None, None), (None, texts[70], None, None)]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowd", [2000, 5])
def test_groups_match_plain_python(spark, crowd):
    rows = made_up_texts()
    marks = [plain_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        before = list(group)
        for a in range(len(rows)):
            group[a] = min(group[b] for b in range(len(rows)) if (marks[a] ^ marks[b]).bit_count() <= 4)
        if group == before:
            break
    smallest = {g: min(r[0] for r, other in zip(rows, group) if other == g and r[0] is not None) for g in set(group)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string, component_id int").repartition(4)
    found = simhash.near_fingerprints(docs, crowd).collect()
    by_id = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, found), key=by_id) == sorted(((r[0], f"{m:016x}", smallest[g]) for r, m, g in zip(rows, marks, group)), key=by_id)
    assert len(smallest) < len(rows) / 2
    assert simhash.near_fingerprints(docs.limit(0)).count() == 0
