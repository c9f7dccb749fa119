"""Conversation repair against a search over all edits. All chat turns here are made up for the test."""

import hashlib
import heapq
import random

import pytest

from tillstack.llm import dialogue

SCHEMA = "conv_id long, turn long, role string, text string, audit string, digest int"
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
SPEAKER = {"u": "user", "a": "assistant"}


def made_up_turns():
    chance = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No!", "cut sho", "", " \n", None, "Why?", "ü" * 50_000 + "."]
    rows = []
    for conversation in range(120):
        for turn in range(chance.randrange(1, 14)):
            number = chance.choice([turn, turn, turn, turn + 2, None])
            rows.append((conversation, number, chance.choices(roles, [6, 6, 2, 1, 1])[0], chance.choices(texts, [6, 6, 3, 1, 1, 1, 6, 0.1])[0] and f"{chance.randrange(9)} " + chance.choice(texts[:3])))
    rows += [(500, k, "user" if k % 2 else "assistant", f"made up {k}.") for k in range(4001)]
    return [(*r, "x", 1) for r in [*rows, rows[0], (None, 0, "user", "Alone."), (None, 1, "assistant", "Yes.")]]


def cheapest(turns):
    """Cost, letters and turns of the cheapest repair, by a search in the order of cost and letters."""
    heap, done = [(0, "", 0, 0, ())], set()
    while heap:
        cost, letters, at, state, kept = heapq.heappop(heap)
        if at == len(turns) and state in (0, 3):
            return cost, letters, kept
        if (at, state) in done:
            continue
        done.add((at, state))
        for initial, to in NEXT[state].items():
            if initial != "s":
                heapq.heappush(heap, (cost + 3, letters + "I", at, to, (*kept, (SPEAKER[initial], ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, letters + "D", at + 1, state, kept))
            for initial, to in NEXT[state].items() if fault in ("", "truncated") else ():
                more = 3 if fault else 0
                if role[:1] == initial:
                    heapq.heappush(heap, (cost + more, letters + "K", at + 1, to, (*kept, (role, text))))
                if initial != "s":
                    heapq.heappush(heap, (cost + more + 3, letters + "R", at + 1, to, (*kept, (SPEAKER[initial], text))))


def expected(rows):
    rows = sorted(((turn, role or " ", " " if text is None else text) for _, turn, role, text, *_ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        turns.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"))
        seen.add((role, text))
    numbers, faults = {r[0] for r in rows} - {None}, [t[2] for t in turns]
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal), turns


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(made_up_turns(), SCHEMA).repartition(5)


def test_repairs_match_a_search_over_all_edits(spark, turns):
    repairs = dialogue.conversation_repairs(turns)
    found = {r.conv_id: r for r in repairs.collect()}
    left = {}
    for r in sorted(dialogue.repaired_turns(turns, repairs).collect(), key=lambda r: r.place):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = {r.conv_id: r.sha256 for r in dialogue.conversation_digests(dialogue.repaired_turns(turns, repairs)).collect()}
    rows = made_up_turns()
    assert set(found) == {r[0] for r in rows}
    for conversation, row in found.items():
        counts, listed = expected([r for r in rows if r[0] == conversation])
        assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == counts
        if len(listed) < 100:
            cost, letters, kept = cheapest(listed)
            assert (row.cost, row.audit, left.get(conversation, [])) == (cost, letters, list(kept))
        if conversation in left:
            assert digests[conversation] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in left[conversation]).encode()).hexdigest()
    # the long conversation begins and ends with the assistant: one deletion costs more than one new turn
    assert found[500].cost == 3 and found[500].audit == "I" + "K" * 4001


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    repairs = dialogue.conversation_repairs(empty)
    assert repairs.count() == 0 and dialogue.conversation_digests(dialogue.repaired_turns(empty, repairs)).count() == 0
