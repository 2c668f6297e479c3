"""Repair of conversations against a search of all repairs. All turns are made up for the tests."""

import heapq
import random
import re

import pytest

from taxonomist.llm import conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def by_search(turns):
    """Cost, audit and turns of the best repair; turns: role, text, must go, truncated."""
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, last, left = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, list(left)
        if at < len(turns):
            role, text, gone, cut = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last, left))
            if not gone and role[:1] in NEXT[last] and role:
                heapq.heappush(heap, (cost + cut, audit + "K", at + 1, role[:1], (*left, (role, text))))
            for new in ("user", "assistant"):
                if not gone and new[0] in NEXT[last] and new[:1] != role[:1]:
                    heapq.heappush(heap, (cost + 2 + cut, audit + "R", at + 1, new[0], (*left, (new, text))))
        for new in ("user", "assistant"):
            if new[0] in NEXT[last] and len(left) < len(turns) + 2:
                heapq.heappush(heap, (cost + 2, audit + "I", at, new[0], (*left, (new, ""))))


def judged(rows):
    """Counts and turns of a conversation; rows: turn, role, text."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        fault = ("blank" if not re.search(r"[^\x20\x09-\x0D]", text) else "duplicate" if (role, text) in seen
                 else None if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "truncated")
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    roles = [r[:1] for _, r, _ in rows]
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return turns, {"gaps": gaps, **faults, "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))}


def made_up(rng, size):
    texts = ["Yes.", "No!", "Why? \n", "cut off", "", " \t", None, "é\x85", "More. And"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    return [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) if rng.random() < .4 else f"Text {i}.")
            for i in range(size)]


@pytest.mark.parametrize("segment", [512, 3])
def test_repairs_are_the_best_ones(spark, monkeypatch, segment):
    """With short segments, most conversations are put together from several."""
    monkeypatch.setattr(conversations, "SEGMENT", segment)
    rng = random.Random(segment)
    chats = {i: made_up(rng, rng.randrange(1, 9)) for i in range(150)}
    rows = [(i, *row) for i, own in chats.items() for row in own] + [(None, 1, "user", "Lost.")]
    rng.shuffle(rows)
    report, repaired = conversations.repair(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    left = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: r.asDict() for r in report.collect()}
    assert found.keys() == chats.keys()
    for i, own in chats.items():
        turns, counts = judged(own)
        cost, audit, best = by_search(turns)
        assert found[i] == {"conv_id": i, **counts, "cost": cost, "audit": audit}
        assert left.get(i, []) == best


def test_a_long_conversation(spark):
    """Thousands of turns of one conversation, every tenth of them missing."""
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(6000) if i % 10 != 5]
    report, repaired = conversations.repair(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = report.first()
    assert (row.gaps, row.cost, row.illegal) == (600, 1200, 600)
    assert row.audit.count("I") == 600 and row.audit.count("K") == len(rows) and repaired.count() == 6000


def test_no_turns(spark):
    report, repaired = conversations.repair(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.collect() == repaired.collect() == []
