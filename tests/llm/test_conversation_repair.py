"""Conversation repair against a best-first search over all edits. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
import pytest

from readmit.llm import conversation_repair as repair

WHITE = " \t\n\v\f\r"
FOLLOWS = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
NEW = {0: (2, "user"), 1: (2, "user"), 2: (3, "assistant"), 3: (2, "user")}
SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault string, pos double"


def searched(turns):
    """Faults, cost, letters and digest of the cheapest repair, found by trying edits in order of cost and letters."""
    faults, seen = [], set()
    for _, role, text in turns:
        core = text.strip(WHITE)
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if at == len(turns) and state in (0, 3):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        after, speaker = NEW[state]
        heapq.heappush(heap, (cost + 2, audit + "I", at, after, (*lines, f"{speaker}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, lines))
            if faults[at] not in ("blank", "duplicate"):
                cut = faults[at] == "truncated"
                if (role[:1], state) in FOLLOWS:
                    heapq.heappush(heap, (cost + cut, audit + "K", at + 1, FOLLOWS[role[:1], state], (*lines, f"{role}:{text}")))
                heapq.heappush(heap, (cost + 2 + cut, audit + "R", at + 1, after, (*lines, f"{speaker}:{text}")))
    numbers = [t for t, _, _ in turns if t is not None]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def chats():
    rng = random.Random(5)
    made = {}
    for conv in range(60):
        made[conv] = [(turn, rng.choice(["user", "assistant", "assistant", "user", "system", "tool", ""]),
                       rng.choice(["Yes.", "No!", "why", "", " \t", "Well?  ", f"Turn {turn}.", "a. "])) for turn in range(0, rng.randint(1, 14) * 2, rng.randint(1, 2))]
    made[100] = [(None, "user", "Hello."), (7, "assistant", "Hi.")]
    made[101] = [(turn, ["user", "assistant"][turn % 2], f"Line {turn}" + "." * (turn % 5 > 0)) for turn in range(400)]
    return made


@pytest.mark.parametrize("block", [4096, 3])
def test_repairs_match_a_search(spark, monkeypatch, block):
    """Blocks of three turns cut nearly every conversation into parts that are joined by cost."""
    monkeypatch.setattr(repair, "BLOCK", block)
    made = chats()
    rows = [(conv, turn, role, text, "x", 0.5) for conv, turns in made.items() for turn, role, text in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r["conv_id"]: r.asDict() for r in repair.summarise_repairs(repair.repair_conversations(turns)).collect()}
    assert got == {conv: {"conv_id": conv, **searched(turns)} for conv, turns in made.items()}


def test_odd_rows(spark):
    rows = [(None, 1, "user", "Hello.", None, None), (None, 2, None, "Hi.", None, None), (3, None, None, None, None, None)]
    got = {r["conv_id"]: r for r in repair.summarise_repairs(repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (got[None]["audit"], got[None]["cost"]) == ("KR", 2)
    assert (got[3]["audit"], got[3]["blank"]) == ("D", 1)
    none = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0 and repair.summarise_repairs(none).count() == 0


def test_least_paths_read_whole_words():
    """Nodes 0 to 4 spell B, A, B from 0 and A, A from 3."""
    source, letter, target = np.array([0, 1, 1, 2, 3, 3]), np.array([1, 0, 2, 1, 0, 1]), np.array([1, 2, 4, 4, 1, 4])
    paths = repair.least_paths(source, letter, target, np.array([0, 3, 4]), 5)
    assert [list(letter[p]) for p in paths] == [[1, 0, 1], [0, 0, 1], []]
