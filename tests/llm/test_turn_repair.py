"""Conversation repair against a search over all ways of editing.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
import pytest

from ledgerlens.llm.frames import offsets
from ledgerlens.llm.turn_repair import audits, least_paths, repair_conversations, repaired_hashes, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(codes):
    """Cost and least audit for turns given as role + 4 * fault, by uniform-cost search."""
    heap, seen = [(0, "", 0, 0)], set()
    while heap:
        cost, audit, i, before = heapq.heappop(heap)
        if (i, before) in seen:
            continue
        seen.add((i, before))
        if i == len(codes) and before in (0, 3):
            return cost, audit
        other = 3 if before == 2 else 2
        heapq.heappush(heap, (cost + 3, audit + "I", i, other))
        if i < len(codes):
            role, fault = codes[i] % 4, codes[i] // 4
            extra = 3 if fault == 3 else 0
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, before))
            if fault in (0, 3):
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, other))
                if {0: before == 0, 1: before != 2, 2: before == 2, 3: False}[role]:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role + 1))


def made_codes(count, seed=1):
    rng = random.Random(seed)
    return [[rng.choice([0, 1, 2, 1, 2, 1, 2, *range(16)]) for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 13, 30]))]
            for _ in range(count)]


@pytest.mark.parametrize("stretch", [1 << 16, 7, 1])
def test_audits_are_the_least_of_the_cheapest(stretch):
    turns = made_codes(1000)
    assert audits([np.array(t, np.int64) for t in turns], stretch) == [cheapest(t)[1].encode() for t in turns]


def test_ranks_order_conversations_by_audit():
    turns = made_codes(300, seed=2)
    whole = [np.array([*t, 16]) for t in turns]
    starts = offsets(map(len, whole))
    ranks = least_paths(np.concatenate(whole), starts, np.zeros((len(whole), 4), np.int64), np.zeros(len(whole), np.int64))[3]
    found = [cheapest(turns[i])[1] + "D" for i in np.argsort(ranks, kind="stable")]  # the end counts as one more edit
    assert found == sorted(found)


def made_turns():
    rng = random.Random(3)
    texts = ["Fine.", "Fine.", "No end", " \n", "", None, "Why?", "So it is!  \n", "x. y"]
    rows = [(c, t if t % 5 else 2 * t, rng.choice(["user", "assistant", "assistant", "user", "system", "tool", None]), rng.choice(texts))
            for c in range(60) for t in range(rng.randrange(12))]
    rows += [(None, None, "user", "Hello."), (None, 4, "assistant", "Yes."), (None, 1, "user", "Hello.")]
    rows += [(99, t, "ua"[t % 2].replace("u", "user").replace("a", "assistant") if t % 7 else "user", f"{t}.") for t in range(9000)]
    return rows


def expected(rows):
    """All columns of the result and the repaired turns of one conversation's rows."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    seen, codes = set(), []
    for _, _, role, text in rows:
        shown = (text or "").rstrip(" \t\n\v\f\r")
        fault = 1 if not shown else 2 if (role or "", text) in seen else 0 if shown[-1] in ".!?" else 3
        seen.add((role or "", text))
        codes.append({"s": 0, "u": 1, "a": 2}.get((role or "")[:1], 3) + 4 * fault)
    cost, audit = cheapest(codes)
    turns, left, before = [], iter(rows), None
    for edit in audit:
        other = "assistant" if before == "user" else "user"
        if edit == "I":
            turns.append((other, ""))
        else:
            _, _, role, text = next(left)
            if edit == "D":
                continue
            turns.append((other if edit == "R" else role, text))
        before = turns[-1][0]
    numbers = [r[1] for r in rows if r[1] is not None]
    illegal = sum((a % 4, b % 4) not in ((0, 1), (1, 2), (2, 1)) for a, b in zip(codes, codes[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *(sum(c // 4 == k for c in codes) for k in (1, 2, 3)), illegal, cost, audit), turns


def test_repairs_equal_a_search(spark):
    rows = made_turns()
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS same", "2 AS key", "3 AS place", "'a' AS audit").repartition(5)
    want = {c: expected([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    repairs = repair_conversations(turns).cache()
    assert {r[0]: tuple(r)[1:] for r in repairs.collect()} == {c: w[0] for c, w in want.items()}
    got = {c: [] for c in want}
    for r in sorted(repaired_turns(turns, repairs).collect(), key=lambda r: r.turn):
        assert r.turn == len(got[r.conv_id])
        got[r.conv_id].append((r.role, r.text))
    assert got == {c: w[1] for c, w in want.items()}
    hashes = dict(repaired_hashes(turns, repairs).collect())
    assert hashes == {c: hashlib.sha256("\n".join(map(":".join, w[1])).encode()).hexdigest() for c, w in want.items()}


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    repairs = repair_conversations(turns)
    assert repairs.count() == repaired_turns(turns, repairs).count() == repaired_hashes(turns, repairs).count() == 0
