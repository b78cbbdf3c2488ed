"""Conversation repair against a search through all edits. The turns are made up."""

import hashlib
import heapq
import random

import pytest

from ledgerlake.llm import conversation_repair as repair
from ledgerlake.llm.edit_lists import Edits, comes_before, common_start


def cheapest(turns):
    """Least cost and, of its edit lists, the first as text."""
    seen, faults = set(), []
    for _, role, text in turns:
        shown = text.strip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    follows = {"s": {"": "s"}, "u": {"": "u", "s": "u", "a": "u"}, "a": {"u": "a"}}
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, at, last = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if len(edits) > 2 * len(turns) + 2:
            continue
        made = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 3, edits + "I", at, made))
        if at < len(turns):
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, last))
            if faults[at] in (None, "truncated"):
                extra = 3 * (faults[at] == "truncated")
                heapq.heappush(queue, (cost + 3 + extra, edits + "R", at + 1, made))
                kept = follows.get(turns[at][1][:1], {}).get(last)
                if kept:
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, kept))


def conversation(rng, n):
    return [(i, rng.choice(["user", "assistant"] * 3 + ["system", "tool", ""]), rng.choice(["", " \n", "no"] + [c + "." for c in "abcdefgh"])) for i in range(n)]


@pytest.mark.parametrize("settle_every", [1, 2, 64])
def test_edits_are_the_cheapest(monkeypatch, settle_every):
    monkeypatch.setattr(repair, "SETTLE_EVERY", settle_every)
    rng = random.Random(8)
    for _ in range(400):
        turns = conversation(rng, rng.randint(0, 7))
        found = list(repair.edited_turns(turns))
        *_, cost, audit, digest = repair.report(found)
        assert (cost, audit) == cheapest(turns)
        kept = [f"{t.role}:{t.text}" for t in found if t.role is not None]
        assert digest == hashlib.sha256("\n".join(kept).encode()).hexdigest()
        initials = "".join(t.role[0] for t in found if t.role is not None)
        assert not initials or initials.removeprefix("s") == "ua" * (len(initials) // 2)


def test_lists_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr("ledgerlake.llm.edit_lists._MODULUS", 2)  # nearly all hashes collide
    rng = random.Random(2)
    root = Edits()
    lists = [(root, "")]
    for _ in range(300):
        node, text = rng.choice(lists)
        edit = rng.choice("DIKR")
        if text + edit not in {t for _, t in lists}:
            lists.append((Edits(node, edit), text + edit))
    for _ in range(2000):
        (x, a), (y, b) = rng.choice(lists), rng.choice(lists)
        assert comes_before(x, y) == (a < b)
        shared = next((i for i, (p, q) in enumerate(zip(a, b)) if p != q), min(len(a), len(b)))
        assert common_start(x, y).length == shared and x.since(root) == a


def test_conversations_in_a_table(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (2, None, "system", "Rule."), (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 9, None, None),
            (None, 1, "assistant", "Hm"), (3, 0, "user", "  ")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, audit string").repartition(3)
    got = {r.conv_id: r[1:-1] for r in repair.audit_conversations(df).collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (3, 1, 1, 0, 2, 11, "KKDDI"), None: (0, 0, 0, 1, 0, 4, "D"), 3: (0, 1, 0, 0, 0, 4, "D")}
    turns = repair.repair_conversations(df).where("conv_id = 2").orderBy("place").collect()
    assert [(t.edit, t.fault, t.role, t.text) for t in turns] == [
        ("K", None, "system", "Rule."), ("K", None, "user", "Why?"), ("D", "duplicate", None, "Why?"), ("D", "blank", None, ""), ("I", None, "assistant", "")]
    assert repair.audit_conversations(df.limit(0)).count() == 0
