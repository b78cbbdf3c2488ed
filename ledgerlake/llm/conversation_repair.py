"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a user
and an assistant turn. Turns are kept (K), given another role (R), deleted (D) or
inserted (I). For every kind of turn that may come last, the search carries the
cheapest edits so far as a list that shares its beginning with the others; equal costs
are settled by the edits' order as text.

Rows of a conversation pass one task in order. A turn is given out once all edit lists
still in the running agree on it, so a conversation of any length takes little memory:
16 bytes for each distinct turn, to find repeated ones."""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema as pa_schema

from ledgerlake.llm.edit_lists import Edits, comes_before, common_start, rerooted

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added to the cost of every truncated turn that is not deleted.
TRUNCATED_COST = 3

#: What the last turn may be: none yet, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn with this initial, from each state that allows it.
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The user or assistant turn that may follow each state.
NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: From any state, these costs at most lead to where any other state could have led.
CATCH_UP = COSTS[INSERT] + COSTS[DELETE]
#: Turns between two looks at which edits are settled.
SETTLE_EVERY = 64
#: Rows that a task hands on at a time.
BATCH_ROWS = 2_000
#: Adjacent roles that are in order, by their initials.
IN_ORDER = {"su", "ua", "au"}

_LAST_SIGN = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")


def fault_of(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a turn: blank, a duplicate of an earlier turn, or truncated."""
    last = _LAST_SIGN.search(text)
    digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    repeated = digest in seen
    seen.add(digest)
    if last is None:
        return "blank"
    if repeated:
        return "duplicate"
    return None if last[0] in ".!?" else "truncated"


def _offer(cells: dict, state: int, cost: int, edits: Edits, edit: str) -> None:
    best = cells.get(state)
    if best is None or cost < best[0]:
        cells[state] = cost, Edits(edits, edit)
    elif cost == best[0]:
        longer = Edits(edits, edit)
        if comes_before(longer, best[1]):
            cells[state] = cost, longer


def _insert(cells: dict) -> dict:
    """Also reach states by inserting turns."""
    for state in (START, SYSTEM, ASSISTANT, USER):
        if state in cells:
            cost, edits = cells[state]
            _offer(cells, NEXT[state], cost + COSTS[INSERT], edits, INSERT)
    return cells


def _step(cells: dict, fault: str | None, initial: str) -> dict:
    """The cheapest edits to each state after one more turn."""
    after: dict = {}
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for state, (cost, edits) in cells.items():
        _offer(after, state, cost + COSTS[DELETE], edits, DELETE)
        if fault in ("blank", "duplicate"):
            continue
        _offer(after, NEXT[state], cost + COSTS[REROLE] + extra, edits, REROLE)
        kept = FOLLOWS.get(initial, {}).get(state)
        if kept is not None:
            _offer(after, kept, cost + COSTS[KEEP] + extra, edits, KEEP)
    after = _insert(after)
    limit = min(cost for cost, _ in after.values()) + CATCH_UP
    return {state: cell for state, cell in after.items() if cell[0] <= limit}


class Turn(NamedTuple):
    """A turn after repair. ``turn`` and ``old_role`` are null if it was inserted, ``role`` is null if it was deleted."""

    edit: str
    fault: str | None
    turn: int | None
    old_role: str | None
    role: str | None
    text: str


def edited_turns(turns: Iterable[tuple[int | None, str, str]]) -> Iterator[Turn]:
    """Repair one conversation, given as (turn, role, text) in order."""
    start = Edits()
    cells = _insert({START: (0, start)})
    state, waiting, seen = START, deque(), set()

    def settle(edits: str) -> Iterator[Turn]:
        nonlocal state
        for edit in edits:
            fault, turn, old_role, text = (None, None, None, "") if edit == INSERT else waiting.popleft()
            if edit == DELETE:
                yield Turn(edit, fault, turn, old_role, None, text)
                continue
            state = FOLLOWS[old_role[0]][state] if edit == KEEP else NEXT[state]
            yield Turn(edit, fault, turn, old_role, old_role if edit == KEEP else ROLES[state], text)

    for turn, role, text in turns:
        fault = fault_of(role, text, seen)
        waiting.append((fault, turn, role, text))
        cells = _step(cells, fault, role[:1])
        if len(waiting) % SETTLE_EVERY == 0:
            lists = [edits for _, edits in cells.values()]
            common = reduce(common_start, lists)
            yield from settle(common.since(start))
            start, lists = rerooted(lists, common)
            cells = {s: (cost, edits) for (s, (cost, _)), edits in zip(cells.items(), lists)}
    best = None
    for cost, edits in (cells[s] for s in (START, ASSISTANT) if s in cells):
        if best is None or cost < best[0] or cost == best[0] and comes_before(edits, best[1]):
            best = cost, edits
    yield from settle(best[1].since(start))


def report(turns: Iterable[Turn]) -> tuple:
    """The values of ``REPORT`` after the conversation's id, from its repaired turns."""
    faults, illegal, cost = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
    audit, digest, before, apart = [], hashlib.sha256(), None, b""
    first = last = None
    distinct = 0
    for t in turns:
        audit.append(t.edit)
        cost += COSTS[t.edit] + (TRUNCATED_COST if t.fault == "truncated" and t.edit != DELETE else 0)
        if t.edit != INSERT:
            if t.fault:
                faults[t.fault] += 1
            illegal += before is not None and before + t.old_role[:1] not in IN_ORDER
            before = t.old_role[:1]
            if t.turn is not None and t.turn != last:
                first, last, distinct = t.turn if first is None else first, t.turn, distinct + 1
        if t.edit != DELETE:
            digest.update(apart + f"{t.role}:{t.text}".encode())
            apart = b"\n"
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
TURNS = "place long, edit string, fault string, turn long, old_role string, role string, text string"


def _by_conversation(df: DataFrame, conv_col: str, fields: str, repair: Callable) -> DataFrame:
    """Rows of ``repair(id, turns)`` for every conversation, each read in order by one task."""
    turns = df.select(
        F.col(conv_col).alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(fields).fields])

    def run(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = chain.from_iterable(repair(conv, (row[1:] for row in turns)) for conv, turns in groupby(rows, itemgetter(0)))
        types = pa_schema(schema)
        while part := list(islice(found, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types.types)], schema=types)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(run, schema)


def repair_conversations(df: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Every turn of every conversation after the cheapest repair, in order of ``place``.

    ``df`` holds one row per turn: ``conv_col``, turn, role, text. Rows are taken by
    turn, null first, then role and text. A null role or text counts as empty. The
    result has the ``edit`` made, the ``fault`` found, the ``old_role`` and the new
    ``role``, null for deleted turns; other input columns are left out. Rows with a null
    id form one conversation."""
    return _by_conversation(df, conv_col, TURNS, lambda conv, turns: ((conv, at, *t) for at, t in enumerate(edited_turns(turns))))


def audit_conversations(df: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults by kind, missing turn numbers (``gaps``),
    adjacent roles out of order (``illegal``), the repair's ``cost``, its edits in order
    (``audit``) and a digest of the repaired turns, joined by line ends as role:text.
    Rows are taken as in ``repair_conversations``."""
    return _by_conversation(df, conv_col, REPORT, lambda conv, turns: [(conv, *report(edited_turns(turns)))])
