"""Repair the structure of conversations with the cheapest edits.

A conversation is sound if its turns are, in order, one by the system at most,
then pairs of user and assistant, or if it has no turns at all.  Edits keep a
turn, delete it, give it another role, or insert an empty one.  Of the cheapest
ways to a sound conversation, the one whose audit (the edits' initials) comes
first in the alphabet is taken.

Cost and audit are found in two steps.  Dynamic programming from the last turn to
the first gives the cost from every node, a turn and the role that came before
it, to the end.  The edits that such a path may begin with are its optimal arcs;
their initials differ, since the role before leaves one role to insert or to
give.  Nodes are then ranked by their least audits in prefix-doubling rounds,
by the first 1, 2, 4, 8 and so on edits, each with a pointer to the node behind
so many.  The first ranks choose the arcs, and the path from the start is read off
the doubled pointers.  All conversations of a batch take a round together.

What a task holds of a conversation is one byte for each turn, no more than the
audit that it returns.  Texts stream past in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.frames import offsets, stored

#: Costs of edits; a turn that ends in the middle of a sentence adds ``TRUNCATED`` unless it is deleted.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
EDITS = b"DIKR"

# A turn's code: its role (0 system, 1 user, 2 assistant, 3 any other), plus 4 times its fault
# (0 none, 1 blank, 2 duplicate, 3 truncated).  One more code stands for the end of a conversation.
_END = 16
_NEVER = 1 << 40
# What came before a node: 0 nothing, 1 the system, 2 a user, 3 an assistant.
_NEXT = np.array([2, 2, 3, 2])


def _turn_costs() -> tuple[np.ndarray, np.ndarray]:
    """Cost of each edit (D, I, K, R) of a turn by its code and what came before, and what then comes before the next node."""
    cost, after = np.full((_END + 1, 4, 4), _NEVER), np.zeros((_END + 1, 4, 4), np.int64)
    before = np.arange(4)
    for code in range(_END):
        role, fault = code % 4, code // 4
        extra = TRUNCATED if fault == 3 else 0
        cost[code, 0], after[code, 0] = DELETE, before
        if fault in (0, 3):
            fits = {0: [0], 1: [0, 1, 3], 2: [2], 3: []}[role]
            cost[code, 2, fits], after[code, 2] = extra, (role + 1) % 4
            cost[code, 3], after[code, 3] = REROLE + extra, _NEXT
    cost[_END, 0, [0, 3]] = 0  # the end costs nothing where it is allowed
    cost[:, 1], after[:, 1] = INSERT, _NEXT
    return cost, after


_COST, _AFTER = _turn_costs()


def costs_to_end(codes: np.ndarray, starts: np.ndarray, final: np.ndarray | None = None) -> np.ndarray:
    """The least cost from each node to the end: a row for each code, a column for each role before.

    ``starts`` tells where each conversation's codes begin in ``codes``, and
    where the last one ends.  ``final`` are costs behind the last codes.
    """
    out = np.zeros((len(codes), 4), np.int64)
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    lasts, sizes = starts[1:][order] - 1, lengths[order]
    behind = np.zeros((len(sizes), 4), np.int64) if final is None else final[order]
    for back in range(int(sizes.max(initial=0))):
        live = int(np.searchsorted(-sizes, -back, side="left"))
        at = lasts[:live] - back
        code = codes[at]
        best = np.full((live, 4), _NEVER)
        for edit in (0, 2, 3):
            best = np.minimum(best, _COST[code, edit] + np.take_along_axis(behind[:live], _AFTER[code, edit], 1))
        best[:, 2:] = np.minimum(best[:, 2:], INSERT + best[:, :1:-1])
        best[:, :2] = np.minimum(best[:, :2], INSERT + best[:, 2:3])
        out[at] = behind[:live] = best
    return out


def least_paths(codes: np.ndarray, starts: np.ndarray, final: np.ndarray,
                before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The cheapest path with the least audit through each conversation.

    ``before`` tells what came before each one's first code.  Returned are the
    edits of all paths, where each path's edits end, what comes before the codes behind it,
    and ranks that order the conversations as their audits do.
    """
    costs, sink = costs_to_end(codes, starts, final), 4 * len(codes)
    beyond = np.vstack((costs[1:], np.zeros((1, 4), np.int64)))
    beyond[starts[1:] - 1] = final
    node, role = np.arange(sink).reshape(-1, 4), np.arange(4)
    rank, jump = np.full(sink + 1, -1), np.full(sink + 1, sink)
    for edit in (3, 2, 1, 0):  # the least initial is written last
        after = _AFTER[codes, edit]
        optimal = _COST[codes, edit] + np.take_along_axis(costs if edit == 1 else beyond, after, 1) == costs
        target = node - role + after + (0 if edit == 1 else 4)
        if edit != 1:
            target[starts[1:] - 1] = sink
        rank[:-1][optimal.reshape(-1)] = edit
        jump[:-1][optimal.reshape(-1)] = target[optimal]
    edits, step = rank.copy(), jump
    path, left = 4 * starts[:-1] + before, (rank >= 0).astype(np.int64)
    first = path
    while (jump[path] != sink).any():
        path = np.concatenate((path, jump[path]))
        path = path[path != sink]
        left = left + left[jump]
        rank = np.unique((rank + 1) * (sink + 2) + rank[jump] + 1, return_inverse=True)[1] - 1
        jump = jump[jump]
    owner = np.searchsorted(starts, path // 4, side="right") - 1
    path = path[np.lexsort((-left[path], owner))]
    lasts = path[step[path] == sink]
    ends = np.cumsum(np.bincount(owner, minlength=len(starts) - 1))
    return edits[path], ends, _AFTER[codes[lasts // 4], edits[lasts], lasts % 4], rank[first]


def audits(turns: list[np.ndarray], stretch: int = 1 << 16) -> list[bytes]:
    """The audit of each conversation, given its turns' codes.

    Long conversations are taken in stretches.  A first pass from the back
    notes the costs behind each stretch only, so memory doesn't grow with length.
    """
    whole = [np.append(t, _END) for t in turns]

    def part(k: int) -> tuple[list[int], np.ndarray, np.ndarray]:
        live = [i for i, t in enumerate(whole) if len(t) > k * stretch]
        parts = [whole[i][k * stretch:(k + 1) * stretch] for i in live]
        return live, np.concatenate(parts), offsets(map(len, parts))

    count = max((-(-len(t) // stretch) for t in whole), default=0)
    behind = np.zeros((count + 1, len(whole), 4), np.int64)
    for k in range(count - 1, 0, -1):
        live, codes, starts = part(k)
        behind[k - 1, live] = costs_to_end(codes, starts, behind[k, live])[starts[:-1]]
    before, found = np.zeros(len(whole), np.int64), [[] for _ in whole]
    for k in range(count):
        live, codes, starts = part(k)
        edits, ends, before[live], _ = least_paths(codes, starts, behind[k, live], before[live])
        letters = np.frombuffer(EDITS, np.uint8)[edits].tobytes()
        for i, low, high in zip(live, [0, *ends], ends):
            found[i].append(letters[low:high])
    return [b"".join(f)[:-1] for f in found]  # the last edit only takes the end


def _ordered(turns: DataFrame, id: str, turn: str, role: str, text: str) -> DataFrame:
    """``key, turn, role, text`` of each turn, how its text opens, and ``same``, which is equal if role and text are."""
    rows = turns.select(
        F.struct(F.col(id).alias("id")).alias("key"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.withColumns({"opening": F.substring("text", 1, 16), "same": F.xxhash64("role", "text")})


#: Turns of a conversation stand in this order.
_ORDER = ["key", "turn", "role", "opening", "same"]


def repair_conversations(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``gaps`` counts missing turn numbers between the first and the last.  A turn's first fault
    counts: ``blank`` (nothing but white space), ``duplicate`` (role and text
    were there before), ``truncated`` (its last sign is none of ``.!?``).  ``illegal``
    counts neighbours whose roles don't follow each other.  ``cost`` and ``audit``
    are those of the edits: D deletes, K keeps, R gives another role, I inserts
    an empty turn.

    Turns without a number come first; turns that share a number are in order of
    role, of how their texts open, then of a hash.  A null role is none of the known
    ones, a null text is empty, a null id is a conversation like any other.
    """
    shown = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    known = F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1))
    light = _ordered(turns, id, turn, role, text).select(
        *_ORDER, F.when(known > 0, known - 1).otherwise(3).alias("code"),
        F.when(shown == "", 1).when(~F.substring(shown, -1, 1).isin(*".!?"), 3).otherwise(0).alias("fault"))
    # the place in the whole sorted table: turns of one conversation may lie in many partitions
    placed = stored(light.orderBy(*_ORDER).withColumn("place", F.monotonically_increasing_id()), "turns")
    firsts = placed.groupBy("key", "same").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when((F.col("fault") != 1) & F.col("new").isNull(), 2).otherwise(F.col("fault"))
    coded = placed.join(firsts, "place", "left").select("key", "place", F.char(65 + F.col("code") + 4 * fault).alias("codes"))

    def joined(rows: DataFrame, *keys: Column | str) -> DataFrame:
        parts = F.array_sort(F.collect_list(F.struct("place", "codes")))
        return rows.groupBy(*keys).agg(F.min("place").alias("place"), F.array_join(parts.codes, "").alias("codes"))

    pieces = joined(coded, "key", F.shiftright("place", 12).alias("piece"))
    numbers = placed.groupBy("key", "turn").agg(F.lit(1)).groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    whole = joined(pieces, "key").select("key", "codes")
    names = ("blank", "duplicate", "truncated", "illegal", "cost")
    schema = T.StructType([whole.schema["key"], *(T.StructField(n, T.LongType()) for n in names), T.StructField("audit", T.StringType())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.frombuffer(c.as_buffer(), np.uint8).astype(np.int64) - 65 for c in batch.column(1)]
            found = audits(codes)
            flat, starts = np.concatenate(codes), offsets(map(len, codes))
            owner = np.repeat(np.arange(len(codes)), np.diff(starts))
            roles, faults = flat % 4, flat // 4
            fits = np.isin(4 * roles[:-1] + roles[1:], (1, 6, 9)) | (owner[:-1] != owner[1:])
            columns = [np.bincount(owner[faults == k], minlength=len(codes)) for k in (1, 2, 3)]
            columns.append(np.bincount(owner[1:][~fits], minlength=len(codes)))
            prices = [REROLE * a.count(b"R") + DELETE * a.count(b"D") + INSERT * a.count(b"I") for a in found]
            stay = np.frombuffer(b"".join(a.replace(b"I", b"") for a in found), np.uint8) != ord("D")
            columns.append(np.array(prices) + TRUNCATED * np.bincount(owner[stay & (faults == 3)], minlength=len(codes)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns), pa.array([a.decode() for a in found])], schema.names)

    repaired = whole.mapInArrow(repair, schema)
    return repaired.join(numbers, "key").select(F.col("key.id").alias(id), "gaps", *names, "audit")


def _repaired(turns: DataFrame, repairs: DataFrame, id: str, turn: str, role: str, text: str) -> tuple[DataFrame, object]:
    """Turns behind their conversation's audit, in order, and a function that edits such batches."""
    rows = _ordered(turns, id, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    heads = repairs.select(F.struct(F.col(id).alias("id")).alias("key"), "audit")
    both = rows.unionByName(heads, allowMissingColumns=True)
    sorted_ = both.repartition("key").sortWithinPartitions("key", F.col("audit").isNull(), *_ORDER[1:])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, str | None, str | None]]:
        """Each conversation's id with None, then its role and text for each turn that it has after repair."""
        last, edits, before = None, iter(""), ""

        def until_turn() -> Iterator[tuple[pa.Scalar, str, str]]:
            nonlocal before, edit
            for edit in edits:
                if edit != "I":
                    return
                before = "assistant" if before == "user" else "user"
                yield last, before, ""
            edit = ""

        edit = ""
        for batch in batches:
            for key, own, said, audit in zip(batch.column(0), *(batch.column(k).to_pylist() for k in (1, 2, 3))):
                if audit is not None:
                    yield from until_turn()
                    last, edits, before = key["id"], iter(audit), ""
                    yield last, None, None
                    continue
                yield from until_turn()
                if edit != "D":
                    if edit == "R":
                        own = "assistant" if before == "user" else "user"
                    before = {"u": "user", "a": "assistant"}.get(own[:1], "")
                    yield last, own, said
        yield from until_turn()

    return sorted_.select("key", "role", "text", "audit"), edited


def repaired_turns(turns: DataFrame, repairs: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """The turns of all conversations after the edits that ``repair_conversations`` found, numbered from 0."""
    rows, edited = _repaired(turns, repairs, id, turn, role, text)
    kind = repairs.schema[id]
    schema = T.StructType([kind, T.StructField(turn, T.LongType()), T.StructField(role, T.StringType()), T.StructField(text, T.StringType())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, places, roles, texts, place, size = [], [], [], [], 0, 0
        for conversation, own, said in edited(batches):
            if own is None:
                place = 0
                continue
            ids.append(conversation.as_py())
            places.append(place)
            roles.append(own)
            texts.append(said)
            place, size = place + 1, size + len(said)
            if size > 1 << 22 or len(ids) > 10_000:
                yield pa.RecordBatch.from_pydict({id: ids, turn: places, role: roles, text: texts})
                ids, places, roles, texts, size = [], [], [], [], 0
        if ids:
            yield pa.RecordBatch.from_pydict({id: ids, turn: places, role: roles, text: texts})

    return rows.mapInArrow(write, schema)


def repaired_hashes(turns: DataFrame, repairs: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role",
                    text: str = "text") -> DataFrame:
    """``sha256`` of each repaired conversation, written as lines of ``role:text``, for finding what changed.

    A hash takes a text in order, so one task reads a whole conversation, but holds one batch of it.
    """
    rows, edited = _repaired(turns, repairs, id, turn, role, text)
    schema = T.StructType([repairs.schema[id], T.StructField("sha256", T.StringType())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, between = [], [], b""
        for conversation, own, said in edited(batches):
            if own is None:
                ids.append(conversation.as_py())
                hashes.append(hashlib.sha256())
                between = b""
            else:
                hashes[-1].update(between + f"{own}:{said}".encode())
                between = b"\n"
        yield pa.RecordBatch.from_pydict({id: ids, "sha256": [h.hexdigest() for h in hashes]})

    return rows.mapInArrow(write, schema)
