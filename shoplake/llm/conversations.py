"""Repair of conversations: turns that are blank, repeated, cut short or out of order.

A legal conversation may open with a system turn and then alternates between user and assistant,
ending with the assistant. The cheapest edits that make a conversation legal are a shortest path
through a lattice: one axis is the number of turns read, the other what the last turn kept was.
The path is searched from both ends at once. Where several paths cost the same, the one whose
edits come first in the alphabet is taken, so the result does not depend on the order of the search.

Edits are written as one letter for each turn: K keeps it, R gives it the role of user or assistant
that is due, D deletes it; I inserts an empty turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT = 1, 2, 5
#: What it costs to leave a turn that is cut short.
CUT = 5
#: Which role's initial may follow: at the start, after the system's turn, the user's and the assistant's.
NEXT: list[dict[str, int]] = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
ENDS = (0, 3)
#: Turns that one search covers; the results of longer conversations' blocks are put together.
BLOCK = 512
#: How a turn is written for the search: its role's initial, a capital if it is cut short, or this if it has to go.
GONE = "x"
SPACE = " \t\n\x0b\x0c\r"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

Step = tuple[int, int, str]  # state, price, letter
Node = tuple[int, int]  # turns read, state


@lru_cache(maxsize=None)
def _steps(turn: str, back: bool) -> list[list[Step]]:
    """For each state, the steps that read a turn written as ``turn`` (the empty string: an insertion)."""
    found: list[list[Step]] = [[] for _ in NEXT]

    def add(before: int, after: int, price: int, letter: str) -> None:
        found[after if back else before].append((before if back else after, price, letter))

    extra = CUT if turn.isupper() else 0
    for state, following in enumerate(NEXT):
        if turn:
            add(state, state, DELETE, "D")
        if turn != GONE:
            for role in "ua":
                if role in following:
                    add(state, following[role], REROLE + extra if turn else INSERT, "R" if turn else "I")
            if turn.lower() in following:
                add(state, following[turn.lower()], extra, "K")
    return found


def cheapest_path(turns: str, start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from ``start`` to one of ``ends``; None if none do.

    Both searches settle nodes in order of cost, nodes of equal cost in reading direction, so a settled
    node has its final letters. They stop when no path left can cost as little as the best one met.
    """
    if not turns and start in ends:
        return 0, ""
    heaps: list[list[tuple[int, int, Node]]] = [[(0, 0, (0, start))], [(0, 0, (len(turns), end)) for end in ends]]
    labels: list[dict[Node, tuple[int, str]]] = [{node: (0, "") for _, _, node in heap} for heap in heaps]
    settled: list[set[Node]] = [set(), set()]
    best: tuple[int, str] | None = None
    while heaps[0] or heaps[1]:
        nearest = [heap[0][0] if heap else inf for heap in heaps]
        if best and sum(nearest) > best[0]:
            break
        back = nearest[1] < nearest[0]
        cost, _, node = heappop(heaps[back])
        if node in settled[back]:
            continue
        settled[back].add(node)
        read, state = node
        letters = labels[back][node][1]
        turn = turns[read - 1 : read] if back else turns[read : read + 1]
        moves = [(read, step) for step in _steps("", back)[state]]
        if turn:
            moves += [(read - 1 if back else read + 1, step) for step in _steps(turn, back)[state]]
        for place, (other, price, letter) in moves:
            reached = (place, other)
            label = (cost + price, letter + letters if back else letters + letter)
            if reached in settled[not back]:
                rest = labels[not back][reached]
                whole = (label[0] + rest[0], rest[1] + label[1] if back else label[1] + rest[1])
                best = min(best or whole, whole)
            if reached not in settled[back] and label < labels[back].get(reached, (inf, "")):
                labels[back][reached] = label
                heappush(heaps[back], (label[0], -place if back else place, reached))
    return best


_remembered = lru_cache(maxsize=20_000)(cheapest_path)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation."""
    reached: dict[int, tuple[int, str]] = {0: (0, "")}
    last = max(0, len(turns) - 1) // BLOCK * BLOCK
    for begin in range(0, last, BLOCK):
        following: dict[int, tuple[int, str]] = {}
        for state, (cost, letters) in reached.items():
            for end in range(len(NEXT)):
                part = _remembered(turns[begin : begin + BLOCK], state, (end,))
                if part:
                    whole = (cost + part[0], letters + part[1])
                    following[end] = min(following.get(end, whole), whole)
        reached = following
    found = [(cost, letters, _remembered(turns[last:], state, ENDS)) for state, (cost, letters) in reached.items()]
    return min((cost + rest[0], letters + rest[1]) for cost, letters, rest in found if rest)


def _faults(role: Column, text: Column, repeated: Column) -> Column:
    """The first fault of a turn: b (blank), d (duplicate), t (truncated), or an empty string."""
    last = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    return F.when(last == "", "b").when(repeated, "d").when(~last.isin(".", "!", "?"), "t").otherwise("")


def _order(*before: str) -> list[str]:
    return [*before, "turn", "role", "text"]  # nulls first


def _turns(df: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))]
    return df.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), *said)


def find_repairs(df: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: ``key``, its faults in numbers, ``cost`` and ``audit`` (letters of the cheapest edits).

    ``gaps`` counts the turn numbers missing between the smallest and the greatest, ``illegal`` the
    neighbours whose roles may not follow each other. Turns are taken in order of their number, those
    without one first; turns with the same number in order of role and text. Null roles and texts
    count as empty, and rows with a null key are one conversation. Texts stay in Spark; for each turn
    of a conversation a task holds two letters.
    """
    names = ["key", *COUNTS, "audit"]
    same = Window.partitionBy("key", "role", "text").orderBy("turn")
    # Rows of a conversation are in one partition by now, so the window only sorts them.
    turns = _turns(df, key, turn, role, text).repartition("key").withColumn("fault", _faults(F.col("role"), F.col("text"), F.row_number().over(same) > 1))
    ordered = turns.sortWithinPartitions(*_order("key")).select("key", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")

    def report(initials: list[str], faults: list[str], gaps: int) -> tuple:
        roles = [x if x in ("s", "u", "a") else "o" for x in initials]
        cost, audit = cheapest_edits("".join(GONE if f in ("b", "d") else r.upper() if f else r for r, f in zip(roles, faults)))
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rows = [], []
        initials, faults, gaps, before = [], [], 0, None
        for batch in batches:
            for now, number, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if faults and now != keys[-1]:
                    rows.append(report(initials, faults, gaps))
                    initials, faults, gaps, before = [], [], 0, None
                if not faults:
                    keys.append(now)
                initials.append(initial)
                faults.append(fault)
                if number is not None:
                    gaps += max(0, number - before - 1) if before is not None else 0
                    before = number
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(keys[: len(rows)], batch.schema.field(0).type), *map(pa.array, zip(*rows))], names)
                keys, rows = keys[len(rows) :], []
        if faults:
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), *(pa.array([x]) for x in report(initials, faults, gaps))], names)

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return ordered.mapInArrow(run, f"key {df.schema[key].dataType.simpleString()}, {counts}, audit string").withColumnRenamed("key", key)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, object, str | None]]:
    """Follow the edits: for each conversation its repair (True, key, letters), then its repaired turns (False, role, text)."""
    audit, at, state = "", 0, 0

    def due() -> str:
        return "assistant" if "a" in NEXT[state] else "user"

    def inserted() -> Iterator[tuple[bool, object, str | None]]:
        nonlocal at, state
        while audit[at : at + 1] == "I":
            role = due()
            at, state = at + 1, NEXT[state][role[0]]
            yield False, role, ""

    for batch in batches:
        for key, letters, role, text in zip(*(batch.column(c).to_pylist() for c in ("key", "audit", "role", "text"))):
            if letters is not None:
                yield from inserted()
                audit, at, state = letters, 0, 0
                yield True, key, letters
                continue
            yield from inserted()
            letter, at = audit[at], at + 1
            if letter != "D":
                role = due() if letter == "R" else role
                state = NEXT[state][role[0]]
                yield False, role, text
    yield from inserted()


def _with_repairs(df: DataFrame, repairs: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Each conversation's repair followed by its turns, in one partition and in order."""
    turns = _turns(df, key, turn, role, text).withColumn("is_turn", F.lit(True))
    heads = repairs.select(F.col(key).alias("key"), "audit", F.lit(False).alias("is_turn"))
    both = heads.unionByName(turns, allowMissingColumns=True)
    return both.repartition("key").sortWithinPartitions(*_order("key", "is_turn"))


def repaired_turns(df: DataFrame, repairs: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns of the repaired conversations: ``key``, ``place`` (from 0), ``role`` and ``text``.

    ``repairs`` comes from ``find_repairs`` on the same rows. A conversation of which nothing is left has no row.
    """
    names = ["key", "place", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, rows, key, place = None, [], None, 0

        def seen() -> Iterator[pa.RecordBatch]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("key").type
                yield batch

        for is_head, first, second in _edited(seen()):
            if is_head:
                key, place = first, 0
                continue
            rows.append((key, place, first, second))
            place += 1
            if len(rows) == 1_000:
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *map(pa.array, columns[1:])], names)
                rows = []
        if rows:
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *map(pa.array, columns[1:])], names)

    schema = f"key {df.schema[key].dataType.simpleString()}, place long, role string, text string"
    return _with_repairs(df, repairs, key, turn, role, text).mapInArrow(run, schema).withColumnRenamed("key", key)


def repaired_digests(df: DataFrame, repairs: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """``key`` and ``repaired_sha256``: the digest of each repaired conversation's ``role:text`` lines.

    Turns are fed to the digest one after the other, so no task holds a conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, keys, digests, hashed, joint = None, [], [], None, b""

        def seen() -> Iterator[pa.RecordBatch]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("key").type
                yield batch

        for is_head, first, second in _edited(seen()):
            if is_head:
                if hashed:
                    digests.append(hashed.hexdigest())
                if len(digests) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests)], ["key", "repaired_sha256"])
                    keys, digests = [], []
                keys.append(first)
                hashed, joint = hashlib.sha256(), b""
            else:
                hashed.update(b"%s%s:%s" % (joint, first.encode(), second.encode()))
                joint = b"\n"
        if hashed:
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array([*digests, hashed.hexdigest()])], ["key", "repaired_sha256"])

    schema = f"key {df.schema[key].dataType.simpleString()}, repaired_sha256 string"
    return _with_repairs(df, repairs, key, turn, role, text).mapInArrow(run, schema).withColumnRenamed("key", key)
