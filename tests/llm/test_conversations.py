"""Conversation repair against a plain shortest path over all edits; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from shoplake.llm import conversations

COLUMNS = ("conv", "turn", "role", "text")
SCHEMA = "conv long, turn long, role string, text string, audit string"


def plain_edits(turns: str) -> tuple[int, str]:
    """The least (cost, letters) over all edits, one turn after the other."""
    legal = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}

    def with_insertions(reached: dict) -> dict:
        for _ in range(3):
            for state, (cost, letters) in list(reached.items()):
                for role in "ua":
                    if (state, role) in legal:
                        found = (cost + 5, letters + "I")
                        after = legal[state, role]
                        reached[after] = min(reached.get(after, found), found)
        return reached

    reached = with_insertions({0: (0, "")})
    for turn in turns:
        following: dict = {}
        for state, (cost, letters) in reached.items():
            moves = [(state, 2, "D")]
            if turn != "x":
                extra = 5 if turn.isupper() else 0
                moves += [(legal[state, r], extra + (r != turn.lower()), "K" if r == turn.lower() else "R") for r in {"u", "a", turn.lower()} if (state, r) in legal]
            for after, price, letter in moves:
                found = (cost + price, letters + letter)
                following[after] = min(following.get(after, found), found)
        reached = with_insertions(following)
    return min(reached[end] for end in (0, 3) if end in reached)


@pytest.mark.parametrize("block", [5, 512])
def test_edits_are_the_cheapest_and_first_in_the_alphabet(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    draw = random.Random(block)
    for _ in range(1_500):
        turns = "".join(draw.choice("suaoSUAOxuaua") for _ in range(draw.randint(0, 14)))
        assert conversations.cheapest_edits(turns) == plain_edits(turns)


def test_repair_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "cut sho"),
        (3, 0, "assistant", "A."), (3, 1, None, "B."), (3, None, "system", "S."),
        (4, 0, "user", None), (4, 1, None, " \n"),
        (None, 5, "user", "Why?"), (None, 6, "user", "So."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    repairs = conversations.find_repairs(turns, *COLUMNS)
    found = {r["conv"]: tuple(r)[1:] for r in repairs.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 1, 1, 1, 6, "DDD"),
        3: (0, 0, 0, 0, 2, 2, "KRR"),
        4: (0, 2, 0, 0, 1, 4, "DD"),
        None: (0, 0, 0, 0, 1, 1, "KR"),
    }
    repaired = conversations.repaired_turns(turns, repairs, *COLUMNS)
    assert {(r["conv"], r["place"], r["role"], r["text"]) for r in repaired.collect()} == {
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (3, 0, "system", "S."), (3, 1, "user", "A."), (3, 2, "assistant", "B."),
        (None, 0, "user", "Why?"), (None, 1, "assistant", "So."),
    }
    digests = {r["conv"]: r["repaired_sha256"] for r in conversations.repaired_digests(turns, repairs, *COLUMNS).collect()}
    assert digests[2] == hashlib.sha256(b"").hexdigest()
    assert digests[3] == hashlib.sha256(b"system:S.\nuser:A.\nassistant:B.").hexdigest()
    assert conversations.find_repairs(turns.limit(0), *COLUMNS).count() == 0


def test_conversations_longer_than_a_block(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "") for i in range(1_200)]
    repair = conversations.find_repairs(spark.createDataFrame(rows, SCHEMA), *COLUMNS).first()
    assert (repair["cost"], repair["audit"]) == (0, "K" * 1_200)
