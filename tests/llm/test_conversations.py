"""Conversation repair against all possible edits of short conversations."""

import random
import re

import pytest

from ordino.llm import conversations
from ordino.llm.conversations import CheapestEdits, repair

TURNS = "conv_id long, turn long, role string, text string, cost string"


def best_by_trying_all(turns):
    """Least (cost, spelling) over every sequence of edits that leads to legal roles."""
    found = []

    def go(i, roles, cost, audit, inserted):
        if not re.fullmatch("s?(ua)*u?", roles):
            return
        if i == len(turns):
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((cost, audit))
        else:
            fault, role = turns[i]
            go(i + 1, roles, cost + 4, audit + "D", 0)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                go(i + 1, roles + (role or "?"), cost + extra, audit + "K", 0)
                for other in "ua":
                    go(i + 1, roles + other, cost + extra + 3, audit + "R", 0)
        if inserted < 2:
            for role in "ua":
                go(i, roles + role, cost + 3, audit + "I", inserted + 1)

    go(0, "", 0, "", 0)
    return min(found)


@pytest.mark.parametrize("stretch", [256, 2, 1])
def test_edits_equal_the_best_of_all(monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    monkeypatch.setattr(conversations, "RANK_SHIFT", conversations.TURN_BITS * stretch)
    monkeypatch.setattr(conversations, "COST_SHIFT", conversations.TURN_BITS * stretch + conversations.DIGIT_BITS)
    rnd = random.Random(stretch)
    for _ in range(150):
        turns = [(rnd.choice(["", "", "blank", "duplicate", "truncated"]), rnd.choice("ssuuaax")) for _ in range(rnd.randrange(5))]
        edits = CheapestEdits()
        for turn in turns:
            edits.add(*turn)
        assert edits.finish() == best_by_trying_all(turns)


def test_faults_and_repaired_turns(spark):
    # Made-up chat turns with faults put in by hand.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 8, "assistant", "Because"),
        (3, None, "assistant", None), (3, 2, None, "Yes."), (3, 4, "user", "\t"),
        (None, 1, "user", "Who?"),
    ]
    found = {r.conv_id: r for r in repair(spark.createDataFrame([(*r, "x") for r in rows], TURNS)).collect()}
    assert len(found) == 4
    numbers = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert numbers(found[1]) == (0, 0, 0, 0, 0, 0, "KKK")
    assert numbers(found[2]) == (2, 0, 1, 1, 1, 7, "KDK")
    assert numbers(found[3]) == (1, 2, 0, 0, 2, 12, "DDD")
    assert numbers(found[None]) == (0, 0, 0, 0, 0, 3, "KI")
    assert [tuple(t) for t in found[2].repaired] == [("user", "Why?"), ("assistant", "Because")]
    assert found[3].repaired == []
    assert [tuple(t) for t in found[None].repaired] == [("user", "Who?"), ("assistant", "")]


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Part {i}. " + "long " * 50 + "end.") for i in range(3000)]
    row = repair(spark.createDataFrame([(*r, "x") for r in rows], TURNS)).collect()[0]
    assert (row.cost, row.audit) == (6, "I" + "K" * 3000 + "I")
    assert repair(spark.createDataFrame([], TURNS)).count() == 0
