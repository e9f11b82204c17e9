"""Conversation repair against all edits of short conversations."""

from __future__ import annotations

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import conversations as C

# Made-up chat turns: good ones, blank and cut-off ones, and unknown speakers.
TURNS = st.tuples(st.sampled_from(["user", "assistant", "system", "u", "", "tool"]),
                  st.sampled_from(["Yes.", "No!", "Why?", "cut o", "", " \t", "Yes. "]))


def all_repairs(turns: list[C.Turn], most: int) -> list[tuple[int, str, str]]:
    """(cost, audit, speakers' initials) of every way to edit the turns for at most ``most``."""
    out = []

    def extend(i: int, cost: int, audit: str, roles: str) -> None:
        if cost > most:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            out.append((cost, audit, roles))
        for r in "ua":
            extend(i, cost + 2, audit + "I", roles + r)
        if i < len(turns):
            t = turns[i]
            extend(i + 1, cost + 3, audit + "D", roles)
            if t.fault not in ("blank", "duplicate"):
                more = t.fault == "truncated"
                extend(i + 1, cost + more, audit + "K", roles + (t.role[:1] or "-"))
                for r in "ua":
                    extend(i + 1, cost + more + 2, audit + "R", roles + r)

    extend(0, 0, "", "")
    return out


def repaired(rows):
    return list(C.repair(C.with_faults(C.Turn(i, r, t) for i, (r, t) in enumerate(rows))))


def cost_of(edits):
    return sum(C.COSTS[k] + (k != "D" and t.fault == "truncated") for k, t in edits)


@given(st.lists(TURNS, max_size=4))
@settings(max_examples=150, deadline=None)
def test_repair_is_the_first_of_the_cheapest(rows):
    edits = repaired(rows)
    turns = list(C.with_faults(C.Turn(i, r, t) for i, (r, t) in enumerate(rows)))
    best = min(all_repairs(turns, cost_of(edits)))
    assert (cost_of(edits), "".join(k for k, _ in edits)) == best[:2]
    assert "".join(t.role[:1] for k, t in edits if k != "D") == best[2]


def plain_repair(turns: list[C.Turn]) -> tuple[int, str]:
    """The same dynamic program over whole strings."""
    def insert(best):
        for _ in range(3):
            for place, (cost, audit) in list(best.items()):
                then = C.CHOSEN[place]
                best[then] = min(best.get(then, (1 << 60, "")), (cost + 2, audit + "I"))
        return best

    best = insert({C.START: (0, "")})
    for t in turns:
        found = {}
        for place, (cost, audit) in best.items():
            for kind, more, then in C.candidates(t, place):
                found[then] = min(found.get(then, (1 << 60, "")), (cost + more, audit + kind))
        best = insert(found)
    return min(best[p] for p in C.COMPLETE if p in best)


@given(st.lists(TURNS.map(lambda t: t), min_size=100, max_size=700), st.booleans())
@settings(max_examples=25, deadline=None)
def test_long_conversations_settle_on_the_way(rows, all_users):
    rows = [("user" if all_users else r, f"{i} {t}") for i, (r, t) in enumerate(rows)]
    edits = repaired(rows)
    turns = list(C.with_faults(C.Turn(i, r, t) for i, (r, t) in enumerate(rows)))
    assert (cost_of(edits), "".join(k for k, _ in edits)) == plain_repair(turns)


def test_colliding_hashes_do_not_change_the_repair(monkeypatch):
    rows = [("user", f"{i}.") for i in range(60)] + [("assistant", "cut"), ("system", "x."), ("user", "")] * 5
    expected = "".join(k for k, _ in repaired(rows))
    monkeypatch.setattr(C, "HASH_MODULUS", 2)
    assert "".join(k for k, _ in repaired(rows)) == expected


# Made-up conversations with odd rows: nulls, equal numbers, repeats.
ODD = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 4, "user", "Hi."), (2, None, None, None),
       (2, None, "user", "One."), (3, 5, "assistant", "a"), (3, 5, "assistant", "a"), (None, 1, "user", "Yes.")]


def test_audits_and_repaired_turns_of_odd_rows(spark):
    turns = spark.createDataFrame([(*r, "x") for r in ODD], "conv_id long, turn int, role string, text string, step string")
    got = {r.conv_id: tuple(r)[1:] for r in C.audit_conversations(turns.repartition(3)).collect()}

    def digest(text):
        return sha256(text.encode()).hexdigest()

    assert got[1] == (2, 0, 1, 0, 0, 3, "KKD", digest("user:Hi.\nassistant:Hello."))
    assert got[2] == (0, 1, 0, 0, 1, 5, "DKI", digest("user:One.\nassistant:"))
    assert got[3] == (0, 0, 1, 1, 1, 6, "DD", digest(""))
    assert got[None] == (0, 0, 0, 0, 0, 2, "KI", digest("user:Yes.\nassistant:"))
    rows = C.repaired_turns(turns).where("conv_id = 2").orderBy("step").collect()
    assert [tuple(r) for r in rows] == [
        (2, 1, "D", "blank", None, "", ""), (2, 2, "K", None, None, "user", "One."), (2, 3, "I", None, None, "assistant", "")]


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert C.audit_conversations(turns).count() == C.repaired_turns(turns).count() == 0
