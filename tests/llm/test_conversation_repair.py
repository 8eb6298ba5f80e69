"""Conversation repair against a search over all edits, one turn at a time."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from touchcredit.llm import conversation_repair as repair

SOUND = re.compile("(s?(ua)+)?")


def plain_repair(turns):
    """(cost, audit, repaired turns) by keeping the best way to each last role, turn after turn.

    Ways are compared by cost, then by the initials of their edits.
    """

    def with_inserts(ways):
        for _ in range(3):
            for roles, (cost, audit, out) in list(ways.items()):
                for role in ("user", "assistant"):
                    offer(ways, roles, (cost + 3, audit + "I", [*out, (role, "")]), role)
        return ways

    def offer(ways, roles, way, role=None):
        if role is not None:
            start = roles in ("", "s")
            if role[:1] == "s" and roles != "" or role[:1] == "u" and not (start or roles == "a") or role[:1] == "a" and roles != "u" or role[:1] not in tuple("sua"):
                return
            roles = role[:1]
        if roles not in ways or way[:2] < ways[roles][:2]:
            ways[roles] = way

    ways, seen = {"": (0, "", [])}, set()
    for role, text in turns:
        visible = re.sub("[\x20\x09-\x0d]", "", text)
        must_go = not visible or (role, text) in seen
        seen.add((role, text))
        cut = 3 * (visible[-1:] not in (".", "!", "?"))
        after = {}
        for roles, (cost, audit, out) in with_inserts(ways).items():
            offer(after, roles, (cost + 4, audit + "D", out))
            if not must_go:
                offer(after, roles, (cost + cut, audit + "K", [*out, (role, text)]), role)
                for new in ("user", "assistant"):
                    offer(after, roles, (cost + cut + 3, audit + "R", [*out, (new, text)]), new)
        ways = after
    ways = with_inserts(ways)
    return min((way for roles, way in ways.items() if roles in ("", "a")), key=lambda w: w[:2])


def made_up_turns(rng, n):
    """Turns invented for the test, with odd roles, blanks, repeats and long runs of one role."""
    roles = np.repeat(rng.choice(["system", "user", "assistant", "tool", "", " "], n, p=[0.1, 0.4, 0.35, 0.05, 0.05, 0.05]), rng.integers(1, 4, n))[:n]
    kinds = rng.choice(6, n, p=[0.5, 0.2, 0.1, 0.1, 0.05, 0.05])
    texts = {0: "Text {}.", 1: "Cut {}", 2: "Same.", 3: " \t\n", 4: "", 5: "Why {}? \n"}
    return [(str(role), texts[int(k)].format(i)) for i, (role, k) in enumerate(zip(roles, kinds))]


def test_repairs_equal_a_plain_search(spark):
    rng = np.random.default_rng(5)
    conversations = {i: made_up_turns(rng, int(n)) for i, n in enumerate(rng.integers(1, 12, 300))}
    conversations[900] = [("user", f"Question {i}.") for i in range(1001)] + [("assistant", f"Cut {i}") for i in range(777)]
    conversations[901] = [("assistant", f"Answer {i}.") for i in range(64)]
    rows = [(c, t, role, text) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(7)
    plans = repair.repair_plans(turns).cache()
    texts = {}
    for r in sorted(repair.repaired_turns(turns, plans).collect(), key=lambda r: (r.conv_id, r.position)):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    hashes = {r.conv_id: r.repaired_sha256 for r in repair.repair_report(turns, turns).collect()}
    for r in plans.collect():
        cost, audit, out = plain_repair(conversations[r.conv_id])
        assert (r.cost, r.audit) == (cost, audit), conversations[r.conv_id]
        assert texts.get(r.conv_id, []) == out
        assert SOUND.fullmatch("".join(role[0] for role, _ in out))
        assert hashes[r.conv_id] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()


def test_faults_order_and_odd_rows(spark):
    # Made-up turns: a gap, repeats at one turn, nulls in every column, and a conversation without turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 2, "user", "Hi"), (1, 2, "user", "Hi"), (1, 5, "assistant", " "), (1, 6, "assistant", "Hello!"),
        (2, None, "user", "First?"), (2, None, "assistant", "Yes."), (3, None, None, None), (None, 1, "user", "Who?"), (None, 2, "assistant", "Nobody."),
    ]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, hash int, audit string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (4,)], "conv_id bigint")
    got = {r.conv_id: r[1:-1] for r in repair.repair_report(turns, ids).collect()}
    assert got == {
        1: (3, 1, 1, 1, 2, 11, "KKDDK"),
        2: (0, 0, 0, 0, 0, 6, "IKKI"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert repair.repair_report(turns.limit(0), ids.limit(0)).collect() == []


@pytest.mark.parametrize("n", [1, 2, 63, 64, 100_000])
def test_a_run_costs_what_its_turns_cost(n):
    cost, audit = repair.cheapest_edits([[("u", "sound"), n]])
    assert len(audit) - audit.count("I") == n
    assert cost == 3 * audit.count("R") + 4 * audit.count("D") + 3 * audit.count("I")
    assert cost == 3 * ((n + 1) // 2)
