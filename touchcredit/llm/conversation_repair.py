"""Repairs damaged conversations with the fewest and cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns are told apart by the first letter of their role.
A turn can be at fault: *blank* (no visible character), *duplicate* (same role and
text as an earlier turn) or *truncated* (its last visible character doesn't end a
sentence); the first that applies counts. Edits and their costs:

=========  ====  =======================================================
Keep          0  not for blank or duplicate turns
Rerole        3  makes it a user or assistant turn; not for those either
Delete        4
Insert        3  an empty user or assistant turn, anywhere
=========  ====  =======================================================

A truncated turn that isn't deleted adds 3. Of equally cheap repairs, the one
whose edits have the least initials in ASCII order is taken.

What a turn allows depends only on its symbol: role letter and fault. Its effect
on the cost of each state of the conversation is a small min-plus matrix. Equal
symbols in a row are one run, and the cost vector passes a run of n turns in about
log n steps, by binary powers of the matrix that are computed once. The edits are
then unrolled by halving each run.

The plan is made from role letters and faults without any text, and the texts are
read once to apply it. A conversation's plan is one value, made by a single task
that streams over its turns and holds a byte or two for each; duplicates are found
before that, spread by role and text.

Odd input: turns are taken in the order of ``turn``, nulls first; at one turn by
role, then by a hash of the text, so reruns agree. A null role or text counts as one
space. Repeated rows are duplicates. A null conv_id is a conversation of its own.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.sources.tables import stored

START, SYSTEM, USER, ASSISTANT = range(4)  # what the last turn was
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
FAULTS = ("sound", "truncated", "duplicate", "blank")
NEVER = 1 << 60
PLAN = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def turn_edits(symbol: tuple[str, str], state: int) -> list[tuple[int, str, int]]:
    """(cost, initials, next state) of every way past a turn, inserted turns before it included."""
    letter, fault = symbol
    found = []
    for inserted in range(3):
        cost, edits = INSERT * inserted, "I" * inserted
        found.append((cost + DELETE, edits + "D", state))
        if fault in ("sound", "truncated"):
            cost += TRUNCATED * (fault == "truncated")
            found.append((cost + REROLE, edits + "R", NEXT[state]))
            kept = SYSTEM if state == START and letter == "s" else NEXT[state] if letter == {USER: "u", ASSISTANT: "a"}[NEXT[state]] else None
            if kept is not None:
                found.append((cost, edits + "K", kept))
        state = NEXT[state]
    return found


@lru_cache(None)
def power(symbol: tuple[str, str], k: int) -> np.ndarray:
    """Least cost from each state to each over 2**k turns of one symbol."""
    if k == 0:
        step = np.full((4, 4), NEVER)
        for state in range(4):
            for cost, _, after in turn_edits(symbol, state):
                step[state, after] = min(step[state, after], cost)
        return step
    half = power(symbol, k - 1)
    return np.minimum((half[:, :, None] + half[None]).min(axis=1), NEVER)


@lru_cache(1 << 16)
def before_run(symbol: tuple[str, str], length: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost to the end from each state before a run, given that after it."""
    costs = np.array(after)
    for k in range(length.bit_length()):
        if length >> k & 1:
            costs = np.minimum((power(symbol, k) + costs).min(axis=1), NEVER)
    return tuple(costs.tolist())


@lru_cache(1 << 12)
def run_edits(symbol: tuple[str, str], length: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The edits of a run and the state they lead to."""
    if length == 1:
        _, edits, state = min((cost + after[to], edits, to) for cost, edits, to in turn_edits(symbol, state))
        return edits, state
    second = length // 2
    first_edits, state = run_edits(symbol, length - second, state, relative(before_run(symbol, second, after)))
    second_edits, state = run_edits(symbol, second, state, after)
    return first_edits + second_edits, state


def relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs above the least one, so that equal choices share a cache entry."""
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(runs: list[tuple[tuple[str, str], int]]) -> tuple[int, str]:
    """Cost and edit initials of the cheapest repair of runs of (symbol, number of turns)."""
    costs = [(0, 2 * INSERT, INSERT, 0)]  # the end: a pair may have to be completed
    for symbol, length in reversed(runs):
        costs.append(before_run(symbol, length, relative(costs[-1])))
    total = sum(min(c) for c in costs[:-1]) + costs[-1][START]
    edits, state = [], START
    for (symbol, length), after in zip(runs, costs[-2::-1]):
        found, state = run_edits(symbol, length, state, relative(after))
        edits.append(found)
    return total, "".join(edits) + {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}[state]


def _in_order(turns: DataFrame) -> DataFrame:
    return turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("hash", F.xxhash64("text"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation in ``turns`` (conv_id, turn, role, text).

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles don't
    follow each other, ``audit`` has the initials of the edits in order.
    """
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(last == "", "blank").when(last.isin(".", "!", "?"), "sound").otherwise("truncated")
    rows = _in_order(turns).select("conv_id", "turn", "role", "hash", F.xxhash64(F.lit(1), "text").alias("hash2"), fault.alias("fault"))
    earlier = Window.partitionBy("conv_id", "role", "hash", "hash2").orderBy("turn")
    rows = rows.withColumn("again", (F.row_number().over(earlier) > 1) & (F.col("fault") != "blank"))
    rows = rows.withColumn("fault", F.when(F.col("again"), "duplicate").otherwise(F.col("fault")))
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "hash", "again")
    dealt = dealt.select("conv_id", "turn", F.substring("role", 1, 1).alias("letter"), "fault")

    def plan(batches):
        def each():
            for batch in batches:
                yield from zip(*(batch.column(i).to_pylist() for i in range(4)))

        out = []
        for conv_id, rows in groupby(each(), key=lambda r: r[0]):
            runs, faults, first, last, distinct, illegal, before = [], dict.fromkeys(FAULTS, 0), None, None, 0, 0, None
            for _, turn, letter, fault in rows:
                faults[fault] += 1
                distinct += turn is not None and turn != last
                first, last = (turn if first is None else first), turn
                illegal += before is not None and before + letter not in ("su", "ua", "au")
                before = letter
                symbol = (letter if letter in ("s", "u", "a") else "", fault)
                if runs and runs[-1][0] == symbol:
                    runs[-1][1] += 1
                else:
                    runs.append([symbol, 1])
            gaps = last - first + 1 - distinct if distinct else 0
            out.append((conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *cheapest_edits(runs)))
            if len(out) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    names = [c.split()[0] for c in PLAN.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()]
    return dealt.mapInArrow(plan, PLAN)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the turns after the edits of ``plans``, in order within a partition."""
    rows = _in_order(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "hash", "text")
    plan = plans.select("conv_id", "audit", *[F.lit(None).cast(t).alias(c) for c, t in (("turn", "bigint"), ("role", "string"), ("hash", "bigint"), ("text", "string"))])
    dealt = plan.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "hash")

    def apply(batches):
        edits, ends, left, state, position = iter(()), "", 0, START, 0
        for batch in batches:
            out = []
            for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if audit is not None:
                    ends = audit[len(audit.rstrip("I")) :]
                    edits, state, position = iter(audit[: len(audit) - len(ends)]), START, 0
                    left = len(audit) - len(ends) - audit.count("I", 0, len(audit) - len(ends))
                    continue
                for edit in edits:
                    if edit in "IR":
                        state = NEXT[state]
                        out.append((conv_id, position, ROLES[state], "" if edit == "I" else text))
                    elif edit == "K":
                        state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                        out.append((conv_id, position, role, text))
                    position += edit != "D"
                    if edit != "I":
                        break
                left -= 1
                if left == 0:
                    for _ in ends:
                        state = NEXT[state]
                        out.append((conv_id, position, ROLES[state], ""))
                        position += 1
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))], ["conv_id", "position", "role", "text"])

    return dealt.mapInArrow(apply, "conv_id bigint, position bigint, role string, text string")


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): hash of the ``role:text`` lines of each conversation.

    ``repaired`` is what ``repaired_turns`` returns, in its own partitions and order.
    """

    def digest(batches):
        conv = sha = None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if position == 0:
                    if sha:
                        done.append((conv, sha.hexdigest()))
                    conv, sha = conv_id, hashlib.sha256()
                sha.update(f"{'\n' if position else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_pylist([{"conv_id": c, "repaired_sha256": h} for c, h in done], schema)
        if sha:
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "repaired_sha256": sha.hexdigest()}], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    return repaired.mapInArrow(digest, "conv_id bigint, repaired_sha256 string")


def repair_report(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cost, edits and hash of the repaired text for every id in ``conv_ids``.

    A conversation without turns has no faults and nothing to repair.
    """
    plans = stored(repair_plans(turns), "repair-plans")
    digests = repaired_digests(repaired_turns(turns, plans))
    facts = plans.unionByName(digests, allowMissingColumns=True).unionByName(conv_ids.select("conv_id").distinct(), allowMissingColumns=True)
    numbers = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = hashlib.sha256().hexdigest()
    texts = [F.coalesce(F.max(c), F.lit(e)).alias(c) for c, e in (("audit", ""), ("repaired_sha256", nothing))]
    return facts.groupBy("conv_id").agg(*numbers, *texts)
