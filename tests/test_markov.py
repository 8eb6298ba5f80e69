"""Removal effects against paths laid out one by one and a chain solved once per channel."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from helpers import assert_same_rows
from touchcredit.operators import cleaning, markov
from touchcredit.plans import jobs
from touchcredit.sources.tables import CONVERSIONS, SESSION_SOURCES


def plain_attribution(sessions, conversions):
    """``sessions`` as (user, time, id, channel), ``conversions`` as (user, time, revenue)."""
    visits, paths, revenue = defaultdict(list), [], 0.0
    for user, at, session_id, channel in sorted(sessions, key=lambda s: (s[1], s[2])):
        visits[user].append((at, channel))
    latest = {}
    for user, at, amount in conversions:
        path = [c for t, c in visits[user] if t <= at]
        if path:
            paths.append((path, "order"))
            revenue += amount or 0.0
        latest[user] = max(at, latest.get(user, at))
    paths += [([c for t, c in vs if user not in latest or t > latest[user]], "none") for user, vs in visits.items()]
    paths = [p for p in paths if p[0]]
    orders = sum(end == "order" for _, end in paths)
    if not orders:
        return []
    steps = Counter((a, b) for path, end in paths for a, b in zip([("start",), *path], [*path, (end,)]))
    states = [("start",), *sorted({c for path, _ in paths for c in path})]
    out = Counter()
    for (a, _), n in steps.items():
        out[a] += n

    def chance(without=None):
        a, b = np.eye(len(states)), np.zeros(len(states))
        for i, s in enumerate(states):
            b[i] = steps[s, ("order",)] / out[s]
            for j, t in enumerate(states):
                a[i, j] -= steps[s, t] / out[s] if t != without else 0
        return np.linalg.solve(a, b)[0]

    effects = {c: 1 - chance(c) / chance() for c in states[1:]}
    share = 1 / sum(effects.values())
    return [(c, e, orders * e * share, revenue * e * share) for c, e in effects.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_effects_equal_a_direct_solution(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    inp = jobs.Inputs(spark, tables_dir)
    sessions = inp.sessions_clean().where("channel_name is not null").select("user_id", "event_ts", "session_id", "channel_name").collect()
    conversions = inp.conversions_clean().select("user_id", "conv_ts", "revenue").collect()
    want = plain_attribution(sessions, conversions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that long histories are cut
    try:
        got = jobs.markov_attribution(spark, tables_dir)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert want and got.columns == ["channel_name", "removal_effect", "orders", "revenue"]
    assert_same_rows(got.collect(), want, rel=1e-6, abs_tol=1e-9)
    paths = inp.journeys().where("channel_label is not null").select("conversion_id").distinct().count()
    assert sum(r.orders for r in got.collect()) == pytest.approx(paths)


def test_hand_worked_paths(spark):
    # u1 buys twice, the second time at the moment of a session, and comes back later; u2 never buys.
    sessions = [
        ("a", "u1", "2026-06-01", "10:00:00", "order"), ("b", "u1", "2026-06-02", "10:00:00", "Email"), ("c", "u1", "2026-06-03", "10:00:00", None),
        ("d", "u1", "2026-06-04", "10:00:00", "Email"), ("e", "u2", "2026-06-01", "10:00:00", "Email"), ("f", "u2", "2026-06-01", "10:00:00", "Direct"),
    ]
    conversions = [("x", "u1", "2026-06-01", "12:00:00", 10.0), ("y", "u1", "2026-06-02", "10:00:00", None), ("z", "u3", "2026-06-02", "10:00:00", 5.0)]
    s = cleaning.clean_sessions(spark.createDataFrame([(*r, 0, 0, 0) for r in sessions], SESSION_SOURCES))
    c = cleaning.clean_conversions(spark.createDataFrame(conversions, CONVERSIONS))
    # Paths: order > bought; order > Email > bought; Email > lost; Email > Direct > lost.
    want = [("order", 2 / 3, 8 / 7, 40 / 7), ("Email", 1 / 2, 6 / 7, 30 / 7), ("Direct", 0.0, 0.0, 0.0)]
    assert_same_rows(markov.markov_attribution(s, c).collect(), want)
    assert markov.markov_attribution(s, c.limit(0)).collect() == []
