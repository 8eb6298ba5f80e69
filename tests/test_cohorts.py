"""Visitor cohorts and forecasts on hand-worked rows."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows
from touchcredit.operators import cleaning, cohorts
from touchcredit.operators.skew import SkewSettings
from touchcredit.sources.tables import CONVERSIONS, SESSION_COSTS, SESSION_SOURCES


def test_cohort_with_gaps_and_a_week_boundary(spark, monkeypatch):
    # 2026-06-07 is a Sunday, 2026-06-08 a Monday. v2 and v3 are won by no named channel.
    sessions = [
        ("s2", "v1", "2026-06-07", "23:59:59", "Search"), ("s1", "v1", "2026-06-07", "23:59:59", "Email"), ("s3", "v1", "2026-06-08", "00:00:00", "Search"),
        ("s4", "v1", "2026-06-23", "10:00:00", "Search"), ("s5", "v2", "2026-06-10", "10:00:00", None), ("s6", "v3", "2026-06-14", "10:00:00", None),
    ]
    conversions = [
        ("c0", "v1", "2026-06-07", "23:59:58", 99.0), ("c1", "v1", "2026-06-07", "23:59:59", 10.0), ("c2", "v1", "2026-06-29", "08:00:00", None),
        ("c3", "v2", "2026-06-10", "11:00:00", 5.0), ("c4", "v9", "2026-06-10", "11:00:00", 7.0),
    ]
    s = cleaning.clean_sessions(spark.createDataFrame([(*r, 0, 0, 0) for r in sessions * 2], SESSION_SOURCES))
    c = cleaning.clean_conversions(spark.createDataFrame(conversions, CONVERSIONS))
    costs = spark.createDataFrame([("s1", 1.0), ("s2", 2.0), ("s2", 2.0), ("s3", 4.0), ("s4", None), ("s6", 0.5)], SESSION_COSTS)
    want = [
        ("Email", "2026-06-01", 0, 1, 1, 10.0, 3.0, 10.0, 3.0),
        ("Email", "2026-06-01", 1, 1, 0, 0.0, 4.0, 10.0, 7.0),
        ("Email", "2026-06-01", 3, 1, 0, 0.0, 0.0, 10.0, 7.0),
        ("Email", "2026-06-01", 4, 1, 1, 0.0, 0.0, 10.0, 7.0),
        (None, "2026-06-08", 0, 2, 1, 5.0, 0.5, 5.0, 0.5),
    ]
    assert_same_rows(cohorts.acquisition_payback(s, c, costs).collect(), want)
    split = SkewSettings(hot_rows=1, rows_per_salt=1)
    monkeypatch.setattr(cohorts, "salted_join", lambda *a, join=cohorts.salted_join, **k: join(*a, settings=split, **k))
    assert_same_rows(cohorts.acquisition_payback(s, c, costs).collect(), want)


def test_growth_is_learned_from_days_that_are_old_enough(spark):
    # Day 1 earned 1 at once, 1 more the next day and 2 on the third; day 3 has only its first day behind it.
    rows = [("2026-06-01", 0, 1.0), ("2026-06-01", 1, 1.0), ("2026-06-01", 2, 2.0), ("2026-06-02", 0, 1.0), ("2026-06-02", 1, 2.0), ("2026-06-03", 0, 8.0), ("2026-06-01", 9, 50.0)]
    scored = spark.createDataFrame(rows, "event_date string, lag int, ihc double")
    growth = {r.age: r.growth for r in cohorts.growth_by_age(scored, "2026-06-03", 3).collect()}
    assert growth == pytest.approx({0: 5 / 2 * 4 / 2, 1: 4 / 2, 2: 1.0, 3: 1.0})
