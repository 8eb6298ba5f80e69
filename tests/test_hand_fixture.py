"""A small hand-worked journey set with known journeys, credit and report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from touchcredit.operators import cleaning, journey_stats, journeys, native_scoring, reporting
from touchcredit.sources.tables import CONVERSIONS, SESSION_COSTS, SESSION_SOURCES

SESSIONS = [
    ("s1", "u1", "2023-09-01", "23:00:00", "Search", 1, 0, 0),
    ("s2", "u1", "2023-09-02", "09:00:00", "Email", 1, 0, 0),
    ("s3", "u1", "2023-09-02", "10:00:00", "Direct", 0, 1, 0),
    ("s4", "u1", "2023-09-03", "08:00:00", "Search", 0, 0, 1),
    ("s5", "u1", "2023-09-04", "12:00:00", "Social", 1, 1, 0),
    ("s6", "u2", "2023-09-01", "12:00:00", "Search", 1, 0, 0),
]
CONVS = [
    ("c1", "u1", "2023-09-02", "10:00:00", 90.0),
    ("c2", "u1", "2023-09-03", "09:30:00", 60.0),
    ("c3", "u3", "2023-09-02", "12:00:00", 50.0),
]
COSTS = [("s1", 3.0), ("s2", None), ("s4", 2.0), ("s5", 4.0), ("s6", 1.5), ("s9", 7.0)]


@pytest.fixture(scope="module")
def frames(spark):
    s = spark.createDataFrame(SESSIONS, SESSION_SOURCES)
    c = spark.createDataFrame(CONVS, CONVERSIONS)
    k = spark.createDataFrame(COSTS, SESSION_COSTS)
    return s, c, k


def test_journeys_and_splits(frames):
    s, c, _ = frames
    jf = journeys.journey_frame(cleaning.clean_sessions(s), cleaning.clean_conversions(c))
    rows = {(r.conversion_id, r.session_id, r.conversion) for r in jf.collect()}
    assert rows == {
        ("c1", "s1", 0), ("c1", "s2", 0), ("c1", "s3", 1),
        ("c2", "s1", 0), ("c2", "s2", 0), ("c2", "s3", 0), ("c2", "s4", 0),
    }
    assert journeys.join_split_date_time(s, c).count() == 4
    assert journeys.session_conversion_pairs(s, c).count() == 10


def test_native_credit(frames):
    s, c, _ = frames
    jf = journeys.journey_frame(cleaning.clean_sessions(s), cleaning.clean_conversions(c))
    credit = {(r.conv_id, r.session_id): r.ihc for r in native_scoring.attribution_native(jf).collect()}
    for conv in ("c1", "c2"):
        assert credit[(conv, "s1")] == pytest.approx(1 / 2)
        assert credit[(conv, "s2")] == pytest.approx(1 / 6)
        assert credit[(conv, "s3")] == pytest.approx(1 / 3)
    assert credit[("c2", "s4")] == pytest.approx(0.0)


def test_native_report(frames):
    s, c, k = frames
    sc = cleaning.clean_sessions(s)
    jf = journeys.journey_frame(sc, cleaning.clean_conversions(c))
    kpis = reporting.channel_kpis(sc, k, native_scoring.attribution_native(jf), c)
    expected = [
        ("Direct", "2023-09-02", None, 0.667, 50.0, 0.0, 0.0),
        ("Email", "2023-09-02", 0.0, 0.333, 25.0, 0.0, 0.0),
        ("Search", "2023-09-01", 4.5, 1.0, 75.0, 4.5, 16.667),
        ("Search", "2023-09-03", 2.0, 0.0, 0.0, 0.0, 0.0),
        ("Social", "2023-09-04", 4.0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(kpis.collect(), expected)


def test_conversion_without_journey(frames):
    s, c, _ = frames
    out = journey_stats.conversions_without_journey(cleaning.clean_sessions(s), cleaning.clean_conversions(c))
    assert [(r.conv_id, r.reason) for r in out.collect()] == [("c3", "no_sessions")]


def test_invalid_and_repeated_rows_are_handled(spark):
    # Made-up rows for the test: a repeat, an hour 24, an empty time and a 30 February.
    rows = SESSIONS + [
        SESSIONS[0],
        ("s7", "u1", "2023-09-01", "24:00:00", "Search", 1, 0, 0),
        ("s8", "u1", "2023-09-01", "", "Search", 1, 0, 0),
        ("s9", "u1", "2023-02-30", "10:00:00", "Search", 1, 0, 0),
    ]
    s = spark.createDataFrame(rows, SESSION_SOURCES)
    clean = cleaning.clean_sessions(s)
    assert sorted(r.session_id for r in clean.collect()) == ["s1", "s2", "s3", "s4", "s5", "s6"]
    q = cleaning.quarantine_rows(s, None, None)
    assert sorted((r.row_key, r.raw) for r in q.collect()) == [
        ("s7", "2023-09-01 24:00:00"),
        ("s8", "2023-09-01 "),
        ("s9", "2023-02-30 10:00:00"),
    ]
    ts = clean.where(F.col("session_id") == "s1").select(F.col("event_ts").cast("string")).first()[0]
    assert ts == "2023-09-01 23:00:00"
