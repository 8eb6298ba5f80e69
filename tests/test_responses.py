"""Decoding scorer envelopes: accepted, partial, rejected, lost and repaired."""

from __future__ import annotations

import datetime
import json

import pytest

from helpers import assert_same_rows
from touchcredit.operators import cleaning, responses
from touchcredit.sources.tables import SCORER_RESPONSES
from touchcredit.streaming import streams


def row(c, s, i, h, cl, ihc):
    return {"conversion_id": c, "session_id": s, "initializer": i, "holder": h, "closer": cl, "ihc": ihc}


def at(sec):
    return datetime.datetime(2026, 6, 15, 2, 0, sec)


@pytest.fixture(scope="module")
def archive(spark):
    # Made-up scorer replies for the test, covering each outcome.
    ok = json.dumps({"statusCode": 200, "value": [row("c1", "s1", 0.6, 0.5, 0.0, 0.4), row("c1", "s2", 0.4, 0.5, 1.0, 0.6)], "partialFailureErrors": []})
    part = json.dumps({"statusCode": 206, "value": [row("c2", "s1", 1.0, 0.0, 0.0, 0.5)], "partialFailureErrors": [{"conversion_id": "c9", "error": "x"}]})
    rest = json.dumps({"statusCode": 200, "value": [row("c2", "s3", 0.0, 0.0, 1.0, 0.5)], "partialFailureErrors": []})
    rejected = json.dumps({"statusCode": 400, "value": None, "partialFailureErrors": [{"conversion_id": "c3", "error": "too long"}]})
    limited = json.dumps({"statusCode": 429, "value": [], "partialFailureErrors": "rate limit"})
    truncated = ok[:40]
    retry_ok = json.dumps({"statusCode": 200, "value": [row("c4", "s7", 1.0, 0.0, 1.0, 1.0)], "partialFailureErrors": []})
    rows = [
        (1, 1, 1, at(1), 200, ok, None),
        (2, 2, 1, at(2), 206, part, None),
        (3, 3, 1, at(3), 200, rest, None),
        (4, 4, 1, at(4), 400, rejected, None),
        (5, 5, 1, at(5), 429, limited, None),
        (6, 5, 2, at(6), 200, truncated, "ContentTypeError: response body truncated"),
        (7, 6, 1, at(7), None, None, "ClientTimeout: no response"),
        (8, 6, 2, at(8), 200, retry_ok, None),
    ]
    return spark.createDataFrame(rows, SCORER_RESPONSES)


def test_parse_outcomes(archive):
    p = {r.response_id: r for r in responses.parse_responses(archive).collect()}
    assert p[1].accepted and p[1].n_values == 2 and p[1].errors_json == "[]"
    assert p[2].accepted and json.loads(p[2].errors_json) == [{"conversion_id": "c9", "error": "x"}]
    assert not p[4].accepted and p[4].status == 400 and p[4].n_values is None
    assert not p[5].accepted and json.loads(p[5].errors_json) == "rate limit"
    assert not p[6].parse_ok and p[6].status == 200 and p[6].errors_json is None
    assert not p[7].parse_ok and p[7].status is None


def test_audit(archive):
    a = {r.batch_id: r for r in responses.scoring_audit(archive).collect()}
    assert a[2].n_failed_journeys == 1 and a[2].accepted_attempt == 1
    assert not a[4].accepted and a[4].n_score_rows == 0 and a[4].last_status == 400
    assert not a[5].accepted and a[5].n_attempts == 2 and a[5].last_error.startswith("ContentTypeError")
    assert a[6].accepted and a[6].accepted_attempt == 2 and a[6].last_error.startswith("ClientTimeout")


def test_split_journey_rescaled_and_bad_bodies_ignored(archive):
    credit = {(r.conv_id, r.session_id): r.ihc for r in responses.attribution_from_responses(archive).collect()}
    assert credit[("c2", "s1")] == pytest.approx(0.5) and credit[("c2", "s3")] == pytest.approx(0.5)
    assert credit[("c1", "s1")] == pytest.approx(0.4)
    assert ("c3", "s1") not in credit
    assert set(credit) == {("c1", "s1"), ("c1", "s2"), ("c2", "s1"), ("c2", "s3"), ("c4", "s7")}


def test_zero_holder_gives_null_and_others_unaffected(spark):
    body = json.dumps({"statusCode": 200, "value": [row("c1", "s1", 1.0, 0.0, 0.2, 0.4), row("c1", "s2", 0.0, 0.0, 0.6, 0.4)]})
    df = spark.createDataFrame([(1, 1, 1, at(1), 200, body, None)], SCORER_RESPONSES)
    n = {r.session_id: r for r in responses.normalize_scores(df).collect()}
    assert n["s1"].holder is None and n["s2"].holder is None
    assert n["s1"].closer == pytest.approx(0.25) and n["s1"].ihc == pytest.approx(0.5)


def test_later_accepted_attempt_replaces_earlier(spark):
    first = json.dumps({"statusCode": 200, "value": [row("c1", "s1", 1, 1, 1, 1.0), row("c1", "s2", 0, 0, 0, 0.0)]})
    second = json.dumps({"statusCode": 200, "value": [row("c1", "s1", 1, 1, 1, 0.25), row("c1", "s2", 0, 0, 0, 0.75)]})
    empty = json.dumps({"statusCode": 200, "value": []})
    df = spark.createDataFrame(
        [(1, 1, 1, at(1), 200, first, None), (2, 1, 2, at(2), 200, second, None), (3, 2, 1, at(3), 200, first, None), (4, 2, 2, at(4), 200, empty, None)],
        SCORER_RESPONSES,
    )
    rows = responses.chosen_score_rows(df).collect()
    assert sorted((r.response_id, r.session_id) for r in rows) == [(2, "s1"), (2, "s2")]


@pytest.fixture(scope="module")
def odd_archive(spark):
    # Made-up scorer replies: keys repeated at both levels, score rows without ids, and text after the object.
    repeated = '{"statusCode": 500, "statusCode": 200, "value": [{"conversion_id": "c1", "session_id": "s1", "ihc": 9, "ihc": 0.5}]}'
    no_id = json.dumps({"statusCode": 200, "value": [row(None, "s1", 1.0, 1.0, 0.0, 0.6), row(None, "s2", 0.0, 1.0, 1.0, 0.2), row("", "s3", 1.0, 1.0, 1.0, 0.3)]})
    empty = json.dumps({"statusCode": 200, "value": []})
    bodies = [repeated, no_id, empty, '{"statusCode": 200, "value": []} <html>']
    return spark.createDataFrame([(i, i, 1, at(i), 200, body, None) for i, body in enumerate(bodies)], SCORER_RESPONSES)


def test_repeated_keys_are_valid_json(odd_archive):
    parsed = {r.response_id: (r.parse_ok, r.status, r.n_values) for r in responses.parse_responses(odd_archive).collect()}
    assert parsed == {0: (True, 200, 1), 1: (True, 200, 3), 2: (True, 200, 0), 3: (False, 200, None)}
    assert [r.row_key for r in cleaning.quarantine_rows(responses=odd_archive).collect()] == ["3"]


def test_rows_without_conversion_id_are_one_group(spark, odd_archive, tmp_path):
    want = [(None, "s1", 0.75), (None, "s2", 0.25), ("", "s3", 1.0), ("c1", "s1", 1.0)]
    assert_same_rows(responses.attribution_from_responses(odd_archive).collect(), want)
    odd_archive.repartition(2).write.parquet(f"{tmp_path}/scorer_responses.parquet")
    stream = streams.stream_attribution_from_responses(spark, str(tmp_path), output_dir=f"{tmp_path}/out", max_files_per_trigger=1)
    assert_same_rows(stream.collect(), want)
