"""Jobs over the ids of journey rows move and hold no more than these."""

from __future__ import annotations

import glob
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from touchcredit.operators import  journey_stats, reporting
from touchcredit.operators.journeys import JOURNEY_COLUMNS
from touchcredit.plans import jobs
from touchcredit.sources.tables import SESSION_COSTS


def _plan(df, kind="optimizedPlan"):
    """A query's plan without the columns that its tables have in all."""
    return re.sub(r"Relation \[.*?\]", "", getattr(df._jdf.queryExecution(), kind)().toString())


@pytest.mark.parametrize("facts", [journey_stats.journey_statistics, journey_stats.journey_lengths])
def test_journey_rows_are_shuffled_once(spark, facts):
    rows = spark.createDataFrame([("c1", "s2"), ("c1", "s1"), ("c2", "s1")], "conversion_id string, session_id string")
    df = facts(rows)
    assert _plan(df, "sparkPlan").count("Aggregate(") == 2  # one partial, one final
    assert {r.conversion_id for r in df.collect()} == {"c1", "c2"}


@pytest.mark.parametrize("job", [jobs.journey_statistics, jobs.journey_length_histogram, jobs.approx_journey_length_quantiles])
def test_only_ids_and_times_are_joined(spark, data_root, job):
    assert "channel_name" not in _plan(job(spark, f"{data_root}/sf0.001"))


def test_pairs_are_stored_compressed(spark, data_root, tmp_path):
    pairs = jobs.extract_session_conversion_pairs(spark, f"{data_root}/sf0.001", output_dir=str(tmp_path))
    assert pairs.count() > 0
    files = glob.glob(f"{tmp_path}/pairs/part-*")
    assert files and all(f.endswith(".json.gz") for f in files)


def test_credit_is_decoded_once_and_without_other_measures(spark, data_root):
    plan = _plan(jobs.attribution_from_responses(spark, f"{data_root}/sf0.001"))
    credit = _plan(jobs.Inputs(spark, f"{data_root}/sf0.001").scorer_credit())
    assert "parse_json" not in plan + credit and "initializer" not in credit


def test_costs_are_shuffled_once_for_the_report(spark):
    sessions = spark.createDataFrame([("s1", "tv", "2026-01-01")], "session_id string, channel_name string, event_date string")
    costs = spark.createDataFrame([("s1", 2.0), ("s1", 2.0)], SESSION_COSTS)
    rows = reporting.session_cost_rows(reporting.reported_sessions(sessions), costs)
    assert [r.cost for r in rows.collect()] == [2.0]
    assert not re.search(r"hashpartitioning\(session_id#\d+, cost", _plan(rows, "executedPlan"))
