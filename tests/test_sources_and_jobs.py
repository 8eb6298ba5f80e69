"""Reading with declared schemas, failing early, round trips and the runs."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from touchcredit.operators import checks, native_scoring, responses
from touchcredit.plans import jobs
from touchcredit.plans.jobs import Inputs


def test_training_set_round_trip(spark, data_root):
    inp = Inputs(spark, f"{data_root}/odd")
    from touchcredit.operators.journeys import JOURNEY_COLUMNS

    written = jobs.training_set(spark, f"{data_root}/odd")
    assert_same_rows(written.collect(), inp.journeys().select(*JOURNEY_COLUMNS).collect())


def test_fit_recovers_native_weights(spark, data_root, tmp_path):
    """Scores made with known weights are fitted back to those weights."""
    inp = Inputs(spark, f"{data_root}/odd")
    scored = native_scoring.score_journeys(inp.journeys())
    target = scored.select(
        F.col("conversion_id").alias("conv_id"),
        "session_id",
        (0.2 * F.col("initializer") + 0.5 * F.col("holder") + 0.3 * F.col("closer")).alias("ihc"),
    )
    fit = checks.fit_native_weights(scored, target).first()
    assert fit.w_initializer == pytest.approx(0.2, abs=1e-6)
    assert fit.w_holder == pytest.approx(0.5, abs=1e-6)
    assert fit.w_closer == pytest.approx(0.3, abs=1e-6)
    assert fit.rmse < 1e-9


def test_merge_is_repeatable(spark, data_root):
    inp = Inputs(spark, f"{data_root}/odd")
    scorer = inp.scorer_credit()
    once = responses.merge_attribution(inp.native_credit(), scorer)
    twice = responses.merge_attribution(once.select("conv_id", "session_id", "ihc"), scorer)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_table_profile_equals_plain_counts(spark, data_root):
    from conftest import duck_over

    names = {"BIGINT": "bigint", "VARCHAR": "string", "INTEGER": "int", "DOUBLE": "double", "TIMESTAMP": "timestamp_ntz"}
    con, want = duck_over(f"{data_root}/odd"), []
    for table in ["session_sources", "conversions", "session_costs", "scorer_responses"]:
        for i, (column, kind) in enumerate(con.sql(f"DESCRIBE {table}").project("column_name, column_type").fetchall(), 1):
            counts = con.sql(f'SELECT count(*), count("{column}"), count(DISTINCT "{column}") FROM {table}').fetchall()[0]
            want.append((table, column, names[kind], i, *counts))
    assert_same_rows(jobs.table_profile(spark, f"{data_root}/odd").collect(), want)
