"""Plan shape and invariants: no cartesian product, no Python on the native
path, pushed-down scans, and results independent of partitioning and of the
session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchcredit.functions.expressions import stable_sum
from touchcredit.operators import reporting
from touchcredit.plans import jobs
from touchcredit.plans.jobs import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_journey_join_is_an_equi_join(spark, data_root):
    plan = _plan(Inputs(spark, f"{data_root}/sf0.001").journeys())
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_native_scoring_stays_in_the_jvm(spark, data_root):
    plan = _plan(jobs.channel_report_native(spark, f"{data_root}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.channel_daily_cost(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "session_sources" in ln]
    assert scans and all("holder_engagement" not in ln for ln in scans)


def test_native_report_takes_revenue_from_the_journeys(spark, data_root):
    inp = Inputs(spark, f"{data_root}/sf0.001")
    plan = _plan(reporting.journey_reporting(inp.report_sessions(), inp.costs, inp.native_scored()))
    assert "session_id" in plan and "conv_id" not in plan


@pytest.mark.parametrize("n", [7, 3_000_000])
def test_shares_of_a_long_journey_add_up(spark, n):
    total = spark.range(n).agg(stable_sum(F.lit(1.0) / F.lit(float(n)) / 3).alias("s")).first().s
    assert float(total) == pytest.approx(1 / 3, abs=1e-9)


def test_native_credit_sums_to_one(spark, data_root):
    credit = Inputs(spark, f"{data_root}/odd").native_credit()
    sums = credit.groupBy("conv_id").agg(F.sum("ihc").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
    assert credit.where((F.col("ihc") < 0) | (F.col("ihc") > 1)).count() == 0


def test_native_attributed_revenue_equals_journey_revenue(spark, data_root):
    r = jobs.revenue_reconciliation(spark, f"{data_root}/odd").first()
    assert r.native_attributed == pytest.approx(r.journey_revenue, rel=1e-9)


@pytest.mark.parametrize("partitions", ["1", "3", "17"])
def test_report_does_not_depend_on_partition_count(spark, data_root, partitions):
    base = sorted(jobs.channel_kpis(spark, f"{data_root}/odd").collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        again = sorted(jobs.channel_kpis(spark, f"{data_root}/odd").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == base


def test_journeys_do_not_depend_on_session_time_zone(spark, data_root):
    def rows():
        return sorted(jobs.lookback_journeys(spark, f"{data_root}/odd", lookback_days=10).collect())

    base = rows()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == base and len(base) > 0


def test_native_rule_weights(spark, data_root):
    from touchcredit.operators.native_scoring import RuleWeights, score_journeys

    jf = Inputs(spark, f"{data_root}/sf0.001").journeys()
    s = score_journeys(jf, RuleWeights(0.0, 0.0, 1.0)).where(F.abs(F.col("ihc") - F.col("closer")) > 1e-12)
    assert s.count() == 0
    with pytest.raises(ValueError):
        RuleWeights(0.0, 0.0, 0.0)
