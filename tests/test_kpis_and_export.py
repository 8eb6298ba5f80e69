"""Rounding, ratios and the CSV export."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.functions.expressions import ratio_or_zero, round_half_even, round_units, stable_sum
from touchcredit.operators.reporting import with_kpis

REPORT = T.StructType(
    [
        T.StructField("channel_name", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("ihc", T.DoubleType()),
        T.StructField("ihc_revenue", T.DoubleType()),
    ]
)

# (cost, ihc, ihc_revenue) -> (CPO, ROAS), from a published sample report.
VECTORS = [
    ((572.77, 0.497, 20.085), (1152.455, 0.035)),
    ((525.36, 0.0, 0.0), (0.0, 0.0)),
    ((0.0, 49.468, 2657.352), (0.0, 0.0)),
    ((0.0, 0.0, 0.0), (0.0, 0.0)),
    ((1687.89, 4.0, 290.53), (421.972, 0.172)),
    ((0.07, 9.0, 768.13), (0.008, 10973.286)),
]


def test_kpi_vectors(spark):
    rows = [(f"c{i}", "2023-09-01", *v[0]) for i, v in enumerate(VECTORS)]
    out = {r.channel_name: (r.CPO, r.ROAS) for r in with_kpis(spark.createDataFrame(rows, REPORT)).collect()}
    for i, (_, expected) in enumerate(VECTORS):
        assert out[f"c{i}"] == expected


def test_null_cost_and_negative_ratios(spark):
    rows = [("a", "d", None, 2.0, 10.0), ("b", "d", -4.0, 2.0, 10.0)]
    out = {r.channel_name: (r.CPO, r.ROAS) for r in with_kpis(spark.createDataFrame(rows, REPORT)).collect()}
    assert out["a"] == (0.0, 0.0)
    assert out["b"] == (-2.0, -2.5)


def test_exact_half_even_rounding(spark):
    # 16.3 + 0.015 is exactly 16.315: a tie that rounds to the even 16.32.
    df = spark.createDataFrame([(16.3,), (0.015,)], "x double")
    got = df.agg(round_units(stable_sum("x"), 2).alias("r")).first().r
    assert got == 16.32
    df = spark.createDataFrame([(1, 2.5), (2, -2.5), (3, 0.125), (4, 3.5), (5, -0.5)], "k int, x double")
    got = {r.k: r.r for r in df.groupBy("k").agg(round_units(stable_sum("x"), 0).alias("r")).collect()}
    assert got == {1: 2.0, 2: -2.0, 3: 0.0, 4: 4.0, 5: -0.0}
    got = {r.k: r.r for r in df.groupBy("k").agg(round_units(stable_sum("x"), 2).alias("r")).collect()}
    assert got[3] == 0.12
    assert df.where("k = 3").select(round_half_even("x", 2)).first()[0] == 0.12
