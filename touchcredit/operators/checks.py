"""Consistency checks between journeys, native credit and scorer credit, and
the fit of the native rule's weights to the scorer.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.sources.tables import stored


def journey_credit_check(native_scored: DataFrame, scorer: DataFrame) -> DataFrame:
    """Per journey: rows, native sum, scorer rows inside the journey, their
    sum and whether the scorer covers every row with a total of 1 (1e-6).

    ``native_scored`` has one row per journey row with conversion_id,
    session_id and native ihc; scorer credit is (conv_id, session_id, ihc).
    """
    s = scorer.select(
        F.col("conv_id").alias("conversion_id"), "session_id", F.col("ihc").alias("__s"), F.lit(1).alias("__has")
    )
    rows = native_scored.select("conversion_id", "session_id", "ihc").join(
        s, ["conversion_id", "session_id"], "left"
    )
    per = rows.groupBy("conversion_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("ihc").alias("native_sum"),
        F.count("__has").alias("scorer_rows"),
        F.sum("__s").alias("scorer_sum"),
    )
    complete = (F.col("scorer_rows") == F.col("n_sessions")) & (
        F.abs(F.col("scorer_sum") - F.lit(1.0)) <= F.lit(1e-6)
    )
    return per.select("*", F.coalesce(complete, F.lit(False)).alias("complete"))


def scorer_vs_native(
    journeys: DataFrame, native: DataFrame, scorer: DataFrame, sessions_clean: DataFrame
) -> DataFrame:
    """Per channel, native and scorer credit over the conversions C the
    scorer covered that also have a journey."""
    sess = sessions_clean.where(F.col("channel_name").isNotNull()).select("session_id", "channel_name")
    journey_convs = journeys.select(F.col("conversion_id").alias("conv_id")).distinct()
    covered = scorer.select("conv_id").distinct().join(journey_convs, "conv_id", "left_semi")
    nat = native.join(covered, "conv_id", "left_semi").join(sess, "session_id")
    sco = scorer.join(covered, "conv_id", "left_semi").join(sess, "session_id")
    nat_g = nat.groupBy("channel_name").agg(
        F.count_distinct("conv_id").alias("n_conversions"), F.sum("ihc").alias("native_ihc")
    )
    jc = (
        journeys.select(F.col("conversion_id").alias("conv_id"), "session_id")
        .join(covered, "conv_id", "left_semi")
        .join(sess, "session_id")
        .groupBy("channel_name")
        .agg(F.count_distinct("conv_id").alias("n_conv_j"))
    )
    sco_g = sco.groupBy("channel_name").agg(F.sum("ihc").alias("scorer_ihc"))
    out = nat_g.join(sco_g, "channel_name", "full").join(jc, "channel_name", "left")
    native_ihc = F.coalesce(F.col("native_ihc"), F.lit(0.0))
    scorer_ihc = F.coalesce(F.col("scorer_ihc"), F.lit(0.0))
    return out.select(
        "channel_name",
        F.coalesce(F.col("n_conv_j"), F.lit(0)).cast("bigint").alias("n_conversions"),
        native_ihc.alias("native_ihc"),
        scorer_ihc.alias("scorer_ihc"),
        (scorer_ihc - native_ihc).alias("diff"),
    )


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("__one", F.lit(0))


def revenue_reconciliation(
    conversions_clean: DataFrame, journeys: DataFrame, native: DataFrame, scorer: DataFrame
) -> DataFrame:
    """One row: journeys and their revenue, native attributed revenue (which
    must equal it), scorer-covered conversions, their revenue and the scorer's
    attributed revenue. Null revenue adds nothing."""
    conv = conversions_clean.select("conv_id", "revenue")
    with_j = conv.join(
        journeys.select(F.col("conversion_id").alias("conv_id")).distinct(), "conv_id", "left_semi"
    )
    a = with_j.agg(
        F.count(F.lit(1)).alias("n_journeys"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("journey_revenue"),
    )
    b = native.join(conv, "conv_id").agg(
        F.coalesce(F.sum(F.col("ihc") * F.col("revenue")), F.lit(0.0)).alias("native_attributed")
    )
    covered = conv.join(scorer.select("conv_id").distinct(), "conv_id", "left_semi")
    c = covered.agg(
        F.count(F.lit(1)).alias("scorer_conversions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("scorer_covered_revenue"),
    )
    d = scorer.join(conv, "conv_id").agg(
        F.coalesce(F.sum(F.col("ihc") * F.col("revenue")), F.lit(0.0)).alias("scorer_attributed")
    )
    out = _one(a)
    for part in (b, c, d):
        out = out.join(F.broadcast(_one(part)), "__one")
    return out.select(
        F.col("n_journeys").cast("bigint"),
        "journey_revenue",
        "native_attributed",
        F.col("scorer_conversions").cast("bigint"),
        "scorer_covered_revenue",
        "scorer_attributed",
    )


FIT_SCHEMA = T.StructType(
    [
        T.StructField("w_initializer", T.DoubleType()),
        T.StructField("w_holder", T.DoubleType()),
        T.StructField("w_closer", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("rmse", T.DoubleType()),
    ]
)


def _solve_simplex_ls(g: list[list[float]], b: list[float], yy: float):
    """Minimise yy - 2 w.b + w'Gw over w >= 0, sum w = 1 (three weights).

    Exact: every face of the simplex is tried with its equality-constrained
    optimum (a KKT system), and the best feasible point wins.
    """
    import numpy as np

    G = np.array(g, dtype=float)
    bv = np.array(b, dtype=float)
    best = None
    for k in (3, 2, 1):
        for idx in itertools.combinations(range(3), k):
            sub = G[np.ix_(idx, idx)]
            m = np.zeros((k + 1, k + 1))
            m[:k, :k] = 2 * sub
            m[:k, k] = 1.0
            m[k, :k] = 1.0
            rhs = np.concatenate([2 * bv[list(idx)], [1.0]])
            try:
                sol = np.linalg.lstsq(m, rhs, rcond=None)[0]
            except np.linalg.LinAlgError:
                continue
            w = np.zeros(3)
            w[list(idx)] = sol[:k]
            if (w < -1e-12).any():
                continue
            w = np.clip(w, 0.0, None)
            w = w / w.sum() if w.sum() > 0 else w
            loss = float(yy - 2 * w @ bv + w @ G @ w)
            if best is None or loss < best[1] - 1e-15:
                best = (w, loss)
    return best


def fit_native_weights(native_scored: DataFrame, scorer: DataFrame) -> DataFrame:
    """Weights (a, b, c) >= 0 summing to 1 that best reproduce the scorer's
    ihc from the native initializer, holder and closer, in least squares.

    The data enters only through one aggregate of the 3x3 Gram matrix and
    the cross products with the label (partial sums on every executor); the
    tiny constrained problem is then solved exactly on the driver, and a
    second aggregate sums the residuals of the chosen weights.
    """
    rows = native_scored.select("conversion_id", "session_id", "initializer", "holder", "closer").join(
        scorer.select(F.col("conv_id").alias("conversion_id"), "session_id", F.col("ihc").alias("y")),
        ["conversion_id", "session_id"],
    ).where(F.col("y").isNotNull())
    names = ["initializer", "holder", "closer"]
    rows = stored(rows.select(*names, "y"), "compared-credit")  # summed twice
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("y") * F.col("y")).alias("yy")]
    for i, a in enumerate(names):
        aggs.append(F.sum(F.col(a) * F.col("y")).alias(f"b{i}"))
        for j in range(i, 3):
            aggs.append(F.sum(F.col(a) * F.col(names[j])).alias(f"g{i}{j}"))
    r = rows.agg(*aggs).collect()[0]
    spark = native_scored.sparkSession
    n = int(r["n"] or 0)
    if n == 0:
        return spark.createDataFrame([], FIT_SCHEMA)
    g = [[0.0] * 3 for _ in range(3)]
    for i in range(3):
        for j in range(i, 3):
            g[i][j] = g[j][i] = float(r[f"g{i}{j}"])
    b = [float(r[f"b{i}"]) for i in range(3)]
    w, _ = _solve_simplex_ls(g, b, float(r["yy"]))
    # The loss is summed again from the residuals: the Gram-matrix form
    # cancels badly when the fit is close.
    fitted = F.lit(float(w[0])) * F.col("initializer") + F.lit(float(w[1])) * F.col("holder") + F.lit(float(w[2])) * F.col("closer")
    loss = rows.agg(F.sum((F.col("y") - fitted) * (F.col("y") - fitted)).alias("l")).first()["l"] or 0.0
    rmse = math.sqrt(max(loss, 0.0) / n)
    return spark.createDataFrame([(float(w[0]), float(w[1]), float(w[2]), n, rmse)], FIT_SCHEMA)


# ---------------------------------------------------------------- reference SQL

JOURNEY_CREDIT_CHECK_SQL = """
WITH g AS (
  SELECT n.conversion_id, count(*) AS n_sessions, sum(n.ihc) AS native_sum,
         count(s.conv_id) AS scorer_rows, sum(s.ihc) AS scorer_sum
  FROM native_scores n LEFT JOIN scorer_credit s
    ON s.conv_id = n.conversion_id AND s.session_id = n.session_id
  GROUP BY 1)
SELECT *, coalesce(scorer_rows = n_sessions AND abs(scorer_sum - 1) <= 1e-6, false) AS complete FROM g
"""

SCORER_VS_NATIVE_SQL = """
WITH c AS (SELECT DISTINCT conv_id FROM scorer_credit WHERE conv_id IN (SELECT conversion_id FROM jr)),
sess AS (SELECT session_id, channel_name FROM clean_sessions WHERE channel_name IS NOT NULL),
nat AS (SELECT s.channel_name, count(DISTINCT n.conv_id) AS n_conversions, sum(n.ihc) AS native_ihc
        FROM native_credit n JOIN sess s USING (session_id) WHERE n.conv_id IN (SELECT conv_id FROM c) GROUP BY 1),
sco AS (SELECT s.channel_name, sum(a.ihc) AS scorer_ihc
        FROM scorer_credit a JOIN sess s USING (session_id) WHERE a.conv_id IN (SELECT conv_id FROM c) GROUP BY 1)
SELECT channel_name, coalesce(n_conversions, 0) AS n_conversions,
       coalesce(native_ihc, 0.0) AS native_ihc, coalesce(scorer_ihc, 0.0) AS scorer_ihc,
       coalesce(scorer_ihc, 0.0) - coalesce(native_ihc, 0.0) AS diff
FROM nat FULL OUTER JOIN sco USING (channel_name)
"""

REVENUE_RECONCILIATION_SQL = """
SELECT
  (SELECT count(*) FROM clean_conversions WHERE conv_id IN (SELECT conversion_id FROM jr)) AS n_journeys,
  (SELECT coalesce(sum(revenue), 0.0) FROM clean_conversions WHERE conv_id IN (SELECT conversion_id FROM jr)) AS journey_revenue,
  (SELECT coalesce(sum(n.ihc * c.revenue), 0.0) FROM native_credit n JOIN clean_conversions c USING (conv_id)) AS native_attributed,
  (SELECT count(*) FROM clean_conversions WHERE conv_id IN (SELECT conv_id FROM scorer_credit)) AS scorer_conversions,
  (SELECT coalesce(sum(revenue), 0.0) FROM clean_conversions WHERE conv_id IN (SELECT conv_id FROM scorer_credit)) AS scorer_covered_revenue,
  (SELECT coalesce(sum(a.ihc * c.revenue), 0.0) FROM scorer_credit a JOIN clean_conversions c USING (conv_id)) AS scorer_attributed
"""
