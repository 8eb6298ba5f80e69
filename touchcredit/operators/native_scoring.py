"""The built-in initializer / holder / closer credit rule.

Within one journey, ordered by timestamp then session_id, with n sessions:

- initializer: 1 for the first session, 0 for the rest;
- holder: split equally among sessions with holder_engagement = 1, or among
  all n sessions when there are none;
- closer: split equally among sessions with closer_engagement = 1, or all of
  it to the last session when there are none;
- ihc: the weighted mean of the three, equal weights by default.

Each measure sums to 1 per journey. This rule does not reproduce the
external scorer's model; it gives the same output shape from journey rows
alone, so the report can run without a remote service.

Every per-journey quantity the rule needs (n, the two engaged counts, the
first and the last session) is an aggregate, so it is computed with a
partially aggregated ``groupBy`` rather than a window: a huge journey never
has to be sorted or held in one task. The per-journey row is then joined
back to the journey rows with hot journeys split (``salted_join``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.operators.skew import DEFAULT_SKEW, SkewSettings, hot_keys, salted_join

# What the rule reads of a journey row.
SCORED_COLUMNS = ["conversion_id", "session_id", "event_ts", "holder_engagement", "closer_engagement"]


@dataclass(frozen=True)
class RuleWeights:
    """Non-negative weights of the three measures in ihc; not all zero."""

    initializer: float = 1.0
    holder: float = 1.0
    closer: float = 1.0

    def __post_init__(self):
        ws = (self.initializer, self.holder, self.closer)
        if any(w < 0 for w in ws) or sum(ws) <= 0:
            raise ValueError("weights must be non-negative and not all zero")


def journey_summaries(journeys: DataFrame) -> DataFrame:
    """One row per journey: n, holder and closer counts, first and last session."""
    order_key = F.struct("event_ts", "session_id")
    return journeys.groupBy("conversion_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col("holder_engagement") == 1).alias("__h"),
        F.count_if(F.col("closer_engagement") == 1).alias("__k"),
        F.min(order_key).alias("__first"),
        F.max(order_key).alias("__last"),
    )


def score_journeys(
    journeys: DataFrame,
    weights: RuleWeights = RuleWeights(),
    skew: SkewSettings = DEFAULT_SKEW,
    keep_summary: bool = False,
) -> DataFrame:
    """Native credit per journey row.

    ``journeys`` needs conversion_id, session_id, event_ts and the two
    engagement flags (the working frame of ``journey_frame``). Returns
    conversion_id, session_id, initializer, holder, closer, ihc, plus the
    remaining input columns; with ``keep_summary`` also the journey's length
    ``__n`` and its first and last (event_ts, session_id), ``__first`` and
    ``__last``.
    """
    summaries = journey_summaries(journeys)
    hot = hot_keys(summaries, ["conversion_id"], "__n", skew)
    rows = salted_join(journeys, summaries, ["conversion_id"], ["session_id"], hot=hot, settings=skew)
    key = F.struct("event_ts", "session_id")
    n = F.col("__n").cast("double")
    h = F.col("__h").cast("double")
    k = F.col("__k").cast("double")
    initializer = F.when(key == F.col("__first"), F.lit(1.0)).otherwise(F.lit(0.0))
    holder = (
        F.when(F.col("__h") == 0, F.lit(1.0) / n)
        .when(F.col("holder_engagement") == 1, F.lit(1.0) / h)
        .otherwise(F.lit(0.0))
    )
    closer = (
        F.when(F.col("__k") == 0, F.when(key == F.col("__last"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(F.col("closer_engagement") == 1, F.lit(1.0) / k)
        .otherwise(F.lit(0.0))
    )
    total = weights.initializer + weights.holder + weights.closer
    scored = rows.select(
        "*",
        initializer.alias("initializer"),
        holder.alias("holder"),
        closer.alias("closer"),
    ).withColumn(
        "ihc",
        (
            F.lit(weights.initializer) * F.col("initializer")
            + F.lit(weights.holder) * F.col("holder")
            + F.lit(weights.closer) * F.col("closer")
        )
        / F.lit(total),
    )
    if keep_summary:
        return scored.drop("__h", "__k")
    return scored.drop("__n", "__h", "__k", "__first", "__last")


def attribution_native(journeys: DataFrame, weights: RuleWeights = RuleWeights(), skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """The attribution table (conv_id, session_id, ihc) from the native rule."""
    return score_journeys(journeys, weights, skew).select(
        F.col("conversion_id").alias("conv_id"), "session_id", "ihc"
    )


# ---------------------------------------------------------------- reference SQL

SCORE_JOURNEYS_SQL = """
SELECT conversion_id, session_id, initializer, holder, closer, ihc FROM native_scores
"""

ATTRIBUTION_NATIVE_SQL = "SELECT * FROM native_credit"
