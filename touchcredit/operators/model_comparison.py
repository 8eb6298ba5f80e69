"""Channel credit under simple attribution models, beside the built-in rule.

First touch gives a whole order to the journey's first session, last touch
to its last session, linear splits it equally over the journey's sessions.
Comparing them with the built-in initializer / holder / closer rule shows
how much a channel's credit depends on the model chosen.

All three simple models are functions of per-journey aggregates (first and
last session, length), which the built-in rule's scoring already attaches
to every row (partial aggregation and a salted join-back); no journey is
sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.expressions import stable_sum, units_to_double
from touchcredit.operators.native_scoring import score_journeys
from touchcredit.operators.skew import DEFAULT_SKEW, SkewSettings

MODELS = ["first_touch", "last_touch", "linear", "native"]


def model_credit_rows(journeys: DataFrame, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Per journey row: its credit under each model, with channel, session
    date and the conversion's revenue kept."""
    rows = score_journeys(journeys, skew=skew, keep_summary=True)
    key = F.struct("event_ts", "session_id")
    return rows.select(
        "conversion_id",
        "session_id",
        "channel_label",
        "event_date",
        F.when(key == F.col("__first"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("first_touch"),
        F.when(key == F.col("__last"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("last_touch"),
        (F.lit(1.0) / F.col("__n")).alias("linear"),
        F.col("ihc").alias("native"),
    )


def attribution_model_comparison(journeys: DataFrame, conversions_clean: DataFrame, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Per channel label (null labels ignored): orders and revenue credited
    under first touch, last touch, linear and the built-in rule.

    Each model's orders sum to the number of journeys (less the credit of
    null-label sessions), and its revenue to the revenue of those journeys.
    """
    rev = conversions_clean.select(F.col("conv_id").alias("conversion_id"), "revenue")
    rows = model_credit_rows(journeys, skew).where(F.col("channel_label").isNotNull()).join(rev, "conversion_id", "left")
    aggs = []
    for m in MODELS:
        aggs.append(units_to_double(stable_sum(m)).alias(f"{m}_orders"))
        aggs.append(
            F.coalesce(units_to_double(stable_sum(F.col(m) * F.col("revenue"))), F.lit(0.0)).alias(f"{m}_revenue")
        )
    return rows.groupBy(F.col("channel_label").alias("channel_name")).agg(
        F.count_distinct("conversion_id").alias("n_journeys"), *aggs
    )


def channel_conversion_lag(journeys: DataFrame, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Per channel label and whole days between a session and the conversion
    whose journey holds it: journey rows, distinct conversions and the
    built-in rule's credit. Shows how far back credit reaches, to size a
    lookback window from data."""
    scored = score_journeys(journeys, skew=skew)
    lag = F.floor(F.timestamp_diff("SECOND", F.col("event_ts"), F.col("conv_ts")) / F.lit(86400)).cast("int")
    return (
        scored.where(F.col("channel_label").isNotNull())
        .groupBy(F.col("channel_label").alias("channel_name"), lag.alias("lag_days"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("conversion_id").alias("n_conversions"),
            units_to_double(stable_sum("ihc")).alias("native_ihc"),
        )
    )


# ---------------------------------------------------------------- reference SQL

ATTRIBUTION_MODEL_COMPARISON_SQL = """
WITH m AS (
  SELECT n.conversion_id, n.channel_label, n.revenue,
         CASE WHEN p.pos_first = 1 THEN 1.0 ELSE 0.0 END AS first_touch,
         CASE WHEN p.pos_last = 1 THEN 1.0 ELSE 0.0 END AS last_touch,
         1.0 / p.n_rows AS linear, n.ihc AS native
  FROM native_scores n JOIN native_parts p USING (conversion_id, session_id)
  WHERE n.channel_label IS NOT NULL)
SELECT channel_label AS channel_name, count(DISTINCT conversion_id) AS n_journeys,
       sum(first_touch) AS first_touch_orders, coalesce(sum(first_touch * revenue), 0.0) AS first_touch_revenue,
       sum(last_touch) AS last_touch_orders, coalesce(sum(last_touch * revenue), 0.0) AS last_touch_revenue,
       sum(linear) AS linear_orders, coalesce(sum(linear * revenue), 0.0) AS linear_revenue,
       sum(native) AS native_orders, coalesce(sum(native * revenue), 0.0) AS native_revenue
FROM m GROUP BY 1
"""

CHANNEL_CONVERSION_LAG_SQL = """
SELECT channel_label AS channel_name,
       CAST(floor(date_diff('second', event_ts, conv_ts) / 86400) AS INTEGER) AS lag_days,
       count(*) AS n_rows, count(DISTINCT conversion_id) AS n_conversions, sum(ihc) AS native_ihc
FROM (SELECT n.*, j.conv_ts FROM native_scores n JOIN jr j USING (conversion_id, session_id))
WHERE channel_label IS NOT NULL GROUP BY 1, 2
"""
