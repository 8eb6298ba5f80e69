"""What visitors bring in the weeks after they are won, and what channels will have earned.

``acquisition_payback`` follows visitors by the channel and week of their first
session. ``channel_forecast`` grows the credit of recent days by what older days
gained at the same age, because a session goes on earning orders for some time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.expressions import EXACT, monday_of, stable_sum, units, units_to_double
from touchcredit.operators.cleaning import distinct_costs
from touchcredit.operators.reporting import journey_facts
from touchcredit.operators.skew import salted_join
from touchcredit.sources.tables import stored


def acquisition_payback(sessions_clean: DataFrame, conversions_clean: DataFrame, costs: DataFrame) -> DataFrame:
    """Visitors, orders, revenue and cost per acquiring channel, cohort week and week since.

    A visitor belongs to the channel and week of the first session (the least
    session_id of several). Orders before it don't count. Sessions and costs are summed
    per visitor and week before they meet the cohorts, so a visitor with very many
    sessions is a few rows in that join.
    """
    first = F.min(F.struct("event_ts", "session_id", "channel_name", "event_date")).alias("first")
    visitors = sessions_clean.groupBy("user_id").agg(first).select(
        "user_id", F.col("first.event_ts").alias("since"), F.col("first.channel_name").alias("channel_name"), monday_of("first.event_date").alias("cohort_week")
    )
    visitors = stored(visitors, "visitors")

    spent = sessions_clean.select("session_id", "user_id", monday_of("event_date").alias("week")).join(distinct_costs(costs), "session_id", "left")
    spent = spent.groupBy("user_id", "week").agg(stable_sum("cost").alias("cost"))
    orders = salted_join(
        conversions_clean.select("conv_id", "user_id", "conv_ts", monday_of("conv_date").alias("week"), "revenue"),
        visitors, ["user_id"], ["conv_id"], condition=F.col("conv_ts") >= F.col("since"),
    )
    keys = ["channel_name", "cohort_week", "week"]
    facts = (
        visitors.select("channel_name", "cohort_week", F.col("cohort_week").alias("week"), F.lit(1).alias("visitor"))
        .unionByName(spent.join(visitors, "user_id").select(*keys, "cost"), allowMissingColumns=True)
        .unionByName(orders.select(*keys, F.lit(1).alias("order"), units("revenue").alias("revenue")), allowMissingColumns=True)
    )
    weeks = facts.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("visitor", "order", "revenue", "cost")])
    cohort = Window.partitionBy("channel_name", "cohort_week")
    so_far = cohort.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return weeks.select(
        "channel_name",
        "cohort_week",
        F.expr("cast(datediff(week, cohort_week) div 7 as int)").alias("week_no"),
        F.sum("visitor").over(cohort).alias("n_visitors"),
        F.col("order").alias("n_orders"),
        units_to_double("revenue").alias("revenue"),
        units_to_double("cost").alias("cost"),
        units_to_double(F.sum("revenue").over(so_far)).alias("total_revenue"),
        units_to_double(F.sum("cost").over(so_far)).alias("total_cost"),
    )


def growth_by_age(scored: DataFrame, run_day: str, horizon: int) -> DataFrame:
    """(age, growth): by what factor credit of sessions ``age`` days old still grows until ``horizon`` days.

    The growth from day k - 1 to day k is taken from all sessions at least k days
    old. ``scored`` has event_date, lag (days from session to order) and ihc.
    """
    days = scored.where(F.col("lag") <= horizon).groupBy("event_date", "lag").agg(stable_sum("ihc").alias("ihc"))
    old = days.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).where(F.datediff(F.lit(run_day), "event_date") >= F.col("k"))
    upto = lambda last: units_to_double(F.sum(F.when(F.col("lag") <= last, F.col("ihc"))))
    steps = old.groupBy("k").agg(F.coalesce(F.try_divide(upto(F.col("k")), upto(F.col("k") - 1)), F.lit(1.0)).alias("growth"))
    ages = scored.sparkSession.range(horizon + 1).select(F.col("id").cast("int").alias("age"))
    grown = ages.join(F.broadcast(steps), F.col("k") > F.col("age"), "left")
    return grown.groupBy("age").agg(F.coalesce(F.product("growth"), F.lit(1.0)).alias("growth"))


def channel_forecast(sessions_clean: DataFrame, costs: DataFrame, scored: DataFrame, run_day: str, horizon: int) -> DataFrame:
    """Cost and credit per channel and session date, and what the credit will be ``horizon`` days after the session.

    All inputs end with ``run_day``. Credit for orders later than ``horizon`` days
    after the session is left out.
    """
    lag = F.datediff("conv_date", "event_date")
    scored = scored.withColumn("lag", lag).where(F.col("lag") <= horizon)
    sums = journey_facts(sessions_clean, costs, scored).groupBy("channel_name", "date").agg(
        units_to_double(F.sum("__cost")).alias("cost"),
        *[units_to_double(F.coalesce(F.sum(c), F.lit(0).cast(EXACT))).alias(n) for c, n in (("__ihc", "ihc"), ("__rev", "ihc_revenue"))],
    )
    sums = sums.withColumn("age", F.least(F.datediff(F.lit(run_day), "date"), F.lit(horizon)))
    report = sums.join(F.broadcast(growth_by_age(scored, run_day, horizon)), "age")
    revenue = F.col("ihc_revenue") * F.col("growth")
    return report.select(
        "channel_name", "date", "cost", "ihc", "ihc_revenue", "growth",
        (F.col("ihc") * F.col("growth")).alias("ihc_forecast"),
        revenue.alias("ihc_revenue_forecast"),
        F.coalesce(F.try_divide(revenue, "cost"), F.lit(0.0)).alias("ROAS_forecast"),
    )


# ---------------------------------------------------------------- reference SQL

ACQUISITION_PAYBACK_SQL = """
WITH visitors AS (
  SELECT user_id, event_ts AS since, channel_name, date_trunc('week', event_date::DATE)::DATE AS cohort
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, session_id) AS n FROM clean_sessions) WHERE n = 1
),
facts AS (
  SELECT v.channel_name, cohort, date_trunc('week', event_date::DATE)::DATE AS week, 0 AS n_orders, 0.0 AS revenue, coalesce(k.cost, 0.0) AS cost
  FROM clean_sessions s JOIN visitors v USING (user_id) LEFT JOIN distinct_costs k ON k.session_id = s.session_id
  UNION ALL
  SELECT channel_name, cohort, date_trunc('week', conv_date::DATE)::DATE, 1, coalesce(revenue, 0.0), 0.0
  FROM clean_conversions JOIN visitors USING (user_id) WHERE conv_ts >= since
),
weeks AS (
  SELECT channel_name, cohort, week, sum(n_orders) AS n_orders, sum(revenue) AS revenue, sum(cost) AS cost FROM facts GROUP BY ALL
)
SELECT w.channel_name, strftime(w.cohort, '%Y-%m-%d') AS cohort_week, (week - w.cohort) // 7 AS week_no,
       (SELECT count(*) FROM visitors v WHERE v.cohort = w.cohort AND v.channel_name IS NOT DISTINCT FROM w.channel_name) AS n_visitors,
       n_orders, revenue, cost,
       sum(revenue) OVER (PARTITION BY w.channel_name, w.cohort ORDER BY week) AS total_revenue,
       sum(cost) OVER (PARTITION BY w.channel_name, w.cohort ORDER BY week) AS total_cost
FROM weeks w
"""

FORECAST_CHANNEL_RETURNS_SQL = """
WITH credit AS (
  SELECT channel_label AS channel_name, event_date AS date, conv_date::DATE - event_date::DATE AS lag,
         DATE '2026-06-14' - event_date::DATE AS age, ihc, ihc * revenue AS ihc_revenue
  FROM native_scores WHERE conv_date <= '2026-06-14' AND conv_date::DATE - event_date::DATE <= 14
),
steps AS (
  SELECT k, coalesce(sum(ihc) FILTER (WHERE lag <= k) / nullif(sum(ihc) FILTER (WHERE lag <= k - 1), 0), 1.0) AS g
  FROM range(1, 15) t(k) LEFT JOIN credit ON age >= k GROUP BY k
),
spent AS (
  SELECT channel_name, event_date AS date, sum(coalesce(cost, 0.0)) AS cost
  FROM clean_sessions JOIN distinct_costs USING (session_id)
  WHERE channel_name IS NOT NULL AND event_date <= '2026-06-14' GROUP BY ALL
),
earned AS (
  SELECT channel_name, date, sum(ihc) AS ihc, coalesce(sum(ihc_revenue), 0.0) AS ihc_revenue
  FROM credit WHERE channel_name IS NOT NULL GROUP BY ALL
),
report AS (
  SELECT channel_name, date, cost, coalesce(ihc, 0.0) AS ihc, coalesce(ihc_revenue, 0.0) AS ihc_revenue,
         coalesce((SELECT product(g) FROM steps WHERE k > DATE '2026-06-14' - date::DATE), 1.0) AS growth
  FROM spent FULL OUTER JOIN earned USING (channel_name, date)
)
SELECT *, ihc * growth AS ihc_forecast, ihc_revenue * growth AS ihc_revenue_forecast,
       CASE WHEN cost IS NULL OR cost = 0 THEN 0.0 ELSE ihc_revenue * growth / cost END AS ROAS_forecast
FROM report
"""
