"""Channel reports: spend, attributed orders and attributed revenue.

Cost is summed over every session with a cost row, converting or not.
Credit and revenue are booked on the session's channel and (by default) the
session's date. The report accepts any attribution table
(conv_id, session_id, ihc), whoever scored it.

Plan shape: credit is joined to its conversion first; cost rows and credit
rows then form one fact stream that meets the deduplicated sessions in a
single join on session_id (the session dedup is keyed, so its exchange
serves the join), and one partially aggregated groupBy per report grain
yields cost, orders and revenue together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.expressions import (
    EXACT,
    monday_of,
    ratio_or_zero,
    round_units,
    stable_sum,
    units,
    units_to_double,
)
from touchcredit.operators.cleaning import distinct_conversions, distinct_costs

REPORT_COLUMNS = ["channel_name", "date", "cost", "ihc", "ihc_revenue"]
KPI_COLUMNS = REPORT_COLUMNS + ["CPO", "ROAS"]


def reported_sessions(sessions: DataFrame) -> DataFrame:
    """Valid sessions with a channel name, one per session_id:
    (session_id, channel_name, event_date).

    ``sessions`` are validated sessions; repeats are allowed and dropped here
    with ``dropDuplicates(session_id)`` (copies are identical). Its partial
    aggregate removes repeats before the exchange, and the exchange is on
    session_id, so the joins on session_id that follow reuse it.
    """
    return (
        sessions.where(F.col("channel_name").isNotNull())
        .select("session_id", "channel_name", "event_date")
        .dropDuplicates(["session_id"])
    )


def session_cost_rows(sessions_rep: DataFrame, costs: DataFrame) -> DataFrame:
    """Sessions joined to distinct cost rows; null cost counts as 0."""
    return sessions_rep.join(distinct_costs(costs), "session_id").select(
        "session_id",
        "channel_name",
        "event_date",
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
    )


def credit_rows(
    sessions_rep: DataFrame, credit: DataFrame, conversions: DataFrame, inner_revenue: bool = False
) -> DataFrame:
    """Credit joined to its session and (left, or inner) to its conversion.

    ``ihc_revenue`` is ihc x revenue, null when either is null; ``conv_date``
    and ``matched`` (a conversion was found) are kept for callers that book
    on the conversion date or need matched rows only.
    """
    conv = distinct_conversions(conversions).select(
        "conv_id", "revenue", "conv_date", F.lit(True).alias("matched")
    )
    rows = credit.select("conv_id", "session_id", "ihc").join(sessions_rep, "session_id")
    rows = rows.join(conv, "conv_id", "inner" if inner_revenue else "left")
    return rows.select(
        "conv_id",
        "session_id",
        "channel_name",
        "event_date",
        "conv_date",
        "ihc",
        (F.col("ihc") * F.col("revenue")).alias("ihc_revenue"),
        F.coalesce(F.col("matched"), F.lit(False)).alias("matched"),
    )


def channel_daily_cost(sessions_clean: DataFrame, costs: DataFrame) -> DataFrame:
    """Unrounded cost per (channel_name, date) over sessions with a cost row."""
    return (
        session_cost_rows(reported_sessions(sessions_clean), costs)
        .groupBy("channel_name", F.col("event_date").alias("date"))
        .agg(units_to_double(stable_sum("cost")).alias("cost"))
    )


def channel_daily_credit(sessions_clean: DataFrame, credit: DataFrame) -> DataFrame:
    """Unrounded fractional orders per (channel_name, session date)."""
    rows = credit.select("session_id", "ihc").join(reported_sessions(sessions_clean), "session_id")
    return rows.groupBy("channel_name", F.col("event_date").alias("date")).agg(
        F.coalesce(units_to_double(stable_sum("ihc")), F.lit(0.0)).alias("ihc")
    )


def channel_daily_revenue(
    sessions_clean: DataFrame, credit: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Unrounded attributed revenue per (channel_name, session date);
    credit without a matching conversion drops out."""
    rows = credit_rows(reported_sessions(sessions_clean), credit, conversions, inner_revenue=True)
    return rows.groupBy("channel_name", F.col("event_date").alias("date")).agg(
        F.coalesce(units_to_double(stable_sum("ihc_revenue")), F.lit(0.0)).alias("ihc_revenue")
    )


def measure_sums(
    sessions_clean: DataFrame,
    costs: DataFrame,
    credit: DataFrame,
    conversions: DataFrame,
    keys: list[tuple[str, Column, Column]],
    credit_needs_conversion: bool = False,
) -> DataFrame:
    """Cost, ihc and ihc_revenue per group, as decimal sums.

    ``keys`` are (name, expression for cost rows, expression for credit
    rows); the expressions may use channel_name and event_date, and for
    credit rows also conv_date. A group exists when it has a cost row or a
    credit row; cost is null when the group has no cost row, ihc and
    ihc_revenue are 0 when nothing adds.

    Cost rows and credit rows (credit already joined to its conversion) form
    one fact stream that meets the sessions in a single join on session_id,
    and one aggregate per group replaces a full outer join of two aggregates.
    Both kinds are dealt out by session_id before they are put together, so
    each row is shuffled once for that join, and as plain doubles.
    """
    sess = reported_sessions(sessions_clean)
    conv = distinct_conversions(conversions).select("conv_id", "revenue", "conv_date")
    credit_c = credit.select("conv_id", "session_id", "ihc").join(
        conv, "conv_id", "inner" if credit_needs_conversion else "left"
    )
    credit_c = credit_c.select("session_id", "ihc", "revenue", "conv_date").repartition("session_id")
    null_units = F.lit(None).cast(EXACT)
    cost_facts = distinct_costs(costs).select(
        "session_id",
        F.lit(True).alias("__is_cost"),
        units(F.coalesce(F.col("cost"), F.lit(0.0))).alias("__cost"),
        null_units.alias("__ihc"),
        null_units.alias("__rev"),
        F.lit(None).cast("string").alias("conv_date"),
    )
    credit_facts = credit_c.select(
        "session_id",
        F.lit(False).alias("__is_cost"),
        null_units.alias("__cost"),
        units("ihc").alias("__ihc"),
        units(F.col("ihc") * F.col("revenue")).alias("__rev"),
        "conv_date",
    )
    rows = cost_facts.unionByName(credit_facts).join(sess, "session_id")
    return _summed(rows, [F.when(F.col("__is_cost"), c).otherwise(r).alias(n) for n, c, r in keys])


def _summed(rows: DataFrame, group: list[Column]) -> DataFrame:
    zero = F.lit(0).cast(EXACT)
    return rows.groupBy(*group).agg(
        F.sum("__cost").alias("cost"),
        F.coalesce(F.sum("__ihc"), zero).alias("ihc"),
        F.coalesce(F.sum("__rev"), zero).alias("ihc_revenue"),
    )


def rounded_measures(sums: DataFrame, keys: list[str]) -> DataFrame:
    """cost to 2 decimals, ihc and ihc_revenue to 3, half to even, exactly."""
    return sums.select(
        *keys,
        round_units("cost", 2).alias("cost"),
        round_units("ihc", 3).alias("ihc"),
        round_units("ihc_revenue", 3).alias("ihc_revenue"),
    )


def with_kpis(report: DataFrame) -> DataFrame:
    """Adds CPO = cost / ihc and ROAS = ihc_revenue / cost from the rounded
    columns, rounded to 3 decimals; an undefined ratio is 0."""
    return report.select(
        "*",
        ratio_or_zero("cost", "ihc").alias("CPO"),
        ratio_or_zero("ihc_revenue", "cost").alias("ROAS"),
    )


def _day_keys() -> list[tuple[str, Column, Column]]:
    """Group keys of the daily report: channel and the session's date."""
    return [
        ("channel_name", F.col("channel_name"), F.col("channel_name")),
        ("date", F.col("event_date"), F.col("event_date")),
    ]


def channel_reporting(
    sessions_clean: DataFrame, costs: DataFrame, credit: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Rounded daily cost, orders and revenue per channel (session date)."""
    sums = measure_sums(sessions_clean, costs, credit, conversions, _day_keys())
    return rounded_measures(sums, ["channel_name", "date"])


def journey_facts(sessions_clean: DataFrame, costs: DataFrame, scored: DataFrame) -> DataFrame:
    """Cost rows and scored journey rows as one table of amounts per channel and session date.

    Journey rows hold channel, date and revenue themselves, so only the costs have
    to meet the sessions. ``known_on`` is the day whose run first sees the amount:
    a cost with its session, credit with its conversion.
    """
    null_units = F.lit(None).cast(EXACT)
    spent = session_cost_rows(reported_sessions(sessions_clean), costs).select(
        "channel_name",
        F.col("event_date").alias("date"),
        F.col("event_date").alias("known_on"),
        units("cost").alias("__cost"),
        null_units.alias("__ihc"),
        null_units.alias("__rev"),
    )
    earned = scored.where(F.col("channel_label").isNotNull()).select(
        F.col("channel_label").alias("channel_name"),
        F.col("event_date").alias("date"),
        F.col("conv_date").alias("known_on"),
        null_units.alias("__cost"),
        units("ihc").alias("__ihc"),
        units(F.col("ihc") * F.col("conv_revenue")).alias("__rev"),
    )
    return spent.unionByName(earned)


def journey_reporting(sessions_clean: DataFrame, costs: DataFrame, scored: DataFrame) -> DataFrame:
    """As ``channel_reporting``, from scored journey rows."""
    sums = _summed(journey_facts(sessions_clean, costs, scored), [F.col("channel_name"), F.col("date")])
    return rounded_measures(sums, ["channel_name", "date"])


def report_history(facts: DataFrame, from_day: str, to_day: str) -> DataFrame:
    """The KPI report of every day from ``from_day`` to ``to_day``, as that day's run would have given it.

    Amounts are first summed by the day that they became known. Each such sum then
    counts in the reports of that day and all later ones, so all reports come from
    one pass over the facts. Returns run_day and the columns of the report.
    """
    known = _summed(facts.where(F.col("known_on") <= to_day), [F.col(c) for c in ("channel_name", "date", "known_on")])
    first = F.greatest("known_on", F.lit(from_day)).cast("date")
    days = F.explode(F.sequence(first, F.lit(to_day).cast("date")).cast("array<string>"))
    each = known.select(
        "channel_name", "date", F.col("cost").alias("__cost"), F.col("ihc").alias("__ihc"), F.col("ihc_revenue").alias("__rev"), days.alias("run_day")
    )
    keys = ["run_day", "channel_name", "date"]
    return with_kpis(rounded_measures(_summed(each, [F.col(k) for k in keys]), keys))


def channel_kpis(
    sessions_clean: DataFrame, costs: DataFrame, credit: DataFrame, conversions: DataFrame
) -> DataFrame:
    """The daily channel report with CPO and ROAS."""
    return with_kpis(channel_reporting(sessions_clean, costs, credit, conversions))


def report_by_conversion_date(
    sessions_clean: DataFrame, costs: DataFrame, credit: DataFrame, conversions: DataFrame
) -> DataFrame:
    """As ``channel_kpis``, but credit and revenue land on the conversion's
    date; credit whose conversion is unknown is dropped. Cost stays on the
    session date."""
    sums = measure_sums(
        sessions_clean,
        costs,
        credit,
        conversions,
        [("channel_name", F.col("channel_name"), F.col("channel_name")),
         ("date", F.col("event_date"), F.col("conv_date"))],
        credit_needs_conversion=True,
    )
    return with_kpis(rounded_measures(sums, ["channel_name", "date"]))


def channel_totals(
    sessions_clean: DataFrame, costs: DataFrame, credit: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Whole-span totals per channel with CPO and ROAS."""
    sums = measure_sums(
        sessions_clean, costs, credit, conversions, [("channel_name", F.col("channel_name"), F.col("channel_name"))]
    )
    return with_kpis(rounded_measures(sums, ["channel_name"]))


def daily_totals(
    sessions_clean: DataFrame, costs: DataFrame, credit: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Per day over all named channels, with blended CPO and ROAS."""
    sums = measure_sums(sessions_clean, costs, credit, conversions, [("date", F.col("event_date"), F.col("event_date"))])
    return with_kpis(rounded_measures(sums, ["date"]))


def channel_weekly_kpis(
    sessions_clean: DataFrame, costs: DataFrame, credit: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Per channel and Monday-to-Sunday week of the session date."""
    week = monday_of("event_date")
    sums = measure_sums(
        sessions_clean,
        costs,
        credit,
        conversions,
        [("channel_name", F.col("channel_name"), F.col("channel_name")), ("week_start", week, week)],
    )
    return with_kpis(rounded_measures(sums, ["channel_name", "week_start"]))


def top_channels_daily(kpis: DataFrame, k: int = 3) -> DataFrame:
    """Per date, the k channels with the largest rounded ihc_revenue.

    The report has one row per channel and day, so the window over date
    holds at most one row per channel.
    """
    w = Window.partitionBy("date").orderBy(F.col("ihc_revenue").desc(), F.col("channel_name"))
    return (
        kpis.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", "rank", "channel_name", "ihc_revenue", "ROAS")
    )


def channel_phase_credit(sessions_clean: DataFrame, normalized: DataFrame) -> DataFrame:
    """Per channel and session date, the sums of the four rescaled measures."""
    rows = normalized.join(reported_sessions(sessions_clean), "session_id")
    return rows.groupBy("channel_name", F.col("event_date").alias("date")).agg(
        *[
            F.coalesce(units_to_double(stable_sum(m)), F.lit(0.0)).alias(m)
            for m in ["initializer", "holder", "closer", "ihc"]
        ]
    )


# ---------------------------------------------------------------- reference SQL

def _round_sql(x: str, digits: int) -> str:
    return f"CAST(round_even({x}, {digits}) AS DOUBLE)"


def _round_double_sql(x: str, digits: int) -> str:
    return f"(round_even(({x}) * {10**digits}, 0) / {10**digits})"


def _ratio_sql(num: str, den: str) -> str:
    r = f"(CASE WHEN {den} IS NULL OR {num} IS NULL OR {den} = 0 THEN NULL ELSE {num} / {den} END)"
    return f"coalesce(CASE WHEN isfinite({r}) THEN {_round_double_sql(r, 3)} END, 0.0)"


def _report_sql(credit: str, cost_keys: str, credit_keys: str, names: str, need_conv: bool = False) -> str:
    """Reference SQL of a rounded channel report with KPIs.

    ``cost_keys`` / ``credit_keys`` are select lists producing the group
    columns ``names`` from the session (and conversion) columns.
    """
    conv_filter = "WHERE c.conv_id IS NOT NULL" if need_conv else ""
    return f"""
WITH sess AS (SELECT session_id, channel_name, event_date FROM clean_sessions WHERE channel_name IS NOT NULL),
cost_g AS (
  SELECT {cost_keys}, CAST(sum(CAST(coalesce(k.cost, 0.0) AS DECIMAL(38,18))) AS DECIMAL(38,9)) AS cost
  FROM sess s JOIN distinct_costs k USING (session_id) GROUP BY ALL
),
credit_g AS (
  SELECT {credit_keys}, CAST(sum(CAST(a.ihc AS DECIMAL(38,18))) AS DECIMAL(38,9)) AS ihc,
         CAST(sum(CAST(a.ihc * c.revenue AS DECIMAL(38,18))) AS DECIMAL(38,9)) AS ihc_revenue
  FROM {credit} a JOIN sess s USING (session_id)
  LEFT JOIN distinct_conversions c ON c.conv_id = a.conv_id
  {conv_filter}
  GROUP BY ALL
),
sums AS (
  SELECT {names}, cost, coalesce(ihc, 0) AS ihc, coalesce(ihc_revenue, 0) AS ihc_revenue
  FROM cost_g FULL OUTER JOIN credit_g USING ({names})
),
rounded AS (
  SELECT {names}, {_round_sql('cost', 2)} AS cost, {_round_sql('ihc', 3)} AS ihc,
         {_round_sql('ihc_revenue', 3)} AS ihc_revenue FROM sums
)
SELECT *, {_ratio_sql('cost', 'ihc')} AS CPO, {_ratio_sql('ihc_revenue', 'cost')} AS ROAS FROM rounded
"""


_DAY = ("s.channel_name, s.event_date AS date", "s.channel_name, s.event_date AS date", "channel_name, date")



def report_sql(credit: str) -> str:
    """Reference SQL of the daily channel report with KPIs from a credit table or subquery."""
    return _report_sql(credit, *_DAY)


CHANNEL_KPIS_SQL = report_sql("scorer_credit")
CHANNEL_REPORTING_SQL = (
    "SELECT channel_name, date, cost, ihc, ihc_revenue FROM (" + CHANNEL_KPIS_SQL + ")"
)
CHANNEL_REPORT_NATIVE_SQL = report_sql("native_credit")
CHANNEL_TOTALS_SQL = _report_sql("scorer_credit", "s.channel_name", "s.channel_name", "channel_name")
DAILY_TOTALS_SQL = _report_sql("scorer_credit", "s.event_date AS date", "s.event_date AS date", "date")
CHANNEL_WEEKLY_KPIS_SQL = _report_sql(
    "scorer_credit",
    "s.channel_name, strftime(date_trunc('week', CAST(s.event_date AS DATE)), '%Y-%m-%d') AS week_start",
    "s.channel_name, strftime(date_trunc('week', CAST(s.event_date AS DATE)), '%Y-%m-%d') AS week_start",
    "channel_name, week_start",
)
REPORT_BY_CONVERSION_DATE_SQL = _report_sql(
    "scorer_credit",
    "s.channel_name, s.event_date AS date",
    "s.channel_name, c.conv_date AS date",
    "channel_name, date",
    need_conv=True,
)

TOP_CHANNELS_DAILY_SQL = f"""
SELECT date, CAST(rank AS INTEGER) AS rank, channel_name, ihc_revenue, ROAS FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY ihc_revenue DESC, channel_name) AS rank
  FROM ({CHANNEL_KPIS_SQL})) WHERE rank <= 3
"""

CHANNEL_DAILY_COST_SQL = """
SELECT s.channel_name, s.event_date AS date, sum(coalesce(k.cost, 0.0)) AS cost
FROM clean_sessions s JOIN distinct_costs k USING (session_id)
WHERE s.channel_name IS NOT NULL GROUP BY ALL
"""

CHANNEL_DAILY_CREDIT_SQL = """
SELECT s.channel_name, s.event_date AS date, coalesce(sum(a.ihc), 0.0) AS ihc
FROM scorer_credit a JOIN clean_sessions s USING (session_id)
WHERE s.channel_name IS NOT NULL GROUP BY ALL
"""

CHANNEL_DAILY_REVENUE_SQL = """
SELECT s.channel_name, s.event_date AS date, coalesce(sum(a.ihc * c.revenue), 0.0) AS ihc_revenue
FROM scorer_credit a JOIN clean_sessions s USING (session_id)
JOIN distinct_conversions c ON c.conv_id = a.conv_id
WHERE s.channel_name IS NOT NULL GROUP BY ALL
"""

CHANNEL_PHASE_CREDIT_SQL = """
SELECT s.channel_name, s.event_date AS date,
       coalesce(sum(n.initializer), 0.0) AS initializer, coalesce(sum(n.holder), 0.0) AS holder,
       coalesce(sum(n.closer), 0.0) AS closer, coalesce(sum(n.ihc), 0.0) AS ihc
FROM normalized_scores n JOIN clean_sessions s USING (session_id)
WHERE s.channel_name IS NOT NULL GROUP BY ALL
"""

CATCH_UP_REPORTS_SQL = f"""
WITH days AS (SELECT strftime(d, '%Y-%m-%d') AS run_day
              FROM generate_series(DATE '2026-06-01', DATE '2026-06-14', INTERVAL 1 DAY) t(d)),
cost_g AS (
  SELECT run_day, s.channel_name, s.event_date AS date,
         CAST(sum(CAST(coalesce(k.cost, 0.0) AS DECIMAL(38,18))) AS DECIMAL(38,9)) AS cost
  FROM days JOIN clean_sessions s ON s.event_date <= run_day JOIN distinct_costs k USING (session_id)
  WHERE s.channel_name IS NOT NULL GROUP BY ALL
),
credit_g AS (
  SELECT run_day, channel_label AS channel_name, event_date AS date,
         CAST(sum(CAST(ihc AS DECIMAL(38,18))) AS DECIMAL(38,9)) AS ihc,
         CAST(sum(CAST(ihc * revenue AS DECIMAL(38,18))) AS DECIMAL(38,9)) AS ihc_revenue
  FROM days JOIN native_scores ON conv_date <= run_day
  WHERE channel_label IS NOT NULL GROUP BY ALL
),
rounded AS (
  SELECT run_day, channel_name, date, {_round_sql('cost', 2)} AS cost,
         {_round_sql('coalesce(ihc, 0)', 3)} AS ihc, {_round_sql('coalesce(ihc_revenue, 0)', 3)} AS ihc_revenue
  FROM cost_g FULL OUTER JOIN credit_g USING (run_day, channel_name, date)
)
SELECT *, {_ratio_sql('cost', 'ihc')} AS CPO, {_ratio_sql('ihc_revenue', 'cost')} AS ROAS FROM rounded
"""
