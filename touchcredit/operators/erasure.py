"""Erasing visitors from all tables, and from inside archived scorer answers.

The ids to erase stay a table from end to end and are matched by joins, so any
number of visitors can go at once. Archived answers are edited in place of their
lists: elements that name an erased order or session are taken out of ``value`` and
``partialFailureErrors``. A body without such an element keeps its exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.functions import envelopes as env
from touchcredit.sources.tables import stored

LISTS = ["value", "partialFailureErrors"]


def inactive_visitors(sessions: DataFrame, conversions: DataFrame, since: str) -> DataFrame:
    """Visitors without a session or order dated ``since`` or later; dates compare as text."""
    dates = sessions.select("user_id", F.col("event_date").alias("date")).union(conversions.select("user_id", "conv_date"))
    return dates.groupBy("user_id").agg(F.max("date").alias("last")).where(F.col("last") < since).select("user_id")


def _elements(name: str) -> Column:
    return F.try_variant_get("__v", f"$.{name}", "array<variant>")


def erase_from_answers(responses: DataFrame, orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Scorer responses without list elements that name one of ``orders`` (conv_id) or ``sessions`` (session_id).

    A body that isn't a JSON object becomes null, because it may hold ids.
    """
    parsed = env.with_parsed_body(responses, "__v").withColumn("__ok", env.is_json_object("body", F.col("__v")))
    named = None
    for name in LISTS:
        each = parsed.where("__ok").select("response_id", F.lit(name).alias("list"), F.posexplode(_elements(name)).alias("at", "e"))
        each = each.select("response_id", "list", "at", *[F.try_variant_get("e", f"$.{c}", "string").alias(c) for c in ("conversion_id", "session_id")])
        named = each if named is None else named.union(each)
    of_order = named.join(orders.withColumnRenamed("conv_id", "conversion_id"), "conversion_id", "left_semi")
    of_session = named.join(sessions, "session_id", "left_semi")
    places = [F.collect_set(F.when(F.col("list") == name, F.col("at"))).alias(f"__{name}") for name in LISTS]  # at most a body's elements
    erased = of_order.unionByName(of_session).groupBy("response_id").agg(*places)

    def kept(name: str) -> Column:
        return F.filter(_elements(name), lambda e, i: ~F.array_contains(f"__{name}", i))

    fields = F.try_variant_get("__v", "$", "map<string,variant>")
    edited = F.transform_values(
        fields,
        lambda key, old: F.when((key == LISTS[0]) & _elements(LISTS[0]).isNotNull(), F.to_variant_object(kept(LISTS[0])))
        .when((key == LISTS[1]) & _elements(LISTS[1]).isNotNull(), F.to_variant_object(kept(LISTS[1])))
        .otherwise(old),
    )
    body = F.when(F.col("__ok"), F.when(F.col("__value").isNull(), F.col("body")).otherwise(F.to_json(edited)))
    return parsed.join(erased, "response_id", "left").select(*[body.alias(c) if c == "body" else F.col(c) for c in responses.columns])


def erase_visitors(tables: dict[str, DataFrame], user_ids: DataFrame) -> dict[str, DataFrame]:
    """The tables without the visitors in ``user_ids`` (user_id), by name.

    ``tables`` has the four input tables and may have ``attribution_customer_journey``.
    All other rows stay, repeats included.
    """
    user_ids = user_ids.select("user_id").distinct()
    sessions = stored(tables["session_sources"].join(user_ids, "user_id", "left_semi").select("session_id").distinct(), "erased-sessions")
    orders = stored(tables["conversions"].join(user_ids, "user_id", "left_semi").select("conv_id").distinct(), "erased-orders")
    left = {
        "session_sources": tables["session_sources"].join(user_ids, "user_id", "left_anti"),
        "conversions": tables["conversions"].join(user_ids, "user_id", "left_anti"),
        "session_costs": tables["session_costs"].join(sessions, "session_id", "left_anti"),
        "scorer_responses": erase_from_answers(tables["scorer_responses"], orders, sessions),
    }
    if "attribution_customer_journey" in tables:
        credit = tables["attribution_customer_journey"]
        left["attribution_customer_journey"] = credit.join(orders, "conv_id", "left_anti").join(sessions, "session_id", "left_anti")
    return {name: df.select(*tables[name].columns) for name, df in left.items()}


def table_sizes(tables: dict[str, DataFrame], count_name: str) -> DataFrame:
    """(table_name, rows) of the input tables; for scorer responses, the score rows in their bodies."""
    parts = []
    for name, df in tables.items():
        n = F.count("*")
        if name == "scorer_responses":
            df = env.with_parsed_body(df.select("body"), "__v")
            ok = env.is_json_object("body", F.col("__v"))
            n = F.coalesce(F.sum(F.when(ok, env.value_count(F.col("__v")))), F.lit(0))
        parts.append(df.agg(n.alias(count_name)).select(F.lit(name).alias("table_name"), count_name))
    sizes = parts[0]
    for part in parts[1:]:
        sizes = sizes.union(part)
    return sizes


# ---------------------------------------------------------------- reference SQL

ERASE_VISITORS_SQL = """
WITH gone AS (
  SELECT user_id FROM (SELECT user_id, event_date AS d FROM session_sources UNION ALL SELECT user_id, conv_date FROM conversions)
  GROUP BY user_id HAVING max(d) < '2026-05-25'
),
sessions AS (SELECT session_id FROM session_sources WHERE user_id IN (FROM gone)),
orders AS (SELECT conv_id FROM conversions WHERE user_id IN (FROM gone)),
scores AS (
  SELECT json_extract_string(e, '$.conversion_id') AS conversion_id, json_extract_string(e, '$.session_id') AS session_id
  FROM (SELECT unnest(CAST(json_extract(body, '$.value') AS JSON[])) AS e FROM resp_parsed WHERE parse_ok AND json_type(body, '$.value') = 'ARRAY')
)
SELECT 'session_sources' AS table_name, count(*) AS n_before, count(*) FILTER (WHERE user_id NOT IN (FROM gone)) AS n_after FROM session_sources
UNION ALL SELECT 'conversions', count(*), count(*) FILTER (WHERE user_id NOT IN (FROM gone)) FROM conversions
UNION ALL SELECT 'session_costs', count(*), count(*) FILTER (WHERE session_id NOT IN (FROM sessions)) FROM session_costs
UNION ALL SELECT 'scorer_responses', count(*), count(*) FILTER (
  WHERE coalesce(conversion_id NOT IN (FROM orders), true) AND coalesce(session_id NOT IN (FROM sessions), true)) FROM scores
"""
