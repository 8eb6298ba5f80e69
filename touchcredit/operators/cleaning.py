"""Validation and deduplication of the raw input tables.

Sessions and conversions are delivered with exact repeats and a few invalid
time texts. Cleaning keeps each key once, types the timestamp as a zone-less
TIMESTAMP_NTZ and sends failing rows to a quarantine table instead of
dropping them silently.

The tables promise that rows sharing a key are copies, so a full-row
``distinct`` leaves exactly one row per key. It is used rather than
``dropDuplicates(key)`` because the latter keeps the other columns with
``first()`` aggregates, whose string buffers force Spark off the hash
aggregate onto a sort-based one (about three times slower here); a
``distinct`` groups on the columns themselves and stays a partially
aggregated hash aggregate that removes most repeats before the exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions import envelopes as env
from touchcredit.functions.expressions import parse_timestamp, timestamp_text
from touchcredit.sources.tables import CONVERSIONS, INPUT_TABLES, SESSION_COSTS, SESSION_SOURCES

SESSION_COLUMNS = [f.name for f in SESSION_SOURCES.fields]
CONVERSION_COLUMNS = [f.name for f in CONVERSIONS.fields]


def clean_sessions(sessions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid sessions, one row per session_id, with ``event_ts`` added.

    Stored columns are kept exactly as stored (no trimming or case folding).
    ``columns`` (default all; session_id is always kept) limits the stored
    columns returned: because key-equal rows are copies, the dedup can run on
    that projection, so the scan reads only those columns plus the date and
    time text.
    """
    cols = _with_key(columns or SESSION_COLUMNS, "session_id")
    ts = parse_timestamp("event_date", "event_time")
    return (
        sessions.select(*cols, ts.alias("event_ts"))
        .where(F.col("event_ts").isNotNull())
        .distinct()
    )


def valid_sessions(sessions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Sessions with a valid timestamp and ``event_ts``, repeats kept, for
    jobs that deduplicate by session_id themselves (where a keyed dedup can
    share its exchange with a join on session_id)."""
    cols = _with_key(columns or SESSION_COLUMNS, "session_id")
    ts = parse_timestamp("event_date", "event_time")
    return sessions.select(*cols, ts.alias("event_ts")).where(F.col("event_ts").isNotNull())


def clean_conversions(conversions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid conversions, one row per conv_id, with ``conv_ts`` added;
    ``columns`` as in ``clean_sessions``."""
    cols = _with_key(columns or CONVERSION_COLUMNS, "conv_id")
    ts = parse_timestamp("conv_date", "conv_time")
    return (
        conversions.select(*cols, ts.alias("conv_ts"))
        .where(F.col("conv_ts").isNotNull())
        .distinct()
    )


def _with_key(columns: list[str], key: str) -> list[str]:
    return columns if key in columns else [key, *columns]


def distinct_costs(costs: DataFrame) -> DataFrame:
    """session_costs with repeated rows counted once.

    Rows are dealt out by session_id, so a join on it needs no second shuffle."""
    return costs.select(*[f.name for f in SESSION_COSTS.fields]).repartition("session_id").distinct()


def distinct_conversions(conversions: DataFrame) -> DataFrame:
    """conversions with repeated rows counted once (no validity check).

    Keyed on conv_id (copies are identical), so the exchange of the dedup is
    the one a join on conv_id needs."""
    return conversions.select(*CONVERSION_COLUMNS).dropDuplicates(["conv_id"])


def clean_session_costs(costs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct cost rows with ``cost_filled`` (null as 0) and ``known_session``.

    ``known_session`` is true when the id is a valid session. It is a left
    join against the valid session ids; both sides are keyed by session_id,
    so the join needs no extra partitioning beyond that key.
    """
    valid_ids = clean_sessions(sessions).select("session_id", F.lit(True).alias("known_session"))
    return (
        distinct_costs(costs)
        .join(valid_ids, "session_id", "left")
        .select(
            "session_id",
            "cost",
            F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost_filled"),
            F.coalesce(F.col("known_session"), F.lit(False)).alias("known_session"),
        )
    )


# Rows kept as JSON lose nothing: nulls are written, times have microseconds.
WHOLE_ROW_JSON = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def failing_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows of an input table that fail validation: table_name, row_key, reason, raw and row.

    Sessions and conversions fail when their date and time text is not a valid
    timestamp; scorer responses fail when a non-null body is not a JSON object.
    ``raw`` is the offending text (the body cut to 200 characters), ``row`` the whole
    row as JSON.
    """
    row = F.to_json(F.struct(*[f.name for f in INPUT_TABLES[name].fields]), WHOLE_ROW_JSON)
    if name == "scorer_responses":
        df = env.with_parsed_body(df, "__v")
        failing = df.where(F.col("body").isNotNull() & ~env.is_json_object("body", F.col("__v")))
        key, reason, raw = "response_id", "invalid_json", F.substring("body", 1, 200)
    else:
        key, date, time = {"session_sources": ("session_id", "event_date", "event_time"), "conversions": ("conv_id", "conv_date", "conv_time")}[name]
        failing = df.where(parse_timestamp(date, time).isNull())
        reason, raw = "invalid_timestamp", timestamp_text(date, time)
    return failing.select(
        F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.lit(reason).alias("reason"), raw.alias("raw"), row.alias("row")
    )


def quarantine_rows(
    sessions: DataFrame | None = None,
    conversions: DataFrame | None = None,
    responses: DataFrame | None = None,
) -> DataFrame:
    """Every distinct input row that fails validation, with table and reason.

    Any of the three inputs may be left out.
    """
    inputs = {"session_sources": sessions, "conversions": conversions, "scorer_responses": responses}
    parts = [failing_rows(df, name).drop("row") for name, df in inputs.items() if df is not None]
    if not parts:
        raise ValueError("quarantine_rows needs at least one input table")
    return reduce(DataFrame.unionByName, parts).distinct()


def orphan_session_costs(costs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct cost rows whose session is not a valid session.

    reason is 'unknown_session' when the id never occurs in session_sources,
    'invalid_session' when it occurs only with an invalid timestamp. One pass
    over the sessions computes, per id, whether any valid row exists.
    """
    per_id = (
        sessions.select(
            "session_id",
            parse_timestamp("event_date", "event_time").isNotNull().alias("valid"),
        )
        .groupBy("session_id")
        .agg(F.bool_or("valid").alias("any_valid"))
    )
    return (
        distinct_costs(costs)
        .join(per_id, "session_id", "left")
        .where(~F.coalesce(F.col("any_valid"), F.lit(False)))
        .select(
            "session_id",
            "cost",
            F.when(F.col("any_valid").isNull(), F.lit("unknown_session"))
            .otherwise(F.lit("invalid_session"))
            .alias("reason"),
        )
    )


# Declared primary key and NOT NULL columns of the three input tables.
CONSTRAINTS = {
    "session_sources": ("session_id", SESSION_COLUMNS),
    "conversions": ("conv_id", CONVERSION_COLUMNS),
    "session_costs": ("session_id", ["session_id"]),
}


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the declared primary keys and NOT NULL rules.

    One row per (table_name, rule), zero counts included. A key's violations
    are rows minus distinct keys; each table is scanned once with a single
    aggregate (``count_distinct`` is exact and partially aggregated).
    """
    parts = []
    for name, (key, not_null) in CONSTRAINTS.items():
        df = tables[name]
        aggs = [
            (F.count(F.lit(1)) - F.count_distinct(F.col(key))).alias("primary_key"),
            *[F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in not_null],
        ]
        wide = df.agg(*aggs)
        rules = ["primary_key"] + [f"not_null:{c}" for c in not_null]
        stacked = wide.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(r).alias("rule"), F.col(f"`{r}`").cast("bigint").alias("n"))
                        for r in rules
                    ]
                )
            ).alias("r")
        )
        parts.append(
            stacked.select(
                F.lit(name).alias("table_name"),
                F.col("r.rule").alias("rule"),
                F.col("r.n").alias("n_violations"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored type, position, row count, non-null and distinct count per column.

    One aggregate per table computes every column's counts in a single scan.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, f in enumerate(fields):
            aggs.append(F.count(F.col(f.name)).alias(f"nn{i}"))
            aggs.append(F.count_distinct(F.col(f.name)).alias(f"nd{i}"))
        wide = df.agg(*aggs)
        stacked = wide.select(
            F.col("__rows").alias("n_rows"),
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f.name).alias("column_name"),
                            F.lit(f.dataType.simpleString()).alias("data_type"),
                            F.lit(i + 1).alias("position"),
                            F.col(f"nn{i}").alias("n_non_null"),
                            F.col(f"nd{i}").alias("n_distinct"),
                        )
                        for i, f in enumerate(fields)
                    ]
                )
            ).alias("c"),
        )
        parts.append(
            stacked.select(
                F.lit(name).alias("table_name"),
                "c.column_name",
                "c.data_type",
                F.col("c.position").cast("int").alias("position"),
                F.col("n_rows").cast("bigint").alias("n_rows"),
                F.col("c.n_non_null").cast("bigint").alias("n_non_null"),
                F.col("c.n_distinct").cast("bigint").alias("n_distinct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL

CLEAN_SESSIONS_SQL = "SELECT * FROM clean_sessions"

CLEAN_CONVERSIONS_SQL = "SELECT * FROM clean_conversions"

CLEAN_SESSION_COSTS_SQL = """
SELECT k.session_id, k.cost, coalesce(k.cost, 0.0) AS cost_filled,
       k.session_id IN (SELECT session_id FROM clean_sessions) AS known_session
FROM distinct_costs k
"""

QUARANTINE_ROWS_SQL = """
SELECT DISTINCT 'session_sources' AS table_name, session_id AS row_key,
       'invalid_timestamp' AS reason, ts_text AS raw
FROM ts_sessions WHERE event_ts IS NULL
UNION ALL
SELECT DISTINCT 'conversions', conv_id, 'invalid_timestamp', ts_text
FROM ts_conversions WHERE conv_ts IS NULL
UNION ALL
SELECT DISTINCT 'scorer_responses', CAST(response_id AS VARCHAR), 'invalid_json', substr(body, 1, 200)
FROM resp_parsed WHERE body IS NOT NULL AND NOT parse_ok
"""

ORPHAN_SESSION_COSTS_SQL = """
SELECT k.session_id, k.cost,
       CASE WHEN k.session_id IN (SELECT session_id FROM session_sources)
            THEN 'invalid_session' ELSE 'unknown_session' END AS reason
FROM distinct_costs k
WHERE k.session_id NOT IN (SELECT session_id FROM clean_sessions)
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT table_name, rule, CAST(n AS BIGINT) AS n_violations FROM (
  SELECT 'session_sources' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT session_id) AS n FROM session_sources
  UNION ALL SELECT 'session_sources', 'not_null:session_id', count(*) FILTER (WHERE session_id IS NULL) FROM session_sources
  UNION ALL SELECT 'session_sources', 'not_null:user_id', count(*) FILTER (WHERE user_id IS NULL) FROM session_sources
  UNION ALL SELECT 'session_sources', 'not_null:event_date', count(*) FILTER (WHERE event_date IS NULL) FROM session_sources
  UNION ALL SELECT 'session_sources', 'not_null:event_time', count(*) FILTER (WHERE event_time IS NULL) FROM session_sources
  UNION ALL SELECT 'session_sources', 'not_null:channel_name', count(*) FILTER (WHERE channel_name IS NULL) FROM session_sources
  UNION ALL SELECT 'session_sources', 'not_null:holder_engagement', count(*) FILTER (WHERE holder_engagement IS NULL) FROM session_sources
  UNION ALL SELECT 'session_sources', 'not_null:closer_engagement', count(*) FILTER (WHERE closer_engagement IS NULL) FROM session_sources
  UNION ALL SELECT 'session_sources', 'not_null:impression_interaction', count(*) FILTER (WHERE impression_interaction IS NULL) FROM session_sources
  UNION ALL SELECT 'conversions', 'primary_key', count(*) - count(DISTINCT conv_id) FROM conversions
  UNION ALL SELECT 'conversions', 'not_null:conv_id', count(*) FILTER (WHERE conv_id IS NULL) FROM conversions
  UNION ALL SELECT 'conversions', 'not_null:user_id', count(*) FILTER (WHERE user_id IS NULL) FROM conversions
  UNION ALL SELECT 'conversions', 'not_null:conv_date', count(*) FILTER (WHERE conv_date IS NULL) FROM conversions
  UNION ALL SELECT 'conversions', 'not_null:conv_time', count(*) FILTER (WHERE conv_time IS NULL) FROM conversions
  UNION ALL SELECT 'conversions', 'not_null:revenue', count(*) FILTER (WHERE revenue IS NULL) FROM conversions
  UNION ALL SELECT 'session_costs', 'primary_key', count(*) - count(DISTINCT session_id) FROM session_costs
  UNION ALL SELECT 'session_costs', 'not_null:session_id', count(*) FILTER (WHERE session_id IS NULL) FROM session_costs
)
"""
