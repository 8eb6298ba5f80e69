"""Customer journeys: every session of a buyer at or before each order.

A journey row pairs one conversion with one session of the same visitor
whose timestamp is at or before the conversion's. Journeys do not restart
after an earlier order, so a session can sit in several journeys, and an
order with no earlier session has no journey.

The join is an equi-join on ``user_id`` with the time bound as an extra join
predicate, so Catalyst never forms the unfiltered product. Timestamps are
parsed before the join (once per row, not once per pair), and hot visitors
are split by ``salted_join``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.expressions import epoch_millis, format_timestamp
from touchcredit.operators.cleaning import (
    CONVERSION_COLUMNS,
    SESSION_COLUMNS,
    clean_conversions,
    valid_sessions,
)
from touchcredit.operators.skew import DEFAULT_SKEW, SkewSettings, salted_join

JOURNEY_COLUMNS = [
    "session_id",
    "channel_label",
    "holder_engagement",
    "closer_engagement",
    "impression_interaction",
    "conversion_id",
    "conversion",
    "timestamp",
]


def journey_frame(
    sessions: DataFrame,
    conversions_clean: DataFrame,
    lookback_days: int = 0,
    as_of: datetime | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
    hot_source: DataFrame | None = None,
) -> DataFrame:
    """Journey rows with the working columns later jobs need.

    Columns: the eight journey columns plus user_id, event_ts, conv_ts,
    event_date, conv_date and conv_revenue. ``sessions`` are valid sessions; repeats are
    allowed and dropped by the join. With ``lookback_days`` > 0 only sessions at or
    after ``as_of`` minus that many days are kept; the bound is applied to the
    sessions before the join (and on the date text, so it reaches the scan).
    ``hot_source`` may give a frame with user_id (such as the raw session
    table) whose per-user counts pick the visitors to split.
    """
    if lookback_days and lookback_days > 0:
        if as_of is None:
            raise ValueError("lookback_days needs an explicit as_of time")
        as_of_ntz = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        cutoff = F.timestamp_add("DAY", F.lit(-int(lookback_days)), as_of_ntz)
        earliest_day = (as_of.date().toordinal() - int(lookback_days))
        earliest_text = datetime.fromordinal(earliest_day).strftime("%Y-%m-%d")
        sessions = sessions.where((F.col("event_date") >= F.lit(earliest_text)) & (F.col("event_ts") >= cutoff))
    # Date and time text are made from event_ts again after the join.
    s = sessions.select(
        "session_id",
        "user_id",
        F.col("channel_name").alias("channel_label"),
        "holder_engagement",
        "closer_engagement",
        "impression_interaction",
        "event_ts",
    )
    c = conversions_clean.select(
        F.col("conv_id").alias("conversion_id"),
        "user_id",
        "conv_ts",
        "conv_date",
        F.col("revenue").alias("conv_revenue"),
    )
    pairs = salted_join(
        s,
        c,
        ["user_id"],
        ["session_id"],
        condition=F.col("event_ts") <= F.col("conv_ts"),
        settings=skew,
        hot_source=hot_source.select("user_id") if hot_source is not None else None,
        drop_repeats=True,
    )
    return pairs.select(
        "session_id",
        "channel_label",
        "holder_engagement",
        "closer_engagement",
        "impression_interaction",
        "conversion_id",
        (F.col("event_ts") == F.col("conv_ts")).cast("int").alias("conversion"),
        format_timestamp("event_ts").alias("timestamp"),
        "user_id",
        "event_ts",
        "conv_ts",
        F.substring(format_timestamp("event_ts"), 1, 10).alias("event_date"),
        "conv_date",
        "conv_revenue",
    )


def customer_journeys(
    sessions: DataFrame,
    conversions: DataFrame,
    lookback_days: int = 0,
    as_of: datetime | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
) -> DataFrame:
    """Flat journey rows keyed by (conversion_id, session_id) from raw tables."""
    return journey_frame(
        valid_sessions(sessions), clean_conversions(conversions), lookback_days, as_of, skew, sessions
    ).select(*JOURNEY_COLUMNS)


def journey_keys(sessions: DataFrame, conversions: DataFrame, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """(conversion_id, session_id, event_ts) of every journey row, from raw tables.

    For jobs that need no more: only these columns are shuffled.
    """
    s = valid_sessions(sessions, ["session_id", "user_id"])
    c = clean_conversions(conversions, ["conv_id", "user_id"]).withColumnRenamed("conv_id", "conversion_id")
    in_time = F.col("event_ts") <= F.col("conv_ts")
    pairs = salted_join(s, c, ["user_id"], ["session_id"], in_time, settings=skew, hot_source=sessions.select("user_id"), drop_repeats=True)
    return pairs.select("conversion_id", "session_id", "event_ts")


def session_conversion_pairs(
    sessions: DataFrame, conversions: DataFrame, skew: SkewSettings = DEFAULT_SKEW
) -> DataFrame:
    """Every same-visitor (session, conversion) pair before any time filter.

    Timestamps are epoch milliseconds of the zone-less values. Row count is
    the sum over visitors of sessions x conversions, so the hot visitor is
    split exactly as in the journey join.
    """
    s = valid_sessions(sessions).select(
        "session_id",
        "user_id",
        "channel_name",
        "holder_engagement",
        "closer_engagement",
        "impression_interaction",
        epoch_millis("event_ts").alias("event_datetime"),
    )
    c = clean_conversions(conversions).select(
        "conv_id", "user_id", "revenue", epoch_millis("conv_ts").alias("conv_datetime")
    )
    return salted_join(s, c, ["user_id"], ["session_id"], settings=skew, hot_source=sessions.select("user_id"), drop_repeats=True).select(
        "session_id",
        "user_id",
        "channel_name",
        "holder_engagement",
        "closer_engagement",
        "impression_interaction",
        "conv_id",
        "revenue",
        "event_datetime",
        "conv_datetime",
    )


def join_split_date_time(
    sessions: DataFrame, conversions: DataFrame, skew: SkewSettings = DEFAULT_SKEW
) -> DataFrame:
    """Same-visitor pairs whose date text and time text are each at or before
    the conversion's, compared as text; no timestamp check.

    This keeps the notebook's split comparison, which loses earlier-day
    sessions with a later clock time; journeys use the full timestamp.
    """
    s = sessions.select(*SESSION_COLUMNS).distinct().select(
        "session_id",
        "user_id",
        F.col("channel_name").alias("channel_label"),
        "holder_engagement",
        "closer_engagement",
        "event_date",
        "event_time",
    )
    c = conversions.select(*CONVERSION_COLUMNS).distinct().select(
        F.col("conv_id").alias("conversion_id"), "user_id", "conv_date", "conv_time"
    )
    cond = (F.col("event_date") <= F.col("conv_date")) & (F.col("event_time") <= F.col("conv_time"))
    return salted_join(
        s, c, ["user_id"], ["session_id"], condition=cond, settings=skew, hot_source=sessions.select("user_id")
    ).select(
        "conversion_id",
        "session_id",
        "channel_label",
        "holder_engagement",
        "closer_engagement",
        "conv_date",
        "conv_time",
        "event_date",
        "event_time",
    )


# ---------------------------------------------------------------- reference SQL

CUSTOMER_JOURNEYS_SQL = """
SELECT session_id, channel_label, holder_engagement, closer_engagement, impression_interaction,
       conversion_id, conversion, "timestamp"
FROM jr
"""

LOOKBACK_JOURNEYS_SQL = """
SELECT session_id, channel_label, holder_engagement, closer_engagement, impression_interaction,
       conversion_id, conversion, "timestamp"
FROM jr WHERE event_ts >= TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 7 DAY
"""

EXTRACT_SESSION_CONVERSION_PAIRS_SQL = """
SELECT s.session_id, s.user_id, s.channel_name, s.holder_engagement, s.closer_engagement,
       s.impression_interaction, c.conv_id, c.revenue,
       CAST(epoch_ms(s.event_ts) AS BIGINT) AS event_datetime,
       CAST(epoch_ms(c.conv_ts) AS BIGINT) AS conv_datetime
FROM clean_sessions s JOIN clean_conversions c USING (user_id)
"""

JOIN_SPLIT_DATE_TIME_SQL = """
SELECT c.conv_id AS conversion_id, s.session_id, s.channel_name AS channel_label,
       s.holder_engagement, s.closer_engagement, c.conv_date, c.conv_time, s.event_date, s.event_time
FROM (SELECT DISTINCT * FROM session_sources) s
JOIN (SELECT DISTINCT * FROM conversions) c
  ON s.user_id = c.user_id AND s.event_date <= c.conv_date AND s.event_time <= c.conv_time
"""
