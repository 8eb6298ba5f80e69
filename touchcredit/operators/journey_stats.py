"""Statistics over journeys, sessions and conversions.

Most per-journey facts (length, first and last channel, flags, time to
conversion) are aggregates, so they run as partially aggregated ``groupBy``
jobs: a journey that holds a large share of the rows is reduced on the map
side before any shuffle. Only the ordered channel path needs the journey's
labels in one place, which is inherent to that output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.expressions import flag_is_one
from touchcredit.operators.cleaning import distinct_costs
from touchcredit.operators.journeys import JOURNEY_COLUMNS

ORDER_KEY = ["event_ts", "session_id"]


def journey_statistics(journeys: DataFrame) -> DataFrame:
    """Per conversion: its session ids sorted in binary order and their count.

    Journey rows hold a session once per journey, so none has to be looked for twice."""
    ids = journeys.groupBy("conversion_id").agg(F.sort_array(F.collect_list("session_id")).alias("session_ids"))
    return ids.withColumn("num_unique_sessions", F.size("session_ids").cast("bigint"))


def journey_lengths(journeys: DataFrame) -> DataFrame:
    """Per conversion: the number of sessions in its journey.

    Rows are counted where they are joined. Journey rows hold a session once per
    journey, so no task has to remember the sessions that it has seen."""
    return journeys.groupBy("conversion_id").agg(F.count("session_id").alias("length"))


def _constant_key(df: DataFrame) -> DataFrame:
    return df.withColumn("__one", F.lit(0))


def journey_length_histogram(journeys: DataFrame, bins: int = 10) -> DataFrame:
    """Ten equal-width bins over [least, greatest] journey length, last bin
    closed; empty bins included. Equal bounds widen to +-0.5.

    Lengths are first counted per distinct value, so the binning works on a
    table no longer than the longest journey; the one-row bounds join it on a
    constant key as a broadcast hash join.
    """
    per_len = journey_lengths(journeys).groupBy("length").agg(F.count(F.lit(1)).alias("n"))
    bounds = per_len.agg(F.min("length").alias("lo"), F.max("length").alias("hi")).where(
        F.col("lo").isNotNull()
    )
    equal = F.col("lo") == F.col("hi")
    bounds = bounds.select(
        F.when(equal, F.col("lo") - F.lit(0.5)).otherwise(F.col("lo").cast("double")).alias("lo"),
        F.when(equal, F.col("hi") + F.lit(0.5)).otherwise(F.col("hi").cast("double")).alias("hi"),
    )
    b = F.broadcast(_constant_key(bounds))
    binned = (
        _constant_key(per_len)
        .join(b, "__one")
        .select(
            F.least(
                F.floor((F.col("length") - F.col("lo")) * F.lit(bins) / (F.col("hi") - F.col("lo"))),
                F.lit(bins - 1),
            )
            .cast("int")
            .alias("bin"),
            "n",
        )
        .groupBy("bin")
        .agg(F.sum("n").alias("n"))
    )
    all_bins = bounds.select(
        "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return all_bins.join(F.broadcast(binned), "bin", "left").select(
        "bin",
        (F.col("lo") + F.col("bin") * w).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + F.lit(1)) * w).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def journey_funnel(sessions_clean: DataFrame, conversions_clean: DataFrame, journeys: DataFrame) -> DataFrame:
    """Row counts through journey building, stages 1..6 in order.

    Same-user pairs are counted from per-user counts (sum of sessions x
    conversions), so the unfiltered product is never formed.
    """
    s_per_user = sessions_clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("ns"))
    c_per_user = conversions_clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("nc"))
    pairs = s_per_user.join(c_per_user, "user_id").agg(F.sum(F.col("ns") * F.col("nc")).alias("n"))
    j = journeys.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("conversion_id").alias("journeys"),
        F.count_if(F.col("conversion") == 1).alias("flagged"),
    )
    stages = [
        (1, "sessions", sessions_clean.agg(F.count(F.lit(1)).alias("n"))),
        (2, "conversions", conversions_clean.agg(F.count(F.lit(1)).alias("n"))),
        (3, "joined_pairs", pairs),
        (4, "journey_rows", j.select(F.col("rows").alias("n"))),
        (5, "journeys", j.select(F.col("journeys").alias("n"))),
        (6, "flagged_rows", j.select(F.col("flagged").alias("n"))),
    ]
    out = None
    for no, name, df in stages:
        part = df.select(
            F.lit(no).cast("int").alias("stage_no"),
            F.lit(name).alias("stage"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def preview_rows(journeys: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` journey rows by (conversion_id, session_id): a top-k."""
    return journeys.select(*JOURNEY_COLUMNS).orderBy("conversion_id", "session_id").limit(n)


def conversion_flag_anomalies(journeys: DataFrame) -> DataFrame:
    """Journeys whose conversion flag is set on no session or on several."""
    per = journeys.groupBy("conversion_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if(F.col("conversion") == 1).alias("n_flagged"),
    )
    return per.where(F.col("n_flagged") != 1).select(
        "conversion_id",
        "n_sessions",
        "n_flagged",
        F.when(F.col("n_flagged") == 0, F.lit("none")).otherwise(F.lit("several")).alias("kind"),
    )


def shared_sessions(journeys: DataFrame) -> DataFrame:
    """Sessions that sit in two or more journeys, with the least and greatest
    conversion id containing them."""
    per = journeys.groupBy("session_id").agg(
        F.count_distinct("conversion_id").alias("n_journeys"),
        F.min("conversion_id").alias("first_conversion_id"),
        F.max("conversion_id").alias("last_conversion_id"),
    )
    return per.where(F.col("n_journeys") >= 2)


def _journey_ends(journeys: DataFrame) -> DataFrame:
    key = F.struct(*ORDER_KEY)
    return journeys.groupBy("conversion_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.min_by("channel_label", key).alias("first_channel"),
        F.max_by("channel_label", key).alias("last_channel"),
        F.min("event_ts").alias("first_ts"),
        F.max("conv_ts").alias("conv_ts"),
        F.count_distinct("channel_label").alias("n_channels"),
    )


def time_to_conversion(journeys: DataFrame) -> DataFrame:
    """Per journey: length, first and last channel, seconds from the first
    session to the conversion, and distinct non-null channels."""
    ends = _journey_ends(journeys)
    return ends.select(
        "conversion_id",
        "n_sessions",
        "first_channel",
        "last_channel",
        F.timestamp_diff("SECOND", F.col("first_ts"), F.col("conv_ts")).cast("bigint").alias("seconds_to_conversion"),
        "n_channels",
    )


def channel_path_frequencies(journeys: DataFrame, conversions_clean: DataFrame) -> DataFrame:
    """Journeys and revenue per ordered channel path ('A > A > B').

    The path of a journey is its labels sorted by (timestamp, session_id);
    a null label is written '(none)'.
    """
    steps = F.struct(*ORDER_KEY, F.coalesce(F.col("channel_label"), F.lit("(none)")).alias("label"))
    paths = journeys.groupBy("conversion_id").agg(F.array_sort(F.collect_list(steps)).alias("__steps"))
    paths = paths.select(
        "conversion_id",
        F.array_join(F.transform("__steps", lambda s: s["label"]), " > ").alias("path"),
        F.size("__steps").cast("int").alias("n_steps"),
    )
    rev = conversions_clean.select(F.col("conv_id").alias("conversion_id"), "revenue")
    return (
        paths.join(rev, "conversion_id", "left")
        .groupBy("path", "n_steps")
        .agg(
            F.count(F.lit(1)).alias("n_journeys"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )


def channel_cooccurrence(journeys: DataFrame) -> DataFrame:
    """Journeys containing both of two distinct channel labels.

    Journeys are first reduced to their distinct label sets and counted per
    set; pairs are expanded once per distinct set (a set has at most one
    entry per channel name), weighted by the set's journey count. So no pair
    of journey rows is ever formed.
    """
    sets = (
        journeys.where(F.col("channel_label").isNotNull())
        .groupBy("conversion_id")
        .agg(F.array_sort(F.collect_set("channel_label")).alias("labels"))
        .groupBy("labels")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.size("labels") >= 2)
    )
    pairs = sets.select(
        "n", F.posexplode("labels").alias("i", "channel_a"), "labels"
    ).select(
        "n",
        "channel_a",
        F.explode(F.slice("labels", F.col("i") + F.lit(2), F.size("labels"))).alias("channel_b"),
    )
    return pairs.groupBy("channel_a", "channel_b").agg(F.sum("n").cast("bigint").alias("n_journeys"))


def assisted_conversions(journeys: DataFrame, conversions_clean: DataFrame) -> DataFrame:
    """Per channel label: journeys containing it, opened by it, closed by it,
    assisted by it (closed by another label or null), and closed revenue."""
    ends = _journey_ends(journeys).select("conversion_id", "first_channel", "last_channel")
    rev = conversions_clean.select(F.col("conv_id").alias("conversion_id"), "revenue")
    ends = ends.join(rev, "conversion_id", "left")
    labels = (
        journeys.where(F.col("channel_label").isNotNull())
        .groupBy("conversion_id", "channel_label")
        .agg(F.count(F.lit(1)).alias("__n"))
        .select("conversion_id", "channel_label")
    )
    rows = labels.join(ends, "conversion_id")
    is_last = F.coalesce(F.col("last_channel") == F.col("channel_label"), F.lit(False))
    is_first = F.coalesce(F.col("first_channel") == F.col("channel_label"), F.lit(False))
    return rows.groupBy("channel_label").agg(
        F.count(F.lit(1)).alias("n_journeys"),
        F.count_if(is_first).alias("first_touch"),
        F.count_if(is_last).alias("last_touch"),
        F.count_if(~is_last).alias("assisted"),
        F.coalesce(F.sum(F.when(is_last, F.col("revenue"))), F.lit(0.0)).alias("last_touch_revenue"),
    )


def approx_channel_reach(sessions_clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact sessions and HyperLogLog++ distinct users per channel and day."""
    return (
        sessions_clean.where(F.col("channel_name").isNotNull())
        .groupBy("channel_name", F.col("event_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("n_sessions"),
            F.approx_count_distinct("user_id", rsd).cast("double").alias("users_approx"),
        )
    )


def approx_journey_length_quantiles(journeys: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of journey length (rank error 1/accuracy)."""
    qs = [0.5, 0.9, 0.99]
    est = journey_lengths(journeys).agg(
        F.percentile_approx("length", qs, accuracy).alias("v")
    )
    return (
        est.where(F.col("v").isNotNull())
        .select(F.posexplode("v").alias("i", "length"))
        .select(
            F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
            F.col("length").cast("bigint").alias("length"),
        )
    )


def approx_session_cost_quantiles(sessions_clean: DataFrame, costs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per channel: costed sessions and approximate 0.5 and 0.95 cost quantiles."""
    costed = (
        sessions_clean.where(F.col("channel_name").isNotNull())
        .select("session_id", "channel_name")
        .join(distinct_costs(costs).where(F.col("cost").isNotNull()), "session_id")
    )
    est = costed.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("n_costed"),
        F.percentile_approx("cost", [0.5, 0.95], accuracy).alias("p"),
    )
    return est.select(
        "channel_name", "n_costed", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95")
    )


def top_users_by_sessions(sessions_clean: DataFrame, conversions_clean: DataFrame, k: int = 20) -> DataFrame:
    """The k users with most valid sessions, with conversions, pairs and share.

    The top-k is taken before joining the one-row total, so the join and the
    rank window only ever see k rows.
    """
    per_user = sessions_clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_sessions"))
    top = per_user.orderBy(F.col("n_sessions").desc(), F.col("user_id")).limit(k)
    conv = conversions_clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_conversions"))
    total = _constant_key(sessions_clean.agg(F.count(F.lit(1)).alias("__total")))
    rows = (
        _constant_key(top)
        .join(F.broadcast(total), "__one")
        .join(conv, "user_id", "left")
        .select(
            "user_id",
            "n_sessions",
            F.coalesce(F.col("n_conversions"), F.lit(0)).alias("n_conversions"),
            "__total",
        )
    )
    w = Window.orderBy(F.col("n_sessions").desc(), F.col("user_id"))
    return rows.select(
        "user_id",
        "n_sessions",
        "n_conversions",
        (F.col("n_sessions") * F.col("n_conversions")).alias("n_pairs"),
        (F.col("n_sessions") / F.col("__total")).alias("share"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def channel_traffic(sessions_clean: DataFrame, costs: DataFrame, count_users: bool = True) -> DataFrame:
    """Daily sessions, users, engagement counts and costed sessions per
    channel; a null channel is its own group. Without ``count_users``, user_id isn't
    needed and n_users is left out."""
    cost_rows = distinct_costs(costs).select(
        "session_id", F.lit(True).alias("__costed"), F.col("cost").isNull().alias("__null_cost")
    )
    rows = sessions_clean.join(cost_rows, "session_id", "left")
    return rows.groupBy("channel_name", F.col("event_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        *([F.count_distinct("user_id").alias("n_users")] if count_users else []),
        F.sum(flag_is_one("holder_engagement")).cast("bigint").alias("n_holder"),
        F.sum(flag_is_one("closer_engagement")).cast("bigint").alias("n_closer"),
        F.sum(flag_is_one("impression_interaction")).cast("bigint").alias("n_impression"),
        F.count_if(F.coalesce(F.col("__costed"), F.lit(False))).alias("n_costed"),
        F.count_if(F.coalesce(F.col("__null_cost"), F.lit(False))).alias("n_null_cost"),
    )


def conversions_without_journey(sessions_clean: DataFrame, conversions_clean: DataFrame) -> DataFrame:
    """Valid conversions that get no journey, with the reason.

    A conversion has a journey exactly when its user's earliest valid session
    is at or before it, so one aggregate per user (the earliest session)
    replaces the journey join.
    """
    earliest = sessions_clean.groupBy("user_id").agg(F.min("event_ts").alias("__first_ts"))
    rows = conversions_clean.join(earliest, "user_id", "left")
    return rows.where(F.col("__first_ts").isNull() | (F.col("__first_ts") > F.col("conv_ts"))).select(
        "conv_id",
        "user_id",
        "revenue",
        F.when(F.col("__first_ts").isNull(), F.lit("no_sessions"))
        .otherwise(F.lit("all_sessions_later"))
        .alias("reason"),
    )


# ---------------------------------------------------------------- reference SQL

JOURNEY_STATISTICS_SQL = """
SELECT conversion_id, list_sort(list(DISTINCT session_id)) AS session_ids,
       count(DISTINCT session_id) AS num_unique_sessions
FROM jr GROUP BY conversion_id
"""

JOURNEY_LENGTH_HISTOGRAM_SQL = """
WITH len AS (SELECT conversion_id, count(DISTINCT session_id) AS l FROM jr GROUP BY 1),
b AS (SELECT CASE WHEN min(l) = max(l) THEN min(l) - 0.5 ELSE min(l) END AS lo,
             CASE WHEN min(l) = max(l) THEN max(l) + 0.5 ELSE max(l) END AS hi
      FROM len HAVING count(*) > 0),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo, hi FROM b, range(10) t(i))
SELECT bins.bin, lo + bin * (hi - lo) / 10 AS bin_lo, lo + (bin + 1) * (hi - lo) / 10 AS bin_hi,
       CAST((SELECT count(*) FROM len, b
             WHERE least(floor((l - b.lo) * 10 / (b.hi - b.lo)), 9) = bins.bin) AS BIGINT) AS n
FROM bins
"""

JOURNEY_FUNNEL_SQL = """
SELECT * FROM (VALUES
  (1, 'sessions', (SELECT count(*) FROM clean_sessions)),
  (2, 'conversions', (SELECT count(*) FROM clean_conversions)),
  (3, 'joined_pairs', (SELECT count(*) FROM clean_sessions s JOIN clean_conversions c USING (user_id))),
  (4, 'journey_rows', (SELECT count(*) FROM jr)),
  (5, 'journeys', (SELECT count(DISTINCT conversion_id) FROM jr)),
  (6, 'flagged_rows', (SELECT count(*) FROM jr WHERE conversion = 1))
) t(stage_no, stage, n_rows)
"""

PREVIEW_ROWS_SQL = """
SELECT session_id, channel_label, holder_engagement, closer_engagement, impression_interaction,
       conversion_id, conversion, "timestamp"
FROM jr ORDER BY conversion_id, session_id LIMIT 5
"""

CONVERSION_FLAG_ANOMALIES_SQL = """
SELECT conversion_id, count(*) AS n_sessions, count(*) FILTER (WHERE conversion = 1) AS n_flagged,
       CASE WHEN count(*) FILTER (WHERE conversion = 1) = 0 THEN 'none' ELSE 'several' END AS kind
FROM jr GROUP BY conversion_id HAVING count(*) FILTER (WHERE conversion = 1) <> 1
"""

SHARED_SESSIONS_SQL = """
SELECT session_id, count(DISTINCT conversion_id) AS n_journeys,
       min(conversion_id) AS first_conversion_id, max(conversion_id) AS last_conversion_id
FROM jr GROUP BY session_id HAVING count(DISTINCT conversion_id) >= 2
"""

TIME_TO_CONVERSION_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY event_ts, session_id) AS a,
            row_number() OVER (PARTITION BY conversion_id ORDER BY event_ts DESC, session_id DESC) AS z
  FROM jr)
SELECT conversion_id, count(*) AS n_sessions,
       max(CASE WHEN a = 1 THEN channel_label END) AS first_channel,
       max(CASE WHEN z = 1 THEN channel_label END) AS last_channel,
       CAST(date_diff('second', min(event_ts), max(conv_ts)) AS BIGINT) AS seconds_to_conversion,
       count(DISTINCT channel_label) AS n_channels
FROM o GROUP BY conversion_id
"""

CHANNEL_PATH_FREQUENCIES_SQL = """
WITH p AS (
  SELECT conversion_id,
         string_agg(coalesce(channel_label, '(none)'), ' > ' ORDER BY event_ts, session_id) AS path,
         CAST(count(*) AS INTEGER) AS n_steps, any_value(revenue) AS revenue
  FROM jr GROUP BY conversion_id)
SELECT path, n_steps, count(*) AS n_journeys, coalesce(sum(revenue), 0.0) AS revenue
FROM p GROUP BY path, n_steps
"""

CHANNEL_COOCCURRENCE_SQL = """
WITH l AS (SELECT DISTINCT conversion_id, channel_label FROM jr WHERE channel_label IS NOT NULL)
SELECT a.channel_label AS channel_a, b.channel_label AS channel_b, count(*) AS n_journeys
FROM l a JOIN l b ON a.conversion_id = b.conversion_id AND a.channel_label < b.channel_label
GROUP BY 1, 2
"""

ASSISTED_CONVERSIONS_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY event_ts, session_id) AS a,
            row_number() OVER (PARTITION BY conversion_id ORDER BY event_ts DESC, session_id DESC) AS z
  FROM jr),
ends AS (
  SELECT conversion_id, max(CASE WHEN a = 1 THEN channel_label END) AS first_l,
         max(CASE WHEN z = 1 THEN channel_label END) AS last_l, any_value(revenue) AS revenue
  FROM o GROUP BY 1),
l AS (SELECT DISTINCT conversion_id, channel_label FROM jr WHERE channel_label IS NOT NULL)
SELECT l.channel_label, count(*) AS n_journeys,
       count(*) FILTER (WHERE e.first_l = l.channel_label) AS first_touch,
       count(*) FILTER (WHERE e.last_l = l.channel_label) AS last_touch,
       count(*) FILTER (WHERE e.last_l IS NULL OR e.last_l <> l.channel_label) AS assisted,
       coalesce(sum(e.revenue) FILTER (WHERE e.last_l = l.channel_label), 0.0) AS last_touch_revenue
FROM l JOIN ends e USING (conversion_id) GROUP BY 1
"""

CONVERSIONS_WITHOUT_JOURNEY_SQL = """
SELECT c.conv_id, c.user_id, c.revenue,
       CASE WHEN c.user_id IN (SELECT user_id FROM clean_sessions) THEN 'all_sessions_later'
            ELSE 'no_sessions' END AS reason
FROM clean_conversions c
WHERE c.conv_id NOT IN (SELECT conversion_id FROM jr)
"""

TOP_USERS_BY_SESSIONS_SQL = """
WITH u AS (SELECT user_id, count(*) AS n_sessions FROM clean_sessions GROUP BY 1),
c AS (SELECT user_id, count(*) AS n_conversions FROM clean_conversions GROUP BY 1)
SELECT user_id, n_sessions, coalesce(n_conversions, 0) AS n_conversions,
       n_sessions * coalesce(n_conversions, 0) AS n_pairs,
       n_sessions / (SELECT count(*) FROM clean_sessions) AS share,
       CAST(row_number() OVER (ORDER BY n_sessions DESC, user_id) AS INTEGER) AS rank
FROM u LEFT JOIN c USING (user_id)
QUALIFY rank <= 20
"""

CHANNEL_TRAFFIC_SQL = """
SELECT s.channel_name, s.event_date AS date, count(*) AS n_sessions, count(DISTINCT s.user_id) AS n_users,
       count(*) FILTER (WHERE s.holder_engagement = 1) AS n_holder,
       count(*) FILTER (WHERE s.closer_engagement = 1) AS n_closer,
       count(*) FILTER (WHERE s.impression_interaction = 1) AS n_impression,
       count(*) FILTER (WHERE s.session_id IN (SELECT session_id FROM distinct_costs)) AS n_costed,
       count(*) FILTER (WHERE s.session_id IN (SELECT session_id FROM distinct_costs WHERE cost IS NULL)
                          AND s.session_id NOT IN (SELECT session_id FROM distinct_costs WHERE cost IS NOT NULL)) AS n_null_cost
FROM clean_sessions s GROUP BY ALL
"""
