"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each query's reference SQL is a top-level constant in the module of that
query (``*_SQL``). It runs over the stored tables registered as views under
their own names and may use the shared views below, which restate the
cleaning, journey and credit rules in plain SQL: window functions where the
Spark jobs use aggregates and joins, full-row DISTINCT where they dedupe by
key. Tests run both and compare, so the SQL is a second, independent
formulation and not a copy of the Spark plan.
"""

from __future__ import annotations

# A valid timestamp text: 'yyyy-MM-dd HH:mm:ss', hour 00-23, minute and
# second 00-59, and a real calendar day (checked by try_cast).
VIEWS_SQL = r"""
ts_sessions AS (
  SELECT *, event_date || ' ' || event_time AS ts_text,
         CASE WHEN regexp_full_match(event_date || ' ' || event_time,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_cast(event_date || ' ' || event_time AS TIMESTAMP) END AS event_ts
  FROM session_sources
),
clean_sessions AS (
  SELECT DISTINCT session_id, user_id, event_date, event_time, channel_name,
         holder_engagement, closer_engagement, impression_interaction, event_ts
  FROM ts_sessions WHERE event_ts IS NOT NULL
),
ts_conversions AS (
  SELECT *, conv_date || ' ' || conv_time AS ts_text,
         CASE WHEN regexp_full_match(conv_date || ' ' || conv_time,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_cast(conv_date || ' ' || conv_time AS TIMESTAMP) END AS conv_ts
  FROM conversions
),
clean_conversions AS (
  SELECT DISTINCT conv_id, user_id, conv_date, conv_time, revenue, conv_ts
  FROM ts_conversions WHERE conv_ts IS NOT NULL
),
distinct_costs AS (SELECT DISTINCT session_id, cost FROM session_costs),
distinct_conversions AS (SELECT DISTINCT conv_id, user_id, conv_date, conv_time, revenue FROM conversions),
jr AS (
  SELECT s.session_id, s.channel_name AS channel_label, s.holder_engagement, s.closer_engagement,
         s.impression_interaction, c.conv_id AS conversion_id,
         CAST(s.event_ts = c.conv_ts AS INTEGER) AS conversion,
         strftime(s.event_ts, '%Y-%m-%d %H:%M:%S') AS "timestamp",
         s.user_id, s.event_ts, c.conv_ts, s.event_date, c.conv_date, c.revenue
  FROM clean_sessions s JOIN clean_conversions c ON s.user_id = c.user_id AND s.event_ts <= c.conv_ts
),
native_parts AS (
  SELECT *,
    row_number() OVER (PARTITION BY conversion_id ORDER BY event_ts, session_id) AS pos_first,
    row_number() OVER (PARTITION BY conversion_id ORDER BY event_ts DESC, session_id DESC) AS pos_last,
    count(*) OVER (PARTITION BY conversion_id) AS n_rows,
    sum(CASE WHEN holder_engagement = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY conversion_id) AS n_h,
    sum(CASE WHEN closer_engagement = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY conversion_id) AS n_c
  FROM jr
),
native_scores AS (
  SELECT *, (initializer + holder + closer) / 3.0 AS ihc FROM (
    SELECT conversion_id, session_id, channel_label, event_ts, event_date, conv_date, revenue,
      CASE WHEN pos_first = 1 THEN 1.0 ELSE 0.0 END AS initializer,
      CASE WHEN n_h = 0 THEN 1.0 / n_rows WHEN holder_engagement = 1 THEN 1.0 / n_h ELSE 0.0 END AS holder,
      CASE WHEN n_c = 0 THEN (CASE WHEN pos_last = 1 THEN 1.0 ELSE 0.0 END)
           WHEN closer_engagement = 1 THEN 1.0 / n_c ELSE 0.0 END AS closer
    FROM native_parts)
),
native_credit AS (SELECT conversion_id AS conv_id, session_id, ihc FROM native_scores),
resp_parsed AS (
  SELECT *,
    coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS parse_ok
  FROM scorer_responses
),
resp_status AS (
  SELECT *,
    CASE WHEN parse_ok THEN try_cast(json_extract(body, '$.statusCode') AS INTEGER) END AS env_status
  FROM resp_parsed
),
resp_accepted AS (
  SELECT * FROM resp_status WHERE parse_ok AND env_status IN (200, 206)
),
resp_top AS (
  SELECT a.* FROM resp_accepted a
  JOIN (SELECT batch_id, max(attempt) AS attempt FROM resp_accepted GROUP BY batch_id) t
    USING (batch_id, attempt)
),
score_lists AS (
  SELECT response_id, batch_id, attempt, requested_at,
    json_transform(json_extract(body, '$.value'),
      '[{"conversion_id":"VARCHAR","session_id":"VARCHAR","initializer":"DOUBLE","holder":"DOUBLE","closer":"DOUBLE","ihc":"DOUBLE"}]') AS l
  FROM resp_accepted
),
flat_scores AS (
  SELECT response_id, batch_id, attempt, requested_at,
         CAST(p - 1 AS INTEGER) AS position,
         e.conversion_id, e.session_id, e.initializer, e.holder, e.closer, e.ihc
  FROM (SELECT *, unnest(l) AS e, generate_subscripts(l, 1) AS p FROM score_lists)
),
top_scores AS (
  SELECT f.* FROM flat_scores f JOIN resp_top t USING (response_id)
),
latest_scores AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY conversion_id, session_id
                                 ORDER BY requested_at DESC, response_id DESC, position DESC) AS rn
    FROM top_scores) WHERE rn = 1
),
normalized_scores AS (
  SELECT conversion_id, session_id,
    initializer / nullif(sum(initializer) OVER (PARTITION BY conversion_id), 0) AS initializer,
    holder / nullif(sum(holder) OVER (PARTITION BY conversion_id), 0) AS holder,
    closer / nullif(sum(closer) OVER (PARTITION BY conversion_id), 0) AS closer,
    ihc / nullif(sum(ihc) OVER (PARTITION BY conversion_id), 0) AS ihc
  FROM latest_scores
),
scorer_credit AS (SELECT conversion_id AS conv_id, session_id, ihc FROM normalized_scores)
"""


def reference_query(sql: str) -> str:
    """A complete DuckDB statement: the shared views, then ``sql``."""
    return f"WITH {VIEWS_SQL.strip()}\nSELECT * FROM (\n{sql.strip()}\n)"
