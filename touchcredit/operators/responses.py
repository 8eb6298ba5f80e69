"""Decoding the archive of scorer responses into credit.

The archive holds one row per request attempt with the raw JSON envelope.
Bodies may be null (timeouts), truncated or invalid; statuses other than 200
and 206 carry no usable scores; batches may be retried or re-run by hand. The
jobs here never fail on a bad body: it simply yields no score rows and shows
up in the audit.

Score rows are deduplicated per (conversion_id, session_id) with a partial
aggregate and rescaled per conversion with an aggregate joined back, hot
conversions split, so no conversion's rows need to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions import envelopes as env
from touchcredit.operators.skew import DEFAULT_SKEW, SkewSettings, hot_keys, salted_join
from touchcredit.sources.tables import stored

MEASURES = ["initializer", "holder", "closer", "ihc"]


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Responses with the parsed body as a VARIANT column ``__v`` and its
    derived fields. The variant is kept as a column so the body is parsed
    once even when several fields are read from it."""
    with_v = env.with_parsed_body(
        responses.select("response_id", "batch_id", "attempt", "requested_at", "status_code", "body", "error"), "__v"
    )
    ok = env.is_json_object("body", F.col("__v"))
    code = env.status_code(F.col("__v"))
    return with_v.select(
        "*",
        ok.alias("parse_ok"),
        F.when(ok, code).otherwise(F.col("status_code")).alias("status"),
        F.when(ok, env.value_count(F.col("__v"))).alias("n_values"),
        F.when(ok, env.errors_json(F.col("__v"))).alias("errors_json"),
        (ok & F.coalesce(code.isin(*env.ACCEPTED_STATUSES), F.lit(False))).alias("accepted"),
        F.when(ok, env.failed_journey_count(F.col("__v"))).otherwise(F.lit(0)).alias("n_failed_journeys"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per archived attempt: parse outcome, status, value size, errors."""
    return parsed_responses(responses).select(
        "response_id",
        "batch_id",
        "attempt",
        "parse_ok",
        "status",
        F.col("n_values").cast("int").alias("n_values"),
        "errors_json",
        "accepted",
    )


def exploded_score_rows(responses: DataFrame, outer: bool) -> DataFrame:
    """Score rows of accepted responses with their attempt's keys. With
    ``outer`` an accepted attempt with an empty value yields one marker row
    (null position), so it can still win its batch."""
    accepted = parsed_responses(responses).where("accepted")
    elems = F.try_variant_get(F.col("__v"), "$.value", "array<variant>")
    explode = F.posexplode_outer if outer else F.posexplode
    rows = accepted.select(
        "response_id", "batch_id", "attempt", "requested_at", explode(elems).alias("position", "__e")
    )
    return rows.select(
        "response_id",
        "batch_id",
        "attempt",
        "requested_at",
        F.col("position").cast("int").alias("position"),
        F.try_variant_get("__e", "$.conversion_id", "string").alias("conversion_id"),
        F.try_variant_get("__e", "$.session_id", "string").alias("session_id"),
        *[F.try_variant_get("__e", f"$.{m}", "double").alias(m) for m in MEASURES],
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Every score row of every accepted response, retries included."""
    return exploded_score_rows(responses, outer=False).drop("requested_at")


SCORE_ROW_COLUMNS = ["response_id", "batch_id", "attempt", "requested_at", "position", *MEASURES]


def choose_score_rows(rows: DataFrame) -> DataFrame:
    """From exploded score rows, those of each batch's highest accepted
    attempt, one per (conversion_id, session_id) as in ``latest_of_pairs``.

    A batch whose highest accepted attempt has an empty value (a marker row)
    contributes nothing, even if an earlier attempt had rows. The attempt
    window is per request batch, which the request caps keep small.
    """
    by_batch = Window.partitionBy("batch_id")
    top = (
        rows.withColumn("__top", F.max("attempt").over(by_batch))
        .where((F.col("attempt") == F.col("__top")) & F.col("position").isNotNull())
        .drop("__top")
    )
    return latest_of_pairs(top)


def latest_of_pairs(rows: DataFrame, columns: list[str] = SCORE_ROW_COLUMNS) -> DataFrame:
    """One score row per (conversion_id, session_id): the later requested_at wins
    (then the higher response_id, then the later position).

    The choice is a partially aggregated maximum, so repeated pairs are merged on the
    map side. Only ``columns`` are kept.
    """
    order = ["requested_at", "response_id", "position"]
    latest = rows.groupBy("conversion_id", "session_id").agg(F.max(F.struct(*order, *[c for c in columns if c not in order])).alias("__r"))
    return latest.select("conversion_id", "session_id", *[F.col(f"__r.{c}").alias(c) for c in columns])


def chosen_score_rows(responses: DataFrame, columns: list[str] = SCORE_ROW_COLUMNS) -> DataFrame:
    """Score rows of each batch's highest accepted attempt, one per pair.

    Which attempt counts is settled on the responses, of which there are thousands of times
    fewer than score rows. It is stored, so that Spark knows how small it is and
    leaves the bodies where they are.
    """
    accepted = parsed_responses(responses).where("accepted")
    top = stored(accepted.groupBy("batch_id").agg(F.max("attempt").alias("attempt")), "counted-attempts")
    counted = responses.join(top, ["batch_id", "attempt"], "left_semi")
    return latest_of_pairs(exploded_score_rows(counted, outer=False), columns)


def id_key(c: str) -> Column:
    """An id as a text that is never null, so that rows without an id join as one group."""
    return F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit(""))


def id_of_key(c: str) -> Column:
    return F.when(F.col(c) != "", F.substr(F.col(c), F.lit(2)))


def normalize_score_rows(rows: DataFrame, skew: SkewSettings = DEFAULT_SKEW, measures: list[str] = MEASURES) -> DataFrame:
    """Each of ``measures`` divided by its sum within the conversion (null when the
    sum is 0 or null; null inputs stay null).

    The sums are a partially aggregated ``groupBy``; they are joined back with
    hot conversions split (``salted_join``), so a conversion holding a large
    share of the score rows is not handled by one task. Rows without a
    conversion_id are one group.
    """
    rows = rows.withColumn("conversion_id", id_key("conversion_id"))
    sums = rows.groupBy("conversion_id").agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(m).alias(f"__s_{m}") for m in measures]
    )
    hot = hot_keys(sums, ["conversion_id"], "__n", skew)
    joined = salted_join(rows, sums, ["conversion_id"], ["session_id"], hot=hot, settings=skew, how="left")
    return joined.select(
        id_of_key("conversion_id").alias("conversion_id"),
        "session_id",
        *[F.try_divide(F.col(m), F.nullif(F.col(f"__s_{m}"), F.lit(0.0))).alias(m) for m in measures],
    )


def normalize_scores(responses: DataFrame) -> DataFrame:
    """Scorer measures rescaled to sum to 1 within every conversion, so a
    journey scored in pieces sums to 1 again."""
    return normalize_score_rows(stored(chosen_score_rows(responses, MEASURES), "score-rows"))


def ihc_rows(responses: DataFrame) -> DataFrame:
    """The chosen score rows with their ihc alone, decoded once and stored."""
    return stored(chosen_score_rows(responses, ["ihc"]), "score-rows")


def credit_of_rows(rows: DataFrame) -> DataFrame:
    """The attribution table (conv_id, session_id, ihc) from chosen score rows."""
    return normalize_score_rows(rows, measures=["ihc"]).select(F.col("conversion_id").alias("conv_id"), "session_id", "ihc")


def attribution_from_responses(responses: DataFrame) -> DataFrame:
    """The attribution table (conv_id, session_id, ihc) from scorer credit."""
    return credit_of_rows(ihc_rows(responses))


def scoring_audit(responses: DataFrame) -> DataFrame:
    """Per batch: attempts, acceptance, kept score rows and the last error.

    A single partially aggregated ``groupBy`` over the parsed attempts;
    ``max_by`` picks the fields of the highest (accepted / erroring) attempt.
    """
    p = parsed_responses(responses).drop("__v", "body")
    acc_attempt = F.when(F.col("accepted"), F.col("attempt"))
    err_attempt = F.when(F.col("error").isNotNull(), F.col("attempt"))
    return p.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.bool_or("accepted").alias("accepted"),
        F.max(acc_attempt).alias("accepted_attempt"),
        F.coalesce(F.max_by(F.col("n_values"), acc_attempt), F.lit(0)).cast("int").alias("n_score_rows"),
        F.coalesce(F.max_by(F.col("n_failed_journeys"), acc_attempt), F.lit(0)).cast("int").alias("n_failed_journeys"),
        F.max_by(F.col("status"), F.col("attempt")).cast("int").alias("last_status"),
        F.max_by(F.col("error"), err_attempt).alias("last_error"),
    )


def resume_unscored_journeys(journeys: DataFrame, responses: DataFrame) -> DataFrame:
    """Journeys with at least one row lacking an accepted score.

    status is 'missing' when no row is scored, else 'partial'. Score rows for
    pairs outside the journeys are ignored (left join from the journey side).
    """
    return journeys_lacking_rows(journeys, chosen_score_rows(responses, ["ihc"]))


def journeys_lacking_rows(journeys: DataFrame, score_rows: DataFrame) -> DataFrame:
    """As ``resume_unscored_journeys``, from the chosen score rows."""
    scored = score_rows.select("conversion_id", "session_id", F.lit(1).alias("__scored"))
    per = (
        journeys.select("conversion_id", "session_id")
        .join(scored, ["conversion_id", "session_id"], "left")
        .groupBy("conversion_id")
        .agg(
            F.count(F.lit(1)).alias("n_sessions"),
            F.count("__scored").alias("n_scored"),
        )
    )
    return per.where(F.col("n_scored") < F.col("n_sessions")).select(
        "conversion_id",
        "n_sessions",
        "n_scored",
        F.when(F.col("n_scored") == 0, F.lit("missing")).otherwise(F.lit("partial")).alias("status"),
    )


def merge_attribution(native: DataFrame, scorer: DataFrame) -> DataFrame:
    """Upsert scorer credit into native credit by conversion.

    Conversions with any scorer row take all their scorer rows; the others
    keep their native rows. Merging the output again with the same scorer rows
    returns it unchanged.
    """
    scored_convs = scorer.select("conv_id").distinct()
    kept = native.select("conv_id", "session_id", "ihc").join(scored_convs, "conv_id", "left_anti")
    return kept.withColumn("source", F.lit("native")).unionByName(
        scorer.select("conv_id", "session_id", "ihc", F.lit("scorer").alias("source"))
    )


# ---------------------------------------------------------------- reference SQL

PARSE_RESPONSES_SQL = """
SELECT response_id, batch_id, attempt, parse_ok,
       CASE WHEN parse_ok THEN env_status ELSE status_code END AS status,
       CASE WHEN parse_ok AND json_type(body, '$.value') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.value') AS INTEGER) END AS n_values,
       CASE WHEN parse_ok AND json_type(body, '$.partialFailureErrors') IS NOT NULL
             AND json_type(body, '$.partialFailureErrors') <> 'NULL'
            THEN CAST(json_extract(body, '$.partialFailureErrors') AS VARCHAR) END AS errors_json,
       coalesce(parse_ok AND env_status IN (200, 206), false) AS accepted
FROM resp_status
"""

FLATTEN_RESPONSES_SQL = """
SELECT response_id, batch_id, attempt, position, conversion_id, session_id,
       initializer, holder, closer, ihc
FROM flat_scores
"""

NORMALIZE_SCORES_SQL = "SELECT * FROM normalized_scores"

ATTRIBUTION_FROM_RESPONSES_SQL = "SELECT * FROM scorer_credit"

SCORING_AUDIT_SQL = """
WITH p AS (
  SELECT *, CASE WHEN parse_ok THEN env_status ELSE status_code END AS status,
         parse_ok AND coalesce(env_status IN (200, 206), false) AS accepted,
         CASE WHEN parse_ok AND json_type(body, '$.value') = 'ARRAY'
              THEN json_array_length(body, '$.value') END AS n_values,
         CASE WHEN parse_ok AND json_type(body, '$.partialFailureErrors') = 'ARRAY'
              THEN json_array_length(body, '$.partialFailureErrors') ELSE 0 END AS n_err
  FROM resp_status)
SELECT batch_id, count(*) AS n_attempts, bool_or(accepted) AS accepted,
       max(attempt) FILTER (WHERE accepted) AS accepted_attempt,
       CAST(coalesce(arg_max(n_values, attempt) FILTER (WHERE accepted), 0) AS INTEGER) AS n_score_rows,
       CAST(coalesce(arg_max(n_err, attempt) FILTER (WHERE accepted), 0) AS INTEGER) AS n_failed_journeys,
       arg_max(status, attempt) AS last_status,
       arg_max(error, attempt) FILTER (WHERE error IS NOT NULL) AS last_error
FROM p GROUP BY batch_id
"""

RESUME_UNSCORED_JOURNEYS_SQL = """
WITH r AS (
  SELECT j.conversion_id, count(*) AS n_sessions, count(t.session_id) AS n_scored
  FROM jr j LEFT JOIN (SELECT DISTINCT conversion_id, session_id FROM latest_scores) t
    USING (conversion_id, session_id)
  GROUP BY 1)
SELECT conversion_id, n_sessions, n_scored,
       CASE WHEN n_scored = 0 THEN 'missing' ELSE 'partial' END AS status
FROM r WHERE n_scored < n_sessions
"""

MERGE_ATTRIBUTION_SQL = """
SELECT conv_id, session_id, ihc, 'native' AS source FROM native_credit
WHERE conv_id NOT IN (SELECT conv_id FROM scorer_credit)
UNION ALL
SELECT conv_id, session_id, ihc, 'scorer' AS source FROM scorer_credit
"""
