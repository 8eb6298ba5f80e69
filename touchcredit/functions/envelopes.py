"""Expressions that decode the scorer's JSON response envelopes.

An envelope is ``{"statusCode": int, "value": [score rows] or null,
"partialFailureErrors": list or text}``. Bodies are parsed once into a
VARIANT with ``try_parse_json``, which yields null for invalid or truncated
JSON instead of failing the job, and fields are then read with
``try_variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statuses whose envelope carries usable score rows.
ACCEPTED_STATUSES = (200, 206)

SCORE_ROW_TYPE = (
    "array<struct<conversion_id string, session_id string, initializer double,"
    " holder double, closer double, ihc double>>"
)


REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def with_parsed_body(responses: DataFrame, name: str) -> DataFrame:
    """Adds the VARIANT ``name`` of each JSON ``body``; null for a null, invalid or truncated one.

    An object may repeat a key, and the last value counts. Spark takes that from a
    session setting each time a plan is optimized, so the setting stays on.
    """
    responses.sparkSession.conf.set(REPEATED_KEYS, "true")
    return responses.withColumn(name, F.try_parse_json("body"))


def is_json_object(body: str | Column, parsed: Column) -> Column:
    """True when the body is non-null and parses as a JSON object, with no text after it."""
    body = _col(body)
    return body.isNotNull() & parsed.isNotNull() & body.rlike(r"^\s*\{") & body.rlike(r"\}\s*\z")


def status_code(parsed: Column) -> Column:
    return F.try_variant_get(parsed, "$.statusCode", "int")


def value_count(parsed: Column) -> Column:
    """Number of elements of ``value``; null when missing, null or not a list."""
    return F.array_size(F.try_variant_get(parsed, "$.value", "array<variant>"))


def score_rows(parsed: Column) -> Column:
    """The ``value`` array as typed score rows; a missing field is null."""
    return F.try_variant_get(parsed, "$.value", SCORE_ROW_TYPE)


def errors_variant(parsed: Column) -> Column:
    v = F.try_variant_get(parsed, "$.partialFailureErrors", "variant")
    return F.when(~F.is_variant_null(v), v)


def errors_json(parsed: Column) -> Column:
    """``partialFailureErrors`` re-encoded as JSON text; null if missing or null."""
    return F.to_json(errors_variant(parsed))


def failed_journey_count(parsed: Column) -> Column:
    """Elements of ``partialFailureErrors`` when it is a list, else 0."""
    n = F.array_size(F.try_variant_get(parsed, "$.partialFailureErrors", "array<variant>"))
    return F.coalesce(n, F.lit(0))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
