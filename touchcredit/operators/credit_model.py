"""A model that learns the external scorer's credit from journeys it has scored.

For each of the four measures, a session's share of its journey is fitted as

    share = 1/n * exp(weights . features)        (n sessions in the journey)

by Poisson regression, then rescaled so that the journey sums to 1. The features are
what a journey row tells of the session's part: first or last of the journey, its
engagement, and whether it came at the moment of the order. So new journeys can be
scored without the service, and the weights can be read.

Journeys are split by a hash of the order, never within a journey, and the model is
judged by the squared error of its shares on journeys that it has not seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.expressions import flag_is_one
from touchcredit.operators.native_scoring import score_journeys
from touchcredit.operators.responses import MEASURES, normalize_score_rows
from touchcredit.sources.tables import stored

FEATURES = ["first", "last", "alone", "held", "closed", "seen_ad", "at_order"]
TEST_SHARE = 0.2


def journey_features(journeys: DataFrame) -> DataFrame:
    """Features of each journey row, beside the built-in rule's measures (``rule_*``)."""
    scored = score_journeys(journeys, keep_summary=True)
    at = F.struct("event_ts", "session_id")
    number = lambda c: c.cast("double")
    return scored.select(
        "conversion_id",
        "session_id",
        (-F.log(F.col("__n").cast("double"))).alias("equal_share"),
        number(at == F.col("__first")).alias("first"),
        number(at == F.col("__last")).alias("last"),
        number(F.col("__n") == 1).alias("alone"),
        number(flag_is_one("holder_engagement")).alias("held"),
        number(flag_is_one("closer_engagement")).alias("closed"),
        number(flag_is_one("impression_interaction")).alias("seen_ad"),
        number(F.col("conversion")).alias("at_order"),
        *[F.col(m).alias(f"rule_{m}") for m in MEASURES],
    )


def is_test(conversion_id: str = "conversion_id") -> Column:
    """True for the journeys kept back to judge the model."""
    return F.pmod(F.xxhash64(conversion_id), F.lit(1000)) < int(1000 * TEST_SHARE)


def fit_credit_model(features: DataFrame, credit: DataFrame) -> dict[str, PipelineModel]:
    """A fitted pipeline for each measure, from journeys that are not kept back.

    ``credit`` has the scorer's rescaled measures per conversion_id and session_id.
    """
    rows = stored(features.join(credit, ["conversion_id", "session_id"]).where(~is_test()), "training-rows")
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    models = {}
    for measure in MEASURES:
        share = GeneralizedLinearRegression(
            family="poisson", link="log", labelCol=measure, offsetCol="equal_share", predictionCol="share", regParam=1e-6
        )
        models[measure] = Pipeline(stages=[vector, share]).fit(rows.where(F.col(measure).isNotNull()))
    return models


def model_credit(models: dict[str, PipelineModel], features: DataFrame) -> DataFrame:
    """(conversion_id, session_id, the four measures) of every journey row; each sums to 1 per journey."""
    rows = features
    for measure, model in models.items():
        rows = model.transform(rows).withColumnRenamed("share", measure).drop("features")
    return normalize_score_rows(rows.select("conversion_id", "session_id", *MEASURES))


def save_model(models: dict[str, PipelineModel], folder: str) -> None:
    """Save a model to a new folder; one that is there already is an error."""
    for measure, model in models.items():
        model.save(f"{folder}/{measure}")


def load_model(folder: str) -> dict[str, PipelineModel]:
    return {measure: PipelineModel.load(f"{folder}/{measure}") for measure in MEASURES}


def judge_model(models: dict[str, PipelineModel], features: DataFrame, credit: DataFrame) -> DataFrame:
    """Per measure: mean squared error of the model and of the built-in rule on journeys kept back.

    Returns measure, n_journeys, n_rows, model_error, rule_error and the fitted weights.
    """
    kept_back = features.where(is_test())
    truth = credit.select("conversion_id", "session_id", *[F.col(m).alias(f"true_{m}") for m in MEASURES])
    keys = ["conversion_id", "session_id"]
    rows = model_credit(models, kept_back).join(truth, keys).join(kept_back.select(*keys, *[f"rule_{m}" for m in MEASURES]), keys)
    error = lambda guess, m: F.avg(F.pow(F.col(guess) - F.col(f"true_{m}"), 2))
    each = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col("n_journeys"),
                    F.col(f"n_{m}").alias("n_rows"),
                    F.col(f"model_{m}").alias("model_error"),
                    F.col(f"rule_{m}").alias("rule_error"),
                    F.create_map(*[x for f, w in zip(FEATURES, models[m].stages[-1].coefficients) for x in (F.lit(f), F.lit(float(w)))]).alias("weights"),
                )
                for m in MEASURES
            ]
        )
    )
    sums = [x for m in MEASURES for x in (F.count(f"true_{m}").alias(f"n_{m}"), error(m, m).alias(f"model_{m}"), error(f"rule_{m}", m).alias(f"rule_{m}"))]
    return rows.agg(F.count_distinct("conversion_id").alias("n_journeys"), *sums).select(each)
