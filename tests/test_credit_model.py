"""The learned credit: better than the built-in rule on unseen journeys, and the same after it is stored."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from touchcredit.operators import credit_model
from touchcredit.operators.responses import MEASURES
from touchcredit.plans import jobs


def test_model_beats_the_rule_and_survives_storage(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.01"
    report = {r.measure: r for r in jobs.train_attribution_model(spark, tables_dir, str(tmp_path)).collect()}
    assert set(report) == set(MEASURES)
    for r in report.values():
        assert r.n_journeys > 50 and r.model_error < 0.6 * r.rule_error, r
    assert report["initializer"].weights["first"] > 1 and report["closer"].weights["last"] > 1

    features = credit_model.journey_features(jobs.Inputs(spark, tables_dir).journeys()).cache()
    models = credit_model.load_model(f"{tmp_path}/model")
    credit = credit_model.model_credit(models, features).cache()
    assert credit.count() == features.count()
    sums = credit.groupBy("conversion_id").agg(*[F.sum(m).alias(m) for m in MEASURES]).agg(*[f(m) for m in MEASURES for f in (F.min, F.max)])
    assert list(sums.first()) == pytest.approx([1] * 8)
    truth = jobs.normalize_scores(spark, tables_dir)
    again = credit_model.judge_model(models, features, truth).collect()
    assert_same_rows([r[:5] for r in again], [r[:5] for r in report.values()])
