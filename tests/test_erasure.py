"""Erased visitors leave no trace, and nothing else changes."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from test_responses import at, row
from touchcredit.operators import erasure
from touchcredit.plans import jobs
from touchcredit.sources.tables import SCORER_RESPONSES, read_table


def test_answers_lose_only_elements_of_erased_visitors(spark):
    # Made-up scorer replies that name an erased order c1 and an erased session s9.
    mixed = {
        "statusCode": 206,
        "value": [row("c1", "s1", 0.25, 0.5, None, 1e-7), row("c2", "s2", 0.1, 0.5, 1.0, 0.3), row("c2", "s9", 0.1, 0.5, 1.0, 0.3), row(None, None, 1, 1, 1, 1), 7],
        "partialFailureErrors": [{"conversion_id": "c1", "error": "x"}, {"conversion_id": "c3", "error": "c1 is named in a text"}],
        "trace": {"value": ["c5"], "n": 3},
    }
    errors_only = {"statusCode": 400, "value": None, "partialFailureErrors": [{"conversion_id": "c1", "error": "x"}]}
    untouched = '{"statusCode" : 200,  "value":[{"conversion_id":"c2","session_id":"s2","ihc":1.0}], "partialFailureErrors":"text"}'
    bodies = [json.dumps(mixed), json.dumps(errors_only), untouched, '{"statusCode": 200, "value": [{"conversion_id": "c1"', '["c1"]', None]
    archive = spark.createDataFrame([(i, i, 1, at(i), 200, body, "e") for i, body in enumerate(bodies)], SCORER_RESPONSES)
    orders, sessions = spark.createDataFrame([("c1",)], "conv_id string"), spark.createDataFrame([("s9",)], "session_id string")
    left = erasure.erase_from_answers(archive, orders, sessions)
    assert left.columns == archive.columns
    got = {r.response_id: r.body for r in left.collect()}
    want = mixed | {"value": [mixed["value"][1], *mixed["value"][3:]], "partialFailureErrors": mixed["partialFailureErrors"][1:]}
    assert json.loads(got[0]) == want
    assert json.loads(got[1]) == errors_only | {"partialFailureErrors": []}
    assert got[2] == untouched and got[3] is got[4] is got[5] is None
    assert left.drop("body").exceptAll(archive.drop("body")).isEmpty()
    assert sorted(erasure.erase_from_answers(left, orders, sessions).collect()) == sorted(left.collect())


def test_no_id_is_left_in_any_table(spark, data_root, tmp_path):
    tables_dir, out = f"{data_root}/odd", f"{tmp_path}/out"
    names = ["session_sources", "conversions", "session_costs", "scorer_responses"]
    stored = {name: read_table(spark, tables_dir, name) for name in names}
    users = stored["conversions"].where("conv_date < '2026-05-20'").select("user_id").distinct()
    sizes = {r.table_name: r for r in jobs.erase_visitors(spark, tables_dir, out, users).collect()}
    assert set(sizes) == set(names) and all(0 < r.n_after < r.n_before for r in sizes.values())

    ids = [
        stored["session_sources"].join(users, "user_id").select(F.col("session_id").alias("id")),
        stored["conversions"].join(users, "user_id").select(F.col("conv_id").alias("id")),
        users.select(F.col("user_id").alias("id")),
    ]
    ids = {r.id for df in ids for r in df.collect()}
    for name in [*names, "attribution_customer_journey"]:
        for r in spark.read.parquet(f"{out}/{name}.parquet").collect():
            assert not ids & {v for v in r if isinstance(v, str)}
            if name == "scorer_responses" and r.body:
                assert not any(f'"{i}"' in r.body for i in ids)
    again = jobs.erase_visitors(spark, out, f"{tmp_path}/again", users)
    assert all(r.n_before == r.n_after == sizes[r.table_name].n_after for r in again.collect())
