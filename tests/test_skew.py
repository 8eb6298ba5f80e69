"""Hot-key splitting and distributed ranks give the plain answers."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from touchcredit.operators import cleaning, journeys, native_scoring
from touchcredit.operators.ordering import rank_within_group
from touchcredit.operators.skew import SkewSettings, hot_keys, salted_join
from touchcredit.sources.tables import read_tables

# Thresholds low enough that the placeholder visitor and its journeys are split.
TINY = SkewSettings(hot_rows=50, rows_per_salt=20)


def _tables(spark, data_root):
    return read_tables(spark, f"{data_root}/odd", ["session_sources", "conversions"])


def test_salted_journeys_equal_plain_join(spark, data_root):
    t = _tables(spark, data_root)
    sc, cc = cleaning.clean_sessions(t["session_sources"]), cleaning.clean_conversions(t["conversions"])
    salted = journeys.journey_frame(sc, cc, skew=TINY).select("conversion_id", "session_id", "conversion")
    plain = (
        sc.alias("s")
        .join(cc.alias("c"), (F.col("s.user_id") == F.col("c.user_id")) & (F.col("s.event_ts") <= F.col("c.conv_ts")))
        .select(
            F.col("c.conv_id").alias("conversion_id"),
            F.col("s.session_id"),
            (F.col("s.event_ts") == F.col("c.conv_ts")).cast("int").alias("conversion"),
        )
    )
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_salted_native_scores_equal_default(spark, data_root):
    t = _tables(spark, data_root)
    jf = journeys.journey_frame(
        cleaning.clean_sessions(t["session_sources"]), cleaning.clean_conversions(t["conversions"])
    )
    a = native_scoring.attribution_native(jf, skew=TINY)
    b = native_scoring.attribution_native(jf)
    diff = a.join(b.withColumnRenamed("ihc", "ihc_b"), ["conv_id", "session_id"], "full")
    r = diff.agg(F.count(F.lit(1)), F.count("ihc"), F.count("ihc_b"), F.max(F.abs(F.col("ihc") - F.col("ihc_b")))).first()
    assert r[0] == r[1] == r[2] and r[3] < 1e-12


def test_rank_within_group_matches_window(spark, data_root):
    sc = cleaning.clean_sessions(_tables(spark, data_root)["session_sources"])
    got = rank_within_group(sc.select("user_id", "event_ts", "session_id"), ["user_id"], ["event_ts", "session_id"], num_partitions=7)
    w = Window.partitionBy("user_id").orderBy("event_ts", "session_id")
    want = sc.select("session_id", (F.row_number().over(w) - 1).alias("rank"))
    j = got.select("session_id", "rank").join(want.withColumnRenamed("rank", "want"), "session_id")
    assert j.count() == sc.count()
    assert j.where(F.col("rank") != F.col("want")).count() == 0


def test_salted_rescale_equals_default(spark, data_root):
    from touchcredit.operators import responses
    from touchcredit.sources.tables import read_table

    archive = read_table(spark, f"{data_root}/odd", "scorer_responses")
    rows = responses.chosen_score_rows(archive)
    a = responses.normalize_score_rows(rows, skew=TINY)
    b = responses.normalize_score_rows(rows)
    diff = a.join(b.withColumnRenamed("ihc", "ihc_b").select("conversion_id", "session_id", "ihc_b"), ["conversion_id", "session_id"], "full")
    r = diff.agg(F.count(F.lit(1)), F.count("ihc"), F.count("ihc_b"), F.max(F.abs(F.col("ihc") - F.col("ihc_b")))).first()
    assert r[0] == r[1] == r[2] and r[0] > 0 and r[3] < 1e-12


def test_every_hot_key_is_split(spark):
    counts = spark.range(3000).select(F.col("id").alias("k"), F.lit(30).alias("n"))
    assert hot_keys(counts, ["k"], "n", SkewSettings(hot_rows=20, rows_per_salt=10)).where("__n_salts = 3").count() == 3000


def test_hot_key_list_is_bounded_by_shares(spark):
    counts = spark.range(1, 201).select(F.col("id").alias("k"), (F.col("id") * 100).alias("n"))
    hot = hot_keys(counts, ["k"], "n", SkewSettings(hot_rows=20, rows_per_salt=10, max_parts=150)).collect()
    assert {r.k for r in hot} == {k for k in range(1, 201) if k * 100 > 20100 * 100 / 150}


def test_join_with_thousands_of_hot_keys(spark):
    large = spark.range(20_000).select(F.col("id"), (F.col("id") % 2000).alias("k"))
    small = spark.range(2000).select(F.col("id").alias("k"), F.lit(1).alias("one"))
    joined = salted_join(large, small, ["k"], ["id"], settings=SkewSettings(hot_rows=5, rows_per_salt=2))
    assert joined.agg(F.count("*"), F.count_distinct("id")).first() == (20_000, 20_000)


def test_repeats_of_the_large_side_count_once(spark):
    visits = spark.createDataFrame([("u1", "s1"), ("u1", "s1"), ("u1", "s2"), ("u2", "s3")], "user_id string, session_id string")
    orders = spark.createDataFrame([("u1", "c1")], "user_id string, conv_id string")
    rows = salted_join(visits, orders, ["user_id"], ["session_id"], drop_repeats=True).collect()
    assert sorted((r.session_id, r.conv_id) for r in rows) == [("s1", "c1"), ("s2", "c1")]
