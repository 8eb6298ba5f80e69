"""Streams over tables delivered in several files, with repeats and late
rows, stopped and restarted: the final tables equal the batch results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from touchcredit.plans import jobs
from touchcredit.sources.tables import INPUT_TABLES
from touchcredit.streaming import streams

TABLES = ["session_sources", "conversions", "session_costs", "scorer_responses"]


def _deliver(spark, src_dir, dest, parts=4):
    """Split each table of ``src_dir`` into ``parts`` files with the rows in a
    shuffled order and some rows delivered again in a later file. The first
    half of the files is returned separately, to be delivered after a stop."""
    first, later = [], []
    for t in TABLES:
        df = spark.read.parquet(f"{src_dir}/{t}.parquet")
        keyed = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
        again = df.sample(fraction=0.05, seed=7).withColumn("__part", F.lit(parts - 1))
        allrows = keyed.unionByName(again)
        for p in range(parts):
            piece = allrows.where(F.col("__part") == p).drop("__part")
            path = f"{dest}/staging/{t}-{p}"
            piece.coalesce(1).write.mode("overwrite").parquet(path)
            (first if p < parts // 2 else later).append((t, p, path))
    return first, later


STREAMS = {
    "stream_clean_sessions": (streams.stream_clean_sessions, jobs.clean_sessions),
    "stream_conversion_revenue": (streams.stream_conversion_revenue, None),
    "stream_channel_daily_cost": (streams.stream_channel_daily_cost, jobs.channel_daily_cost),
    "stream_channel_traffic": (streams.stream_channel_traffic, jobs.channel_traffic),
    "stream_customer_journeys": (streams.stream_customer_journeys, jobs.customer_journeys),
    "stream_attribution_from_responses": (streams.stream_attribution_from_responses, jobs.attribution_from_responses),
    "stream_scoring_audit": (streams.stream_scoring_audit, jobs.scoring_audit),
    "stream_channel_report_native": (streams.stream_channel_report_native, jobs.channel_report_native),
}


@pytest.fixture(scope="module")
def delivery(spark, data_root, tmp_path_factory):
    dest = tmp_path_factory.mktemp("delivery")
    (dest / "tables").mkdir()
    first, later = _deliver(spark, f"{data_root}/odd", str(dest))
    return str(dest), first, later


def _conversion_revenue_batch(spark, tables_dir):
    from touchcredit.operators.cleaning import clean_conversions
    from touchcredit.sources.tables import read_table

    c = clean_conversions(read_table(spark, tables_dir, "conversions"))
    return c.groupBy(F.col("conv_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n_conversions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.count_if(F.col("revenue").isNull()).alias("n_null_revenue"),
    )


def _restart_matches_batch(spark, data_root, delivery, tmp_path, name):
    dest, first, later = delivery
    stream_job, batch_job = STREAMS[name]
    tables = tmp_path / "tables"
    tables.mkdir()
    out = str(tmp_path / "out")
    import shutil

    def copy(pieces):
        import glob

        for t, p, path in pieces:
            shutil.copy(glob.glob(f"{path}/part-*.parquet")[0], f"{tables}/{t}-part{p}.parquet")

    copy(first)
    stream_job(spark, str(tables), output_dir=out, max_files_per_trigger=1)
    copy(later)
    got = stream_job(spark, str(tables), output_dir=out, max_files_per_trigger=1)
    ref = _conversion_revenue_batch(spark, f"{data_root}/odd") if batch_job is None else batch_job(spark, f"{data_root}/odd")
    assert_same_rows(got.collect(), ref.collect(), got.columns, ref.columns, rel=1e-7, abs_tol=1e-7)
    return out


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_restart_gives_batch_result(spark, data_root, delivery, tmp_path, name):
    _restart_matches_batch(spark, data_root, delivery, tmp_path, name)


# Streams whose result tables are change logs.
CHANGE_LOG_STREAMS = [
    "stream_attribution_from_responses",
    "stream_channel_daily_cost",
    "stream_channel_report_native",
    "stream_channel_traffic",
    "stream_conversion_revenue",
    "stream_scoring_audit",
]


@pytest.mark.parametrize("name", CHANGE_LOG_STREAMS)
def test_compacted_change_logs_give_batch_result(spark, data_root, delivery, tmp_path, monkeypatch, name):
    """With a snapshot before every micro-batch, readers resolve the current
    table from snapshots plus the later change folders only."""
    import glob

    monkeypatch.setattr(streams, "COMPACT_EVERY", 1)
    out = _restart_matches_batch(spark, data_root, delivery, tmp_path, name)
    assert glob.glob(f"{out}/**/snapshots/upto=*/_SUCCESS", recursive=True)


def test_quarantine_keeps_first_arrival_over_repeats_and_restarts(spark, data_root, delivery, tmp_path):
    import glob
    import shutil

    _, first, later = delivery
    tables, out = tmp_path / "tables", f"{tmp_path}/out"
    tables.mkdir()
    arrivals = {}
    for round, pieces in enumerate([first, later, first]):  # the first files arrive again at the end
        for t, p, path in pieces:
            shutil.copy(glob.glob(f"{path}/part-*.parquet")[0], f"{tables}/{t}-part{p}-{round}.parquet")
        got = streams.stream_quarantine_rows(spark, str(tables), output_dir=out, max_files_per_trigger=1).collect()
        for key, batch in arrivals.items():
            assert batch == {tuple(r[:4]): r.arrival_batch for r in got}[key]
        new = {tuple(r[:4]): r.arrival_batch for r in got if tuple(r[:4]) not in arrivals}
        assert min(new.values(), default=99) > max(arrivals.values(), default=-1)
        arrivals.update(new)
        assert len(got) == len(arrivals)
    assert len(arrivals) > 3
    assert_same_rows(arrivals, jobs.quarantine_rows(spark, f"{data_root}/odd").collect())
    for name in ("session_sources", "scorer_responses"):
        stored = spark.read.parquet(f"{data_root}/odd/{name}.parquet")
        back = streams.rows_for_replay(streams.quarantined_rows(spark, out), name)
        assert back.count() == sum(key[0] == name for key in arrivals)
        assert back.select(stored.columns).exceptAll(stored).isEmpty()


def test_tables_stored_as_folders_before_the_first_order(spark, data_root, tmp_path):
    for t in TABLES:
        df = spark.read.parquet(f"{data_root}/odd/{t}.parquet")
        (df.where("false") if t == "conversions" else df).repartition(3).write.parquet(f"{tmp_path}/{t}.parquet")
    got = streams.stream_channel_report_native(spark, str(tmp_path), output_dir=f"{tmp_path}/out")
    want = jobs.channel_report_native(spark, str(tmp_path))
    assert want.count() > 0
    assert_same_rows(got.collect(), want.collect(), got.columns, want.columns)


def test_the_report_is_current_while_its_stream_runs(spark, data_root, delivery, tmp_path):
    """New files are delivered to a running stream; after each the report equals a batch run over all so far."""
    import glob
    import shutil

    _, first, later = delivery
    tables, out = tmp_path / "tables", f"{tmp_path}/out"
    tables.mkdir()

    def deliver(pieces):
        for t, p, path in pieces:
            shutil.copy(glob.glob(f"{path}/part-*.parquet")[0], f"{tables}/{t}-part{p}.parquet")

    def batch_report(name):
        for t in TABLES:
            spark.read.parquet(*glob.glob(f"{tables}/{t}-part*.parquet")).write.parquet(f"{tmp_path}/{name}/{t}.parquet")
        return jobs.channel_report_native(spark, f"{tmp_path}/{name}").collect()

    deliver(first)
    query = streams.native_report_writer(spark, str(tables), out, trigger={"processingTime": "0 seconds"}).start()
    try:
        query.processAllAvailable()
        early = streams.native_report(spark, out).collect()
        assert_same_rows(early, batch_report("early"))
        deliver(later)
        query.processAllAvailable()
        assert query.isActive
        late = streams.native_report(spark, out).collect()
    finally:
        query.stop()
    assert_same_rows(late, batch_report("late"))
    assert {(r.channel_name, r.date): r.ihc for r in early}.items() - {(r.channel_name, r.date): r.ihc for r in late}.items()  # rows were revised


# Streams that join arrived rows from files; state in memory would grow with all rows ever seen.
STATELESS_STREAMS = ["stream_channel_daily_cost", "stream_channel_report_native", "stream_channel_traffic"]


@pytest.mark.parametrize("name", STATELESS_STREAMS)
def test_report_streams_keep_no_state(spark, tmp_path, name):
    import glob

    _small_tables(spark, tmp_path)
    got = STREAMS[name][0](spark, str(tmp_path), output_dir=f"{tmp_path}/out").collect()
    assert [(r.date, r[0]) for r in got] == [("2026-01-01", "tv")]
    assert glob.glob(f"{tmp_path}/out/_checkpoints/*/commits/*")
    assert not glob.glob(f"{tmp_path}/out/_checkpoints/*/state")


def _small_tables(spark, path):
    """One visitor with two costed sessions and an order, made up for the test."""
    rows = {
        "session_sources": [("s1", "u1", "2026-01-01", "10:00:00", "tv", 1, 0, 0), ("s2", "u1", "2026-01-01", "11:00:00", "tv", 0, 1, 0)],
        "conversions": [("c1", "u1", "2026-01-01", "12:00:00", 10.0)],
        "session_costs": [("s1", 2.5), ("s2", None)],
    }
    for table, values in rows.items():
        spark.createDataFrame(values, INPUT_TABLES[table]).write.parquet(f"{path}/{table}.parquet")


def test_traffic_deals_out_sessions_once_and_without_users(spark, tmp_path):
    _small_tables(spark, tmp_path)
    sessions, costs = (spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in ("session_sources", "session_costs"))
    counts = streams._session_counts(sessions, costs)
    assert counts.first().n_sessions == 2
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "user_id" not in re.sub(r"Relation \[.*?\]", "", plan)


def test_native_report_keeps_only_what_scoring_reads(spark, tmp_path, monkeypatch):
    _small_tables(spark, tmp_path)
    kept = []
    monkeypatch.setattr(streams, "score_journeys", lambda rows, score=streams.score_journeys: kept.append(set(rows.columns)) or score(rows))
    assert streams.stream_channel_report_native(spark, str(tmp_path), output_dir=f"{tmp_path}/out").first().ihc == 1.0
    assert kept and not kept[0] & {"timestamp", "user_id", "conversion", "impression_interaction", "conv_ts", "conv_date"}
