"""Reports of past days: what each day's run saw, and reruns of a range."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import assert_same_rows
from touchcredit.plans import jobs


def test_each_day_equals_a_run_over_the_rows_of_that_day(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/odd"
    history = jobs.catch_up_reports(spark, tables_dir, f"{tmp_path}/out", "2026-05-20", "2026-05-22").cache()
    for day in ("2026-05-20", "2026-05-22"):
        for table, date in (("session_sources", "event_date"), ("conversions", "conv_date"), ("session_costs", None)):
            rows = spark.read.parquet(f"{tables_dir}/{table}.parquet")
            rows = rows.where(F.col(date) <= day) if date else rows
            rows.write.parquet(f"{tmp_path}/{day}/{table}.parquet")
        want = jobs.channel_report_native(spark, f"{tmp_path}/{day}")
        assert_same_rows(history.where(F.col("run_day") == day).drop("run_day").collect(), want.collect())


def test_a_rerun_replaces_only_its_days(spark, data_root, tmp_path):
    first = jobs.catch_up_reports(spark, f"{data_root}/odd", str(tmp_path), "2026-06-01", "2026-06-04").collect()
    marked = f"{tmp_path}/report_history/run_day=2026-06-0"
    other = spark.read.parquet(f"{marked}1").withColumn("cost", F.lit(-1.0))
    other = spark.createDataFrame(other.collect(), other.schema)
    for day in "14":  # so that a replaced day can be told from one left alone
        other.write.mode("overwrite").parquet(f"{marked}{day}")
    again = jobs.catch_up_reports(spark, f"{data_root}/odd", str(tmp_path), "2026-06-02", "2026-06-05").collect()
    assert {r.run_day for r in again} == {f"2026-06-0{d}" for d in range(2, 6)}
    assert [r for r in sorted(again, key=str) if r.run_day < "2026-06-05"] == [r for r in sorted(first, key=str) if r.run_day > "2026-06-01"]
    assert {r.cost for r in spark.read.parquet(f"{marked}1").collect()} == {-1.0}
