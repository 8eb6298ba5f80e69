"""Versions of several tables: whole, matching, and kept."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchcredit.plans import jobs
from touchcredit.sources import publishing


def test_readers_see_whole_versions_only(spark, tmp_path):
    root = str(tmp_path)
    numbers = lambda n: {name: spark.range(n).withColumn("version", F.lit(n)) for name in ("a", "b")}

    def seen():
        version = publishing.current(spark, root)
        return version and [sorted(map(tuple, publishing.read_version(spark, version, t).collect())) for t in ("a", "b")]

    rows = lambda n: [[(i, n) for i in range(n)]] * 2
    assert seen() is None
    publishing.publish(spark, root, numbers(3))
    assert seen() == rows(3)

    # While the second table of version 2 is being written, its first is complete but not seen.
    during = []

    class Watched:
        @property
        def write(self):
            during.append(seen())
            return numbers(5)["b"].write

    publishing.publish(spark, root, {"a": numbers(5)["a"], "b": Watched()})
    assert during == [rows(3)] and seen() == rows(5)

    broken = {"a": numbers(7)["a"], "b": spark.range(7).select(F.raise_error(F.lit("broken off")).alias("id"))}
    with pytest.raises(Exception, match="broken off"):
        publishing.publish(spark, root, broken)
    assert seen() == rows(5)
    assert publishing.go_back(spark, root, 1).number == 1 and seen() == rows(3)
    assert publishing.publish(spark, root, numbers(2)).number == 3 and seen() == rows(2)
    assert publishing.go_back(spark, root, 2).number == 2 and seen() == rows(5)


def test_report_belongs_to_its_credit(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    inp = jobs.Inputs(spark, tables_dir)
    jobs.publish_credit(spark, tables_dir, str(tmp_path), inp.native_credit())
    jobs.publish_credit(spark, tables_dir, str(tmp_path), inp.native_credit().limit(0))
    rows = {(r.version, r.table_name): r for r in jobs.published_credit(spark, str(tmp_path)).collect()}
    assert [r.is_current for r in rows.values()] == [False, False, True, True]
    assert rows[1, "attribution_customer_journey"].n_rows == inp.journeys().count()
    assert rows[1, "channel_reporting"].ihc > 0 == rows[2, "channel_reporting"].ihc == rows[2, "attribution_customer_journey"].n_rows
