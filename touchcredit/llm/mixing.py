"""Mixes sources to target weights by systematic sampling.

Every source has a target number of words. A document's expected copies are
its source's target divided by its source's size. These are summed up document
by document within the source, one random offset is added, and a document is
taken once for each whole number that its stretch of the sum crosses: the
copies are the expected ones rounded down or up, and always add up.

Documents are summed up in order of size. Neighbours are then nearly as long,
so what is taken misses the target by no more than the longest document. The
order is a distributed one: a source with a third of all documents is spread
over many tasks.

Odd input: a null text has size 0 and is taken like any other document, at no
cost; null sources form one source, last in order; repeated rows are documents
of their own; a source of size 0 has target 0 and nothing is taken of it; no
documents give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.operators.ordering import rank_within_group
from touchcredit.sources.tables import stored

MAX_REPEATS = 3
OFFSET_STEPS = 1 << 20


def word_count(text: str = "text") -> Column:
    """Words (runs of anything but ASCII white space) of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size: one row per source) with ``target`` added.

    The weights repeat over the sources in code-point order, null last. The
    targets share the sum of all sizes by weight, but stop at ``max_repeats``
    times the source's size; the rest is shared by weight again.

    Sources fill up in order of size by weight, so what one unit of weight
    gets follows from the sums over the sources before.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("fills_at", max_repeats * F.col("source_size") / F.col("weight"))
    order = Window.orderBy("fills_at", "weight", F.col("source").asc_nulls_last())
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(whole) - max_repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    rows = rows.withColumn("per_weight", left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    full = F.col("per_weight") >= F.col("fills_at")
    rows = rows.withColumn("place", F.row_number().over(order))
    share = F.min_by("per_weight", F.when(~full, F.col("place"))).over(whole)
    target = F.when(full, max_repeats * F.col("source_size").cast("double")).otherwise(F.col("weight") * share)
    return rows.select("source", "source_size", target.alias("target"))


def mixed(docs: DataFrame, seed: int = 0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` (doc_id, source, text or _size) with _size, _source_size, _target and _copies added."""
    if "_size" not in docs.columns:
        docs = docs.withColumn("_size", word_count())
    keyed = docs.withColumns({"_group": F.xxhash64("source"), "_key": F.xxhash64(*[c for c in ("doc_id", "text", "_row") if c in docs.columns])})
    ranked = rank_within_group(keyed, ["_group"], ["_size", "_key"], "_rank")
    targets = stored(source_targets(ranked.groupBy("source").agg(F.sum("_size").alias("source_size")), max_repeats=max_repeats), "mix-targets")
    targets = targets.select(F.xxhash64("source").alias("_group"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"))
    expected = F.coalesce(F.try_divide("_target", "_source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "_group"), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    crossed = F.floor((F.col("_rank") + 1) * expected + offset) - F.floor(F.col("_rank") * expected + offset)
    # Rounding of a long sum may not add a copy beyond the expected number.
    copies = F.least(crossed, F.ceil(expected))
    return ranked.join(targets, "_group").withColumn("_copies", copies).drop("_group", "_key", "_rank")


def mixture(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its columns.

    ``_row`` tells the rows of ``docs`` apart.
    """
    plan = mixed(docs.select("doc_id", "source", "_row", word_count().alias("_size")))
    taken = stored(plan.where("_copies > 0").select("_row", F.col("_copies").cast("int").alias("_copies")), "mix-plan")
    again = docs.join(taken, "_row").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
    return again.select(*[f"`{c}`" for c in docs.columns])


def mix_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", word_count().alias("_size"))
    return mixed(docs).select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_copies") * F.col("_size")).cast("bigint").alias("taken"),
    )
