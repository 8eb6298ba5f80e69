"""Position of each row within its group, without sorting a group in one task.

``Window.partitionBy(g).orderBy(o)`` sends a whole group to one task. For a
group holding a large share of the rows (the placeholder visitor) that task
becomes the job. ``rank_within_group`` instead range-partitions on
(group, order): the sampled range bounds split a hot group over several
partitions. Each partition is sorted locally and numbered with
``monotonically_increasing_id`` (consecutive inside a partition); a small
table with one row per (partition, group) then gives each piece the number
of rows of its group in earlier partitions. That table has at most one row
per partition for any group, so its window is tiny even for a hot group.

The numbered rows are stored before they are used twice: range bounds come
from sampling, so two evaluations could number rows differently. The small
table is stored too, so its size is known and the rows need no second shuffle
where it is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.sources.tables import stored


def rank_within_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``rank_col``: the 0-based position of the row inside its group in
    ``order_cols`` order. (group_cols + order_cols) must be unique per row,
    which makes the numbering deterministic on recomputation."""
    keys = group_cols + order_cols
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id()),
        "ranked",
    )
    pieces = ranged.groupBy("__pid", *group_cols).agg(
        F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    before = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = stored(pieces.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))), "rank-pieces")
    return (
        ranged.join(pieces, ["__pid", *group_cols])
        .withColumn(rank_col, (F.col("__mid") - F.col("__first") + F.col("__offset")).cast("bigint"))
        .drop("__pid", "__mid", "__first", "__n", "__offset")
    )
