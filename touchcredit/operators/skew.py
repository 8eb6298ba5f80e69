"""Joins that stay balanced when one key holds a large share of the rows.

The session table has a placeholder visitor who owns a large share of all
sessions, and the journey of each of that visitor's orders is as large. A
plain hash or sort-merge join sends every row of such a key to one task.

``salted_join`` splits hot keys: rows of the large side for a hot key are
spread over ``n_salts`` sub-keys by a hash of a row-unique column, and the
matching rows of the other side are copied once per sub-key. Only keys hot on
the large side are salted, so the copies stay few. A key is hot only if it
holds more than one in ``max_parts`` of the rows of all large keys, so there
are fewer than ``max_parts`` hot keys at any data size: the list can be
broadcast, and no key is left out of it by a cut.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SkewSettings:
    """Tuning of hot-key splitting.

    A key is large when it has more than ``hot_rows`` rows on the large side.
    It is split into parts of ``rows_per_salt`` rows, or of one in
    ``max_parts`` of all large keys' rows if that is more.
    """

    hot_rows: int = 200_000
    rows_per_salt: int = 100_000
    max_parts: int = 50_000


DEFAULT_SKEW = SkewSettings()


def hot_keys(key_counts: DataFrame, keys: list[str], count_col: str, settings: SkewSettings) -> DataFrame:
    """Hot keys and the number of parts each is split into.

    ``key_counts`` has one row per key with its row count. The window sees only
    large keys, at most one for every ``hot_rows`` rows.
    """
    in_all = F.sum(count_col).over(Window.partitionBy())
    part = F.greatest(F.lit(settings.rows_per_salt), F.ceil(in_all / settings.max_parts))
    large = key_counts.where(F.col(count_col) > settings.hot_rows).withColumn("__part", part)
    return large.where(F.col(count_col) > F.col("__part")).select(
        *keys, F.ceil(F.col(count_col) / F.col("__part")).cast("int").alias("__n_salts")
    )


def salted_join(
    large: DataFrame,
    small: DataFrame,
    keys: list[str],
    spread_by: list[str],
    condition: Column | None = None,
    how: str = "inner",
    hot: DataFrame | None = None,
    settings: SkewSettings = DEFAULT_SKEW,
    hot_source: DataFrame | None = None,
    drop_repeats: bool = False,
) -> DataFrame:
    """Equi-join on ``keys`` (plus ``condition``) with hot keys split.

    ``spread_by`` names large-side columns that differ between rows of one
    key (e.g. session_id); their hash picks the sub-key. ``hot`` may be given
    when the key counts are already known; else they are counted on
    ``hot_source`` (default ``large``), a frame holding the key columns whose
    per-key row counts decide hotness; counting the raw table's key column is
    a pruned scan that avoids re-running ``large``'s own plan. ``condition``
    is an extra predicate over column names that are
    unambiguous between the two sides. ``how`` is 'inner' or 'left' (rows of
    ``large`` kept). The key columns appear once in the result. With
    ``drop_repeats``, equal rows of ``large`` count once; they are dropped after the
    rows are dealt out for the join, so one shuffle serves both.
    """
    if hot is None:
        source = large if hot_source is None else hot_source
        counts = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
        hot = hot_keys(counts, keys, "__rows", settings)
    hot = F.broadcast(hot)

    salt_of_row = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.col("__n_salts"))
    large_s = (
        large.join(hot, keys, "left")
        .withColumn(
            "__salt",
            F.when(F.col("__n_salts").isNull(), F.lit(0)).otherwise(salt_of_row).cast("int"),
        )
        .drop("__n_salts")
    )
    if drop_repeats:
        large_s = large_s.repartition("__salt", *keys).distinct()
    small_s = (
        small.join(hot, keys, "left")
        .withColumn(
            "__r_salt",
            F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__n_salts"), F.lit(1)) - F.lit(1))),
        )
        .drop("__n_salts")
    )
    for k in keys:
        small_s = small_s.withColumnRenamed(k, f"__r_{k}")
    pred = F.col("__salt") == F.col("__r_salt")
    for k in keys:
        pred = pred & (F.col(k) == F.col(f"__r_{k}"))
    if condition is not None:
        pred = pred & condition
    joined = large_s.join(small_s, pred, how)
    return joined.drop("__salt", "__r_salt", *[f"__r_{k}" for k in keys])
