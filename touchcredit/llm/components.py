"""Connected components of a graph held in a table of links.

Alternating star contraction: in a *large star* step every node hands its
larger neighbours to its smallest one, in a *small star* step its smaller
neighbours and itself. Links never grow in number, and after a few steps every
node is linked to the smallest node of its component alone. Each step is a
partially aggregated minimum joined back to the links, so a node with very many
links is split like any skewed key of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.sources.tables import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (bigint columns a, b).

    The component is its smallest node, compared as signed numbers. Links of a
    node with itself and repeated links change nothing; no links give no rows.
    """
    # Oriented from the larger node u to the smaller v.
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before, now = None, _state(links)
    while now != before and now[0]:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
        links = stored(small.distinct(), "links")
        before, now = now, _state(links)
    tops = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(tops)
