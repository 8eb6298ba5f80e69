"""Near-duplicate vectors by PCA-ordered, tiled comparison.

All vectors are compared by cosine in double precision, whatever their labels.
The principal axes come from the sum of outer products over all vectors.
Vectors are ordered along the first axis and cut into tiles of fixed size; each
task compares two tiles. In the rotated basis the leading coordinates carry most
of a vector, so a task sums those first: what the rest can add is bounded by the
product of the remaining lengths, and pairs that cannot reach the threshold any
more are dropped before the next coordinates. Two tiles further apart on the
first axis than any linked pair can be are not compared at all.

Every vector meets every other one that is near enough, so no link is missed.
Equal vectors are compared once, as one vector of that weight. A task reports
link counts and a spanning forest instead of its links, so a crowd of near
copies costs no more rows than it has members.

Odd input: vectors that are null, empty or zero, or hold null or non-finite
numbers, link with nothing and are kept as their own component; vectors of
different lengths never link; repeated rows link with one another; a component
without any vec_id has a null component_id; no vectors give no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.components import components
from touchcredit.operators.ordering import rank_within_group
from touchcredit.sources.tables import stored

TILE = 4096
ROWS_AT_ONCE = 512
SLACK = 1e-9


def comparable(vector: str) -> Column:
    """Whether a vector has a direction: finite numbers only, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length one, filled up with zeros to ``width``, and their own widths."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    own = vectors.value_lengths().to_numpy(zero_copy_only=False)
    units = np.zeros((len(vectors), width))
    units[np.arange(width) < own[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    units /= np.abs(units).max(axis=1, keepdims=True)
    return units / np.linalg.norm(units, axis=1, keepdims=True), own


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The eigenvectors (columns, most important first) of the vectors' outer products.

    Every partition sends a width x width matrix to be summed up, whatever its rows.
    """

    def outer(batches):
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                units, _ = unit_vectors(batch.column(0), width)
                total += units.T @ units
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(total))], ["i", "line"])

    lines = vectors.mapInArrow(outer, "i bigint, line array<double>").select("i", F.posexplode("line"))
    sums = lines.groupBy("i", "pos").agg(F.sum("col").alias("x")).toPandas()
    matrix = np.zeros((width, width))
    matrix[sums.i, sums.pos] = sums.x
    return np.linalg.eigh((matrix + matrix.T) / 2)[1][:, ::-1].copy()


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (units in the principal basis) with a cosine of at least ``threshold``."""
    width = a.shape[1]
    rest_a, rest_b = (np.sqrt(np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1]) for x in (a, b))
    done = max(1, width // 4)
    sums = a[:, :done] @ b[:, :done].T
    if done < width:
        reach = np.multiply.outer(rest_a[:, done], rest_b[:, done])
        reach += sums
    else:
        reach = sums
    i, j = np.nonzero(reach >= threshold - SLACK)
    sums = sums[i, j]
    while done < width and len(i):
        more = min(width, 2 * done)
        for at in range(0, len(i), 1 << 16):
            part = slice(at, at + (1 << 16))
            sums[part] += np.einsum("nd,nd->n", a[i[part], done:more], b[j[part], done:more])
        done = more
        left = rest_a[i, done] * rest_b[j, done] + SLACK if done < width else 0.0
        alive = sums + left >= threshold
        i, j, sums = i[alive], j[alive], sums[alive]
    return i, j


def stars(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes 0..n-1 as the links (i, j), at most one per node."""
    top = np.arange(n)
    while True:
        least = np.minimum(top[i], top[j])
        new = top.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == top).all():
            node = np.flatnonzero(top != np.arange(n))
            return node, top[node]
        top = new


def near_vectors(vectors: DataFrame, vector: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """``vectors`` (vec_id, ``vector``, any more) with _links and _component added."""
    rows = stored(vectors.withColumn("_row", F.monotonically_increasing_id()), "vectors")
    usable = rows.where(comparable(vector))
    single = stored(
        usable.groupBy(F.col(vector).alias("v")).agg(F.count("*").alias("weight"), F.min("vec_id").alias("first_id"), F.min("_row").alias("node")),
        "single-vectors",
    )
    width = single.agg(F.max(F.size("v"))).first()[0] or 1
    axes = principal_axes(single.select("v"), width)

    @F.arrow_udf("double")
    def along_first(v: pa.Array) -> pa.Array:
        return pa.array(unit_vectors(v, width)[0] @ axes[:, 0])

    placed = single.select("v", "weight", "node", along_first("v").alias("at"), F.lit(0).alias("all"))
    tiled = rank_within_group(placed, ["all"], ["at", "node"], "rank").withColumn("tile", F.floor(F.col("rank") / TILE))
    tiled = stored(tiled.drop("rank", "all"), "tiles")
    ends = stored(tiled.groupBy("tile").agg(F.min("at").alias("low"), F.max("at").alias("high")), "tile-ends")
    last = ends.count() - 1
    # |u - v| of two units is sqrt(2 - 2 cos), and no coordinate differs by more.
    widest = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + SLACK
    pairs = ends.select("tile", "high", F.explode(F.sequence("tile", F.lit(last))).alias("other"))
    others = ends.select(F.col("tile").alias("other"), "low")
    pairs = pairs.join(others, "other").where(F.col("low") - F.col("high") <= widest).select("tile", "other")
    sides = pairs.select("tile", F.struct("tile", "other").alias("pair")).union(
        pairs.where("tile <> other").select("other", F.struct("tile", "other"))
    )

    def compare(table: pa.Table) -> pa.Table:
        units, own = unit_vectors(table["v"], width)
        rotated = units @ axes
        weight, node, tile = (table[c].to_numpy() for c in ("weight", "node", "tile"))
        left = np.flatnonzero(tile == tile.min())
        right = np.flatnonzero(tile == tile.max())
        links = np.zeros(len(node), np.int64)
        found = [], []
        for at in range(0, len(left), ROWS_AT_ONCE):
            some = left[at : at + ROWS_AT_ONCE]
            i, j = linked_pairs(rotated[some], rotated[right], threshold)
            i, j = some[i], right[j]
            real = (i != j) & (own[i] == own[j])
            i, j = i[real], j[real]
            np.add.at(links, i, weight[j])
            if tile.min() != tile.max():
                np.add.at(links, j, weight[i])
            a, b = stars(i, j, len(node))
            found[0].append(a)
            found[1].append(b)
        a, b = stars(np.concatenate(found[0]), np.concatenate(found[1]), len(node))
        top = np.full(len(node), -1)
        top[a] = node[b]
        any_link = links > 0
        return pa.table({"node": node[any_link], "links": links[any_link], "top": np.where(top < 0, node, top)[any_link]})

    compared = tiled.join(sides, "tile").groupBy("pair").applyInArrow(compare, "node bigint, links bigint, top bigint")
    compared = stored(compared, "compared")
    group = components(compared.select(F.col("node").alias("a"), F.col("top").alias("b")))
    counts = compared.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = single.select("v", "node", "weight", "first_id").join(counts, "node", "left").join(group, "node", "left")
    nodes = nodes.withColumns({"component": F.coalesce("component", "node"), "links": F.coalesce("links", F.lit(0)) + F.col("weight") - 1})
    smallest = nodes.groupBy("component").agg(F.min("first_id").alias("_component"))
    known = nodes.join(smallest, "component").select(F.col("v").alias("_vector"), F.col("links").alias("_links"), "_component")
    joined = rows.join(known, F.when(comparable(vector), F.col(vector)) == F.col("_vector"), "left")
    alone = F.col("_vector").isNull()
    return joined.withColumns(
        {"_links": F.coalesce("_links", F.lit(0)), "_component": F.when(alone, F.col("vec_id")).otherwise(F.col("_component"))}
    ).drop("_row", "_vector")


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct links and component of every embedding."""
    found = near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return found.select(
        "vec_id",
        F.col("_links").cast("bigint").alias("n_links"),
        F.col("_component").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("_component"), F.lit(False)).alias("kept"),
    )
