"""SimHash near-duplicates found through a Golay code.

Fingerprints (64 bits) link when they differ in at most four bits. To find the
links without comparing all pairs, a fingerprint is cut into three segments of
21, 21 and 22 bits, each read as a 23-bit word of the binary Golay code. That
code is perfect: every word lies within three bits of exactly one codeword, so
a word decodes to a 12-bit index. Decoding the word itself and each of its 23
one-bit neighbours gives the *nearby* indices, six at most; two words one bit
apart always have the index of each among the nearby indices of the other.

Four differing bits fall on three segments in one of two ways:

* a segment has none: the segment itself is a key;
* two segments have one each (and the third at most two): a pair of segments
  gives keys (nearby index, own index) on one side of the join and (own index,
  nearby index) on the other.

So every link shares a key, and candidates are verified by counting bits. A pair
that shares several keys is reported at the first of them only. Each fingerprint
makes about 19 keys for either side, whatever the corpus holds. Copies with one
fingerprint are one node from the start, and only single fingerprints are joined.

Odd input: a null, empty or blank text has fingerprint zero and links like any
other; rows with a null doc_id take part, and a group of only such rows has a
null component_id; repeated rows share their group; no rows give no rows.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.components import components
from touchcredit.sources.tables import stored

SEGMENTS = ((0, 21), (21, 21), (42, 22))  # (first bit, bits)
PAIRS = ((0, 1), (0, 2), (1, 2))
GOLAY_POLYNOMIAL = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
VOTES_AT_ONCE = 255 << 7


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of the word shingles of a text, each counted as often as it occurs."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    k = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-k])).tolist()
    stops = (ends[k - 1 :] - 1).tolist()
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(starts), VOTES_AT_ONCE):
        part = slice(i, i + VOTES_AT_ONCE)
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in zip(starts[part], stops[part])])
        hashes += bytes(-len(hashes) % (8 * 255))
        votes = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 255, 64)
        set_bits += votes.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)  # 255 votes fit a byte
    return int.from_bytes(np.packbits(2 * set_bits > len(starts)).tobytes())


def fingerprints(text: str | Column, shingle_words: int = 4) -> Column:
    """The fingerprint of a text column as a bigint (bit 63 is the sign)."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


@cache
def golay_indices() -> np.ndarray:
    """The codeword index nearest to each 23-bit word."""
    codewords = np.zeros(4096, np.int64)
    for bit in range(12):
        codewords ^= np.where(np.arange(4096) >> bit & 1, GOLAY_POLYNOMIAL << bit, 0)
    index = np.zeros(1 << 23, np.int16)
    flips = [1 << i for i in range(23)]
    errors = {0, *flips, *(a | b for a in flips for b in flips), *(a | b | c for a in flips for b in flips for c in flips)}
    for error in errors:
        index[codewords ^ error] = np.arange(4096)
    return index


def segment_keys(prints: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """Of each segment: its bits, its own index, and its nearby indices (a row each, repeats as -1)."""
    index = golay_indices()
    bits = [(prints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    own = [index[b] for b in bits]
    nearby = []
    for b, (_, n) in zip(bits, SEGMENTS):
        found = np.sort(np.stack([index[b], *(index[b ^ (1 << i)] for i in range(n))], axis=1), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        nearby.append(found)
    return bits, own, nearby


def keys_of(prints: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and key of all keys that fingerprints have on one side (0 or 1) of the join."""
    bits, own, nearby = segment_keys(prints)
    rows = [np.arange(len(prints))] * 3
    keys = [i << 24 | bits[i] for i in range(3)]
    for k, pair in enumerate(PAIRS, start=3):
        near, at = pair if side == 0 else pair[::-1]
        row, column = np.nonzero(nearby[near] >= 0)
        indices = nearby[near][row, column].astype(np.int64), own[at][row].astype(np.int64)
        first, second = indices if side == 0 else indices[::-1]
        rows.append(row)
        keys.append(k << 24 | first << 12 | second)
    return np.concatenate(rows), np.concatenate(keys)


def keyed(prints: DataFrame, side: int, name: str) -> DataFrame:
    """(``name``, key): a row for each key of each fingerprint."""

    def explode(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 10_000):
                part = values[at : at + 10_000]
                rows, keys = keys_of(part.view(np.uint64), side)
                yield pa.RecordBatch.from_arrays([pa.array(part[rows]), pa.array(keys)], [name, "key"])
        golay_indices.cache_clear()  # 16 MB, which would stay with the worker in later stages

    return prints.mapInArrow(explode, f"{name} bigint, key bigint")


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b): each pair of fingerprints, a < b, that differ in ``max_bits`` bits or fewer, once.

    ``prints`` holds single fingerprints in one bigint column.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("three segments find pairs of at most four differing bits")
    apart = [F.bit_count(F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(F.lit(((1 << n) - 1 << at) - (at + n == 64) * (1 << 64)))) for at, n in SEGMENTS]
    kind = F.shiftright("key", 24)
    first_key = (
        F.when(kind == 0, apart[0] == 0)
        .when(kind == 1, (apart[0] > 0) & (apart[1] == 0))
        .when(kind == 2, (apart[0] > 0) & (apart[1] > 0) & (apart[2] == 0))
        .when(kind == 3, (apart[0] == 1) & (apart[1] == 1) & (apart[2] > 0))
        .when(kind == 4, (apart[0] == 1) & (apart[1] > 1) & (apart[2] == 1))
        .otherwise((apart[0] > 1) & (apart[1] == 1) & (apart[2] == 1))
    )
    left, right = keyed(prints, 0, "a"), keyed(prints, 1, "b").withColumnRenamed("key", "right_key")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right, (F.col("key") == F.col("right_key")) & (F.col("a") < F.col("b")) & near & first_key).select("a", "b")


def grouped(docs: DataFrame, max_bits: int = 4) -> DataFrame:
    """``docs`` (doc_id, fingerprint bigint, any more) with its group's smallest
    fingerprint ``component`` and smallest doc_id ``component_id`` added."""
    prints = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    prints = stored(prints, "fingerprints")
    group = components(links(prints.select("fingerprint"), max_bits))
    nodes = prints.join(group, prints["fingerprint"] == group["node"], "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = nodes.join(smallest, "component").select("fingerprint", "component", "component_id")
    return docs.join(ids, "fingerprint")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that of the smallest doc_id.

    ``_row`` tells the rows of ``docs`` apart. Of several with the smallest
    doc_id, the first by ``_row`` stays; a null doc_id comes after all others.
    """
    rows = stored(docs.select("doc_id", "_row", fingerprints("text").alias("fingerprint")), "simhash")
    groups = stored(grouped(rows).select("component", "doc_id", "_row"), "simhash-groups")
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    others = stored(groups.join(first, "component").where("_row <> first._row").select("_row"), "near-duplicates")
    return docs.join(others, "_row", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    docs = stored(docs.select("doc_id", fingerprints("text").alias("fingerprint")), "simhash")
    return grouped(docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
