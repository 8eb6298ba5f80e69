"""Exact duplicates: counting quotient filters find candidates, bytes decide.

Two texts are equal when they are the same after every run of white space has
become one space. Each text has a 64-bit fingerprint, and each partition counts
its fingerprints in a counting quotient filter: the high bits of a fingerprint
(its quotient) are told by the place of an entry, only the low bits (its
remainder) are stored, and a counter is kept where a fingerprint repeats.
Nothing is lost, so filters merge like sorted lists of remainders. They are cut
into blocks of fingerprint ranges, which merge side by side.

Only texts whose merged count is above one are compared, byte by byte, by
grouping on the text itself. Copies collapse before they are shuffled, and a
text that no other shares is not moved at all while the repeated fingerprints
are few enough to broadcast. Beyond that all texts are grouped, with equal results.

Odd input: a null text counts as empty, and empty texts are copies of each
other. Of equal texts the row with the smallest doc_id stays, a null doc_id
after all others; where rows repeat that doc_id, one of them stays. Other columns
are ignored. No rows give no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators.skew import SkewSettings, hot_keys, salted_join
from touchcredit.sources.tables import stored

BLOCK_PRINTS = 1 << 18  # fingerprints in a block of the merged filter, about
BROADCAST_PRINTS = 4 << 20  # repeated fingerprints sent to all executors, at most
FILTER = "block int, n bigint, bits int, places binary, remainders binary, repeated binary, extra binary"
COPIES = SkewSettings(hot_rows=1000, rows_per_salt=1000)


def normal_text(text: str | Column) -> Column:
    """The text with each run of white space as one space; null becomes empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def pack(prints: np.ndarray, counts: np.ndarray, bits: int) -> dict:
    """The filter of distinct sorted fingerprints below 2**bits.

    ``places`` has a bit for each entry and one for each quotient: entry i with
    quotient q is the set bit at i + q.
    """
    n = len(prints)
    low = max(bits - n.bit_length(), 0)
    quotients = (prints >> np.uint64(low)).astype(np.int64)
    places = np.zeros(n + (1 << (bits - low)), np.uint8)
    places[np.arange(n) + quotients] = 1
    remainders = prints & np.uint64((1 << low) - 1)
    repeated = np.flatnonzero(counts > 1)
    return {
        "n": n,
        "bits": bits,
        "places": np.packbits(places).tobytes(),
        "remainders": remainders.astype("<u8").view(np.uint8).reshape(n, 8)[:, : -(-low // 8)].tobytes(),
        "repeated": repeated.astype("<i8").tobytes(),
        "extra": (counts[repeated] - 1).astype("<i8").tobytes(),
    }


def unpack(packed: dict) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a filter and their counts."""
    n = packed["n"]
    low = max(packed["bits"] - n.bit_length(), 0)
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(packed["places"], np.uint8))) - np.arange(n)
    remainders = np.zeros((n, 8), np.uint8)
    remainders[:, : -(-low // 8)] = np.frombuffer(packed["remainders"], np.uint8).reshape(n, -(-low // 8))
    counts = np.ones(n, np.int64)
    counts[np.frombuffer(packed["repeated"], "<i8")] += np.frombuffer(packed["extra"], "<i8")
    return quotients.astype(np.uint64) << np.uint64(low) | remainders.view("<u8").ravel(), counts


def merged(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted lists of fingerprints and counts as one."""
    prints, counts = (np.concatenate(part) for part in zip(*filters))
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], prints[1:] != prints[:-1])))
    return prints[first], np.add.reduceat(counts, first)


def repeated_prints(prints: DataFrame) -> DataFrame:
    """(fingerprint, copies): each value found more than once in the one bigint column of ``prints``."""
    block_bits = min(max(prints.count() // BLOCK_PRINTS, 1).bit_length(), 30)
    bits = 64 - block_bits

    def build(batches):
        parts = [np.unique(b.column(0).to_numpy(zero_copy_only=False).view(np.uint64), return_counts=True) for b in batches if b.num_rows]
        if not parts:
            return
        found, counts = merged(parts)
        blocks = (found >> np.uint64(bits)).astype(np.int64)
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(found)]):
            packed = pack(found[a:b] & np.uint64((1 << bits) - 1), counts[a:b], bits)
            yield pa.RecordBatch.from_pylist([{"block": int(blocks[a]), **packed}], schema)

    def merge(key, table):
        found, counts = merged([unpack(packed) for packed in table.to_pylist()])
        again = counts > 1
        found = found[again] | np.uint64(key[0].as_py() << bits)
        return pa.table({"fingerprint": found.view(np.int64), "copies": counts[again]})

    schema = pa.schema([("block", pa.int32()), ("n", pa.int64()), ("bits", pa.int32())] + [(c, pa.binary()) for c in ("places", "remainders", "repeated", "extra")])
    return prints.mapInArrow(build, FILTER).groupBy("block").applyInArrow(merge, "fingerprint bigint, copies bigint")


def copy_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``docs`` (doc_id, text)."""
    text = normal_text("text")
    rows = docs.select("doc_id", F.xxhash64(text).alias("fingerprint"), F.sha2(text, 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows, "text-prints")
    repeated = stored(repeated_prints(rows.select("fingerprint")), "repeated-prints").select("fingerprint")

    texts = docs.select(text.alias("text")).withColumn("fingerprint", F.xxhash64("text"))
    if repeated.count() <= BROADCAST_PRINTS:
        texts = texts.join(F.broadcast(repeated), "fingerprint", "left_semi")
    equal = texts.groupBy("text").agg(F.count("*").alias("group_size")).where("group_size > 1")
    equal = equal.select(F.sha2("text", 256).alias("text_sha256"), "group_size")
    first = rows.groupBy("text_sha256").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    groups = stored(first.join(equal, "text_sha256"), "copies")

    hot = hot_keys(groups.select("text_sha256", "group_size"), ["text_sha256"], "group_size", COPIES)
    each = salted_join(rows, groups, ["text_sha256"], ["row"], how="left", hot=hot, settings=COPIES)
    alone = F.col("group_size").isNull()
    return each.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
        "text_sha256",
    )


def copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which of them stays."""
    return copy_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
