"""Packs documents into as few fixed-length token sequences as it can.

Documents are tokenized and closed with an end token; only those longer than a
sequence are cut. The pieces are packed by best-two-fit: a sequence is filled
greedily, the longest piece that fits first; then its smallest piece gives way
to the two unpacked pieces that fill the larger gap best, if they fill it better.

Pieces of one length are alike to this rule, so a task works on the number of
pieces of each length. Pieces are dealt evenly to groups of bounded size that
are packed independently; each group wastes part of one sequence at most on
being separate, one in thousands. The task that packs a group also writes it, so
tokens are shuffled once and never joined.

Odd input: a null, empty or blank text is a piece holding the end token alone;
repeated rows and rows with a null doc_id are packed like any other; no
documents give no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from touchcredit.llm.tokens import tokenizer_spec, word_tokens

CAPACITY = 4096
END_TOKEN = 1
GROUP_BYTES = 16 << 20  # of text; a group's tokens take about as much
GROUP_DOCUMENTS = 200_000
BATCH_BYTES = 2 << 20  # of tokens that a task hands on at once; it holds them three times


def best_two_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Bins, each as the lengths in it. ``counts[n]`` pieces have length n, from 1 to ``capacity``."""
    counts = counts.copy()
    lengths = np.arange(capacity + 1)
    longest = np.maximum.accumulate(np.where(counts > 0, lengths, 0))  # the longest piece left of at most n

    def take(n: int) -> None:
        counts[n] -= 1
        if not counts[n]:
            end = n + 1
            while end <= capacity and longest[end] == n:
                end += 1
            longest[n:end] = longest[n - 1]

    bins = []
    while longest[capacity]:
        held, gap = [], capacity
        while longest[gap]:
            n = int(longest[gap])
            held.append(n)
            gap -= n
            take(n)
        if gap and longest[capacity]:
            smallest = held[-1]
            room = gap + smallest
            first = np.flatnonzero(counts[: room + 1])  # candidates for the longer of the two
            second = longest[np.minimum(room - first, first)]
            alone = (second == first) & (counts[first] < 2)
            second[alone] = longest[first[alone] - 1]
            both = np.where(second > 0, first + second, 0)
            if len(both) and both.max() > smallest:
                best = int(both.argmax())
                a, b = int(first[best]), int(second[best])
                take(a)
                take(b)
                held[-1:] = [a, b]
                counts[smallest] += 1
                longest[smallest:] = np.maximum(longest[smallest:], smallest)
        bins.append(tuple(held))
    return bins


def packed(docs: DataFrame, capacity: int = CAPACITY, keep_tokens: bool = True, tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of each document with their ``sequence_id`` and ``offset``; their tokens as
    ``token_ids`` or, without ``keep_tokens``, as the checksum ``ids_crc32``.

    ``docs`` has to give the same rows in the same order when read again, as stored tables do.
    """
    size = docs.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    groups = 1 + max(size["rows"] // GROUP_DOCUMENTS, size["bytes"] // GROUP_BYTES)
    pieces = tokenized(docs, capacity, tokenizer_path)
    if not keep_tokens:
        pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")

    def place(table: pa.Table) -> pa.Table:
        word_tokens.cache_clear()  # a worker that tokenized before needs the memory now
        length = table["length"].to_numpy()
        bins = best_two_fit(np.bincount(length, minlength=capacity + 1), capacity)
        flat = np.array([n for b in bins for n in b])
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        ends = np.cumsum(flat)
        offset = ends - flat - np.concatenate(([0], ends))[np.searchsorted(number, number)]
        by_piece, by_slot = np.argsort(length, kind="stable"), np.argsort(flat, kind="stable")
        slot = np.empty_like(by_slot)
        slot[by_piece] = by_slot
        sequence = table["_group"][0].as_py() << 32 | number[slot]
        return table.drop_columns("_group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset[slot]))

    # Rows are dealt by number: by content, a row repeated very often would fill one group.
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    places = StructType(pieces.schema.fields + [StructField(n, LongType()) for n in ("sequence_id", "offset")])
    return dealt.repartition(groups, "_group").groupBy("_group").applyInArrow(place, places)


def tokenized(docs: DataFrame, capacity: int = CAPACITY, tokenizer_path: str | None = None) -> DataFrame:
    """A row (doc_id, piece, start, length, token_ids) for each piece of each document."""
    spec = tokenizer_spec(tokenizer_path)
    end = np.array([END_TOKEN], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "token_ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches):
        tokens = word_tokens(spec)
        for batch in batches:
            rows, size = [], 0
            for doc_id, ids in zip(batch["doc_id"], tokens.each(t.as_py() for t in batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id.as_py(), piece, at // 4, len(part) // 4, part))
                    size += len(part)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    types = [LongType(), IntegerType(), LongType(), LongType(), BinaryType()]
    return docs.select("doc_id", "text").mapInArrow(cut, StructType([StructField(n, t) for n, t in zip(names, types)]))


def packing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies; its tokens as a CRC-32."""
    return packed(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep_tokens=False)
