"""Ranked word search: the best documents for each item of a query table.

Documents are scored by BM25 in whole numbers (see ``weight`` and ``impact``). The
search runs in two passes:

1. Each task reads whole texts and writes shards of an inverted index over the
   words that queries use: per word, blocks of compressed postings (document number,
   word count, document length) with the highest count and the smallest length
   found in the block. The same pass counts documents and words.
2. Each task searches its shards one after another by Block-Max MaxScore and
   keeps a heap of the best documents per item. Lists whose upper bounds can't
   together lift a document into the heap are *non-essential*: candidates come from
   the other lists only. A candidate meets the non-essential lists in falling order
   of their bounds, and only blocks are decompressed whose own maximum can still
   carry it into the heap. The heaps are then merged.

The result equals scoring every document. Queries are searched in blocks of
``QUERY_WORDS`` different words, so what is sent to the tasks has a fixed bound.

Odd input: a null text has no words and is in no result; an item without words, or
without any document that shares one, has no rows. Equal scores are ordered by
doc_id, a null one last; repeated rows are documents of their own, and repeated
items each get their results. Other columns are ignored.
"""

from __future__ import annotations

import heapq
import zlib
from array import array
from collections import Counter, defaultdict
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.sources.tables import stored

SHARD_DOCS = 8192
SHARD_POSTINGS = 4 << 20  # a shard ends here too, so long documents don't swell it
BLOCK_POSTINGS = 128
QUERY_WORDS = 200_000
SHARD = pa.schema(
    [("docs", pa.int64()), ("words", pa.int64()), ("listed", pa.list_(pa.int32())), ("found", pa.list_(pa.int64()))]
    + [(c, pa.binary()) for c in ("doc_ids", "no_id", "lengths", "word", "last", "count", "length", "end", "postings")]
)
SHARD_COLUMNS = "docs bigint, words bigint, listed array<int>, found array<bigint>, " + ", ".join(f"`{c}` binary" for c in SHARD.names[4:])
LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()


def weight(docs: int, found: int) -> int:
    """Weight of a word found in ``found`` of ``docs`` documents."""
    return int(1000 * log((2 * docs + 2) / (2 * found + 1)))


def impact(count, length, docs: int, words: int):
    """What a word adds per unit of weight, by its count and the document's length.

    It rises with the count and falls with the length, so a block's highest
    count and smallest length bound all its postings.
    """
    m = 75 + 25 * length * docs // words
    return 1_000_000_000 * count // (1000 * count + 12 * m)


def packed_shard(doc_ids: list, lengths: list, sizes: list, word: np.ndarray, count: np.ndarray) -> dict:
    """A shard of the index from the postings of its documents, ``sizes`` of them each.

    Per block of postings: its word, last document, highest count, smallest length
    and where its compressed postings end.
    """
    order = np.argsort(word, kind="stable")
    word, count = word[order], count[order]
    doc = np.repeat(np.arange(len(sizes)), sizes)[order]
    length = np.array(lengths, np.int64)
    heads = np.flatnonzero(np.diff(word, prepend=-1))
    found = np.diff(heads, append=len(word))
    starts = np.flatnonzero((np.arange(len(word)) - np.repeat(heads, found)) % BLOCK_POSTINGS == 0)
    ends = np.append(starts[1:], len(word)) if len(starts) else starts
    blocks = [zlib.compress(np.stack([doc[a:b], count[a:b]]).astype("<u4").tobytes(), 1) for a, b in zip(starts, ends)]
    numbers = {
        "doc_ids": np.array([i or 0 for i in doc_ids], np.int64),
        "no_id": np.array([i is None for i in doc_ids], np.int64),
        "lengths": length,
        "word": word[starts],
        "last": doc[ends - 1],
        "count": np.maximum.reduceat(count, starts) if len(starts) else starts,
        "length": np.minimum.reduceat(length[doc], starts) if len(starts) else starts,
        "end": np.cumsum([len(b) for b in blocks]),
    }
    packed = {name: values.astype("<i8").tobytes() for name, values in numbers.items()}
    return {"docs": len(doc_ids), "words": int(length.sum()), "listed": word[heads], "found": found, "postings": b"".join(blocks), **packed}


def shards(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """The inverted index of ``docs`` (doc_id, text) over the words that ``numbers`` numbers."""
    numbers = docs.sparkSession.sparkContext.broadcast(numbers)

    def build(batches):
        number, ids, lengths, sizes, word, count = numbers.value.get, [], [], [], array("q"), array("q")

        def shard():
            row = packed_shard(ids, lengths, sizes, np.frombuffer(word, np.int64), np.frombuffer(count, np.int64))
            return pa.RecordBatch.from_pylist([row], SHARD)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = words_of(text.as_py())
                if not found:
                    continue
                counts = Counter(map(number, found))
                counts.pop(None, None)
                ids.append(doc_id)
                lengths.append(len(found))
                sizes.append(len(counts))
                word.extend(counts.keys())
                count.extend(counts.values())
                if len(ids) == SHARD_DOCS or len(word) >= SHARD_POSTINGS:
                    yield shard()
                    ids, lengths, sizes, word, count = [], [], [], array("q"), array("q")
        if ids:
            yield shard()

    return docs.select("doc_id", "text").mapInArrow(build, SHARD_COLUMNS)


class Shard:
    """A shard that is being searched, with the postings decompressed so far."""

    def __init__(self, row: dict, docs: int, words: int):
        for name in SHARD.names[4:-1]:
            setattr(self, name, np.frombuffer(row[name], "<i8"))
        self.packed, self.of_corpus, self.opened, self.lists = row["postings"], (docs, words), {}, {}
        self.bound = impact(self.count, self.length, docs, words)
        starts = np.flatnonzero(np.diff(self.word, prepend=-1))
        self.blocks = {int(self.word[a]): (int(a), int(b)) for a, b in zip(starts, [*starts[1:], len(self.word)])}

    def block(self, b: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and the impact of its word on each."""
        if b not in self.opened:
            packed = self.packed[self.end[b - 1] if b else 0 : self.end[b]]
            doc, count = np.frombuffer(zlib.decompress(packed), "<u4").reshape(2, -1).astype(np.int64)
            self.opened[b] = doc, impact(count, self.lengths[doc], *self.of_corpus)
        return self.opened[b]

    def postings(self, word: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents with a word and its impact on each."""
        if word not in self.lists:
            parts = [self.block(b) for b in range(*self.blocks[word])]
            self.lists[word] = tuple(np.concatenate(p) for p in zip(*parts))
        return self.lists[word]

    def best(self, query: dict[int, int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, and their scores. ``query`` has the weight of each word."""
        lists = sorted((weight * int(self.bound[slice(*self.blocks[word])].max()), word, weight) for word, weight in query.items() if word in self.blocks)
        sums = np.cumsum([0] + [bound for bound, _, _ in lists])  # sums[i]: what lists before i add at most
        split = max(int(np.searchsorted(sums, least)) - 1, 0)
        scores = np.zeros(len(self.lengths), np.int64)
        for _, word, weight in lists[split:]:
            doc, impacts = self.postings(word)
            scores[doc] += weight * impacts
        doc = np.flatnonzero(scores)
        for i in range(split - 1, -1, -1):
            _, word, weight = lists[i]
            first, end = self.blocks[word]
            doc = doc[scores[doc] + sums[i + 1] >= least]
            block = first + np.searchsorted(self.last[first:end], doc)
            bound = np.where(block < end, self.bound[np.minimum(block, end - 1)], 0)
            hopeful = scores[doc] + weight * bound + sums[i] >= least
            doc, block = doc[hopeful], block[hopeful]
            for b in np.unique(block[block < end]).tolist():
                listed, impacts = self.block(b)
                here = doc[block == b]
                at = np.minimum(np.searchsorted(listed, here), len(listed) - 1)
                scores[here] += np.where(listed[at] == here, weight * impacts[at], 0)
        doc = doc[scores[doc] >= max(least, 1)]
        return doc, scores[doc]


def best_documents(index: DataFrame, queries: list[dict[int, int]], k: int) -> DataFrame:
    """(item, doc_id, score): the best ``k`` documents of each query, numbered from 0."""
    totals = index.agg(F.sum("docs"), F.sum("words")).first()
    docs, words = totals[0] or 0, totals[1] or 0
    lists = index.select(F.explode(F.arrays_zip("listed", "found")).alias("x")).groupBy("x.listed").agg(F.sum("x.found"))
    weights = {word: weight(docs, found) for word, found in lists.collect()}
    weighted = [{word: n * weights[word] for word, n in query.items() if weights.get(word)} for query in queries]
    weighted = index.sparkSession.sparkContext.broadcast(weighted)

    def search(batches):
        heaps = defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row, docs, words)
                for item, query in enumerate(weighted.value):
                    heap = heaps[item]
                    doc, scores = shard.best(query, heap[0][0] if len(heap) == k else 1)
                    ids, no_id = shard.doc_ids[doc], shard.no_id[doc]
                    for i in np.lexsort((ids, no_id, -scores))[:k].tolist():
                        entry = int(scores[i]), -int(no_id[i]), -int(ids[i])
                        if len(heap) < k:
                            heapq.heappush(heap, entry)
                        else:
                            heapq.heappushpop(heap, entry)
        rows = [(item, None if no_id else -i, score) for item, heap in heaps.items() for score, no_id, i in heap]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["item", "doc_id", "score"])

    found = index.mapInArrow(search, "item bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the best ``k`` documents for each row of ``items`` (item_id, text)."""
    spark, results = docs.sparkSession, []

    def search(ids, queries, numbers):
        index = stored(shards(docs, numbers), "word-index")
        names = spark.createDataFrame(list(enumerate(ids)), "item bigint, item_id bigint")
        found = best_documents(index, queries, k).join(F.broadcast(names), "item")
        results.append(found.select("item_id", "rank", "doc_id", "score"))

    ids, queries, numbers = [], [], {}
    for item in items.select("item_id", "text").toLocalIterator():
        counts = Counter(words_of(item.text))
        if ids and len(numbers) + len(counts) > QUERY_WORDS:
            search(ids, queries, numbers)
            ids, queries, numbers = [], [], {}
        ids.append(item.item_id)
        queries.append({numbers.setdefault(word, len(numbers)): n for word, n in counts.items()})
    search(ids, queries, numbers)
    return reduce(DataFrame.union, results)


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents closest in words to each benchmark item."""
    return ranked_search(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark")))
