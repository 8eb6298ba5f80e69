"""Scores texts by a bigram language model of the other documents.

A text must not vouch for itself: its own words and pairs are taken off the
corpus counts that it is scored with. With what is left, a word that follows v has

    c(v, word) / c(v)                if the pair occurs in another document,
    0.4 * c(word) / (all words)      if not (stupid backoff);

a word that no other document has counts as half an occurrence. So text made of
words or pairs that the corpus lacks scores low, and a copied text scores high.

A pair is one 64-bit number: 36 bits of the hash of the first word and 28 of
the second's. Of a million different words, one in 300 shares its 28 bits with
another, which hardly moves a mean. A part with all bits set stands for any word,
so words are counted as pairs too.

Texts are dealt to blocks of bounded size. A block sends each different pair once,
with how often it has it, to the task that counts this range of pairs, and gets the
corpus count back. Pairs travel as packed, sorted numbers, a few bytes each, and
no table has to fit into one task.

Odd input: a null, empty or blank text has no words and a null score; the first
word of a text follows a start mark; repeated rows are documents of their own, so
each vouches for the others; no documents give no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SECOND_BITS = 28
ANY_SECOND = np.uint64((1 << SECOND_BITS) - 1)
ANY_FIRST = ~ANY_SECOND
BACKOFF = 0.4
BLOCK_BYTES = 8 << 20  # of text
RANGE_BYTES = 16 << 20  # of text whose pairs a task counts
KEY_BITS = 48


def word_hashes(text: str) -> Column:
    """Hashes of a text's words (runs of anything but ASCII white space)."""
    words = F.split(F.btrim(text, F.lit(" \t\n\r\x0b\x0c")), r"[\x20\x09-\x0D]+")
    return F.coalesce(F.filter(F.transform(words, lambda w: F.when(w != "", F.xxhash64(w))), lambda h: h.isNotNull()), F.array().cast("array<bigint>"))


def keys_of(pairs: np.ndarray) -> np.ndarray:
    """Keys spread evenly over ``KEY_BITS`` bits. Among a billion pairs, one in 300,000 shares its key."""
    return pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - KEY_BITS)


def to_planes(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones: where numbers are small, zeros that compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def occurrences(group: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each entry, the sum of ``n`` over all entries of its group."""
    _, at = np.unique(group, return_inverse=True)
    return np.bincount(at, n).astype(np.int64)[at]


class Block:
    """The pairs of some texts, given as lists of word hashes.

    ``keys`` are the sorted keys of all pairs, words and of any pair, ``n`` their
    occurrences. The rows of ``places`` say where among them each different pair,
    its first and its second word are.
    """

    def __init__(self, hashes: pa.ChunkedArray):
        self.n_words = pc.list_value_length(hashes).to_numpy().astype(np.int64)
        self.text = np.repeat(np.arange(len(self.n_words)), self.n_words)
        words = pc.list_flatten(hashes).to_numpy().view(np.uint64)
        before = np.concatenate((np.zeros(1, np.uint64), words))[:-1]
        before[np.diff(self.text, prepend=-1) > 0] = 0
        pairs, self.pair, n = np.unique(before & ANY_FIRST | words & ANY_SECOND, return_inverse=True, return_counts=True)
        all_kinds = np.concatenate((pairs, pairs | ANY_SECOND, pairs | ANY_FIRST, [ANY_FIRST | ANY_SECOND]))
        self.keys, places = np.unique(keys_of(all_kinds), return_inverse=True)
        self.n = np.bincount(places, np.concatenate((n, n, n, [len(words)]))).astype(np.int64)
        self.places, self.any = places[:-1].reshape(3, -1), places[-1]

    def scores(self, corpus: np.ndarray) -> np.ndarray:
        """The logarithm of each text's likelihood, where ``corpus`` has the corpus count of each key."""
        different = max(1, self.places.shape[1])
        entry, n = np.unique(self.text * different + self.pair, return_counts=True)  # the different pairs of each text
        text, pair = np.divmod(entry, different)
        both, first, second = self.places[:, pair]
        others = corpus[both] - n
        after_first = corpus[first] - occurrences(text * len(corpus) + first, n)
        seconds = np.maximum(corpus[second] - occurrences(text * len(corpus) + second, n), 0.5)
        words = np.maximum(corpus[self.any] - self.n_words[text], 1)
        share = np.where(others > 0, others / np.maximum(after_first, 1), BACKOFF * seconds / words)
        return np.bincount(text, n * np.log(share), len(self.n_words))


def scored(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, score, score_per_word): natural logarithms, a row for each row of ``docs``."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks, ranges = 1 + size // BLOCK_BYTES, 1 + size // RANGE_BYTES
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    # Words are hashed after the shuffle, since texts are smaller than their hashes.
    texts = dealt.repartition("block").select("block", "doc_id", word_hashes("text").alias("h"))

    def send(table: pa.Table) -> pa.Table:
        block = Block(table["h"])
        ends = np.searchsorted(block.keys * np.uint64(ranges) >> np.uint64(KEY_BITS), np.arange(1, ranges))
        parts = list(zip(np.split(block.keys, ends), np.split(block.n, ends)))
        steps = [to_planes(np.diff(keys, prepend=np.uint64(0))) for keys, _ in parts]
        columns = [np.arange(ranges), np.full(ranges, table["block"][0].as_py()), steps, [to_planes(n) for _, n in parts]]
        return pa.table(dict(zip(["range", "block", "steps", "n"], map(pa.array, columns))))

    def count(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(from_planes(s), dtype=np.uint64) for s in table["steps"].to_pylist()]
        n = np.concatenate([from_planes(n) for n in table["n"].to_pylist()])
        corpus = np.split(occurrences(np.concatenate(keys), n), np.cumsum([len(k) for k in keys])[:-1])
        return table.select(["range", "block"]).append_column("n", pa.array([to_planes(c) for c in corpus], pa.binary()))

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        block = Block(table["h"])
        corpus = np.concatenate([from_planes(n) for n in counts.sort_by("range")["n"].to_pylist()]).astype(np.int64)
        sums, none = block.scores(corpus), block.n_words == 0
        means = sums / np.maximum(block.n_words, 1)
        columns = [table["doc_id"], pa.array(block.n_words), pa.array(sums, mask=none), pa.array(means, mask=none)]
        return pa.table(dict(zip(["doc_id", "n_words", "score", "score_per_word"], columns)))

    sent = texts.groupBy("block").applyInArrow(send, "range bigint, block bigint, steps binary, n binary")
    counts = sent.groupBy("range").applyInArrow(count, "range bigint, block bigint, n binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, f"doc_id {kind}, n_words bigint, score double, score_per_word double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return scored(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
