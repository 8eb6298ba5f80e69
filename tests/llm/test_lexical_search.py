"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from touchcredit.llm import lexical_search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_search(docs, items, k):
    counts = [(doc_id, Counter(WORD.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n_docs, n_words = len(counts), sum(sum(c.values()) for _, c in counts)
    found = Counter(w for _, c in counts for w in c)
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 100 - 25 + 25 * sum(c.values()) * n_docs // n_words
            score = 0
            for w in WORD.findall((text or "").translate(LOWER)):
                idf = floor(1000 * log((2 * n_docs + 2) / (2 * found[w] + 1)))
                score += idf * ((1000000000 * c[w]) // (1000 * c[w] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda s: s[:2] + (s[2] or 0,))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores[:k], 1))


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts with frequent and rare words, ties, nulls and repeated rows."""
    rng = np.random.default_rng(11)
    text = lambda n: " ".join(f"W{w}" for w in rng.zipf(1.3, n) if w < 3000)
    docs = [(i, text(int(n))) for i, n in enumerate(rng.integers(0, 120, 900))]
    docs += [(2000 - i, "w1 tie, w2 TIE; Ünï-w3") for i in range(60)]
    docs += [(None, "tie w2"), (None, "tie w2"), (5000, None), (5001, " .,; "), (5002, "w7 " * 40_000), (5003, "tie w2"), (5003, "tie w2")]
    items = [(i, text(15)) for i in range(30)] + [(40, "tie"), (41, None), (42, "absent words"), (43, "w1 w1 W1 ünï Ünï"), (40, "tie"), (None, "w2 tie")]
    return docs, items


@pytest.mark.parametrize("shard_docs, query_words", [(8192, 200_000), (50, 60)])
def test_search_equals_scoring_every_document(spark, monkeypatch, corpus, shard_docs, query_words):
    monkeypatch.setattr(lexical_search, "QUERY_WORDS", query_words)
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", shard_docs)
    docs, items = corpus
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, rank int, words string").repartition(3)
    found = lexical_search.ranked_search(table, spark.createDataFrame(items, "item_id bigint, text string"), 20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(plain_search(docs, items, 20))


def test_pruned_shards_give_the_same_best_documents(corpus):
    """Searches small shards one after another, so that most lists become non-essential."""
    docs, items = corpus
    docs = [(i, t) for i, t in docs if i is not None and lexical_search.words_of(t)]
    numbers, total = {}, sum(len(lexical_search.words_of(t)) for _, t in docs)
    counts = [Counter(lexical_search.words_of(t)) for _, t in docs]
    for c in counts:
        for w in c:
            numbers.setdefault(w, len(numbers))
    weights = {numbers[w]: lexical_search.weight(len(docs), n) for w, n in Counter(w for c in counts for w in c).items()}
    found = {}
    opened = blocks = 0
    for at in range(0, len(docs), 100):
        part = counts[at : at + 100]
        word, count = (np.array([x for c in part for x in f(c)], np.int64) for f in (lambda c: [numbers[w] for w in c], lambda c: c.values()))
        row = lexical_search.packed_shard([i for i, _ in docs[at : at + 100]], [sum(c.values()) for c in part], [len(c) for c in part], word, count)
        shard = lexical_search.Shard(row, len(docs), total)
        for n, (_, text) in enumerate(items):
            query = {numbers[w]: k * weights[numbers[w]] for w, k in Counter(lexical_search.words_of(text)).items() if w in numbers}
            best = found.setdefault(n, [])
            doc, scores = shard.best(query, -best[4][0] if len(best) >= 5 else 1)
            best.extend(zip((-scores).tolist(), shard.doc_ids[doc].tolist()))
            best.sort()
            del best[5:]
        opened, blocks = opened + len(shard.opened), blocks + len(shard.word)
    want = {}
    for n, item in enumerate(items):
        want[n] = [(-score, doc_id) for _, _, doc_id, score in plain_search(docs, [item], 5)]
    assert found == want
    assert opened < blocks
