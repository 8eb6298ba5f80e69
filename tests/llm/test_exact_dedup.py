"""Exact duplicates against a plain grouping, and quotient filters against plain counts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchcredit.llm import exact_dedup


@pytest.mark.parametrize("n", [1, 2, 700])
def test_filters_keep_every_fingerprint_and_merge(n):
    rng = np.random.default_rng(n)
    lists = [np.unique(rng.integers(0, 900, n).astype(np.uint64) << np.uint64(45), return_counts=True) for _ in range(3)]
    for prints, counts in lists:
        back = exact_dedup.unpack(exact_dedup.pack(prints, counts, 60))
        assert back[0].tolist() == prints.tolist() and back[1].tolist() == counts.tolist()
    want = Counter()
    for prints, counts in lists:
        want.update(dict(zip(prints.tolist(), counts.tolist())))
    prints, counts = exact_dedup.merged(lists)
    assert list(zip(prints.tolist(), counts.tolist())) == sorted(want.items())


# Made-up rows: white space of all kinds, nulls, repeated rows and a large group of copies.
ROWS = [
    (5, "a b\tc"), (3, "a  b\n c"), (9, "a b c "), (4, " a b c"), (7, None), (8, ""), (6, " "), (2, "\t\n"),
    (None, "x y"), (None, "x y"), (11, "x\x0by"), (11, "x y"), (12, "x y"), (13, "A b c"), (14, "long " * 50_000), (15, "long\n" * 50_000),
    *[(100 + i, f"many{' ' * (1 + i % 3)}copies") for i in range(2500)], (16, "alone"),
]


def plain_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        normal = re.sub("[\x20\x09-\x0d]+", " ", text or "")
        groups[normal].append(doc_id)
    for normal, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        for i in ids:
            yield i, keep, len(ids), hashlib.sha256(normal.encode()).hexdigest()


@pytest.mark.parametrize("broadcast", [0, 1 << 20])
def test_groups_equal_a_plain_grouping(spark, monkeypatch, broadcast):
    monkeypatch.setattr(exact_dedup, "BROADCAST_PRINTS", broadcast)
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string").repartition(5)
    docs = docs.withColumns({c: F.lit(1) for c in ("row", "fingerprint", "first", "group_size", "block")})
    got = exact_dedup.copy_groups(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(plain_groups(ROWS))
    kept = [(r.text_sha256, r.doc_id) for r in got if r.kept]
    assert len(kept) == len({sha for sha, _ in kept}) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_no_documents(spark):
    got = exact_dedup.copy_groups(spark.createDataFrame([], "doc_id bigint, text string"))
    assert got.collect() == [] and got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
