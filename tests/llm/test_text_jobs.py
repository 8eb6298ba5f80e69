"""Corpus jobs on small tables: against plain versions, and on odd rows."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from math import comb, log

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from touchcredit.llm import line_dedup, license_scan, mixing, ngram_scores, packing, quality_rules, simhash_dedup
from touchcredit.llm.components import components
from touchcredit.llm.tokens import WordTokens, tokenizer_spec

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d", "Ünï cödé   wörds #* | <x>", "x y z " * 40, "long " + " ".join(map(str, range(60_000)))]


def prose(seed: int, n: int, words: int = 900) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{w}" for w in rng.integers(0, words, n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in rows], DOCUMENTS)


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows with nulls in every column, repeated rows, and extra columns named like inner ones."""
    rows = [(i, t, "en", "s") for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id here", "en", "s"), (None, "no id here", "en", "s"), (20, prose(1, 80), None, None), (21, prose(1, 80), "de", "t"), (21, prose(1, 80), "de", "t")]
    extra = {c: F.lit(7) for c in ("key", "host", "page", "line", "component", "fingerprint", "length", "piece", "weight", "target", "rank", "n")}
    return documents(spark, rows).withColumns(extra).cache()


def test_components_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    edges = [(int(a), int(b)) for a, b in rng.integers(-60, 60, (70, 2))] + [(i, i + 1) for i in range(100, 140)]
    top = {n: n for e in edges for n in e}
    for _ in top:
        for a, b in edges:
            top[a] = top[b] = min(top[a], top[b])
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert got == {n: top[n] for n in linked}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


# Quality rules


def test_measures_of_a_text():
    m = quality_rules.measure_text("a b c x\na b c y\n\n \na b c y ")
    assert m["n_words"] == 12 and m["word_chars"] == 13 and m["n_dup_lines"] == 0
    assert m["n_repeat_words"] == 9 + 0  # a b c three times
    assert quality_rules.measure_text("l\nl\n\n\nl")["n_dup_lines"] == 2
    assert quality_rules.measure_text("#*$%&|<> ok")["n_symbols"] == 8
    assert set(quality_rules.measure_text(None).values()) == {0}


def test_binomial_tail_is_exact():
    for k, n, p in [(0, 40, 0.1), (3, 200, 0.05), (7, 90, 0.2)]:
        exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert quality_rules.binomial_tail(k, n, p) == pytest.approx(exact, rel=1e-9)
    assert quality_rules.binomial_tail(5, 10, 0.1) == 1.0


def test_rules_reject_junk_and_keep_good_documents(spark):
    junk = lambda i: " ".join(f"{w}##" for w in prose(i, 80).split())
    rows = [(i, prose(i, 80) if i % 5 else junk(i), "en", "s") for i in range(3000)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(2000)] + [(2500, 0), (2500, 1)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good(documents(spark, rows), labels).collect()}
    assert kept == {i for i in range(3000) if i % 5}
    few = {r.doc_id for r in quality_rules.keep_good(documents(spark, rows), labels.where("doc_id < 60")).collect()}
    assert len(few) == 3000  # too few labels certify nothing


# Line dedup


def test_lines_on_many_pages_of_a_site_go(spark):
    rows = [(i, f"page {i}\n  Share this  \n\nrare {i // 3}", "en", "a") for i in range(60)]
    rows += [(100 + i, "copied page\nin full", "en", "a") for i in range(40)]
    rows += [(200 + i, f"Share this\nother {i}", "en", "b") for i in range(5)]
    got = {r.doc_id: r for r in line_dedup.without_boilerplate(documents(spark, rows)).collect()}
    assert got[5].text == "page 5\n\nrare 1" and got[5]._dropped == 1
    assert got[120].text == "copied page\nin full"
    assert got[201].text == "other 1"


def test_small_sites_lose_their_boilerplate_too(spark):
    rows = [(100 * n + i, f"page {i}\n{'in some' if i < 3 else i}\nfooter", "en", f"site of {n}") for n in (2, 3, 9) for i in range(n)]
    got = {r.doc_id: r.text for r in line_dedup.without_boilerplate(documents(spark, rows)).collect()}
    assert got[201] == "page 1\nin some\nfooter"  # two pages show no pattern
    assert got[301] == "page 1"
    assert got[901] == "page 1\nin some" and got[908] == "page 8\n8"


# SimHash


def plain_fingerprint(text, n=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in [*ODD_TEXTS[:7], prose(5, 700), "A b C"]:
        assert simhash_dedup.fingerprint(text) == plain_fingerprint(text)


def test_golay_code_is_perfect():
    index = simhash_dedup.golay_indices()
    assert (np.bincount(index) == 2048).all()


def test_every_pair_of_near_fingerprints_is_linked_once(spark):
    rng = np.random.default_rng(1)
    prints = set()
    for centre in rng.integers(0, 1 << 63, 60):
        for _ in range(12):
            flips = rng.choice(64, rng.integers(0, 6), replace=False)
            prints.add(int(centre) ^ sum(1 << int(b) for b in flips))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = [(r.a, r.b) for r in simhash_dedup.links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")).collect()]
    want = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 4}
    assert len(want) > 500 and len(got) == len(set(got)) and set(got) == want


def test_one_document_of_each_group_stays(spark):
    text = prose(9, 3000)
    near = text.replace("w1 ", "w2 ", 1)
    rows = [(4, text, "en", "s"), (2, near, "en", "s"), (9, text, "en", "s"), (5, prose(10, 300), "en", "s"), (5, prose(10, 300), "en", "s")]
    numbered = documents(spark, rows).withColumn("_row", F.monotonically_increasing_id())
    assert sorted(r.doc_id for r in simhash_dedup.one_of_each(numbered).collect()) == [2, 5]


# Mixing


def plain_targets(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, full, left = {}, set(), sum(sizes.values())
    while True:
        rest = left - sum(3 * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / total for s in names}
        over = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(2)
    sources = ["b", "a", "é", "z", None, "tiny", "Z"]
    rows = [(i, prose(i, int(rng.integers(1, 60))), "en", sources[min(int(rng.exponential(1.6)), 6)]) for i in range(2500)]
    rows.append((2500, "just two", "en", "single"))
    sizes, longest = Counter(), Counter()
    for _, t, _, s in rows:
        sizes[s] += len(t.split())
        longest[s] = max(longest[s], len(t.split()))
    want = plain_targets(sizes)
    got = mixing.mixed(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    taken = Counter()
    for r in got:
        assert r._size == len(r.text.split()) and r._source_size == sizes[r.source] and 0 <= r._copies <= 3
        assert r._target == pytest.approx(want[r.source])
        taken[r.source] += r._copies * r._size
    for s in sizes:
        assert abs(taken[s] - want[s]) <= longest[s] + 1
    numbered = documents(spark, rows).withColumn("_row", F.col("doc_id"))
    mix = Counter(r.doc_id for r in mixing.mixture(numbered).collect())
    assert max(mix.values()) <= 3 and set(mix) <= {r[0] for r in rows}
    again = Counter(r.doc_id for r in mixing.mixture(numbered).collect())
    assert mix == again


# Packing


def test_packing_keeps_every_token_in_few_sequences(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_spec())
    texts = [prose(i, 30 + i * 3) for i in range(300)] + ODD_TEXTS + ["it's <|endoftext|> ok wide", "É é don't"]
    rows = packing.packed(documents(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])).collect()
    ids = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) // 4 and len(r.token_ids) == 4 * r.length <= 4 * 4096
        ids[r.doc_id] += r.token_ids
    for i, t in enumerate(texts):
        assert np.frombuffer(ids[i], "<u4").tolist() == tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        assert sum(r.doc_id == i for r in rows) == -(-len(ids[i]) // (4 * 4096))
    used = defaultdict(list)
    for r in rows:
        used[r.sequence_id].append((r.offset, r.length))
    for pieces in used.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(used) <= -(-sum(map(len, ids.values())) // (4 * 4096)) + 1


def test_two_pieces_replace_a_smallest_one_that_fits_worse():
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    assert sorted(map(sorted, packing.best_two_fit(counts, 10))) == [[2, 2, 6], [3]]


# Licences


def test_license_notices_are_found_in_any_text(spark):
    rows = [(i, f"{prose(i, i)} Released under the MIT License. {prose(i + 1, 9)}", "en", "s") for i in range(40)]
    rows += [(50, "This work is licensed under the GNU General Public License,\nversion 3.", "en", "s"), (51, prose(7, 500), "en", "s"), (52, "licensed under the terms of the church", "en", "s")]
    got = sorted((r.doc_id, r.license) for r in license_scan.license_matches(documents(spark, rows)).collect())
    assert got == [(i, "MIT") for i in range(40)] + [(50, "GPL-3.0")]


def test_notices_in_comments_of_source_code_are_found(spark):
    long = [(name, text.translate({ord(c): None for c in "{}"}).split()) for name, text in license_scan.NOTICES if len(text.split()) > 9]
    rows, want = [], set()
    for name, words in long:
        for mark in (" * ", "# ", "// ", "//", "-- "):
            lines = [" ".join(words[i : i + 6]) for i in range(0, len(words), 6)]
            want.add((len(rows), name))
            rows.append((len(rows), "/*\n" + "\n".join(mark + line for line in lines) + "\n */", "en", "s"))
    got = {(r.doc_id, r.license) for r in license_scan.license_matches(documents(spark, rows)).collect()}
    assert got == want


def test_relatives_among_licences_are_told_apart(spark):
    later = "GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    opening = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    second = "in the documentation and/or other materials provided with the distribution. "
    third = "3. Neither the name of X nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    cases = [
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("This work is licensed under the GNU General Public License, version 1.", set()),
        (later.format("", 2), {"GPL-2.0-or-later"}),
        (later.format("", 3), {"GPL-3.0-or-later"}),
        (later.format("Lesser ", 2.1), {"LGPL-2.1-or-later"}),
        (later.format("Affero ", 3), {"AGPL-3.0-or-later"}),
        (opening + second + end, {"BSD", "BSD-2-Clause"}),
        (opening + second + third + end, {"BSD", "BSD-3-Clause"}),
    ]
    found = license_scan.license_matches(documents(spark, [(i, t, "en", "s") for i, (t, _) in enumerate(cases)])).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(cases))] == [want for _, want in cases]


# Language model


def plain_scores(texts):
    """Each text by a stupid-backoff model counted anew over all other texts."""
    for i, text in enumerate(texts):
        pairs, words = Counter(), Counter()
        for other in texts[:i] + texts[i + 1 :]:
            w = (other or "").split()
            words.update(w)
            pairs.update(zip(["<s>", *w], w))
        before = Counter()
        for (a, _), n in pairs.items():
            before[a] += n
        total, w = max(sum(words.values()), 1), (text or "").split()
        yield len(w), sum(log(pairs[p] / before[p[0]]) if pairs[p] else log(0.4 * (words[p[1]] or 0.5) / total) for p in zip(["<s>", *w], w)) if w else None


def test_scores_equal_a_model_of_all_other_texts(spark):
    texts = [prose(i, 40, 60) for i in range(50)] + ["", None, "unheard words", "w1 w1 w1 w1", prose(3, 40, 60), " ".join(map(str, range(3000)))]
    got = {r.doc_id: r for r in ngram_scores.scored(documents(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])).collect()}
    for i, (n_words, want) in enumerate(plain_scores(texts)):
        assert got[i].n_words == n_words and got[i].score == pytest.approx(want)


def test_pairs_are_counted_by_blocks_of_texts(spark, monkeypatch):
    texts = [prose(i, 40, 60) for i in range(30)] + [prose(3, 40, 60), None]
    monkeypatch.setattr(ngram_scores, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(ngram_scores, "RANGE_BYTES", 2500)
    scores = ngram_scores.scored(documents(spark, [(i, t, "en", "s") for i, t in enumerate(texts)]))
    got = {r.doc_id: r.score for r in scores.collect()}
    assert [got[i] for i in range(len(texts))] == [want and pytest.approx(want) for _, want in plain_scores(texts)]
    assert "Join" not in scores._jdf.queryExecution().executedPlan().toString()  # would shuffle each pair of each text as a row


def test_random_letters_score_below_ordinary_text(spark):
    rng = np.random.default_rng(1)
    junk = " ".join("".join(map(chr, rng.integers(97, 123, 9))) for _ in range(400))
    texts = [prose(i, 400, 500) for i in range(40)] + [junk]
    got = {r.doc_id: r.score_per_word for r in ngram_scores.scored(documents(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])).collect()}
    assert got.pop(40) < min(got.values()) - 1


def test_repeated_rows_are_scored_alike(spark):
    rows = [(1, "a b c", "en", "s"), (1, "a b c", "en", "s"), (2, "a b d", "en", "s")]
    got = sorted((r.doc_id, round(r.score, 9)) for r in ngram_scores.scored(documents(spark, rows)).collect())
    want = [score for _, score in plain_scores([t for _, t, _, _ in rows])]
    assert got == [(i, pytest.approx(score)) for (i, *_), score in zip(rows, want)]


# Odd rows


def test_odd_rows_have_defined_results(spark, odd):
    n = odd.count()
    cleaned = line_dedup.without_boilerplate(odd)
    assert cleaned.count() == n and set(odd.columns) < set(cleaned.columns)
    assert sorted(str(r.text) for r in cleaned.collect()) == sorted(str(r.text) for r in odd.collect())
    assert mixing.mixed(odd).count() == n
    assert ngram_scores.scored(odd).count() == n
    assert license_scan.license_matches(odd).count() == 0
    assert len({r.doc_id for r in packing.packed(odd).collect()}) == len(ODD_TEXTS) + 3


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_the_columns_they_get(spark, odd, tmp_path, name, stage):
    spark.createDataFrame([(1, 1), (None, 0)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for rows, path in ((odd, f"{tmp_path}/odd"), (odd.limit(0), f"{tmp_path}/none")):
        rows.write.parquet(path)
        got = stage(spark, spark.read.parquet(path), str(tmp_path))
        assert got.columns == odd.columns
        assert (got.count() > 0) == (rows is odd)


def test_words_go_whole_to_a_tokenizer_that_keeps_capitals():
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = Tokenizer(models.BPE({c: i for i, c in enumerate("abAB.,")}, []))
    letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    found = WordTokens(letters.to_str()).each(["Ab, bA. ab", None])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [[2, 1, 5, 1, 2, 4, 0, 1], []]


def test_packing_of_nothing(spark, odd):
    assert packing.packed(odd.limit(0)).count() == 0
    assert ngram_scores.scored(odd.limit(0)).count() == 0
    assert zlib.crc32(b"\1\0\0\0") == spark.sql("SELECT crc32(X'01000000')").first()[0]
