"""Page texts, embeddings and token files on small tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchcredit.llm import embedding_dedup, html_text, token_counts

PAGE = """<!DOCTYPE html><html><head><title>T {i}</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">menu {i}</a></li><li><a>more</a></li></ul></nav><div class="cookie-notice">We use cookies {i}</div>
<div class="ad">Buy {i}</div>{open}<h1>Title&nbsp;{i}</h1><p>First   <b>bold</b>ly &amp; {i}<br>line<p>Second {i}</p><p>Standing words</p>{close}
<form>Mail <input></form><div id="comments"><p>I disagree {i}</p></div><footer>&copy; {i}</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(i=i, open="<article>", close="</article>")) for i in range(30)]
    rows += [(100 + i, f"https://b.example/{i}", PAGE.format(i=i, open="<div>", close="</div>")) for i in range(3)]
    rows += [(200, None, "plain text"), (201, "https://c.example", None), (202, "https://c.example", ""), (203, "x", "<p>un<i>closed"), (203, "x", "<p>un<i>closed")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumns({"host": F.lit(1), "names": F.lit(1)})
    found = html_text.extracted(pages)
    assert found.columns == [*pages.columns, "_text"] and found.count() == len(rows)
    got = {r.page_id: r._text for r in found.collect()}
    assert got[7] == "Title 7 First boldly & 7 line Second 7 Standing words"
    assert got[101] == "Title 1 First boldly & 1 line Second 1 Standing words"
    assert [got[i] for i in range(200, 204)] == ["plain text", "", "", "unclosed"]
    assert html_text.extracted(pages.limit(0)).count() == 0


def test_standing_text_belongs_to_the_template(spark):
    rows = [(i, f"https://a.example/{i}", f"<main><p>Body {i}</p><div>Follow us</div></main>") for i in range(20)]
    got = html_text.extracted(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r._text for r in got} == {f"Body {i}" for i in range(20)}


def test_text_that_articles_share_stays(spark):
    recipe = "<{e}><h1>Cake {i}</h1><h2>Ingredients</h2><ul><li>{i} eggs</li></ul></{e}>"
    rows = [(100 * k + i, f"https://{e}.example/{i}", recipe.format(e=e, i=i)) for k, e in enumerate(["article", "main", "div"]) for i in range(20)]
    quoted = "<main><h1>Same</h1><p>All copies</p><blockquote>A quote</blockquote><div>After it</div></main>"
    rows += [(300 + i, f"https://copies.example/{i}", quoted if i < 12 else f"<main><h1>Other {i}</h1><p>Text {i}</p></main>") for i in range(20)]
    got = {r.page_id: r._text for r in html_text.extracted(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [got[k + 5] for k in (0, 100, 200)] == ["Cake 5 Ingredients 5 eggs"] * 3
    assert got[303] == "Same All copies A quote After it"


def test_names_of_layout_do_not_hide_the_article():
    def main(page):
        return html_text.main_text(page, [], [])

    for name in ("site has-sidebar", "no-sidebar", "with-header", "sidebar-right", "banner"):
        for e in ("article", "main", "div"):
            page = f'<div class="{name}"><{e}><h1>Title</h1><p>Text</p></{e}></div><div class="ad">Buy</div>'
            assert main(page) == "Title Text"
    page = '<article><h1>Title</h1><p>Text</p><section id="related-work"><h2>Others</h2></section><div class="related-posts">More</div></article>'
    assert main(page) == "Title Text Others"
    assert main('<article><h1>Title</h1></article><div id="comments"><article><p>No</p></article></div>') == "Title"
    assert main('<article></article><div class="ad">Buy</div>') == ""
    comments = '<div class="comment"><b>I</b><p>No</p></div>' * 9
    assert main(f'<div><h1>Title</h1><p>Text</p></div><div id="comments">{comments}</div>') == "Title Text"


@pytest.mark.parametrize(
    "between, text",
    [
        ('<svg viewBox="0 > 1"/>', "one two"), ("<iframe src='x' />", "one two"), ("<button-group>", "one two"), ("<svg-icon></svg-icon>", "one two"),
        ("<title-card>", "one two"), ("<svg><path d='M0'/>drawn</svg>", "one two"), ("<script>if (a</b>/c) d</script>", "one two"),
        ("x<strike>y</strike>z", "one xyz two"), ("x<big>y</big>z", "one xyz two"),
    ],
)
def test_elements_without_content_do_not_swallow_text(between, text):
    found = html_text.blocks(f"<article><p>one</p>{between}<p>two</p></article>")
    assert " ".join(t for _, t in found) == text


def test_repeats_fold_and_missing_parts_become_optional():
    names = [n for n, _ in html_text.folded(list("axyxyxybb"))]
    assert names == list("axyb")
    slots = lambda s: [(c, 1, 0, 0) for c in s]
    assert [s[0] for s in html_text.merged(slots("axb"), slots("abc"))] == list("axbc")


def test_vectors_link_like_in_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 50)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(25, 12))
    x = (centres[rng.integers(0, 25, 400)] + rng.normal(size=(400, 12)) * rng.uniform(0.05, 0.6, (400, 1))).astype(np.float32)
    x[50:70] = x[49]
    x[70] = 3 * x[49]
    rows = [(int(i), x[i].tolist()) for i in rng.permutation(400)]
    bad = [None, [], [0.0] * 12, [1.0] * 11 + [float("nan")], [1.0] * 11 + [float("inf")], [1.0] * 11 + [None]]
    rows += [(1000 + i, v) for i, v in enumerate(bad)] + [(2000, x[0].tolist()[:11]), (2001, x[0].tolist()[:11])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumns({"v": F.lit(1), "node": F.lit(1), "weight": F.lit(1)})
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    top = np.arange(400)
    for _ in range(400):
        top = np.where(near, top[None, :], 400).min(axis=1)
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(table).collect()}
    assert len(got) == len(rows)
    for i in range(400):
        assert (got[i]._links, got[i]._component) == (near[i].sum() - 1, top[i])
    for i in range(1000, 1006):
        assert (got[i]._links, got[i]._component) == (0, i)
    assert (got[2001]._links, got[2001]._component) == (1, 2000)
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0


def test_documents_are_stitched_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(5)
    files, want = [], []
    for k, ended in enumerate((True, False, True)):
        documents = [rng.integers(1, 99, n) for n in rng.integers(0, 40, 60)] if k < 2 else []
        flat = np.concatenate([np.append(d, 0) for d in documents] or [[]]).astype("<u2")
        if not ended:
            flat = np.append(flat, [5, 6]).astype("<u2")
        path = tmp_path / f"{k}.bin"
        path.write_bytes(flat.tobytes())
        files.append((f"file://{path}", path.stat().st_size))
        want += [(files[-1][0], i, len(d), True) for i, d in enumerate(documents)] + ([] if ended else [(files[-1][0], len(documents), 2, False)])
    for block in (7, 64, 1 << 20):
        got = token_counts.token_counts(spark.createDataFrame(files, "path string, n_bytes bigint"), 0, block_tokens=block).collect()
        assert sorted((r.file, r.document, r.n_tokens, r.ended) for r in got) == sorted(want)
