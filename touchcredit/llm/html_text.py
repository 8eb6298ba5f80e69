"""Extracts the main text of web pages with wrappers inferred from each site.

A page is read as a stream of text blocks, each named by the elements around
it. Pages of one host mostly come from a few templates, so their streams are
merged into a wrapper: a regular expression without alternatives. Two streams
are aligned; where they match, the blocks become one slot; where one has
something that the other lacks, it becomes an optional slot; where a group of
blocks repeats, it becomes a repeated slot. A slot whose text is the same on
many different pages is part of the template, like a standing notice, if it lies
outside what varies: after it, or before it where the site marks no main part.
What stands between varying slots or within an article is the article's own, such
as a heading that all recipes share.

The main text of a page is what it has in variable slots within an article, or,
where a site marks no article, outside menus, headers, footers, sidebars,
notices, adverts, forms and comments. Elements are known as such by their tag, or
by a class, id or role that says nothing else: ``related-posts`` is aside,
``related-work`` and ``has-sidebar`` are not. A name never puts an element aside
that holds the page's main part, the headline of its article or most of its slots.

A page counts towards the wrapper by its stream's shape: pages of one shape are
summed up before shapes are merged, first within shares of a host, then per
host. A host with very many pages therefore costs no more than its shapes.

Odd input: a null, empty or text-free html has an empty text; a null url is a
host of its own; unclosed and stray tags are tolerated; repeated rows are
extracted alike; no pages give no rows.
"""

from __future__ import annotations

import html as entities
import re
from difflib import SequenceMatcher

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.sources.tables import stored

STANDING_PAGES = 10  # a text on so many different pages, and no other in its place, may be part of the template
SHARES = 64

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:noscript|template|textarea|title|svg|iframe|select|button)(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^'\">])*/>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select|button)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements within a line of text; any other starts a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big blink cite code data dfn del em font i ins kbd mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag, or whose end is often left out: they part blocks and hold no others.
SINGLE = frozenset("area base col embed hr img input link meta param source track wbr p li dt dd tr td th option thead tbody tfoot h1 h2 h3 h4 h5 h6".split())
ASIDE_ELEMENTS = frozenset("nav header footer aside form head menu dialog".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login masthead menu "
    "nav navbar navigation newsletter notice notices popup promo related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that go with the names above without naming any content.
PLAIN_WORDS = frozenset(
    "area bar block body bottom box button buttons container content desktop global group icon icons inner item items left link links list main mobile "
    "module outer page panel post posts primary region right secondary section site slot sub text title top unit wrap wrapper".split()
)
MAIN_ELEMENTS = frozenset("article main".split())


def named_aside(attributes: str) -> bool:
    for name in " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(attributes)).lower().split():
        words = set(re.findall(r"[a-z]+", name))
        if words & ASIDE_NAMES and words <= ASIDE_NAMES | PLAIN_WORDS:
            return True
    return False


def blocks(page: str | None) -> list[tuple[str, str]]:
    """The text blocks of a page: the elements around each, and its text.

    A name starts with ``-`` outside the main text by its elements, with ``+``
    within an article, and with a space elsewhere.
    """
    page = page or ""
    found: list[tuple[list[tuple[str, str, int]], str, str]] = []
    around: list[tuple[str, str, int]] = []  # element, kind ("?" if only its name puts it aside), where it starts
    holds_main: set[int] = set()
    near_article: set[int] = set()  # articles, and elements around and within them
    line: list[str] = []
    leaf = ""

    def close_block() -> None:
        text = " ".join(entities.unescape("".join(line)).split())
        line.clear()
        if text:
            found.append((around.copy(), leaf, text))
            if leaf == "h1" and any(k == "+" for _, k, _ in around):
                holds_main.update(start for _, _, start in around)

    at = 0
    for tag in TAG.finditer(page):
        line.append(page[at : tag.start()])
        at = tag.end()
        element = (tag[3] or "").lower()
        if not element or element in INLINE:
            continue
        if element == "br":
            line.append(" ")
            continue
        close_block()
        if element in SINGLE:
            leaf = "" if tag[2] else element
        elif tag[2]:
            leaf = ""
            if any(e == element for e, _, _ in around):
                while around.pop()[0] != element:
                    pass
        else:
            leaf = ""
            if element == "main":
                holds_main.update(start for _, _, start in around)
            named = element not in ("html", "body", "main") and named_aside(tag[4])
            kind = "-" if element in ASIDE_ELEMENTS else "?" if named else "+" if element in MAIN_ELEMENTS else ""
            around.append((element, kind, at))
            if any(k == "+" for _, k, _ in around):
                near_article.update(start for _, _, start in around)
    line.append(page[at:])
    close_block()

    slots: set[tuple] = set()  # outside menus and the like
    held: dict[int, set[tuple]] = {}  # those in each element that only its name puts aside
    for path, leaf, _ in found:
        if all(k != "-" for _, k, _ in path):
            slot = (*[(e, k) for e, k, _ in path], leaf)
            slots.add(slot)
            for _, kind, start in path:
                if kind == "?":
                    held.setdefault(start, set()).add(slot)
    holds_main.update(s for s, own in held.items() if 2 * len(own) > len(slots) and (s in near_article or not near_article))

    def named_block(path: list[tuple[str, str, int]], leaf: str) -> str:
        kinds = [("+" if e in MAIN_ELEMENTS else "") if k == "?" and start in holds_main else k for e, k, start in path]
        aside = [k in ("-", "?") for k in kinds]
        sign = "-" if any(aside) else "+" if "+" in kinds else " "
        return sign + "/".join([e + "!" * a for (e, _, _), a in zip(path, aside)] + [leaf])

    return [(named_block(path, leaf), text) for path, leaf, text in found]


def folded(names: list[str]) -> list[tuple[str, list[int]]]:
    """The stream with repeated groups folded: slots with the places of their blocks.

    A group of up to ``len / 2`` slots that follows itself is laid over the one before.
    """
    slots: list[tuple[str, list[int]]] = []
    for i, name in enumerate(names):
        if slots and slots[-1][0] == name:
            slots[-1][1].append(i)
        else:
            slots.append((name, [i]))
    size = 2
    while 2 * size <= len(slots):
        at = 0
        while at + 2 * size <= len(slots):
            if all(slots[at + k][0] == slots[at + size + k][0] for k in range(size)):
                for k in range(size):
                    slots[at + k][1].extend(slots[at + size + k][1])
                del slots[at + size : at + 2 * size]
            else:
                at += 1
        size += 1
    return slots


def matched(a: list[str], b: list[str]) -> list[tuple[int | None, int | None]]:
    """Alignment of two streams: pairs of places, one of them None where the other has no partner."""
    pairs: list[tuple[int | None, int | None]] = []
    for kind, a0, a1, b0, b1 in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            pairs += zip(range(a0, a1), range(b0, b1))
        else:
            pairs += [(i, None) for i in range(a0, a1)] + [(None, j) for j in range(b0, b1)]
    return pairs


def merged(a: list[tuple], b: list[tuple]) -> list[tuple]:
    """The wrapper that covers two wrappers, each a list of (name, pages, least text, greatest text)."""
    slots = []
    for i, j in matched([s[0] for s in a], [s[0] for s in b]):
        if i is None or j is None:
            slots.append(b[j] if i is None else a[i])
        else:
            x, y = a[i], b[j]
            slots.append((x[0], x[1] + y[1], min(x[2], y[2]), max(x[3], y[3])))
    return slots


def standing(wrapper: list[tuple]) -> list[bool]:
    """Which slots hold the template's own text: always the same, and outside the slots that vary."""
    varying: dict[str, list[int]] = {}
    for i, (name, _, low, high) in enumerate(wrapper):
        if low != high:
            varying.setdefault(name[0], []).append(i)

    def outside(i: int, name: str) -> bool:
        places = varying.get(name[0])
        if not places or "article" in name[1:].split("/"):
            return False
        return i > places[-1] or name[0] == " " and i < places[0]

    return [low == high and pages >= STANDING_PAGES and outside(i, name) for i, (name, pages, low, high) in enumerate(wrapper)]


def main_text(page: str | None, names: list[str], fixed: list[bool]) -> str:
    """The text of a page's main blocks, by the slots of its host's wrapper."""
    found = blocks(page)
    slots = folded([n for n, _ in found])
    template = {i for i, j in matched([n for n, _ in slots], names) if i is not None and j is not None and fixed[j]}
    for sign in "+ ":
        kept = sorted(at for i, (name, places) in enumerate(slots) if name[0] == sign and i not in template for at in places)
        if kept:
            return " ".join(found[at][1] for at in kept)
    return ""


def slot_rows(pages: DataFrame) -> DataFrame:
    """(host, shape, page, place, name, text): a row for each slot of each page, texts as hashes.

    ``page`` is the hash of all text outside menus, notices and the like, so copies share it.
    """

    def read(batches):
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"].to_pylist(), batch["html"]):
                found = blocks(page.as_py())
                slots = folded([n for n, _ in found])
                shape = xxhash.xxh64_intdigest("\n".join(n for n, _ in slots)) >> 1
                page_hash = xxhash.xxh64_intdigest("\n".join(t for n, t in found if n[0] != "-")) >> 1
                for place, (name, places) in enumerate(slots):
                    text = xxhash.xxh64_intdigest("\n".join(found[i][1] for i in places)) >> 1
                    rows.append((host, shape, page_hash, place, name, text))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["host", "shape", "page", "place", "name", "text"])

    return pages.select("host", "html").mapInArrow(read, "host string, shape bigint, page bigint, place bigint, name string, text bigint")


WRAPPER = "host string, part bigint, place bigint, name string, pages bigint, low bigint, high bigint"


def merge_parts(table: pa.Table) -> pa.Table:
    """Merges the wrappers (told apart by ``part``) of one host or share of it."""
    rows = table.sort_by([("part", "ascending"), ("place", "ascending")]).to_pylist()
    parts: dict[int, list[tuple]] = {}
    for r in rows:
        parts.setdefault(r["part"], []).append((r["name"], r["pages"], r["low"], r["high"]))
    wrapper: list[tuple] = []
    for part in sorted(parts.values(), key=lambda p: -p[0][1]):
        wrapper = merged(wrapper, part) if wrapper else part
    columns = [pa.array(c) for c in zip(*wrapper)]
    n = len(wrapper)
    return pa.table([pa.array([rows[0]["host"]] * n), pa.array([rows[0].get("share", 0)] * n), pa.array(range(n)), *columns], ["host", "part", "place", "name", "pages", "low", "high"])


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, names, fixed): the slots of each host's wrapper, and which hold its template's own text."""
    shapes = slot_rows(pages).groupBy("host", F.col("shape").alias("part"), "place", "name").agg(
        F.count_distinct("page").alias("pages"), F.min("text").alias("low"), F.max("text").alias("high")
    )
    shared = shapes.withColumn("share", F.pmod("part", F.lit(SHARES)))
    partial = shared.groupBy("host", "share").applyInArrow(merge_parts, WRAPPER)
    whole = partial.groupBy("host").applyInArrow(merge_parts, WRAPPER)
    one = whole.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "name", "pages", "low", "high"))).alias("slots"))

    @F.arrow_udf("array<boolean>")
    def fixed(slots: pa.Array) -> pa.Array:
        return pa.array([standing([(s["name"], s["pages"], s["low"], s["high"]) for s in w]) for w in slots.to_pylist()])

    return one.select("host", F.col("slots.name").alias("names"), fixed("slots").alias("fixed"))


def extracted(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html, any more) with the main text in ``_text``."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    sites = pages.select(host.alias("host"), "html")
    known = stored(wrappers(sites), "wrappers").toDF("_host", "_names", "_fixed")

    @F.arrow_udf("string")
    def text_of(html: pa.Array, names: pa.Array, fixed: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), n.as_py() or [], f.as_py() or []) for h, n, f in zip(html, names, fixed)], pa.string())

    joined = pages.join(known, host == F.col("_host"), "left")
    return joined.withColumn("_text", text_of("html", "_names", "_fixed")).drop("_host", "_names", "_fixed")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extracted(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("_text").alias("text"), F.length("_text").cast("bigint").alias("n_chars"))
