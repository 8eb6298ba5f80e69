"""Finds licence notices in texts by MinHash and exact shingle containment.

A text is read in windows of eight words that overlap by four, so each shingle
of five words lies in exactly one window, four to a window. Each window has a
number of MinHash bands of one row: the shingle whose hash is the smallest
under the band's hash function. A band retrieves a notice that has this shingle.
A window that holds one such shingle in four is missed by a band with probability
3/4, so by all 32 bands in one case of 10,000; a window that is all notice is
never missed.

The shingles of retrieved windows are then compared exactly. A notice is
reported if a stretch of text contains 80 % of its shingles, and those with the
words that tell it from its relatives. A stretch is twice
as long as the notice, and stretches overlap by half, so each notice lies whole
in one.

All of it is built of DataFrame expressions, and only windows that retrieve a
notice are shuffled. The notices are an argument read by the driver: thousands
at most, never a table that grows with the texts.

Odd input: letter case and punctuation do not count, nor do words of nothing else,
such as the marks that start each line of a comment in source code; null, empty
and short texts match nothing; a row repeated with id and text is reported once;
rows with a null doc_id are told apart by their text.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.license_notices import NOTICES

SHINGLE = 5
STEP = 4  # shingles of a window
BANDS = 32
LOW = (1 << 32) - 1
MULTIPLIERS = [random.Random(band).getrandbits(31) | 1 for band in range(BANDS)]  # a hash function each
PUNCTUATION = string.punctuation + "“”‘’«»–—•·©"


def plain_words(text: str) -> Column:
    plain = F.translate(F.lower(text), PUNCTUATION, "")
    return F.split(F.btrim(plain, F.lit(" \t\n\r\x0b\x0c")), r"[\x20\x09-\x0D]+")


def windows(words: str) -> Column:
    """Overlapping windows of a text, each with STEP shingles but perhaps the last.

    ``words`` names a column: an expression would be computed anew for each window.
    """
    starts = F.sequence(F.lit(1), F.size(words) - SHINGLE + 1, F.lit(STEP))
    return F.when(F.size(words) >= SHINGLE, F.transform(starts, lambda i: F.slice(F.col(words), i, STEP + SHINGLE - 1)))


def shingle(window: str, at: int) -> Column:
    """Hash of the shingle at a place in a window; null past the end."""
    words = [F.get(window, F.lit(at + k)) for k in range(SHINGLE)]
    return F.when(words[-1].isNotNull(), F.xxhash64(*words))


def smallest_first(low: Column, multiplier: Column) -> Column:
    """A shingle's rank under a band's hash function, followed by the shingle's own 32 bits."""
    return F.shiftleft((low * multiplier).bitwiseAND(F.lit(LOW >> 1)), 32).bitwiseOR(low)


def notice_shingles(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> DataFrame:
    """(notice, license, shingle, size, telling, tells): a row for each different shingle of each notice.

    ``telling`` shingles end with a word in braces, or start the notice and hold
    it; ``tells`` is their number.
    """
    rows = []
    for i, (name, text) in enumerate(notices):
        bare = [(w.lower().translate(str.maketrans("", "", PUNCTUATION)), "{" in w) for w in text.split()]
        words = [w for w in bare if w[0]]
        telling = {max(0, at - SHINGLE + 1) for at, (_, marked) in enumerate(words) if marked}
        shingles: dict[tuple[str, ...], bool] = {}
        for at in range(len(words) - SHINGLE + 1):
            key = tuple(w for w, _ in words[at : at + SHINGLE])
            shingles[key] = shingles.get(key, False) or at in telling
        rows += [(i, name, list(k), len(shingles), t, sum(shingles.values())) for k, t in shingles.items()]
    each = spark.createDataFrame(rows, "notice int, license string, w array<string>, size bigint, telling boolean, tells bigint")
    return each.select("notice", "license", shingle("w", 0).alias("shingle"), "size", "telling", "tells")


def license_matches(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, min_containment: float = 0.8) -> DataFrame:
    """(doc_id, license, containment, word): a row for each licence that a text of ``docs`` states.

    ``containment`` is that of its best notice, ``word`` about where it starts.
    """
    wanted = notice_shingles(docs.sparkSession, notices).collect()
    known = sorted({r.shingle & LOW for r in wanted})
    texts = docs.select("doc_id", F.xxhash64("text").alias("_text"), plain_words("text").alias("_words"))
    cut = texts.select("doc_id", "_text", F.posexplode(windows("_words")).alias("_at", "_window"))
    # A generator's output is computed once, however often the bands use it.
    hashes = F.array(F.struct(*[shingle("_window", k).alias(f"_s{k}") for k in range(STEP)]))
    hashed = cut.select("doc_id", "_text", "_at", F.inline(hashes))
    # One band a row: 32 bands in one expression make a method that the JVM doesn't compile.
    banded = hashed.withColumn("_m", F.explode(F.array(*map(F.lit, MULTIPLIERS))))
    ranked = [smallest_first(F.col(f"_s{k}").bitwiseAND(F.lit(LOW)), F.col("_m")) for k in range(STEP)]
    retrieved = banded.where(F.least(*ranked).bitwiseAND(F.lit(LOW)).isin(known))
    shingles = retrieved.select(
        "doc_id", "_text", "_at", F.posexplode(F.array(*[f"_s{k}" for k in range(STEP)])).alias("_k", "shingle")
    )
    table = docs.sparkSession.createDataFrame(wanted, "notice int, license string, shingle bigint, size bigint, telling boolean, tells bigint")
    hits = shingles.join(F.broadcast(table), "shingle").withColumn("word", F.col("_at") * STEP + F.col("_k"))
    stretch = F.floor(F.col("word") / F.col("size"))
    stretches = hits.withColumn("_stretch", F.explode(F.array(stretch, stretch - 1)))
    found = stretches.groupBy("doc_id", "_text", "license", "notice", "size", "tells", "_stretch").agg(
        F.count_distinct("shingle").alias("n"), F.count_distinct(F.when(F.col("telling"), F.col("shingle"))).alias("told"), F.min("word").alias("word")
    )
    best = found.withColumn("containment", F.col("n") / F.col("size")).where((F.col("containment") >= min_containment) & (F.col("told") == F.col("tells")))
    return (
        best.groupBy("doc_id", "_text", "license")
        .agg(F.max("containment").alias("containment"), F.min("word").cast("bigint").alias("word"))
        .drop("_text")
    )


def licenses_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents state."""
    return license_matches(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
