"""Quality rules with risk-controlled cutoffs.

Every document is measured (words, symbols, repeated lines, ...). A rule
compares one measure with a cutoff and rejects the documents above it. Which
cutoffs may be used is decided on labelled documents, per stratum (language):

* the candidate cutoffs are fixed beforehand, so every labelled document is a
  holdout for all of them;
* for each (stratum, rule, cutoff) the good documents above the cutoff are
  false rejections, ``k`` of ``n``. The exact binomial tail P(X <= k) with
  X ~ Bin(n, risk) is the p-value of "this cutoff rejects more than ``risk``
  of the good documents";
* a cutoff is certified when its p-value is at most the error level divided by
  the number of all tests (Bonferroni). ``risk`` is the allowed false
  rejection divided by the number of rules, so the rules together keep to it.

With probability 1 - ``error_level``, no stratum then loses more than
``max_false_rejection`` of its good documents, whichever certified cutoffs are
used. Of those, the one that catches most bad documents net of good ones is
taken, the more lenient at a tie. A stratum with too few labels certifies
nothing, and only the base rules act on it.

Odd input: a null or empty text has no words and fails the base rules;
documents with a null or unlabelled language form strata like any other; a
doc_id labelled both good and bad counts as unlabelled; repeated rows are each
judged by themselves; an empty label table certifies nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from touchcredit.sources.tables import stored

SYMBOLS = "#*$%&|<>"
UPPER_CASE = re.compile("[A-ZÀ-ÖØ-Þ]")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines")


@dataclass(frozen=True)
class Rule:
    """Rejects documents in which ``part`` is more than a cutoff, in percent of
    ``whole``; ``cutoffs`` are the candidates, lenient ones first."""

    name: str
    part: str
    whole: str
    cutoffs: tuple[int, ...]

    def exceeds(self, cutoff: Column | int) -> Column:
        m = F.col("_measures")
        return 100 * m[self.part] > cutoff * m[self.whole]


RULES = (
    Rule("symbols", "n_symbols", "word_chars", (30, 20, 15, 10, 7, 5, 3, 2, 1)),
    Rule("repeats", "n_repeat_words", "n_words", (45, 40, 35, 30, 25, 20, 15, 10)),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", (90, 80, 70, 60, 50, 40, 30)),
    Rule("capitals", "n_upper", "word_chars", (80, 70, 60, 50, 40, 30, 20)),
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    if len(set(zip(words, words[1:], words[2:]))) >= len(words) - 2:
        return 0
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return sum(covered)


def measure_text(text: str | None) -> dict[str, int]:
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        "n_upper": len(UPPER_CASE.findall(text)),
        "n_lines": len(lines),
    }


@F.arrow_udf(StructType([StructField(c, LongType()) for c in MEASURES]))
def measures(texts: pa.Array) -> pa.Array:
    return pa.array([measure_text(t.as_py()) for t in texts], pa.struct([(c, pa.int64()) for c in MEASURES]))


# Else Spark measures a text again for each part of a condition that it moves.
measures = measures.asNondeterministic()


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Bin(n, p), summed from its largest term downwards.

    At or above the mean it is reported as 1: such a count certifies nothing.
    """
    if n == 0 or k >= n * p:
        return 1.0
    log_term = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    total, ratio = 1.0, 1.0
    for i in range(k, 0, -1):
        ratio *= i * (1 - p) / ((n - i + 1) * p)
        total += ratio
        if ratio < 1e-17 * total:
            break
    return min(1.0, math.exp(log_term) * total)


def base_failed() -> Column:
    m = F.col("_measures")
    return (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of each text in the struct ``_measures``."""
    return docs.withColumn("_measures", measures("text"))


def certified_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: tuple[Rule, ...] = RULES,
    max_false_rejection: float = 0.02,
    error_level: float = 0.05,
) -> DataFrame:
    """One row per stratum: ``_stratum`` and ``cutoffs``, a map from rule to cutoff.

    ``docs`` are measured documents; ``labels`` has doc_id and quality (1 good,
    0 bad). The result has as many rows as there are strata.
    """
    marks = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("_good"), F.max("quality").alias("_most"))
        .where("_good = _most")
    )
    judged = docs.select("doc_id", F.col(stratum).alias("_stratum"), "_measures").where(~base_failed()).join(marks, "doc_id")
    candidates = [(r, c) for r in rules for c in r.cutoffs]
    counts = judged.groupBy("_stratum").agg(
        F.count_if(F.col("_good") == 1).alias("n"),
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.lit(c).alias("cutoff"),
                    F.count_if(r.exceeds(c) & (F.col("_good") == 1)).alias("k"),
                    F.count_if(r.exceeds(c) & (F.col("_good") == 0)).alias("caught"),
                )
                for r, c in candidates
            ]
        ).alias("tests"),
    )
    counts = stored(counts, "quality-counts")
    risk = max_false_rejection / len(rules)
    level = error_level / (len(candidates) * max(1, counts.count()))

    @F.udf(DoubleType())
    def p_value(k, n):
        return binomial_tail(k, n, risk)

    certified = (
        counts.select("_stratum", "n", F.inline("tests"))
        .where("caught > k")
        .where(p_value("k", "n") <= level)
    )
    best = certified.groupBy("_stratum", "rule").agg(F.max_by("cutoff", F.struct(F.expr("caught - k"), "cutoff")).alias("cutoff"))
    return best.groupBy("_stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judged(docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measured ``docs`` with the booleans ``_base_failed`` and ``_kept`` added."""
    limits = cutoffs.select("_stratum", F.col("cutoffs").alias("_cutoffs"))
    over = [F.coalesce(r.exceeds(F.col("_cutoffs")[r.name]), F.lit(False)) for r in rules]
    return (
        docs.join(limits, docs[stratum].eqNullSafe(limits["_stratum"]), "left")
        .withColumn("_base_failed", base_failed())
        .withColumn("_kept", ~F.col("_base_failed") & ~reduce(or_, over))
        .drop("_stratum", "_cutoffs")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    found = stored(measured(docs).select("doc_id", "lang", "_measures"), "quality-measures")
    return judged(found, certified_cutoffs(found, labels)).select(
        "doc_id",
        *[f"_measures.{c}" for c in MEASURES[:5]],
        F.col("_base_failed").alias("base_failed"),
        F.col("_kept").alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns.

    Texts are measured once for the cutoffs and again when these are applied:
    that is cheaper than storing or shuffling the texts in between.
    """
    found = stored(measured(docs).select("doc_id", "lang", "_measures"), "quality-measures")
    cutoffs = stored(certified_cutoffs(found, labels), "quality-cutoffs")
    return judged(measured(docs), cutoffs).where("_kept").select(*[f"`{c}`" for c in docs.columns])
