"""Site-relative line dedup: drops lines that much of a site repeats.

For each host, the pages that contain a line are divided by the pages of the
host; above a ratio the line is boilerplate there and goes from every page of
that host. On a small host a line exceeds the ratio by chance, so it must also be
on a number of pages: 3 if half of the host's pages or more have it, and in
proportion more the fewer have it, up to ``min_pages``. Pages with the same text
count once, so a page that was merely copied many times does not lose its
content: finding copies is another job.

Only line hashes are shuffled. Counting is partially aggregated, so a line on a
third of all pages costs one row per task, and the boilerplate found is joined
back to the lines rather than gathered.

Odd input: lines are compared without surrounding white space, and blank lines
are kept and never counted; a null text stays null; pages with a null host form
one host; repeated rows are cleaned alike; a page that consists of boilerplate
keeps its row with an empty text; no pages give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.sources.tables import stored

BLANKS = " \t\r\x0b\x0c"
FEWEST = 3  # pages with a line that half of a host's pages have


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(BLANKS)))


def boilerplate(lines: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """(host, line) of the lines on more than ``max_ratio`` of a host's pages, and on enough of them.

    ``lines`` has a row (host, page, line) for each different line of a page,
    and one with a null line for each page.
    """
    seen = lines.distinct()
    counts = seen.groupBy("host", "line").agg(F.count("*").alias("pages"))
    totals = counts.where("line IS NULL").select("host", F.col("pages").alias("all_pages"))
    often = counts.where(F.col("line").isNotNull() & (F.col("pages") >= min(FEWEST, min_pages)))
    enough = F.least(F.lit(float(min_pages)), FEWEST / 2 * F.col("all_pages") / F.col("pages"))
    return often.join(totals, "host").where((F.col("pages") > max_ratio * F.col("all_pages")) & (F.col("pages") >= enough)).select("host", "line")


def without_boilerplate(
    pages: DataFrame, host: str = "source", text: str = "text", max_ratio: float = 0.1, min_pages: int = 10
) -> DataFrame:
    """``pages`` with the boilerplate lines taken out of ``text`` and their number in ``_dropped``."""
    keyed = pages.withColumns({"_host": F.xxhash64(host), "_page": F.xxhash64(host, text)})
    hashes = F.transform(F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""), _line_hash)
    each = F.array_union(F.array(F.lit(None).cast("bigint")), F.coalesce(hashes, F.array().cast("array<bigint>")))
    lines = stored(keyed.select(F.col("_host").alias("host"), F.col("_page").alias("page"), F.explode(each).alias("line")), "lines")
    found = stored(boilerplate(lines, max_ratio, min_pages), "boilerplate")
    drops = stored(lines.join(found, ["host", "line"]).groupBy(F.col("page").alias("_of_page")).agg(F.collect_set("line").alias("_lines")), "boilerplate-of-pages")
    joined = keyed.join(drops, F.col("_page") == F.col("_of_page"), "left")
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("_lines", _line_hash(x)) | (F.btrim(x, F.lit(BLANKS)) == ""))
    cleaned = F.when(F.col("_lines").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    dropped = F.when(F.col("_lines").isNull(), 0).otherwise(F.size(F.split(text, "\n")) - F.size(kept))
    return joined.withColumns({text: cleaned, "_dropped": dropped}).drop("_host", "_page", "_of_page", "_lines")


def cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return without_boilerplate(docs).withColumnRenamed("_dropped", "dropped_lines")
