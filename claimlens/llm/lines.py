"""Removal of boilerplate lines, judged by how many of a host's pages carry them.

A line is boilerplate on a host when more than ``ratio`` of the host's pages contain it, and
at least ``min_pages`` of them, however small the host. Repeats within a page count once, and
pages that share most of their lines count as one page, so that a page copied many times, with
small edits or without, doesn't turn its own text into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.storage import stored
from claimlens.tables import read_table

# Menus and notices of a section, a language or a template stand on a few per cent of a host's pages.
RATIO = 0.01
MIN_PAGES = 3
# Share of its text that makes a page a near copy of another.
NEAR_COPY = 0.8


def line_hashes(text: Column) -> Column:
    """For each line of ``text`` a hash of it without surrounding blanks, and its ``size``; null for a blank line.

    Null, too, for a line that opens a key or certificate: without it, nothing would tell what follows.
    """
    counts = lambda line: (F.trim(line) != "") & ~F.contains(line, F.lit("-----BEGIN "))
    found = lambda line: F.struct(F.xxhash64(F.trim(line)).alias("line"), F.length(F.trim(line)).alias("size"))
    return F.transform(F.split(text, "\n"), lambda line: F.when(counts(line), found(line)))


def page_groups(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """Pages that are near copies: ``host``, ``page`` and the page, ``group``, that stands for all of them.

    Lines that several pages carry are named after the ``first`` of these by hash. A page that
    gets NEAR_COPY of its text from one such page counts as its copy.
    """
    shared = lines.join(frequent.select("host", "line", "first"), ["host", "line"])
    shared = shared.groupBy("host", "page", F.col("first").alias("group")).agg(F.sum("size").alias("size"), F.first("page_size").alias("page_size"))
    return shared.where(F.col("size") >= NEAR_COPY * F.col("page_size")).select("host", "page", "group")


def boilerplate_lines(docs: DataFrame, host: str = "source", ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """The ``host`` and hashes of all lines on ``min_pages`` and more than ``ratio`` of the host's pages.

    As each page adds no more than its own lines, a host has at most (mean lines per page) /
    ``ratio`` of them.
    """
    pages = docs.where(F.col(host).isNotNull() & F.col("text").isNotNull()).select(
        F.col(host).alias("host"), F.array_distinct(F.array_compact(line_hashes(F.col("text")))).alias("lines")
    )
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda a, x: a + x["size"])
    pages = pages.select("host", F.xxhash64("lines.line").alias("page"), total.alias("page_size"), "lines")
    # One row per host, page and line; copies of a page collapse before the shuffle and after it.
    lines = pages.select("host", "page", "page_size", F.inline("lines")).distinct()
    counted = lines.groupBy("host", "line").agg(F.count("*").alias("pages"), F.min("page").alias("first"))
    counted = stored(counted.where(F.col("pages") >= min_pages), "line_counts")
    totals = stored(pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("total")), "host_pages")
    enough = lambda n: (n >= min_pages) & (n > ratio * F.col("total"))
    frequent = stored(counted.join(totals, "host").where(enough(F.col("pages"))), "frequent_lines")

    # Count again with each group of near copies as one page.
    groups = stored(page_groups(lines, frequent), "page_groups")
    fewer = groups.groupBy("host").agg((F.count("*") - F.count_distinct("group")).alias("copies"))
    copied = lines.join(groups, ["host", "page"]).groupBy("host", "line", "group").agg(F.count("*").alias("n"))
    copied = copied.groupBy("host", "line").agg(F.sum(F.col("n") - 1).alias("repeats"))
    recounted = frequent.join(copied, ["host", "line"], "left").join(fewer, "host", "left")
    recounted = recounted.withColumn("total", F.col("total") - F.coalesce("copies", F.lit(0)))
    left = recounted.where(enough(F.col("pages") - F.coalesce("repeats", F.lit(0))))
    return left.groupBy("host").agg(F.collect_set("line").alias("boilerplate"))


def drop_boilerplate(docs: DataFrame, host: str = "source", ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; every row and column stays.

    Rows without a host or text are unchanged. A text made of boilerplate alone becomes empty.
    ``n_chars``, where present, follows the new text.
    """
    found = stored(boilerplate_lines(docs, host, ratio, min_pages), "boilerplate")
    joined = docs.alias("page").join(found.alias("found"), F.col(f"page.`{host}`") == F.col("found.host"), "left")
    text, boilerplate = F.col("page.text"), F.col("found.boilerplate")
    blank = lambda line: F.trim(line) == ""
    kept = F.filter(F.split(text, "\n"), lambda line: blank(line) | ~F.array_contains(boilerplate, F.xxhash64(F.trim(line))))
    changed = boilerplate.isNotNull() & (F.size(kept) < F.size(F.split(text, "\n")))
    left = F.when(F.exists(kept, lambda line: ~blank(line)), F.array_join(kept, "\n")).otherwise("")
    new = {"text": F.when(changed, left).otherwise(text)}
    if "n_chars" in docs.columns:
        old = F.col("page.n_chars")
        new["n_chars"] = F.when(changed, F.length(new["text"]).cast(docs.schema["n_chars"].dataType)).otherwise(old)
    return joined.select(*(new.get(c, F.col(f"page.`{c}`")).alias(c) for c in docs.columns))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that their source repeats on many of its pages."""
    return drop_boilerplate(read_table(spark, root, "documents"))
