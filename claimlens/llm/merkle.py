"""Merkle-tree fingerprints of documents.

A text's leaves are its paragraphs: its lines, with lines of more than PARAGRAPH characters
cut where their wording says so, not where their length does: an edit in a long line changes
the pieces around it and leaves the later ones alone. Consecutive paragraphs form a section, which ends after a
paragraph whose hash is a multiple of SECTION, so that an edit moves no distant section's
bounds. A section's hash covers its paragraphs and the root covers the sections: equal roots
mean equal texts, and branches that differ lead to the edits.

A fingerprint reads ``root:section=leaf leaf,section=leaf`` in hexadecimal digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.storage import stored
from claimlens.tables import read_table

PARAGRAPH = 64
SECTION = 8
# A long line is cut after the first place of this kind from half of PARAGRAPH on: a blank after one of
# some letters that end about a third of all words, or a mark. A stretch without one is cut at LONGEST.
CUT = r"(?:[dhlptx.,;:!?] |[。、，！？])"
LONGEST = 4 * PARAGRAPH
PIECES = rf"[^\n]{{0,{PARAGRAPH}}}\n|[^\n]{{1,{PARAGRAPH}}}\z|[^\n]{{{PARAGRAPH // 2},{LONGEST}}}?{CUT}|[^\n]{{1,{LONGEST}}}\n?"


def fingerprint(text: Column) -> Column:
    """The Merkle tree of a text; null reads as an empty text, which has no leaves."""
    paragraphs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECES), F.lit(0))

    def leaf(paragraph: Column) -> Column:
        digits = F.md5(paragraph)
        last = F.conv(F.substring(digits, 32, 1), 16, 10).cast("int") % SECTION == 0
        return F.concat(digits, F.when(last, F.lit(",")).otherwise(F.lit(" ")))

    leaves = F.regexp_replace(F.array_join(F.transform(paragraphs, leaf), ""), "[ ,]$", "")
    sections = F.split(leaves, ",")
    root = F.sha2(F.array_join(F.transform(sections, lambda s: F.md5(s)), ""), 256)
    short = lambda s: F.regexp_replace(s, "([0-9a-f]{8})[0-9a-f]{24}", "$1")
    branches = F.transform(sections, lambda s: F.concat(F.substring(F.md5(s), 1, 16), F.lit("="), short(s)))
    return F.concat(root, F.lit(":"), F.when(leaves != "", F.array_join(branches, ",")).otherwise(F.lit("")))


def sections(tree: Column) -> Column:
    """The branches of a fingerprint in text order, each ``section=leaf leaf``."""
    return F.filter(F.split(F.substring_index(tree, ":", -1), ","), lambda s: s != "")


def paragraph_hashes(branches: Column) -> Column:
    """The leaves of some branches, in text order."""
    return F.flatten(F.transform(branches, lambda s: F.split(F.substring_index(s, "=", -1), " ")))


def same_text(a: Column, b: Column) -> Column:
    """Whether two fingerprints have equal roots."""
    return F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1)


def likeness(a: Column, b: Column) -> Column:
    """Twice the distinct paragraphs that two fingerprints share, over the sum of what each has.

    1 for equal roots, 0 for nothing in common, null if a fingerprint is null.
    """
    mine, theirs = (F.array_distinct(paragraph_hashes(sections(x))) for x in (a, b))
    shared = 2.0 * F.size(F.array_intersect(mine, theirs)) / F.greatest(F.size(mine) + F.size(theirs), F.lit(1))
    return F.when(same_text(a, b), F.lit(1.0)).otherwise(shared)


def edited_paragraphs(a: Column, b: Column) -> Column:
    """The hashes of the paragraphs of ``a`` that ``b`` lacks, from branches that differ."""
    differing = F.array_except(sections(a), sections(b))
    return F.when(same_text(a, b), F.array().cast("array<string>")).otherwise(
        F.array_except(paragraph_hashes(differing), paragraph_hashes(sections(b)))
    )


def following(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``next_id`` of each document in ascending order, the last followed by the first.

    The ids are sorted by ranges, each range on its own, and every range's last id takes the
    first id of the next range from a table with one row per range.
    """
    ids = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"))
    ranged = stored(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "document_ranges")
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("first"))
    ordered = Window.orderBy("range")
    very_first = F.first("first").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select("range", F.coalesce(F.lead("first").over(ordered), very_first).alias("after_range"))
    within = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return ranged.withColumn("within", within).join(firsts, "range").select(
        "doc_id", "n_chars", F.coalesce("within", "after_range").alias("next_id")
    )


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edited text has its second half replaced by as much of the beginning of the next
    document, or by all of that if it is shorter. A null text counts as empty, a single
    document follows itself, and an empty table gives no rows. ``doc_id`` has to be unique.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    links = stored(following(docs), "following")
    docs = docs.withColumn("fingerprint", fingerprint(F.col("text")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    # Both joins shuffle the same columns by doc_id, so Spark writes that shuffle once.
    ahead = docs.alias("after").join(links.alias("link"), F.col("after.doc_id") == F.col("link.next_id")).select(
        "link.doc_id",
        "link.n_chars",
        F.substring(F.col("after.text"), F.lit(1), half).alias("beginning"),
        F.col("after.fingerprint").alias("next_fingerprint"),
    )
    own = F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - half).cast("int"))
    edited = docs.join(ahead, "doc_id").withColumn("edited", F.concat(own, "beginning"))
    edited = edited.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def edit_report(spark: SparkSession, root: str) -> DataFrame:
    """:func:`compare_edits` over all documents."""
    return compare_edits(read_table(spark, root, "documents"))
