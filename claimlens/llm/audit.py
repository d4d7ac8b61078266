"""How text filters interact: what each one removes at each place of every order.

A document's failures form a bit mask, so the corpus shrinks to cells: documents per part and
mask. A recursive query extends filter orders a letter at a time and tells, for every mask,
what the new step does to it; joined to the cells by mask, that gives each step's figures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.storage import stored
from claimlens.tables import read_table

WORD_BREAKS = r"[\x20\x09-\x0D]+"

# Each row is one step of an order of filters, seen by one mask of failures: whether documents
# with that mask are still there after the step, go at it, or failed it but had gone before.
STEPS_SQL = """
WITH RECURSIVE steps (prefix, step, bit, applied, mask) AS (
  SELECT '', 0, 0, 0, explode(sequence(0, shiftleft(1, length({letters})) - 1))
  UNION ALL
  SELECT concat(prefix, substring({letters}, n + 1, 1)), step + 1, shiftleft(1, n), applied | shiftleft(1, n), mask
  FROM (SELECT *, explode(sequence(0, length({letters}) - 1)) AS n FROM steps)
  WHERE applied & shiftleft(1, n) = 0
)
SELECT prefix, step, bit, mask,
       mask & applied = 0 AS kept,
       mask & bit <> 0 AND mask & (applied - bit) = 0 AS removed,
       mask & bit <> 0 AND mask & (applied - bit) <> 0 AS redundant,
       mask = bit AS only_here
FROM steps WHERE step > 0
"""


def text_failures(text: Column) -> dict[str, Column]:
    """Which filters a text fails by itself; a null text reads as an empty one.

    A: fewer than 200 words. B: less than half of the words are different. C: more than 2% of
    the characters are capital letters A to Z. D: it holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WORD_BREAKS), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """``part``, ``mask`` and the numbers of documents, good and toxic ones that fail just these filters.

    Bit 0 of ``mask`` stands for A, and so on; bit 4 is E, a text equal to that of a smaller
    ``doc_id``. Rows without ``doc_id`` are never copies. A null part counts as the empty string,
    and of labels that repeat a ``doc_id`` any that is 1 counts.
    """
    fails = text_failures(F.col("text"))
    mask = reduce(Column.bitwiseOR, (F.when(fails[x], 1 << k).otherwise(0) for k, x in enumerate("ABCD")))
    read = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    read = stored(read, "failures")
    first = read.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    # A text's first document is joined by text and id, so that copies don't meet under one key.
    found = read.join(first, ["digest", "doc_id"], "left").join(marked, "doc_id", "left")
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return found.groupBy("part", F.when(copy, F.col("mask") + 16).otherwise(F.col("mask")).alias("mask")).agg(
        F.count("*").alias("documents"),
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
    )


def filter_interactions(cells: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """Figures of every step of every order of the filters ``letters``, for each part of ``cells``.

    Per ``part``, ``filter_order`` and ``step``: documents ``kept`` after the step, ``removed``
    by it, ``redundant`` (they fail its filter, but had gone before), ``unique_fails`` (they fail
    no other filter), the good and toxic ones removed, and ``shapley``, what the step's filter
    removes over all orders. No cells give no rows.
    """
    steps = stored(cells.sparkSession.sql(STEPS_SQL, args=None, letters=letters), "filter_steps")
    count = lambda flag, what="documents": F.sum(F.when(F.col(flag), F.col(what)).otherwise(0))
    # The steps are bounded by the number of filters, and every part has a cell, so zeros come out too.
    figures = cells.join(F.broadcast(steps), "mask").groupBy("part", "prefix", "bit").agg(
        count("kept").alias("kept"),
        count("removed").alias("removed"),
        count("redundant").alias("redundant"),
        count("only_here").alias("unique_fails"),
        count("removed", "good").alias("good_lost"),
        count("removed", "toxic").alias("toxic_lost"),
    )
    figures = stored(figures, "prefix_figures")
    orders = steps.where(F.col("step") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
    orders = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    orders = F.broadcast(orders.withColumn("prefix", F.expr("left(filter_order, step)")))
    full = figures.join(orders, "prefix")
    shapley = full.groupBy("part", "bit").agg(F.sum("removed").alias("shapley"))
    return full.join(shapley, ["part", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """All orders of the five filters over all documents, per source."""
    return filter_interactions(failure_cells(read_table(spark, root, "documents"), read_table(spark, root, "labels")))
