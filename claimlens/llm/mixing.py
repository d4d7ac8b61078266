"""Mixing the sources of a corpus to target weights, in blocks of equally many words.

Each source's documents, laid end to end, are cut into blocks of ``BLOCK`` words. The mix is a
number of shards with room for as many blocks each. For every shard the number of blocks from
each source is drawn at random, and each source's places are filled by its blocks in a
pseudorandom order that begins anew only when all of them have been used.

Sources are few: a table with a row for each is sent to all executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.storage import stored
from claimlens.tables import read_table

BLOCK = 64
SHARD_BLOCKS = 1 << 16
# Blocks whose place in their source's order one task works out.
TASK_BLOCKS = 1 << 18
# A mix of 1.5 times the corpus, in which no source stands more than twice.
WEIGHTS = (5, 2, 1)
SHARE = 1.5
LIMIT = 2
SEED = 11
ROUNDS = 24

WORD = r"[^\x20\x09-\x0D]+"


def permuted(index: Column, size: Column, key: Column) -> Column:
    """``index`` below ``size`` moved by a pseudorandom permutation of 0 to ``size`` - 1 that ``key`` names.

    Each round pairs all numbers by their sum and swaps about half of the pairs.
    """

    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, turn), size) - x, size)
        return F.when(F.xxhash64(key, turn, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, limit: float = LIMIT) -> DataFrame:
    """Per ``source`` its ``place`` in code point order (null last), ``source_size`` and ``target``.

    ``weights`` are dealt out in that order, over and over. All targets add up to ``share`` times
    the size of all sources; no target exceeds ``limit`` times its source's size, and what is cut
    off there goes to the other sources by weight.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    named = total.withColumn("place", F.row_number().over(by_name) - 1)
    named = named.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("place") % len(weights)))
    # Sources reach their limits in this order as the level, words per weight, rises.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = limit * F.col("source_size")
    before = F.coalesce(F.sum(full).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    named = named.withColumn("level", (share * F.sum("source_size").over(everything) - before) / rest)
    level = F.first(F.when(F.col("level") * F.col("weight") < full, F.col("level")), ignorenulls=True).over(everything)
    return named.select("source", "place", "documents", "source_size", F.least(full.cast("double"), level * F.col("weight")).alias("target"))


def word_offsets(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``sizes`` with each row's source ``place`` and ``first``, the number of words before it in its source.

    A source's rows are dealt by hash into about as many buckets as each bucket has rows, so
    that neither a bucket nor the running sum over the buckets has to hold a whole source.
    """
    buckets = F.ceil(F.sqrt("documents"))
    same = F.col("row.source").eqNullSafe(F.col("found.source"))
    dealt = sizes.alias("row").join(F.broadcast(targets.select("source", "place", "documents")).alias("found"), same)
    dealt = dealt.select("row.*", "place", F.pmod(F.xxhash64("doc_id", "digest"), buckets).alias("bucket"))
    dealt = stored(dealt, "dealt_documents")
    sums = dealt.groupBy("place", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("place", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    above = Window.partitionBy("place", "bucket").orderBy("doc_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    within = dealt.withColumn("within", F.coalesce(F.sum("size").over(above), F.lit(0)))
    return within.join(sums, ["place", "bucket"]).withColumn("first", F.col("before") + F.col("within")).drop("before", "within", "bucket")


def document_blocks(offsets: DataFrame, block: int = BLOCK) -> DataFrame:
    """A row for each ``block`` that a row of ``offsets`` with words reaches into, from its word ``skip``, ``words`` long."""
    last = F.floor((F.col("first") + F.col("size") - 1) / block)
    reached = offsets.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / block), last)))
    skip = F.greatest(F.col("block") * block - F.col("first"), F.lit(0))
    end = F.least((F.col("block") + 1) * block - F.col("first"), F.col("size"))
    return reached.withColumn("skip", skip).withColumn("words", end - skip)


def drawn_blocks(targets: DataFrame, block: int = BLOCK, per_shard: int = SHARD_BLOCKS, seed: int = SEED) -> DataFrame:
    """The mix: for each shard the source ``place`` and number of every ``block`` in it.

    A block that is used twice has two rows. The counts of each shard are a multinomial draw. Over
    all shards a source may come out above its target; its surplus, taken evenly from all its
    places, goes to sources that came out below theirs.
    """
    blocks = F.ceil(F.col("source_size") / block)
    quota = F.coalesce(F.round(F.col("target") * blocks / F.col("source_size")), F.lit(0)).cast("long")
    plan = stored(targets.where("source_size > 0").select("place", blocks.alias("blocks"), quota.alias("quota")), "mix_plan")
    ends, total = [], 0
    for row in plan.orderBy("place").collect():
        total += row.quota
        ends.append((row.place, total))
    places = F.array(*(F.struct(F.lit(p).alias("place"), F.lit(end).cast("long").alias("end")) for p, end in ends or [(0, 0)]))
    pick = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(total, 1)))
    draws = plan.sparkSession.range(total).select(F.floor(F.col("id") / per_shard).alias("shard"), pick.alias("pick"))
    place = F.get(F.filter(places, lambda s: s["end"] > F.col("pick")), F.lit(0))["place"]
    counts = stored(draws.groupBy("shard", place.alias("place")).count(), "shard_counts")

    drawn = plan.join(counts.groupBy("place").agg(F.sum("count").alias("drawn")), "place", "left").fillna(0, ["drawn"])
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda x: F.coalesce(F.sum(x).over(earlier), F.lit(0))
    over, under = (F.greatest(x, F.lit(0)) for x in (F.col("drawn") - F.col("quota"), F.col("quota") - F.col("drawn")))
    drawn = drawn.withColumns({"over": over, "under": under})
    drawn = stored(drawn.withColumns({"over_before": sum_before("over"), "under_before": sum_before("under")}), "drawn_sources")

    # Number each source's places over all shards, then spread its surplus evenly among them.
    shards = Window.partitionBy("place").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counts.withColumn("from", F.coalesce(F.sum("count").over(shards), F.lit(0)))
    # These few rows become many, so their number of tasks follows the blocks and not their size.
    numbered = numbered.repartition(1 + total // TASK_BLOCKS, "shard", "place")
    slots = numbered.select("shard", "place", F.explode(F.sequence(F.col("from"), F.col("from") + F.col("count") - 1)).alias("n"))
    slots = slots.join(F.broadcast(drawn), "place")
    given = lambda n: F.floor(n * F.col("over") / F.col("drawn"))
    slots = slots.withColumn("gone", given(F.col("n"))).withColumn("goes", given(F.col("n") + 1) > F.col("gone"))
    kept = slots.where("not goes").select("shard", "place", "blocks", (F.col("n") - F.col("gone")).alias("n"))
    lacking = drawn.where("under > 0").select(
        "place", "blocks", "drawn", "under_before", F.explode(F.sequence(F.lit(0).cast("long"), F.col("under") - 1)).alias("k")
    ).select("place", "blocks", (F.col("drawn") + F.col("k")).alias("n"), (F.col("under_before") + F.col("k")).alias("free"))
    free = slots.where("goes").select("shard", (F.col("over_before") + F.col("gone")).alias("free"))
    filled = kept.unionByName(free.join(lacking, "free").select("shard", "place", "blocks", "n"))
    again = F.floor(F.col("n") / F.col("blocks"))
    key = F.xxhash64(F.lit(seed), "place", again)
    return filled.select("shard", "place", permuted(F.col("n") % F.col("blocks"), F.col("blocks"), key).alias("block"))


def _sizes(docs: DataFrame, *others: Column) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.xxhash64(text).alias("digest"), *others)


def mixed_texts(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, limit: float = LIMIT, block: int = BLOCK, per_shard: int = SHARD_BLOCKS) -> DataFrame:
    """The mixed corpus: ``shard``, ``source`` and ``words`` of every block, words joined by a space.

    Only a source's last block has fewer than ``block`` words. A block's words may come from
    several documents of its source.
    """
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    sizes = _sizes(docs, words.alias("all_words"))
    targets = stored(source_targets(sizes, weights, share, limit), "source_targets")
    parts = document_blocks(word_offsets(sizes, targets), block)
    part = F.struct(F.col("first") + F.col("skip"), F.slice("all_words", F.col("skip").cast("int") + 1, F.col("words").cast("int")).alias("words"))
    texts = parts.groupBy("place", "source", "block").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    joined = F.array_join(F.flatten("parts.words"), " ")
    return drawn_blocks(targets, block, per_shard).join(texts, ["place", "block"]).select("shard", "source", joined.alias("words"))


def mix_report(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, limit: float = LIMIT, block: int = BLOCK, per_shard: int = SHARD_BLOCKS) -> DataFrame:
    """For every row of ``docs`` its ``size`` in words and how many words the mix takes from it.

    A null text has no words and nothing is taken from it. Repeated rows count as documents of
    their own, rows without a source form one, and an empty table gives no rows.
    """
    sizes = stored(_sizes(docs), "document_sizes")
    targets = stored(source_targets(sizes, weights, share, limit), "source_targets")
    offsets = stored(word_offsets(sizes, targets), "word_offsets")
    uses = drawn_blocks(targets, block, per_shard).groupBy("place", "block").agg(F.count("*").alias("uses"))
    taken = document_blocks(offsets.select("place", "first", "size"), block).join(uses, ["place", "block"])
    taken = taken.groupBy("place", "first").agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
    # A row without words begins where the next one does, but takes no part.
    begins = F.when(F.col("size") > 0, F.col("first"))
    rows = offsets.withColumn("first", begins).join(taken, ["place", "first"], "left")
    return rows.join(F.broadcast(targets.select("place", "source_size", "target")), "place").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all documents takes from each of them."""
    return mix_report(read_table(spark, root, "documents"))
