"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word shingles' 64-bit
hashes have it set. Fingerprints within a few bits of each other are linked, exactly: numpy
compares tiles of fingerprints by exclusive-or and bit counts and skips tile pairs whose
population counts lie too far apart.

To keep the comparison from growing with the square of the table, tiles are filled from
fingerprints that share some of their bits. With the 64 bits in ``radius + 2`` segments, two
fingerprints within the radius agree on at least two whole segments, so every link shows up
in a tile of one of the segment pairs. A key with more fingerprints than a tile holds is
dealt over several tiles by population count, and those are compared pairwise.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.arrow import text_pieces
from claimlens.operators.components import components
from claimlens.storage import stored
from claimlens.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
TILE = 2048
SEED = 42
# Shingle hashes unpacked to bits at a time.
UNPACKED = 1 << 16


def text_fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's lower-case word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), UNPACKED):
        part = hashes[k : k + UNPACKED].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as ``bigint``; null reads as a text without words."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t, size) for piece in text_pieces(texts) for t in piece]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return prints(text)


def close_pairs(prints: np.ndarray, others: np.ndarray, radius: int, side: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs from the two arrays that differ in at most ``radius`` bits."""
    orders = [np.argsort(np.bitwise_count(x), kind="stable") for x in (prints, others)]
    counts = [np.bitwise_count(x[o]).astype(int) for x, o in zip((prints, others), orders)]
    for i in range(0, len(prints), side):
        mine, own = orders[0][i : i + side], counts[0][i : i + side]
        for j in range(0, len(others), side):
            near = counts[1][j : j + side]
            if near[0] - own[-1] > radius or own[0] - near[-1] > radius:
                continue
            theirs = orders[1][j : j + side]
            x, y = np.nonzero(np.bitwise_count(prints[mine][:, None] ^ others[theirs][None, :]) <= radius)
            yield mine[x], theirs[y]


def spanning_links(prints: np.ndarray, others: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what close pairs connect, at most one per fingerprint."""
    nodes = prints if others is None else np.concatenate([prints, others])
    root = np.arange(len(nodes))
    shift = 0 if others is None else len(prints)
    for i, j in close_pairs(prints, prints if others is None else others, radius):
        j = j + shift
        while len(i):
            a, b = root[i], root[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]


def _compare(tiles: DataFrame, radius: int) -> DataFrame:
    """Links within the fingerprints ``own`` or, where ``others`` isn't null, between the two."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own, others in zip(batch["own"], batch["others"]):
                arrays = [x.values.to_numpy().view(np.uint64) if x.is_valid else None for x in (own, others)]
                found.append(spanning_links(*arrays, radius))
            both = [np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in zip(*found)] or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in both], ["a", "b"])

    return tiles.select("own", "others").mapInArrow(links, "a bigint, b bigint")


def segment_keys(prints: Column, radius: int) -> Column:
    """For each pair of the ``radius + 2`` segments, its number and the bits outside it blanked."""
    edges = [64 * k // (radius + 2) for k in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in itertools.pairwise(edges)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    pairs = itertools.combinations(masks, 2)
    return F.array(*(F.struct(F.lit(k).alias("pair"), prints.bitwiseAND(F.lit(signed(a | b))).alias("bits")) for k, (a, b) in enumerate(pairs)))


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` within ``radius`` bits."""
    keyed = prints.select("fingerprint", F.explode(segment_keys(F.col("fingerprint"), radius)).alias("key")).select("fingerprint", "key.*")
    crowded = stored(keyed.groupBy("pair", "bits").count().where(F.col("count") > tile), "crowded_keys")
    parts = F.ceil(F.col("count") / tile)
    dealt = keyed.join(crowded, ["pair", "bits"], "left").select(
        "pair",
        "bits",
        "fingerprint",
        F.when(F.col("count").isNotNull(), F.bit_count("fingerprint")).alias("ones"),
        F.when(F.col("count").isNotNull(), F.pmod(F.xxhash64("fingerprint"), parts)).alias("nth"),
    )
    tiles = dealt.groupBy("pair", "bits", "ones", "nth").agg(F.collect_list("fingerprint").alias("own"))
    within = tiles.where(F.size("own") > 1).withColumn("others", F.lit(None).cast("array<bigint>"))
    left = tiles.where("ones is not null")
    right = left.select("pair", "bits", F.col("ones").alias("ones_2"), F.col("nth").alias("nth_2"), F.col("own").alias("others"))
    later = (F.col("ones_2") > F.col("ones")) | (F.col("ones_2") == F.col("ones")) & (F.col("nth_2") > F.col("nth"))
    between = left.join(right, ["pair", "bits"]).where(later & (F.col("ones_2") - F.col("ones") <= radius))
    return _compare(within, radius).union(_compare(between, radius)).distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the least ``doc_id`` that a chain of links reaches, the document's
    own included. Exact copies share a fingerprint and are grouped before anything is
    compared. Documents without words share the fingerprint 0 and link like any others.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), size).alias("fingerprint")), "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint_groups")
    linked = components(fingerprint_links(groups, radius)).withColumnRenamed("node", "fingerprint")
    rooted = groups.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the least ``doc_id``.

    Of rows that repeat a ``doc_id`` one stays; rows without a ``doc_id`` have no group and stay.
    """
    groups = near_duplicates(docs.where("doc_id is not null"), size, radius)
    kept = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).union(docs.where("doc_id is null"))


def near_duplicate_table(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
