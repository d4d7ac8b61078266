"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from claimlens.llm import simhash
from claimlens.operators.components import components

SCHEMA = "doc_id long, text string, fingerprint string, root string, count long"


def groups(values, linked):
    """The least member reachable from each value, by repeated search."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if linked(a, b) and root[b] > root[a]:
                    root[b], changed = root[a], True
    return root


def test_fingerprint_counts_every_shingle():
    text = b"One two  three\tfour one TWO three four five"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(len(words) - 2)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text) == wanted
    assert simhash.text_fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.text_fingerprint(b" \n") == 0


def test_links_connect_what_a_full_comparison_connects(spark):
    pick = random.Random(2)
    prints = [pick.getrandbits(64) for _ in range(150)]
    for _ in range(250):
        base = pick.choice(prints)
        for bit in pick.sample(range(64), pick.choice([1, 2, 3, 4])):
            base ^= 1 << bit
        prints.append(base)
    signed = np.unique(np.array(prints, np.uint64).view(np.int64)).tolist()
    frame = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    wanted = groups(signed, lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1") <= 3)
    for tile in (2048, 3):
        found = {r.node: r.root for r in components(simhash.fingerprint_links(frame, 3, tile)).collect()}
        assert {x: found.get(x, x) for x in signed} == wanted


def test_documents(spark):
    # Made up for the test: copies, a null, texts without words and a repeated row.
    long_text = " ".join(f"word{k}" for k in range(400))
    rows = [(5, "same few words here"), (2, "Same few words HERE"), (9, None), (7, " "), (8, long_text), (4, long_text + " end"), (1, "other text"), (5, "same few words here")]
    docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {5: 2, 2: 2, 9: 7, 7: 7, 8: 4, 4: 4, 1: 1}
    kept = simhash.one_per_group(docs.union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 4, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(chain).collect()
    assert len(found) == 61 and {r.root for r in found} == {0}
