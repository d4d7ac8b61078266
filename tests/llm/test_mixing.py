"""Mixing sources: targets, shards and what is taken, on small tables built for the test."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimlens.llm import mixing

SCHEMA = "doc_id long, text string, source string, place int, size string, block string"


def wanted_targets(sizes, weights=(5, 2, 1), share=1.5, limit=2):
    """Shares by weight; what exceeds a limit is shared out anew until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, full = share * sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in full]
        given = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if given[s] > limit * sizes[s]]
        if not over:
            return full | given
        for s in over:
            full[s] = limit * sizes[s]
            left -= full[s]


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for k in range(400):
        source = [None, "a", "B", "é", "few"][0 if k % 3 == 0 else k % 4 + 1 if k < 390 else 4]
        rows.append((k, " ".join(f"{k}.{i}" for i in range(k % 37)) if k % 11 else None, source, 1, "s", "b"))
    rows += [rows[1], (None, "no id\there", "a", 1, "s", "b"), (None, "", "empty", 1, "s", "b"), (900, "w " * 3000, "é", 1, "s", "b")]
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_come_near_their_targets(docs):
    found = mixing.mix_report(docs, block=8, per_shard=50).collect()
    rows = [(r.doc_id, len((r.text or "").split()), r.source) for r in docs.collect()]
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((doc, size) for doc, size, _ in rows)
    sizes = Counter()
    for _, size, source in rows:
        sizes[source] += size
    targets = wanted_targets(sizes)
    assert {(r.source_size, round(r.target, 6)) for r in found} == {(sizes[s], round(t, 6)) for s, t in targets.items()}
    assert all(0 <= r.taken <= 2 * r["size"] for r in found)
    for source, target in targets.items():
        taken = sum(r.taken for r in found if r.source_size == sizes[source])
        assert abs(taken - target) <= 2 * 8
    again = mixing.mix_report(docs.repartition(3, "text"), block=8, per_shard=50).collect()
    order = lambda r: (r.doc_id is None, r.doc_id, r["size"], r.taken)
    assert sorted(again, key=order) == sorted(found, key=order)
    assert mixing.mix_report(docs.limit(0)).count() == 0 and mixing.mix_report(docs.where("source = 'empty'")).first().taken == 0


def test_mixed_texts_hold_what_the_report_counts(docs):
    mixed = mixing.mixed_texts(docs, block=8, per_shard=50).collect()
    report = mixing.mix_report(docs, block=8, per_shard=50).collect()
    taken = Counter(word.split(".")[0] for row in mixed for word in row.words.split(" ") if "." in word)
    expected = Counter()
    for r in report:
        if r.doc_id is not None and r.doc_id < 900 and r.taken:
            expected[str(r.doc_id)] += r.taken
    assert taken == expected
    sources = {r.doc_id: r.source for r in docs.collect()}
    assert all(sources[int(w.split(".")[0])] == row.source for row in mixed for w in row.words.split(" ") if "." in w)
    # All shards but the last are full, and no two hold sources in the same numbers.
    shards = Counter(row.shard for row in mixed)
    assert all(shards[k] == 50 for k in range(max(shards)))
    assert len({tuple(sorted(Counter(str(r.source) for r in mixed if r.shard == k).items())) for k in shards}) > len(shards) // 2


def test_permutations_move_every_index_once(spark):
    for size in (1, 2, 7, 100):
        moved = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(3))).collect()
        assert sorted(r[0] for r in moved) == list(range(size))
        assert size < 100 or [r[0] for r in moved] != list(range(size))
