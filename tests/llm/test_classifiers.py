"""Quality and toxicity models: exact counts by brute force, held-out accuracy on made-up texts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimlens.llm import factorisation, quality, toxicity
from claimlens.llm.training import labelled_sample, sparse_rows

SCHEMA = "doc_id long, text string, source string, doc string, quality string, kept int"
ODD = [None, "", " \n ", "one", "é ß\x0bx　y z", "a b c d e f g h " * 3 + "z", "same line\nother\n same line\nsame line\n\n\n", "w" * 5000, "#$ x|<> &"]


def invented(seed=4, n=600):
    """Texts of made-up words; a third shout or carry one of three insults made up for the test."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefghijklmnop", k=pick.randrange(2, 9))) for _ in range(3000)]
    for k in range(n):
        text = pick.choices(words, k=pick.randrange(30, 200))
        bad, toxic = pick.random() < 0.3, pick.random() < 0.3
        if toxic:
            for _ in range(4):
                text.insert(pick.randrange(len(text)), pick.choice(["zzgrumblor", "quuxfiend", "vyrmscum"]))
        yield k, " ".join(f"{w.upper()}!!" if bad else w for w in text), int(not bad), int(toxic)


@pytest.fixture(scope="module")
def tables(spark):
    rows = list(invented())
    docs = spark.createDataFrame([(k, t, "x", "y", "z", 1) for k, t, _, _ in rows], SCHEMA)
    return docs, spark.createDataFrame([(k, q, x) for k, _, q, x in rows], "doc_id long, quality int, toxic int")


def counts(text):
    raw = (text or "").encode()
    words = raw.split()
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [line for line in raw.split(b"\n") if line.split()]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(len(w.decode()) for w in words), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_and_quality(spark, tables):
    docs, labels = tables
    model = quality.quality_model(docs.where("doc_id % 2 = 0"), labels)
    odd = spark.createDataFrame([(1000 + k, t, None, "y", "z", 1) for k, t in enumerate(ODD)], SCHEMA)
    found = quality.judged(docs.union(odd), model).collect()
    truth = {r.doc_id: r.quality for r in labels.collect()}
    for r in found:
        assert tuple(r[c] for c in quality.COUNTS) == counts(r.doc.text), r.doc.text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    unseen = [r for r in found if r.doc.doc_id < 1000 and r.doc.doc_id % 2]
    assert sum(r.kept == bool(truth[r.doc.doc_id]) for r in unseen) > 0.95 * len(unseen)


def test_factorisation_machine(spark, tables):
    docs, labels = tables
    sample = labelled_sample(docs.where("doc_id % 2 = 0"), labels, "quality")
    machine = factorisation.train(sparse_rows(sample, factorisation.features))
    found = docs.where("doc_id % 2 = 1").join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id")
    rows = found.select("good", factorisation.quality_score("text", machine).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.good) for r in rows) > 0.95 * len(rows)
    assert all(0 <= p <= 1 for p in machine.probability([(t or "").encode() for t in ODD]))


def test_pairs_by_the_sum_of_squares_equal_all_pairs():
    texts = [b"one two three two", b"", b"four! 5 six"]
    row, column, value = factorisation.features(texts)
    rows = factorisation.Rows(row, column, value, factorisation.np.array([1.0, 0.0, 1.0]))
    machine = factorisation.train(rows, steps=5)
    scores, _ = machine.score(row, column, value, 3)
    for k in range(3):
        own = [(c, v / machine.usual[c]) for r, c, v in zip(row, column, value) if r == k]
        pairs = [(a, b) for i, a in enumerate(own) for b in own[i + 1 :]]
        wanted = sum(machine.weights[c] * x for c, x in own)
        wanted += sum(machine.vectors[:, a] @ machine.vectors[:, b] * x * y for (a, x), (b, y) in pairs)
        assert scores[k] == pytest.approx(wanted)


def test_toxicity(spark, tables):
    docs, labels = tables
    detector = toxicity.train(labelled_sample(docs.where("doc_id % 2 = 0"), labels, "toxic"))
    found = docs.where("doc_id % 2 = 1").join(labels.select("doc_id", "toxic"), "doc_id")
    rows = found.select("toxic", toxicity.toxicity_score("text", detector).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in rows) > 0.9 * len(rows)
    assert all(0 <= p <= 1 for p in detector.probability([(t or "").encode() for t in ODD]))


def test_insults_that_ordinary_texts_have_too(spark):
    # One ordinary text in ten has one of the insults made up for the test.
    rows = [(k, f"{text} {['zzgrumblor', 'quuxfiend', 'vyrmscum'][k // 10 % 3]} end" if k % 10 == 0 else text, toxic) for k, text, _, toxic in invented()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    detector = toxicity.train(labelled_sample(docs.where("doc_id % 4 < 2").drop("toxic"), docs.drop("text"), "toxic"))
    found = docs.where("doc_id % 4 >= 2").select("toxic", toxicity.toxicity_score("text", detector).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in found) > 0.9 * len(found)


def test_long_texts_are_judged_by_all_their_windows(spark):
    # Texts of 1,560 made-up words; in the toxic ones a made-up insult stands in one window of 130.
    pick, rows = random.Random(5), []
    words = ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    for k in range(300):
        text = pick.choices(words, k=1560)
        if k % 3 == 0:
            text[pick.randrange(1560)] = "zzgrumblor"
        rows.append((k, " ".join(text), int(k % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    detector = toxicity.train(docs.where("doc_id < 200").select("text", docs.toxic.cast("double").alias("label")))
    scores = [(r.toxic, r.score) for r in docs.where("doc_id >= 200").select("toxic", toxicity.toxicity_score("text", detector).alias("score")).collect()]
    assert sum(abs(toxic - score) for toxic, score in scores) < 0.15 * len(scores)


def test_models_without_labels(spark, tables):
    docs, labels = tables
    for none in (labels.limit(0), labels.withColumn("quality", F.lit(None).cast("int")).withColumn("toxic", F.col("quality"))):
        assert quality.judged(docs.limit(3), quality.quality_model(docs, none)).where("kept").count() == 3
        machine = factorisation.train(sparse_rows(labelled_sample(docs, none, "quality"), factorisation.features))
        assert machine.probability([b"text"]) == [0.5]
        assert toxicity.train(labelled_sample(docs, none, "toxic")).probability([b"text"]) == [0.5]
