"""Merkle fingerprints and edited texts, against the same edits made in Python."""

import hashlib
import random
import string

from pyspark.sql import functions as F

from claimlens.llm import merkle

SCHEMA = "doc_id long, text string, fingerprint string, next_id long, range int"


def test_edits(spark):
    lines = [f"line {k} of a text with an é" for k in range(40)]
    texts = {40: "\n".join(lines), 3: "\n".join(lines), 7: None, 1: "x", 90: "one long line " * 60, 5: "\n\n"}
    docs = spark.createDataFrame([(k, t, "f", 1, 2) for k, t in texts.items()], SCHEMA).repartition(4)
    found = {r.doc_id: r for r in merkle.compare_edits(docs).collect()}
    order = sorted(texts)
    for k, after in zip(order, order[1:] + order[:1]):
        text, half = texts[k] or "", len(texts[k] or "") // 2
        edited = text[: len(text) - half] + (texts[after] or "")[:half]
        assert found[k].n_chars == len(text)
        assert found[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[k].fingerprint == found[k].edited_fingerprint) == (text == edited)
    assert found[3].fingerprint == found[40].fingerprint
    assert 0.4 < found[40].near_edited < 0.8 and found[40].near_next < 0.1
    assert merkle.compare_edits(docs.limit(0)).count() == 0


def test_differing_branches_name_the_edited_paragraph(spark):
    lines = [f"paragraph {k}\n" for k in range(60)]
    changed = [*lines[:30], "new words\n", *lines[31:]]
    frame = spark.createDataFrame([("".join(lines), "".join(changed))], "a string, b string")
    a, b = merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))
    ours, theirs, alike = frame.select(merkle.edited_paragraphs(a, b), merkle.edited_paragraphs(b, a), merkle.likeness(a, b)).first()
    digest = lambda line: hashlib.md5(line.encode()).hexdigest()[:8]
    assert ours == [digest(lines[30])] and theirs == [digest("new words\n")]
    assert 0.9 < alike < 1


def test_an_insertion_in_a_long_line_moves_no_later_paragraph(spark):
    pick = random.Random(4)
    words = ["".join(pick.choices(string.ascii_lowercase, k=pick.randint(1, 9))) for _ in range(500)]
    line, unbroken = " ".join(words), "x" * 1000
    rows = [(line, "a" + line), (line, " ".join([*words[:250], "more", *words[250:]])), (unbroken, unbroken + "\n" + line)]
    text, tree = F.col("a"), merkle.fingerprint(F.col("a"))
    frame = spark.createDataFrame(rows, "a string, b string")
    found = frame.select(merkle.likeness(tree, merkle.fingerprint(F.col("b"))), F.array_join(F.regexp_extract_all(text, F.lit(merkle.PIECES), F.lit(0)), "") == text)
    alike, whole = zip(*found.collect())
    assert min(alike[:2]) > 0.9 and all(whole)
