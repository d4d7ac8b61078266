"""Periodic runs and grammar comparisons against searches word by word."""

import hashlib
import random

import numpy as np

from claimlens.llm.grammar import common_extension, recompress
from claimlens.llm.periodic import run_report, runs_and_rest

SCHEMA = "doc_id long, text string, runs string, n_runs string"


def slow_runs(words):
    """Every run as (start, length, period), by walking along the text for each period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)
            i += i == start
    return sorted(((*stretch, q) for stretch, q in found.items()), key=lambda run: (run[0], run[2]))


def odd_sequence(pick):
    size, kinds = pick.choice([0, 1, 5, 30, 120]), pick.choice([1, 2, 3, 10])
    words = [f"w{pick.randrange(kinds)}" for _ in range(size)]
    if size and pick.random() < 0.5:
        period = pick.randint(1, size // 3 + 1)
        words = [words[i % period] for i in range(size)]
    return words[: size // 2] + ["x"] + words[size // 3 :] if pick.random() < 0.3 else words


def test_extensions_equal_a_walk():
    pick = random.Random(1)
    for seed in range(60):
        kinds = pick.choice([1, 2, 5])
        body = [pick.randrange(kinds) for _ in range(pick.choice([2, 9, 80]))]
        sequence = np.array([kinds, *body, kinds + 1])
        i, j = np.triu_indices(len(sequence) - 1, 1)
        i, j = i[i > 0], j[i > 0]
        levels = recompress(sequence, seed)
        ahead, behind = common_extension(levels, i, j), common_extension(levels, i, j, back=True)
        for a, b, x, y in zip(i, j, ahead, behind):
            assert (sequence[a : a + x] == sequence[b : b + x]).all() and sequence[a + x] != sequence[b + x]
            assert (sequence[a - y : a] == sequence[b - y : b]).all() and sequence[a - y - 1] != sequence[b - y - 1]


def test_runs_equal_a_walk_for_each_period():
    pick = random.Random(2)
    for _ in range(150):
        texts = [odd_sequence(pick) for _ in range(pick.randint(1, 5))]
        for words, (runs, rest) in zip(texts, runs_and_rest([" ".join(t).encode() for t in texts])):
            wanted = slow_runs(words)
            assert [tuple(run) for run in runs.tolist()] == wanted
            gone = {i for start, length, q in wanted for i in range(start + q, start + length)}
            assert rest.decode() == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_report_on_odd_rows(spark):
    long = "one two three " * 40000
    texts = [None, "", " \n", "so so so so so so", "a\tb c d", long, "ab cd " * 5 + "ef ef ef ef ef ef ef ef ef ef", "so so so so so so"]
    rows = [(k if k != 4 else None, t, "a", "b") for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], SCHEMA)
    found = run_report(docs).collect()
    assert len(found) == len(rows) + 1 and run_report(docs.limit(0)).count() == 0
    by_id = {r.doc_id: r for r in found}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for k in (0, 1, 2):
        assert by_id[k][1:] == (0, None, None, None, None, digest(""), digest(""))
    assert by_id[3][1:] == (1, 0, 6, 1, 6000, digest("0,6,1\n"), digest("so")) and by_id[7][1:] == by_id[3][1:]
    assert by_id[None].collapsed_sha256 == digest("a b c d")
    assert by_id[5][1:6] == (1, 0, 120000, 3, 40000000) and by_id[5].collapsed_sha256 == digest("one two three")
    # Both runs have ten words; the first one counts.
    assert by_id[6][1:] == (2, 0, 10, 2, 5000, digest("0,10,2\n10,10,1\n"), digest("ab cd ef"))
