"""The backoff model against a plain one, whose distributions are checked against a sum of 1."""

import functools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimlens.llm import katz

SCHEMA = "doc_id long, text string, held_out boolean, n long, token string"
END = None


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(6)
    words = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join(pick.choices(words, range(60, 0, -1), k=pick.randrange(40))), k % 5 == 1) for k in range(150)]
    rows += [(500, None, False), (501, "", True), (502, "Never SEEN w1\x0bw2 ż", True), (503, "w1 W2 w1 w2", False), (503, "w1 W2 w1 w2", False)]
    rows += [(None, "w3 w4", None), (504, "only here", False)]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(9)


def tokens(text):
    return [*(text or "").lower().encode().split(), END]


def remaining(counts):
    """Good-Turing estimates by their definition, with half a count off where they fail."""
    kinds = Counter(counts.values())
    beyond = 6 * kinds[6] / max(kinds[1], 1)
    left = {}
    for key, r in counts.items():
        factor = ((r + 1) * kinds[r + 1] / (r * kinds[r]) - beyond) / (1 - beyond) if beyond < 1 else 0
        left[key] = r if r > 5 else r * factor if 0 < factor < 1 else r - 0.5
    return left


def sequences(own, length):
    """Each token with the ``length`` - 1 before it, a text's first ones after ends."""
    padded = [END] * (length - 1) + own
    return [tuple(padded[k : k + length]) for k in range(len(own))]


def plain_model(texts, order):
    """``p(context, token)`` by the textbook, for a corpus that discounts leave room in."""
    counts = [Counter(s for text in texts for s in sequences(tokens(text), k)) for k in range(1, order + 1)]
    kept = [remaining(c) for c in counts]
    single = Counter({t: n for (t,), n in counts[0].items()})
    unknown = 1 - sum(kept[0].values()) / single.total()
    after = {}
    for c in counts[1:]:
        for *context, token in c:
            after.setdefault(tuple(context), []).append(token)

    @functools.cache
    def weights(context):
        own = [(*context, t) for t in after[context]]
        total, left = (sum(x[len(context)][s] for s in own) for x in (counts, kept))
        room = total + (total - left < 1e-9)
        return room, (1 - left / room) / (1 - sum(p(context[1:], t) for t in after[context]))

    def p(context, token):
        if not context:
            return kept[0][token,] / single.total() if token in single else unknown
        if context not in after:
            return p(context[1:], token)
        room, backoff = weights(context)
        left = kept[len(context)].get((*context, token))
        return backoff * p(context[1:], token) if left is None else left / room

    for context in [*list(after)[:200], (b"new",)]:
        assert sum(p(context, t) for t in [*single, b"new"]) == pytest.approx(1)
    return single, p


@pytest.mark.parametrize("order, settings", [(2, {}), (1, {}), (3, {"block_tokens": 1, "fan_bits": 1})])
def test_against_a_plain_model(docs, order, settings):
    rows = docs.collect()
    single, p = plain_model([r.text for r in rows if not r.held_out], order)
    scored = katz.language_scores(docs, order, **settings).collect()
    assert sorted(str(r.doc_id) for r in scored) == sorted(str(r.doc_id) for r in rows)
    found = {r.doc_id: r for r in scored}
    for r in rows:
        own, stream = found[r.doc_id], tokens(r.text)
        assert (own.n_tokens, own.n_known, own.train_tokens) == (len(stream), sum(t in single for t in stream), single.total())
        base = sum(math.log10((single[t] + 0.5) / (single.total() + 0.5 * (len(single) + 1))) for t in stream)
        assert own.base_score == pytest.approx(base)
        assert own.score == pytest.approx(sum(math.log10(p(s[:-1], s[-1])) for s in sequences(stream, order)))


def test_without_training_texts(docs):
    assert katz.language_scores(docs.limit(0)).count() == 0
    scores = katz.language_scores(docs.withColumn("held_out", F.lit(True))).collect()
    assert {r.score for r in scores} == {0.0} and {r.n_known for r in scores} == {0}
