"""Boolean trigram queries of regular expressions, and an inverted index to answer them."""

from __future__ import annotations

import itertools
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings that one stretch of a pattern may stand for before it counts as open.
STRINGS = 64

Runs = list[set[str] | None]


def _repeat(low: int, high: int, item: Runs) -> Runs:
    if len(item) == 1 and item[0] is not None and high <= 3:
        return [set().union(*({"".join(x) for x in itertools.product(item[0], repeat=n)} for n in range(low, high + 1)))]
    return [*item * min(low, 3), None]


def _runs(nodes) -> Runs:
    """The pattern as a sequence of finite sets of lower-case strings, None for anything else."""
    out: Runs = []
    for kind, value in nodes:
        if kind is op.LITERAL:
            out.append({chr(value).lower()})
        elif kind is op.SUBPATTERN:
            out += _runs(value[-1])
        elif kind is op.BRANCH:
            ways = [_joined(_runs(way)) for way in value[1]]
            out.append(set().union(*(w[0] for w in ways)) if all(len(w) == 1 and w[0] is not None for w in ways) else None)
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            out += _repeat(value[0], value[1], _joined(_runs(value[2])))
        elif kind is not op.AT:
            out.append(None)
    return out


def _joined(runs: Runs) -> Runs:
    """Neighbouring sets multiplied out to the strings they spell together."""
    out: Runs = [{""}]
    for run in runs:
        if run is None or out[-1] is None or len(out[-1]) * len(run) > STRINGS:
            out.append(run)
        else:
            out[-1] = {a + b for a, b in itertools.product(out[-1], run)}
    return out if len(out) == 1 else [r for r in out if r != {""}]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, all of one of which any match of ``pattern`` contains.

    Empty if the pattern has no mandatory trigrams, so that every text must be scanned.
    """
    closed = [r for r in _joined(_runs(parser.parse(pattern))) if r and min(map(len, r)) >= 3]
    strings = max(closed, key=lambda r: (min(map(len, r)), -len(r)), default=set())
    return sorted({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}, key=sorted)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: one row ``trigram``, ``doc_id`` for each trigram a document contains."""
    wanted = F.array(*map(F.lit, trigrams)).cast("array<string>")
    # The outer function names the lower-case text, which would otherwise be made anew for each trigram.
    found = F.transform(F.array(F.lower("text")), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))
    return docs.select("doc_id", F.explode(found[0]).alias("trigram")).distinct()


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Per document the names of the ``queries`` that its trigrams satisfy, in ``rules``.

    Postings are intersected by counting, for each document and set of trigrams, how many of
    the set have it.
    """
    wanted = [(name, k, t, len(all_of)) for name, sets in queries.items() for k, all_of in enumerate(sets) for t in sorted(all_of)]
    sets = index.sparkSession.createDataFrame(wanted, "rule string, nth int, trigram string, needed int")
    met = index.join(F.broadcast(sets), "trigram").groupBy("doc_id", "rule", "nth", "needed").count().where("count = needed")
    return met.groupBy("doc_id").agg(F.collect_set("rule").alias("rules"))


def may_match(rules: Column, name: str, query: list[frozenset[str]]) -> Column:
    """Whether a document with candidate ``rules`` has to be scanned for the rule ``name``."""
    return F.coalesce(F.array_contains(rules, name), F.lit(False)) if query else F.lit(True)
