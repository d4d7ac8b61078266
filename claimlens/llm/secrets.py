"""Credentials in texts: found through a trigram index, verified by regular expression.

Every rule's expression is turned into a Boolean trigram query. The index's postings name
the documents that satisfy it, and only those are scanned; a rule without mandatory
trigrams scans every text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.trigrams import candidates, may_match, postings, trigram_query
from claimlens.storage import stored
from claimlens.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the pattern's matches whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


# A private key from its first line to its last. Up to an END line anything may stand but a full stop
# or a hyphen, which keys lack and prose has; without one, the key ends with its base64 lines, the last
# of which may be short. Blanks, quotes, marks and written-out line breaks may surround each line.
# Possessive repeats keep long keys off the stack.
KEY_LABEL = r"[A-Z ]{0,40}PRIVATE KEY-----"
KEY_BREAK = r"""(?:\\[nr]|[\s\xa0"'<>#*|,+\\])"""
PRIVATE_KEY = (
    rf"-----BEGIN {KEY_LABEL}(?:{KEY_BREAK}*+(?:Proc-Type|DEK-Info): ?[A-Za-z0-9,-]++)*+"
    rf"(?:[\s!-,/-~\xa0]*+-----END {KEY_LABEL}"
    rf"|(?:{KEY_BREAK}++[A-Za-z0-9+/=]{{20,}}+)*+(?:{KEY_BREAK}++[A-Za-z0-9+/=]++(?![^\n\r\\\"']))?+)"
)

RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 1),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
# The kinds that every scan reports, in the order in which spans that start together stand.
BASE_KINDS = ("assign", "access", "hex")


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """All matches of a rule, leftmost and non-overlapping, as structs ordered like their positions.

    The texts between the matches and the matches themselves alternate, so their lengths add
    up to the positions, in code points from 0 with the end exclusive.
    """
    pattern = F.lit(rule.pattern)
    pairs = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.coalesce(F.length(pair["value"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    found = F.aggregate(pairs, first, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Columns ``doc`` (each row of ``docs`` as a struct) and ``spans``, its secrets by position.

    Kinds that start together stand in the order of ``rules``. A null or empty text has no
    spans; rows that share a ``doc_id``, null included, share their candidate rules.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted(set().union(*(t for sets in queries.values() for t in sets)))
    index = postings(docs, trigrams)
    found = stored(candidates(index, {k: q for k, q in queries.items() if q}), "secret_candidates")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    scanned = rows.join(found, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")), "left")
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    spans = [F.when(may_match(F.col("rules"), r.kind, queries[r.kind]), rule_spans(text, r, k)) for k, r in enumerate(rules)]
    return scanned.select("doc", F.array_sort(F.flatten(F.array_compact(F.array(*spans)))).alias("spans"))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping ones by a single mark.

    Every row and column stays, and ``n_chars``, where present, follows the new text.
    """

    def step(state: Column, span: Column) -> Column:
        gap = F.concat(F.substring(F.col("doc.text"), state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        text = F.when(span["start"] < state["at"], state["text"]).otherwise(F.concat(state["text"], gap))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), text.alias("text"))

    rest = lambda state: F.concat(state["text"], F.substring(F.col("doc.text"), state["at"] + 1, F.length("doc.text")))
    redacted = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, rest)
    found = F.size("spans") > 0
    new = {"text": F.when(found, redacted).otherwise(F.col("doc.text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(found, F.length(redacted).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("doc.n_chars"))
    return find_secrets(docs, rules).select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text")).select("doc.doc_id", "spans")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
