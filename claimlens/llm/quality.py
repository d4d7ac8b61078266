"""Quality rules: fixed counts per text, then a calibrated linear classifier.

The classifier is a logistic regression on the shares of hashed words and character
n-grams, trained on labelled documents. A linear score needs no feature rows: each word and
n-gram adds its bucket's weight, so a text is scored in one pass over its characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.arrow import text_pieces
from claimlens.llm.features import SYMBOLS, Texts, repeated_words, shares
from claimlens.llm.training import Adam, Rows, Sparse, calibration, labelled_sample, sigmoid, sparse_rows
from claimlens.tables import read_table

BITS = 14
CHARACTERS = 3
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Least probability of good quality at which a document is kept.
KEEP_FROM = 0.3


def features(texts: list[bytes]) -> Sparse:
    """Shares of hashed words, then of hashed character n-grams."""
    own, width = Texts(texts), 1 << BITS
    words = shares(own.word_buckets(BITS), own.word_text, len(texts), width)
    row, column, value = shares(*own.character_buckets(CHARACTERS, BITS), len(texts), width)
    joined = [np.concatenate(x) for x in zip(words, (row, column + width, value))]
    order = np.argsort(joined[0], kind="stable")
    return joined[0][order], joined[1][order], joined[2][order]


@dataclass
class Linear:
    """Bucket weights, and the slope and offset that turn their sum into a probability."""

    weights: np.ndarray
    curve: np.ndarray

    def probability(self, own: Texts) -> np.ndarray:
        width, n = 1 << BITS, len(own.texts)
        total = np.bincount(own.word_text, self.weights[own.word_buckets(BITS)], n) / np.maximum(own.n_words, 1)
        buckets, owner = own.character_buckets(CHARACTERS, BITS)
        total += np.bincount(owner, self.weights[width + buckets], n) / np.maximum(np.bincount(owner, minlength=n), 1)
        return sigmoid(total * self.curve[0] + self.curve[1])


def train(rows: Rows, steps: int = 120) -> Linear:
    """A logistic regression on four fifths of the rows, calibrated on the last fifth.

    Each feature counts relative to its usual size, and both classes weigh the same.
    """
    width, n = 2 << BITS, len(rows.label)
    usual = np.sqrt(np.bincount(rows.column, rows.value**2, width) / max(n, 1)) + 1e-4
    value = rows.value / usual[rows.column]
    fit = np.arange(n) % 5 != 4
    good = max(rows.label[fit].mean(), 1e-3) if fit.any() else 0.5
    weight = fit * np.where(rows.label > 0.5, 0.5 / good, 0.5 / max(1 - good, 1e-3)) / max(fit.sum(), 1)
    w, offset = np.zeros(width), np.zeros(1)
    adam = Adam([w, offset], 0.02)
    for _ in range(steps):
        error = weight * (sigmoid(np.bincount(rows.row, w[rows.column] * value, n) + offset) - rows.label)
        adam.update([np.bincount(rows.column, error[rows.row] * value, width) + 1e-4 * w, error.sum(keepdims=True)])
    scores = np.bincount(rows.row, w[rows.column] * value, n)
    return Linear(w / usual, calibration(scores[~fit, None], rows.label[~fit]))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(text: Column, model: Linear) -> Column:
    """The counts of each text and its probability of good quality; null reads as empty."""

    @F.arrow_udf("struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ", quality: double>")
    def measure(texts: pa.Array) -> pa.Array:
        found = [np.zeros((6, 0))]
        for piece in text_pieces(texts):
            own = Texts(piece)
            lines = np.fromiter(map(repeated_lines, piece), np.int64, len(piece))
            counts = [own.n_words, own.count(own.solid), own.count(np.isin(own.points, SYMBOLS)), lines, repeated_words(own)]
            found.append(np.array([*counts, model.probability(own)]))
        columns = np.concatenate(found, 1)
        arrays = [pa.array(c.astype(np.int64)) for c in columns[:5]] + [pa.array(columns[5])]
        return pa.StructArray.from_arrays(arrays, [*COUNTS, "quality"])

    return measure(text)


def quality_model(docs: DataFrame, labels: DataFrame) -> Linear:
    """A classifier from at most ``SAMPLE_ROWS`` labelled documents."""
    return train(sparse_rows(labelled_sample(docs, labels, "quality"), features))


def judged(docs: DataFrame, model: Linear) -> DataFrame:
    """``doc`` (each row as a struct) with its counts, ``quality``, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than MIN_WORDS words or more than
    MAX_REPEATED_PERCENT per cent of them in repeated windows; null and empty texts fail.
    Others are kept from a probability of KEEP_FROM.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    found = rows.withColumn("found", measured(F.col("doc.text"), model)).select("doc", "found.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= KEEP_FROM))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, root, "documents")
    model = quality_model(docs, read_table(spark, root, "labels"))
    return judged(docs.select("doc_id", "text"), model).select("doc.doc_id", *COUNTS, "base_failed", "kept", "quality")
