"""Quality classifier: a factorisation machine on hashed words, structure and metadata.

Every feature has a weight and a short vector, and each pair of features interacts by the
product of its vectors. With x the features and v one component of the vectors, the sum over
all pairs is half of (sum of v x) squared minus the sum of (v x) squared, so that scoring
takes time linear in a text's features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.arrow import text_pieces
from claimlens.llm.features import MIX, SYMBOLS, Texts, repeated_words, shares
from claimlens.llm.training import Adam, Rows, Sparse, calibration, held_out, labelled_sample, sigmoid, sparse_rows
from claimlens.tables import read_table

BITS = 13
RANK = 4
# Probability from which a document counts as good.
GOOD_FROM = 0.3


def structure(own: Texts) -> np.ndarray:
    """Statistics of each text, one column each, between 0 and about 1.

    They are a constant, the shares of symbols, digits, capitals, exclamation marks, line
    feeds and letters outside ASCII, mean word length, shares of distinct and of repeated words, and the
    logarithm of the number of characters, the one metadatum taken.
    """
    p, n = own.points, np.maximum(own.n_words, 1)
    marked = [np.isin(p, SYMBOLS), (p >= 48) & (p < 58), (p >= 65) & (p < 91), p == 33, p == 10, p > 127]
    solid = own.count(own.solid)
    keys = np.unique(own.hashes + own.word_text.astype(np.uint64) * MIX, return_index=True)[1]
    distinct = np.bincount(own.word_text[keys], minlength=len(own.texts))
    return np.column_stack(
        [np.ones(len(own.texts)), *(own.count(m) / own.sizes for m in marked), np.minimum(solid / n / 20, 2), distinct / n, repeated_words(own) / n, np.log1p(own.sizes) / 12]
    )


WIDTH = (1 << BITS) + 11


def features(texts: list[bytes]) -> Sparse:
    """Shares of hashed words, then the structure statistics."""
    own = Texts(texts)
    row, column, value = shares(own.word_buckets(BITS), own.word_text, len(texts), 1 << BITS)
    dense = structure(own)
    at, kind = np.nonzero(dense)
    rows = np.concatenate([row, at])
    order = np.argsort(rows, kind="stable")
    return rows[order], np.concatenate([column, kind + (1 << BITS)])[order], np.concatenate([value, dense[at, kind]])[order]


@dataclass
class Machine:
    """Weights and vectors of all features, each feature's usual size, and the probability curve."""

    weights: np.ndarray
    vectors: np.ndarray
    usual: np.ndarray
    curve: np.ndarray

    def score(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Each row's score, and the sums of v x that its pairs are computed from."""
        x = value / self.usual[column]
        score, sums = np.bincount(row, self.weights[column] * x, n), np.empty((RANK, n))
        for k in range(RANK):
            vx = self.vectors[k, column] * x
            sums[k] = np.bincount(row, vx, n)
            score = score + 0.5 * (sums[k] ** 2 - np.bincount(row, vx**2, n))
        return score, sums

    def probability(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.score(*features(texts), len(texts))[0] * self.curve[0] + self.curve[1])


def train(rows: Rows, steps: int = 150) -> Machine:
    """A machine fitted to four fifths of the rows and calibrated on the last fifth."""
    n = len(rows.label)
    # Rare words count little beside common ones and the statistics.
    usual = (np.sqrt(np.bincount(rows.column, rows.value**2, WIDTH) / max(n, 1)) + 5e-2) * 2
    start = np.random.default_rng(7).normal(0, 0.02, (RANK, WIDTH))
    machine = Machine(np.zeros(WIDTH), start, usual, np.array([1.0, 0.0]))
    x, fit = rows.value / usual[rows.column], np.arange(n) % 5 != 4
    adam = Adam([machine.weights, machine.vectors], 0.03)
    for _ in range(steps):
        score, sums = machine.score(rows.row, rows.column, rows.value, n)
        error = (fit * (sigmoid(score) - rows.label) / max(fit.sum(), 1))[rows.row] * x
        change = [np.bincount(rows.column, error * (sums[k][rows.row] - machine.vectors[k, rows.column] * x), WIDTH) for k in range(RANK)]
        adam.update([np.bincount(rows.column, error, WIDTH) + 1e-5 * machine.weights, np.array(change) + 1e-4 * machine.vectors])
    scores = machine.score(rows.row, rows.column, rows.value, n)[0]
    machine.curve = calibration(scores[~fit, None], rows.label[~fit])
    return machine


def quality_score(text: Column, machine: Machine) -> Column:
    """Probability that a text is of good quality; null reads as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(machine.probability(piece) for piece in text_pieces(texts))]))

    return score(text)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score and predicted class of every document, learnt from labels outside the held-out fifth."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    machine = train(sparse_rows(labelled_sample(docs, labels.where(~held_out(F.col("doc_id"))), "quality"), features))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), machine).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
