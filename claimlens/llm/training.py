"""Small models trained on the driver from a bounded sample of labelled documents.

Executors turn the sampled texts into sparse features, so the driver holds at most
``rows`` feature rows of bounded width, never the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.arrow import list_array, text_pieces

SAMPLE_ROWS = 4000

Sparse = tuple[np.ndarray, np.ndarray, np.ndarray]


def held_out(doc_id: Column, remainder: int = 0) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves ``remainder`` when divided by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == remainder, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, picked by the hash of their id."""
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("label"))
    picked = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(picked), "doc_id").select("text", "label").limit(rows)


@dataclass
class Rows:
    """Sparse rows: ``row``, ``column`` and ``value`` of each entry, ordered by row, and a label per row."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    label: np.ndarray


def sparse_rows(sample: DataFrame, features: Callable[[list[bytes]], Sparse]) -> Rows:
    """The sample's features, computed by the executors."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_pieces(batch["text"]):
                row, column, value = features(texts)
                counts = np.bincount(row, minlength=len(texts))
                arrays = [batch["label"].slice(at, len(texts)), list_array(column, counts, pa.int32()), list_array(value, counts, pa.float32())]
                yield pa.RecordBatch.from_arrays(arrays, ["label", "columns", "values"])
                at += len(texts)

    found = sample.mapInArrow(extract, "label double, columns array<int>, values array<float>").toArrow().combine_chunks()
    counts = np.array([len(x) for x in found["columns"]], np.int64)
    flat = lambda name, kind: np.concatenate([np.zeros(0, kind), *(c.flatten().to_numpy() for c in found[name].chunks)])
    return Rows(np.repeat(np.arange(len(counts)), counts), flat("columns", np.int32), flat("values", np.float32), found["label"].to_numpy())


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adaptive moment steps for a few arrays of parameters, changed in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float) -> None:
        self.parameters, self.rate, self.step = parameters, rate, 0
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for p, g, (m, v) in zip(self.parameters, gradients, self.moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.99**self.step)) + 1e-8)


def calibration(scores: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights and offset with which a logistic curve turns scores into probabilities.

    ``scores`` has a column per score. Newton's steps with a little shrinkage keep the
    result finite for separable, tiny or one-sided samples; without labels it is 0, so that
    every probability is a half.
    """
    x = np.column_stack([scores, np.ones(len(scores))])
    w = np.zeros(x.shape[1])
    for _ in range(steps if len(x) else 0):
        p = sigmoid(x @ w)
        # Labels are drawn half a row towards the middle.
        target = np.where(labels > 0.5, 1 - 0.5 / (len(x) + 1), 0.5 / (len(x) + 1))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(len(w)), x.T @ (target - p) - 1e-3 * w)
    return w
