"""Toxicity by compression: a window of words that a dictionary of toxic text shortens.

Two zstandard dictionaries are made, one from windows of ordinary text, one from words and word
beginnings that are much more frequent in toxic text, whether or not ordinary text has them too. Every window of a text is compressed with the ordinary
dictionary alone and with the toxic one added. A logistic curve, fitted to labelled texts
that no dictionary has seen, turns the greatest saving, the total of savings from
``SAVED_FROM`` bytes and the text's length into a probability.
"""

from __future__ import annotations

import functools
import random
import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.arrow import text_pieces
from claimlens.storage import stored
from claimlens.llm.training import calibration, held_out, labelled_sample, sigmoid
from claimlens.tables import read_table

WORDS = 12
# Windows taken from an ordinary text for its dictionary, spread evenly over it.
TRAINING_WINDOWS = 64
ORDINARY_BYTES = 8192
TOXIC_BYTES = 2048
# Characters of a word's beginnings, which stand for all its inflections and compounds.
STEMS = range(4, 9)
# A word or beginning enters the toxic dictionary if it is so many times more frequent in toxic text than in
# ordinary text, and if its log-likelihood ratio shows that this is no chance (one in 100,000 would pass by chance).
TIMES = 4
EVIDENCE = 20
SAVED_FROM = 3
TOXIC_FROM = 0.5


def windows(text: bytes) -> list[bytes]:
    """The lower-case text in consecutive windows of WORDS words, each between spaces."""
    words = text.lower().split()
    return [b" %b " % b" ".join(words[k : k + WORDS]) for k in range(0, len(words), WORDS)]


def dictionary(samples: list[bytes], size: int) -> bytes:
    """Dictionary content trained on samples; too few to train on serve as they are."""
    try:
        return zstandard.train_dictionary(size, samples, k=32, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


@functools.lru_cache(maxsize=4)
def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """A compressor for short windows that looks for matches of four bytes or more in ``content``."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=15,
        hash_log=15,
        chain_log=15,
        search_log=3,
        min_match=4,
        target_length=32,
        strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=parameters)


@dataclass(frozen=True)
class Detector:
    """Contents of the two dictionaries, and the curve from savings to probability."""

    ordinary: bytes
    toxic: bytes
    curve: tuple[float, ...] = ()

    def savings(self, parts: list[bytes]) -> tuple[float, float, float]:
        """Greatest saving, root of the total of high savings, logarithm of the number of windows."""
        without, with_toxic = compressor(self.ordinary), compressor(self.ordinary + self.toxic)
        saved = [len(without.compress(w)) - len(with_toxic.compress(w)) for w in parts]
        return max(saved, default=0), sum(s for s in saved if s >= SAVED_FROM) ** 0.5, np.log1p(len(saved))

    def probability(self, texts: list[bytes]) -> np.ndarray:
        found = np.array([(*self.savings(windows(t)), 1) for t in texts]).reshape(-1, 4)
        return sigmoid(found @ np.array(self.curve))


def telling_pieces(sample: DataFrame) -> list[bytes]:
    """Words (between spaces) and beginnings of words (after one) that tell toxic texts from ordinary ones, the most telling first.

    Frequencies count a word once for each pair of neighbours, so copies of a text add nothing.
    """
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = sample.select((F.col("label") > 0.5).alias("toxic"), F.filter(F.split(lower, r"\s+"), lambda w: w != "").alias("words"))
    shifted = F.concat(F.array(F.lit("")), "words").alias("before"), F.col("words").alias("word"), F.expr("slice(words, 2, size(words))").alias("after")
    placed = words.where(F.size("words") > 0).select("toxic", F.inline(F.arrays_zip(*shifted))).where("word is not null")
    seen = placed.select("toxic", "word", F.xxhash64("before", "after").alias("around")).distinct()
    count = lambda toxic: F.sum(F.when(F.col("toxic") == toxic, 1.0).otherwise(0.0))
    counted = stored(seen.groupBy("word").agg(count(True).alias("a"), count(False).alias("b")), "toxic_words")
    in_toxic, in_ordinary = (x or 0.0 for x in counted.agg(F.sum("a"), F.sum("b")).first())
    stems = (F.when(F.length("word") >= k, F.concat(F.lit(" "), F.substring("word", 1, k))) for k in STEMS)
    pieces = F.array_compact(F.array(F.concat(F.lit(" "), "word", F.lit(" ")), *stems))
    summed = counted.select(F.explode(pieces).alias("piece"), "a", "b").groupBy("piece").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    share = in_toxic / max(in_toxic + in_ordinary, 1)
    part = lambda n, p: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (p * (F.col("a") + F.col("b"))))).otherwise(0.0)
    evidence = F.round(2 * (part("a", share) + part("b", 1 - share)), 6)
    telling = summed.where((F.col("a") * in_ordinary > TIMES * F.col("b") * in_toxic) & (evidence > EVIDENCE))
    found: list[str] = []
    for r in telling.orderBy(evidence.desc(), F.length("piece").desc(), "piece").limit(TOXIC_BYTES).collect():
        if not any(r.piece.startswith(x.rstrip()) or x.startswith(r.piece.rstrip()) for x in found):
            found.append(r.piece)
    return [x.encode() for x in found]


def train(sample: DataFrame) -> Detector:
    """A detector from labelled texts: about four fifths for the dictionaries, the rest for the curve.

    The curve is fitted to the savings over all windows of a text, as it is applied.
    """
    sample = stored(sample.withColumn("rest", F.crc32(F.coalesce("text", F.lit(""))) % 5 == 4), "labelled_texts")
    fit, rest = sample.where("not rest"), sample.where("rest")
    pieces = telling_pieces(fit)
    telling = re.compile(b"|".join(map(re.escape, pieces)) or b"(?!)")
    ordinary = [w for parts, _ in training_windows(fit.where("label < 0.5")) for w in parts if not telling.search(w)]
    random.Random(7).shuffle(ordinary)
    own = Detector(dictionary(ordinary[:50_000], ORDINARY_BYTES), b"".join(reversed(pieces))[-TOXIC_BYTES:])

    @F.arrow_udf("array<double>")
    def savings(texts: pa.Array) -> pa.Array:
        return pa.array([[float(x) for x in own.savings(windows(t))] for piece in text_pieces(texts) for t in piece], pa.list_(pa.float64()))

    found = rest.select(savings("text").alias("savings"), "label").collect()
    scores = np.array([r.savings for r in found]).reshape(-1, 3)
    return Detector(own.ordinary, own.toxic, tuple(calibration(scores, np.array([r.label for r in found]))))


def training_windows(sample: DataFrame) -> list[tuple[list[bytes], float]]:
    """At most TRAINING_WINDOWS windows and the label of each sampled text."""

    @F.arrow_udf("array<binary>")
    def spread(texts: pa.Array) -> pa.Array:
        found = [windows(t) for piece in text_pieces(texts) for t in piece]
        return pa.array([w[:: -(-len(w) // TRAINING_WINDOWS) or 1] for w in found], pa.list_(pa.binary()))

    return [([bytes(w) for w in r.parts], r.label) for r in sample.select(spread("text").alias("parts"), "label").collect()]


def toxicity_score(text: Column, detector: Detector) -> Column:
    """Probability that a text is toxic; null reads as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(detector.probability(piece) for piece in text_pieces(texts))]))

    return score(text)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score and predicted class of every document, learnt from labels outside the held-out fifth."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    detector = train(labelled_sample(docs, labels.where(~held_out(F.col("doc_id"))), "toxic"))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), detector).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
