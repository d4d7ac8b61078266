"""Periodic runs of words: text that repeats the same few words over and over.

A run is a stretch of consecutive words whose smallest period goes into it at least
``REPEATS`` times, and that neither neighbour extends. Words a period apart are equal all
along it, so three neighbouring multiples of the period fall where they are equal. These
places of the grid 0, q, 2q, ... are tried for every period q, which takes n/q of them, and a
grammar of the text (:mod:`claimlens.llm.grammar`) tells exactly how far each one extends.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.arrow import text_pieces
from claimlens.llm.grammar import common_extension, recompress

REPEATS = 4
MIN_WORDS = 6

FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _candidates(words: np.ndarray, periods: range) -> tuple[np.ndarray, np.ndarray]:
    """Places of each period's grid that equal the next ``REPEATS - 1`` places, and their periods."""
    places, found = [], []
    for q in periods:
        grid = words[::q]
        same = grid[1:] == grid[:-1]
        for _ in range(REPEATS - 2):
            same = same[1:] & same[:-1] if len(same) else same
        hits = np.flatnonzero(same)
        if len(hits):
            places.append(hits * q)
            found.append(np.full(len(hits), q))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *places]), np.concatenate([none, *found])


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs in ``words``, ordered by start, then period.

    ``words`` holds numbers from 0 on, begins and ends with a number found nowhere else, and no
    run is longer than ``longest``. A run that has been found covers its words, and multiples of
    its period aren't tried there again: they would only extend to the same ends.
    """
    levels, runs = None, [np.zeros((3, 0), np.int64)]
    reach, period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    low = 1
    while low * REPEATS <= longest:
        at, q = _candidates(words, range(low, min(2 * low, longest // REPEATS + 1)))
        low *= 2
        fresh = (at + (REPEATS - 1) * q >= reach[at]) | (q % period[at] != 0)
        at, q = at[fresh], q[fresh]
        if not len(at):
            continue
        levels = levels or recompress(words)
        start = at - common_extension(levels, at, at + q, back=True)
        end = at + q + common_extension(levels, at, at + q)
        long = end - start >= np.maximum(REPEATS * q, MIN_WORDS)
        # Several places of one grid lie on the same run, which its start and period name.
        once = np.unique(start[long] * len(words) + q[long], return_index=True)[1]
        new = np.stack([start[long][once], end[long][once], q[long][once]])
        runs.append(new)
        for s, e, p in new.T:
            reach[s:e], period[s:e] = e, p
    start, end, q = np.concatenate(runs, axis=1)
    order = np.lexsort((q, end, start))
    start, end, q = start[order], end[order], q[order]
    # A multiple of the smallest period gives the same stretch again.
    least = np.ones(len(q), bool)
    least[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, q = start[least], end[least], q[least]
    order = np.lexsort((q, start))
    return start[order], end[order], q[order]


def runs_and_rest(texts: list[bytes]) -> list[tuple[np.ndarray, bytes]]:
    """For each text its runs (start, length, period) and what is left when each run keeps one period."""
    split = [text.split() for text in texts]
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    counts = np.array([len(words) for words in split])
    # All texts form one sequence, each after a number of its own.
    begins = np.cumsum(counts + 1) - counts
    sequence = np.empty(int(counts.sum()) + len(split) + 1, np.int64)
    for at, words in zip(begins, split):
        sequence[at : at + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    sequence[np.append(begins - 1, len(sequence) - 1)] = len(numbers) + np.arange(len(split) + 1)
    start, end, period = find_runs(sequence, int(counts.max(initial=0)))
    # Words covered by more run remains that begin than that have ended are dropped.
    edges = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, end, -1)
    kept = np.cumsum(edges)[:-1] == 0
    bounds = np.searchsorted(start, np.append(begins, len(sequence)))
    found = []
    for k, (at, words) in enumerate(zip(begins, split)):
        mine = slice(bounds[k], bounds[k + 1])
        if mine.start < mine.stop:
            words = [words[i] for i in np.flatnonzero(kept[at : at + len(words)])]
        found.append((np.stack([start[mine] - at, (end - start)[mine], period[mine]], axis=1), b" ".join(words)))
    return found


def periodic_runs(text: Column) -> Column:
    """``runs`` of a text, ordered by start, then period, and ``collapsed``, its words without repeats.

    Words are what ASCII white space separates, numbered from 0. In ``collapsed`` each run keeps
    its first period, and single spaces join the words. A null text reads as an empty one.
    """

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        runs, rest = [], []
        for piece in text_pieces(texts):
            for found, collapsed in runs_and_rest(piece):
                runs.append(found)
                rest.append(collapsed)
        flat = np.concatenate([np.zeros((0, 3), np.int64), *runs])
        fields = pa.StructArray.from_arrays([pa.array(x) for x in flat.T], ["start", "length", "period"])
        ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), fields)
        return pa.StructArray.from_arrays([lists, pa.array(rest, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return find(text)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and digests of all runs and of the collapsed text, per row of ``docs``.

    Of equally long runs the one that starts first counts, then the one of the shorter period;
    without a run these columns are null. Repeated rows and rows without ``doc_id`` each give a
    row, an empty table gives none, and other columns are ignored.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    best = F.array_max(ranked).alias("best")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, start, period = (F.col(f"best.{c}") for c in ("length", "start", "period"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best,
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        (-start).alias("start"),
        length.alias("length"),
        (-period).alias("period"),
        F.floor(1000 * length / -period).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
