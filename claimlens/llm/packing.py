"""Best-fit-decreasing packing of tokenised documents into sequences of fixed capacity.

Best fit decreasing takes pieces from the longest to the shortest and puts each into the
open sequence with the least room that still holds it. Pieces of one length are
interchangeable, so the plan needs only how many there are of each: a segment tree over the
remaining capacities finds the tightest open sequences in logarithmic time, and takes as
many pieces at once as there are equally full sequences. The plan's size depends on the
capacity alone. Spark counts the lengths, numbers the pieces of each length, and looks each
piece's place up in the plan.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.arrow import text_slices
from claimlens.llm.bpe import PairMerger
from claimlens.llm.encoding import byte_letters, tokenizer_file
from claimlens.storage import stored
from claimlens.tables import read_table

CAPACITY = 2048
# Length and number of a piece share one 64-bit integer, the number in this many bits.
NUMBER_BITS = 47
# Distinct words whose ids a worker remembers before it starts afresh, and bytes of text encoded at a time.
REMEMBERED = 800_000
ENCODED_BYTES = 1 << 23
# Words of letters whose case and normal form involve no other letter, with a closing mark or without.
MARKS = [".", ","]
LATIN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"


def gathered(ids: np.ndarray, counts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of ``words`` in a row, and how many each has, from all known words' ids in a row."""
    own = counts[words]
    ends = np.cumsum(own)
    shift = (np.cumsum(counts) - counts)[words] - (ends - own)
    return ids[np.repeat(shift, own) + np.arange(own.sum())], own


class WordEncoder:
    """Token ids of texts whose tokenizer drops white space, remembered by word.

    White space separates tokens, so a text's ids are those of its words in a row. Arrow splits
    the texts and numbers their distinct words, so only words not met before cost more than a
    look-up. Words of Latin letters with at most one closing mark are merged in batches, any
    other word goes through the tokenizers library.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.merger = PairMerger.from_file(path)
        letters = byte_letters()
        self.inner = np.array([self.merger.vocab[c] for c in letters])
        self.last = np.array([self.merger.vocab[c + "</w>"] for c in letters])
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _library(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.whole.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(itertools.chain.from_iterable(found), np.int64), np.fromiter(map(len, found), np.int64)

    def _merged(self, bases: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(b"".join(bases.cast(pa.large_binary()).to_pylist()), np.uint8)
        lengths = pc.binary_length(bases).to_numpy().astype(np.int64)
        symbols, last = self.inner[raw], np.cumsum(lengths) - 1
        symbols[last] = self.last[raw[last]]
        return self.merger.merge(symbols, lengths)

    def _learn(self, words: pa.Array) -> None:
        latin = pc.match_substring_regex(words, LATIN)
        # Lower-casing only letters: a special token's look-alike must not become that token.
        bases = pc.utf8_lower(pc.utf8_rtrim(words.filter(latin), "".join(MARKS))).dictionary_encode()
        others = words.filter(pc.invert(latin)).to_pylist()
        ids, counts = zip(self._merged(bases.dictionary), self._library(["", *MARKS, *others]))
        # Every word is a base or another word, and then a mark or nothing.
        latin, nothing = latin.to_numpy(zero_copy_only=False), len(bases.dictionary)
        parts = np.full((len(words), 2), nothing)
        parts[latin, 0] = bases.indices.to_numpy()
        parts[~latin, 0] = nothing + 1 + len(MARKS) + np.arange(len(others))
        for k, mark in enumerate(MARKS, 1):
            parts[latin & pc.ends_with(words, mark).to_numpy(zero_copy_only=False), 1] += k
        found, own = gathered(np.concatenate(ids), np.concatenate(counts), parts.ravel())
        self.words = pa.concat_arrays([self.words, words])
        self.ids = np.concatenate([self.ids, found.astype(np.int32)])
        self.counts = np.concatenate([self.counts, own.reshape(-1, 2).sum(1)])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        if len(self.words) > REMEMBERED:
            self._forget()
        known = pc.index_in(words, self.words)
        new = known.is_null().to_numpy(zero_copy_only=False)
        known = known.fill_null(0).to_numpy().astype(np.int64)
        known[new] = len(self.words) + np.arange(new.sum())
        if new.any():
            self._learn(words.filter(pa.array(new)))
        ids, counts = gathered(self.ids, self.counts, known[coded.indices.to_numpy()])
        ends = 4 * np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]
        raw = ids.astype("<u4").tobytes()
        return [raw[a:b] for a, b in itertools.pairwise(ends.tolist())]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker and file."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """Each document's tokens and the closing id ``end``, cut only where it exceeds ``capacity``.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of its
    little-endian 32-bit ids, with ``part`` and ``nth``, which number the pieces of equal
    length within a task. A null or empty text is one piece holding ``end`` alone.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    closing = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, seen = encoder(tokenizer), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1), ENCODED_BYTES):
                doc, rows = [], []
                for k, ids in enumerate(own.encode(texts), at):
                    ids = memoryview(ids + closing)
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own_ids = ids[start : start + 4 * capacity]
                        length = len(own_ids) // 4
                        doc.append(k)
                        rows.append((piece, start // 4, length, zlib.crc32(own_ids), part, seen[length]))
                        seen[length] += 1
                at += len(texts)
                columns = np.array(rows, np.int64).T
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"],
                )

    schema = f"doc_id {key}, piece int, start long, length long, ids_crc32 long, part int, nth long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class OpenSequences:
    """A segment tree over remaining capacities that counts the open sequences with each."""

    def __init__(self, capacity: int) -> None:
        self.width = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.width)

    def add(self, room: int, n: int) -> None:
        node = room + self.width
        while node:
            self.count[node] += n
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of at least ``length`` that an open sequence has."""
        node = length + self.width
        while not self.count[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.width


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Where best fit decreasing puts ``counts[length]`` pieces of each length.

    Each entry (length, first, sequence, offset) says that the pieces of that length
    numbered from ``first`` on, up to the next entry's, go to the sequences numbered from
    ``sequence`` on, one to each, at ``offset``.
    """
    tree, ranges, plan, opened = OpenSequences(capacity), defaultdict(list), [], 0
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, n = capacity, max(1, left // (capacity // length))
                tree.add(room, n)
                ranges[room].append((opened, n))
                opened += n
            sequence, n = ranges[room].pop()
            # The tightest sequence stays the tightest, so it takes pieces of this length until none fits.
            each = min(room // length, left)
            taken = min(n, left // each)
            if taken < n:
                ranges[room].append((sequence + taken, n - taken))
            tree.add(room, -taken)
            tree.add(room - each * length, taken)
            ranges[room - each * length].append((sequence, taken))
            for k in range(each):
                plan.append((length, first + k * taken, sequence, capacity - room + k * length))
            first, left = first + each * taken, left - each * taken
    return plan


def best_fit(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as best fit decreasing needs.

    ``pieces`` is a stored table with ``length`` (1 to ``capacity``) and the task numbering
    ``part`` and ``nth`` of :func:`token_pieces`.
    """
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece_counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(best_fit_plan(totals, capacity)), np.int64).reshape(-1, 4)
    steps = (plan[:, 0] << NUMBER_BITS) + plan[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        own = nth.to_numpy()
        step = np.searchsorted(steps, (length.to_numpy() << NUMBER_BITS) + own, "right") - 1
        sequence = plan[step, 2] + own - plan[step, 1]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(plan[step, 3])], ["sequence_id", "offset"])

    numbered = pieces.join(counts.select("part", "length", "earlier"), ["part", "length"])
    placed = numbered.withColumn("place", place("length", F.col("nth") + F.col("earlier")))
    return placed.select(*(c for c in pieces.columns if c not in ("part", "nth")), "place.*")


def packed_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces with their places in packed sequences.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    Repeated rows are packed each on its own; an empty table gives no rows.
    """
    pieces = token_pieces(docs, tokenizer or tokenizer_file("word_bpe_49k.json"), capacity)
    return best_fit(stored(pieces, "token_pieces"), capacity)


def packed_table(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(read_table(spark, root, "documents"))
