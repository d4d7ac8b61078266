"""Byte-level BPE encoding and decoding of whole texts.

Encoding equals the tokenizer file's own: special tokens are found first, the rest is split
by the byte-level pattern, and each distinct piece is merged once per batch by
:class:`~claimlens.llm.bpe.PairMerger`. Null encodes as an empty text, an empty text has no
ids, and decoding replaces bytes that are not UTF-8 with U+FFFD.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.arrow import list_array, text_pieces
from claimlens.llm.bpe import PairMerger
from claimlens.tables import read_table

# The split pattern of byte-level BPE vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Distinct pieces remembered by a worker before it starts afresh, and matches listed at a time.
REMEMBERED = 800_000
LISTED = 1 << 20


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = itertools.count(0x100)
    return [chr(b if b in plain else next(others)) for b in range(256)]


def cut_ids(ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The 32-bit ids of each word from all words' ids in a row."""
    raw, ends = ids.astype("<i4").tobytes(), (4 * np.cumsum(counts)).tolist()
    return [raw[a:b] for a, b in zip([0, *ends], ends)]


class ByteEncoder:
    """Encodes and decodes with one byte-level tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            added = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
        self.merger = PairMerger.from_file(path)
        letters = byte_letters()
        self.symbols = np.array([self.merger.vocab[c] for c in letters])
        self.split = regex.compile(SPLIT)
        longest_first = sorted(added, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if added else None
        self.added = added
        byte_of = {c: b for b, c in enumerate(letters)}
        token_bytes = [b""] * (max([self.merger.size - 1, *added.values()]) + 1)
        for token, i in self.merger.vocab.items():
            token_bytes[i] = bytes(map(byte_of.__getitem__, token)) if all(c in byte_of for c in token) else token.encode()
        for text, i in added.items():
            token_bytes[i] = text.encode()
        self.token_bytes = pa.array(token_bytes, pa.large_binary())
        self.known: dict[str, bytes] = {}

    def _parts(self, text: str) -> Iterator[list[str] | int]:
        """Special token ids and lists of ordinary pieces, in text order."""
        for k, part in enumerate(self.special.split(text) if self.special else [text]):
            if k % 2:
                yield self.added[part]
            elif len(part) <= LISTED:
                yield self.split.findall(part)
            else:
                found = self.split.finditer(part)
                while pieces := [m[0] for m in itertools.islice(found, LISTED)]:
                    yield pieces

    def _learn(self, new: list[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        raw = [piece.encode() for piece in new]
        ids, counts = self.merger.merge(self.symbols[np.frombuffer(b"".join(raw), np.uint8)], np.fromiter(map(len, raw), np.int64))
        self.known.update(zip(new, cut_ids(ids, counts)))

    def _look_up(self, parts: list[list[str] | int]) -> list[np.ndarray]:
        pieces = set().union(*(p for p in parts if isinstance(p, list)))
        if new := pieces - self.known.keys():
            if len(self.known) > REMEMBERED:
                new = pieces
            self._learn(list(new))
        found = (b"".join(map(self.known.__getitem__, p)) if isinstance(p, list) else np.int32(p).tobytes() for p in parts)
        return [np.frombuffer(ids, np.int32) for ids in found]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each whole text."""
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int32)] for _ in texts]
        rows: list[int] = []
        parts: list[list[str] | int] = []
        held = 0
        for row, text in enumerate(texts):
            for part in self._parts(text):
                rows.append(row)
                parts.append(part)
                held += len(part) if isinstance(part, list) else 1
                if held >= LISTED:
                    for r, ids in zip(rows, self._look_up(parts)):
                        out[r].append(ids)
                    rows, parts, held = [], [], 0
        for r, ids in zip(rows, self._look_up(parts)):
            out[r].append(ids)
        return [np.concatenate(x) for x in out]

    def decode(self, ids: np.ndarray) -> str:
        tokens = self.token_bytes.take(pa.array(np.asarray(ids, np.int64)))
        return (tokens.buffers()[2].to_pybytes() if len(ids) else b"").decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> ByteEncoder:
    """One encoder per worker and file."""
    return ByteEncoder(path)


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of a text column, as ``array<int>``."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        own, out = encoder(tokenizer), []
        for piece in text_pieces(texts):
            out += own.encode([t.decode() for t in piece])
        return list_array(np.concatenate([np.zeros(0, np.int32), *out]), [len(x) for x in out], pa.int32())

    return ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text that token ids stand for, special tokens included."""

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        own = encoder(tokenizer)
        return pa.array([own.decode(x.values.to_numpy()) if x.is_valid else None for x in ids], pa.string())

    return text(ids)


def encoded_documents(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``ids`` and ``decoded``, replacing columns of those names."""
    return docs.withColumn("ids", encode(F.col(text), tokenizer)).withColumn("decoded", decode(F.col("ids"), tokenizer))


def encoded_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = encoded_documents(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
