"""Hashed word and character features of many texts at once, with numpy."""

from __future__ import annotations

import numpy as np

# Odd multipliers of the polynomial and final hashes.
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
# Consecutive words that make up a repeated passage.
WINDOW = 8
SYMBOLS = np.array([ord(c) for c in "#*$%&|<>"], np.uint32)


class Texts:
    """The code points and words of a list of UTF-8 texts, in a row.

    Words are runs of anything but ASCII white space.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self.texts = texts
        decoded = [t.decode("utf-8", "replace") for t in texts]
        # Each text ends with a line feed, so none is empty and no word runs on.
        self.points = np.frombuffer("".join(f"{t}\n" for t in decoded).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.sizes = np.fromiter((len(t) + 1 for t in decoded), np.int64, len(texts))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.solid = (self.points != 32) & ((self.points < 9) | (self.points > 13))
        before = np.concatenate([[False], self.solid[:-1]])
        self.words = np.flatnonzero(self.solid & ~before)
        ends = np.flatnonzero(~self.solid & before)
        self.word_text = np.searchsorted(self.starts, self.words, "right") - 1
        self.n_words = np.bincount(self.word_text, minlength=len(texts))
        self.hashes = np.zeros(0, np.uint64)
        if len(self.words):
            lengths = ends - self.words
            power = np.cumprod(np.full(int(lengths.max()), BASE))
            inside = np.flatnonzero(self.solid)
            place = np.arange(len(inside)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            terms = (self.points[inside].astype(np.uint64) + np.uint64(1)) * power[place]
            self.hashes = np.add.reduceat(terms, np.cumsum(lengths) - lengths)
            self.hashes = (self.hashes ^ (self.hashes >> np.uint64(29))) * MIX

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many code points of each text are marked."""
        return np.add.reduceat(marked.astype(np.int64), self.starts) if len(self.texts) else np.zeros(0, np.int64)

    def word_buckets(self, bits: int) -> np.ndarray:
        return (self.hashes >> np.uint64(64 - bits)).astype(np.int64)

    def character_buckets(self, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Bucket and text of every ``n`` consecutive code points of a text, its closing line feed included."""
        total = len(self.points) - n + 1
        if total < 1:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        mixed = np.zeros(total, np.uint64)
        for k in range(n):
            mixed = mixed * BASE + self.points[k : k + total]
        owner = np.repeat(np.arange(len(self.texts)), self.sizes)
        same = owner[:total] == owner[n - 1 :]
        return ((mixed * MIX) >> np.uint64(64 - bits)).astype(np.int64)[same], owner[:total][same]


def shares(buckets: np.ndarray, owner: np.ndarray, texts: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and share of the text's features for each bucket that occurs in it."""
    keys, counts = np.unique(owner * width + buckets, return_counts=True)
    row, bucket = np.divmod(keys, width)
    totals = np.bincount(owner, minlength=texts)
    return row, bucket, counts / totals[row]


def repeated_words(own: Texts) -> np.ndarray:
    """Words of each text that lie in a window of WINDOW words found more than once in it."""
    n = len(own.hashes)
    covered = np.zeros(n + 1, np.int64)
    if n >= WINDOW:
        windows = np.zeros(n - WINDOW + 1, np.uint64)
        for k in range(WINDOW):
            windows = windows * BASE + own.hashes[k : k + len(windows)]
        start = np.flatnonzero(own.word_text[: len(windows)] == own.word_text[WINDOW - 1 :])
        keys = windows[start] + own.word_text[start].astype(np.uint64) * MIX
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        again = start[counts[which] > 1]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + WINDOW, -1)
    return np.bincount(own.word_text, np.cumsum(covered)[:-1] > 0, len(own.texts)).astype(np.int64)
