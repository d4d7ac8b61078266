"""Byte-pair merges over many words at once, each word with its own segment tree.

The tree's leaves hold the merge rank of every pair of neighbouring symbols; the root holds
the lowest rank and, among equals, the leftmost pair. One merge changes at most three
leaves, so a word of n symbols takes O(n log n). numpy advances all words of a batch by one
merge per step.
"""

from __future__ import annotations

import json

import numpy as np

NO_PAIR = np.iinfo(np.int64).max
# Tree cells held at once; words are taken in groups below this size, a single longer word alone.
CELLS = 1 << 16


class PairMerger:
    """The merge table of one tokenizer file, applied to words given as symbol ids."""

    def __init__(self, vocab: dict[str, int], merges: list) -> None:
        self.vocab = vocab
        self.size = max(vocab.values(), default=0) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], NO_PAIR)
        self.ranks = np.append(order, 0)
        self.made = np.append(made, 0)

    @classmethod
    def from_file(cls, path: str) -> "PairMerger":
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        return cls(model["vocab"], model["merges"])

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank and position of each pair as one sortable number; NO_PAIR if it never merges."""
        key = left * self.size + right
        found = np.searchsorted(self.keys, key)
        return np.where(self.keys[found] == key, self.ranks[found] * width + at, NO_PAIR)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All words' token ids in a row, and how many each word has, after all merges.

        ``symbols`` has the words' symbol ids in a row, ``lengths`` the number of each word's.
        """
        out = np.asarray(symbols, np.int64).copy()
        starts = np.cumsum(lengths) - lengths
        for bits in range(1, int(lengths.max(initial=0)).bit_length() + 1):
            same = np.flatnonzero((lengths > 1 << (bits - 1)) & (lengths <= 1 << bits))
            step = max(1, CELLS >> bits)
            for k in range(0, len(same), step):
                part = same[k : k + step]
                inside = np.arange(1 << bits) < lengths[part][:, None]
                at = (starts[part][:, None] + np.arange(1 << bits))[inside]
                rows = np.full(inside.shape, -1, np.int64)
                rows[inside] = out[at]
                out[at] = self._merge_rows(rows, lengths[part])[inside]
        kept = np.concatenate([[0], np.cumsum(out >= 0)])
        return out[out >= 0], kept[starts + lengths] - kept[starts]

    def _merge_rows(self, symbols: np.ndarray, n: np.ndarray) -> np.ndarray:
        """One word of ``n`` symbols per row; a merge leaves its token on the left and -1 on the right."""
        rows, width = symbols.shape
        cols = np.arange(width)
        pairs = cols + 1 < n[:, None]
        tree = np.full((rows, 2 * width), NO_PAIR, np.int64)
        tree[:, width:][pairs] = self._leaf(symbols[pairs], symbols[:, 1:][pairs[:, :-1]], np.broadcast_to(cols, pairs.shape)[pairs], width)
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        # Cells are addressed by one number over all rows; neighbours are kept as columns, -1 for none.
        word, cells = symbols.reshape(-1), tree.reshape(-1)
        after = np.where(pairs, cols + 1, -1).reshape(-1)
        before = np.tile(cols - 1, rows)
        live = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(live):
            own, top = live * width, live * (2 * width)
            rank, at = np.divmod(cells.take(top + 1), width)
            here = own + at
            gone = after.take(here)
            right, left = after.take(own + gone), before.take(here)
            token = self.made.take(rank)
            word[here], word[own + gone] = token, -1
            after[here] = right
            cells[top + width + gone] = cells[top + width + at] = NO_PAIR
            has = np.flatnonzero(right >= 0)
            before[own[has] + right[has]] = at[has]
            cells[top[has] + width + at[has]] = self._leaf(token[has], word.take(own[has] + right[has]), at[has], width)
            has = np.flatnonzero(left >= 0)
            cells[top[has] + width + left[has]] = self._leaf(word.take(own[has] + left[has]), token[has], left[has], width)
            # The three changed leaves' paths to the root, a level at a time.
            roots = np.concatenate([top, top, top])
            node = np.concatenate([gone, at, np.maximum(left, 0)]) + width
            while node[0] > 1:
                node >>= 1
                both = roots + 2 * node
                cells[roots + node] = np.minimum(cells.take(both), cells.take(both + 1))
            live = live[cells.take(top + 1) != NO_PAIR]
        return symbols
