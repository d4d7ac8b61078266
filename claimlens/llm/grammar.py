"""Run-length grammars by recompression, and how far two places of a sequence stay alike.

Recompression alternates two steps until one symbol is left. Block compression replaces every
maximal block of one repeated symbol; pair compression splits the symbols into left and right
ones at random and replaces every left symbol followed by a right one. Both depend on nearby
symbols only, so equal stretches get equal symbols except at their ends, and two places can be
compared a level at a time instead of symbol by symbol.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Level(NamedTuple):
    """A sequence on the way to the single symbol.

    ``parent`` holds the position, one level up, of the symbol that covers each position, and
    ``first`` the first position that each of those symbols covers, then the sequence's length.
    """

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool


def _names(keys: np.ndarray, start: int) -> np.ndarray:
    """A symbol from ``start`` on for each different key."""
    return np.unique(keys, return_inverse=True)[1].reshape(-1) + start


def recompress(sequence: np.ndarray, seed: int = 7) -> list[Level]:
    """The levels of the grammar of ``sequence``, an array of numbers from 0 on.

    Its first and last number must occur nowhere else, so that comparisons end before them.
    """
    rng, symbols, levels = np.random.default_rng(seed), sequence.astype(np.int64), []
    unused, blocks = int(symbols.max()) + 1, True
    while len(symbols) > 1:
        starts = np.ones(len(symbols), bool)
        if blocks:
            starts[1:] = symbols[1:] != symbols[:-1]
        else:
            # One bit a symbol; of the two ways to call the halves left and right, take the one with more pairs.
            right = rng.integers(0, 2, unused, np.uint8)[symbols].astype(bool)
            ups, downs = ~right[:-1] & right[1:], right[:-1] & ~right[1:]
            starts[1:] = ~(ups if ups.sum() >= downs.sum() else downs)
        first = np.flatnonzero(starts)
        ends = np.append(first[1:], len(symbols))
        above = symbols[first]
        merged = np.flatnonzero(ends - first > 1)
        if len(merged):
            second = (ends - first)[merged] if blocks else symbols[first[merged] + 1]
            above[merged] = _names(above[merged] * (max(unused, len(symbols)) + 1) + second, unused)
            unused = int(max(unused, above.max() + 1))
        levels.append(Level(symbols, np.cumsum(starts) - 1, np.append(first, len(symbols)), blocks))
        symbols, blocks = above, not blocks
    return levels


def _step(level: Level, a: np.ndarray, b: np.ndarray, back: int) -> tuple[np.ndarray, np.ndarray]:
    """Move both places past the equal symbols next to them: one, or what both have left of a block."""
    alike = (level.symbols[a - back] == level.symbols[b - back]).astype(np.int64)
    if level.blocks:
        left = [abs(level.first[level.parent[x - back] + 1 - back] - x) for x in (a, b)]
        alike *= np.minimum(*left)
    return (a - alike, b - alike) if back else (a + alike, b + alike)


def common_extension(levels: list[Level], i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
    """For each pair of different places, how many numbers from there on are equal.

    With ``back`` those before the places are compared, nearest first. Every pair climbs while
    both places are borders of the level above, after one step at most, and comes down from
    where its symbols first differ, again with one step a level.
    """
    back = int(back)
    a, b = np.array(i, np.int64), np.array(j, np.int64)
    top = np.full(len(a), -1)
    live = np.arange(len(a))
    for k, level in enumerate(levels):
        x, y = a[live], b[live]
        border = lambda x, y: (level.first[level.parent[x]] == x) & (level.first[level.parent[y]] == y)
        inside = np.flatnonzero(~border(x, y))
        x[inside], y[inside] = _step(level, x[inside], y[inside], back)
        up = border(x, y)
        a[live], b[live] = np.where(up, level.parent[x], x), np.where(up, level.parent[y], y)
        top[live[~up]] = k
        live = live[up]
        if not len(live):
            break
    for k in range(int(top.max(initial=0)), 0, -1):
        down = np.flatnonzero(top >= k)
        below = levels[k - 1]
        a[down], b[down] = _step(below, below.first[a[down]], below.first[b[down]], back)
    return abs(a - i)
