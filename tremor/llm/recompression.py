"""Locally consistent parsing of word sequences by recompression.

Runs of one word are named once, then each level names pairs of neighbours, by a hash of what they hold.
Which pairs are joined depends on one bit of either neighbour, so equal stretches of words are
parsed alike wherever they occur, except near their ends. Every symbol carries the extent of
the words that settled it; in any text that holds these words, the same symbol arises there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Symbols:
    """Symbols in text order; ``since`` and ``until`` bound the words that settle each one."""

    name: np.ndarray
    first: np.ndarray  # whether a document starts here
    since: np.ndarray
    until: np.ndarray

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Extent of the symbol before and after each; beyond a document's end, one word outside."""
        before = np.where(self.first, self.since - 1, np.concatenate(([0], self.since[:-1])))
        last = np.concatenate((self.first[1:], [True]))
        return before, np.where(last, self.until + 1, np.concatenate((self.until[1:], [0])))


def name_runs(s: Symbols, level: int) -> Symbols:
    """Replace each run of one symbol by a symbol named for it and its length."""
    starts = np.flatnonzero(np.concatenate(([True], s.first[1:] | (s.name[1:] != s.name[:-1]))))
    sizes = np.diff(np.concatenate((starts, [len(s.name)])))
    ends = starts + sizes - 1
    before, after = s.neighbours()
    name = s.name[starts]
    name = np.where(sizes > 1, mix(name * MIX + sizes.astype(np.uint64) + np.uint64(2 * level + 1 << 32)), name)
    return Symbols(name, s.first[starts], before[starts], after[ends])


def name_pairs(s: Symbols, level: int) -> Symbols:
    """Join neighbours of which the first is a left and the second a right symbol at this level."""
    right = (mix(s.name + np.uint64(level)) & np.uint64(1)).astype(bool)
    opens = np.concatenate((~right[:-1] & right[1:] & ~s.first[1:], [False]))
    closes = np.concatenate(([False], opens[:-1]))
    before, after = s.neighbours()
    following = np.concatenate((np.arange(1, len(s.name)), [0]))
    name = np.where(opens, mix(s.name * MIX + s.name[following] + np.uint64(2 * level + 2 << 32)), s.name)
    since = np.where(right, before, s.since)  # a lone right symbol shows that no left one precedes it
    until = np.where(opens, s.until[following], np.where(right, s.until, after))
    keep = ~closes
    return Symbols(name[keep], s.first[keep], since[keep], until[keep])


def parse(words: np.ndarray, starts: np.ndarray, levels: int) -> Symbols:
    """Parse the hashed words of several documents that start at the given places."""
    first = np.zeros(len(words), bool)
    first[starts[starts < len(words)]] = True
    place = np.arange(len(words))
    symbols = name_runs(Symbols(words, first, place, place + 1), 0)
    for level in range(levels):
        symbols = name_pairs(symbols, level)
    return symbols
