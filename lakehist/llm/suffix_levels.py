"""A growing family of suffix arrays over fixed windows of bytes.

Each level holds the distinct windows of some texts in sorted order, as places
in those texts, with the least document id that each window was seen in.  A new
batch is sorted on its own and scanned against all levels, both being in the
same order.  It then becomes a level itself, and levels of like size are merged,
so that there are never more than about log2(batches) of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Level(NamedTuple):
    text: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    first: np.ndarray


def _words(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them."""
    return np.ndarray((len(text) - 7,), ">u8", text, strides=(1,))[at].astype(np.uint64)


def _offsets(window: int) -> list[int]:
    """Where to read eight bytes at a time so that a window is covered."""
    return [*range(0, window - 8, 8), window - 8]


def sort_windows(text: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the windows by their bytes, equal ones as given, and a flag where a new one begins."""
    key = _words(text, starts)
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])[:len(order)]
    for offset in _offsets(window)[1:]:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        group, key = np.cumsum(new)[tied], _words(text, starts[order[tied]] + offset)
        again = np.lexsort((key, group))
        order[tied], key = order[tied[again]], key[again]
        new[tied[1:]] |= key[1:] != key[:-1]
    return order, new


def _bound(level: Level, low: np.ndarray, high: np.ndarray, word: np.ndarray, offset: int, after: bool) -> np.ndarray:
    """First row in [low, high) whose word is not below (with ``after``: is above) the wanted one."""
    low, high = low.copy(), high.copy()
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) >> 1
        found = _words(level.text, level.starts[middle] + offset)
        up = found <= word[left] if after else found < word[left]
        low[left[up]], high[left[~up]] = middle[up] + 1, middle[~up]
        left = left[low[left] < high[left]]
    return low


def search(level: Level, text: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window stands in the level's order, and whether it is there; sorted windows are scanned like a merge."""
    word = _words(text, starts)
    low, high = np.searchsorted(level.first, word, "left"), np.searchsorted(level.first, word, "right")
    for offset in _offsets(window)[1:]:
        live = np.flatnonzero(low < high)
        if not len(live):
            break
        word = _words(text, starts[live] + offset)
        a, b = low[live], high[live]
        low[live] = _bound(level, a, b, word, offset, after=False)
        high[live] = _bound(level, low[live], b, word, offset, after=True)
    return low, low < high


class SuffixLevels:
    """Add batches in order of their documents' ids; each learns which of its windows an earlier document has."""

    def __init__(self, window: int):
        self.window, self.levels = window, []

    def add(self, text: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Index a batch; returns which windows also start in a document with a smaller id."""
        order, new = sort_windows(text, starts, self.window)
        group, heads = np.cumsum(new) - 1, np.flatnonzero(new)
        least = np.minimum.reduceat(docs[order], heads) if len(heads) else docs[:0]
        places, known = starts[order[heads]], least.copy()
        for level in self.levels:
            at, found = search(level, text, places, self.window)
            known[found] = np.minimum(known[found], level.docs[at[found]])
        repeated = np.zeros(len(starts), bool)
        repeated[order] = known[group] < docs[order]
        self.levels.append(Level(text, places, least, _words(text, places)))
        while len(self.levels) > 1 and len(self.levels[-1].starts) * 2 > len(self.levels[-2].starts):
            self.levels.append(self._merged(self.levels.pop(-2), self.levels.pop()))
        return repeated

    def _merged(self, old: Level, new: Level) -> Level:
        at, found = search(old, new.text, new.starts, self.window)
        docs, more = old.docs.copy(), ~found
        docs[at[found]] = np.minimum(docs[at[found]], new.docs[found])
        return Level(np.concatenate([old.text, new.text]), np.insert(old.starts, at[more], new.starts[more] + len(old.text)),
                     np.insert(docs, at[more], new.docs[more]), np.insert(old.first, at[more], new.first[more]))
