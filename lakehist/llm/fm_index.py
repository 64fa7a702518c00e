"""A compressed full-text index over a sequence of symbols (FM-index).

The Burrows-Wheeler transform of the sequence is kept in a wavelet matrix, so
a phrase is found from its last symbol to its first with two rank queries per
symbol, whatever the length of the sequence.  Positions come from a sample of
the suffix array.  All queries work on whole arrays of phrases at once.
"""

from __future__ import annotations

import numpy as np

from lakehist.llm.words import window_hashes

# Sequences below this length are sorted with position and key packed into one integer.
_PACKED_BITS = 21


def _sorted_order(first: np.ndarray, second: np.ndarray | None, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """ids ordered by (first, second), and the flag where a new key begins."""
    if n < 1 << _PACKED_BITS:
        key = first if second is None else first << _PACKED_BITS | second
        packed = np.sort(key << _PACKED_BITS | ids)
        key, ids = packed >> _PACKED_BITS, packed & ((1 << _PACKED_BITS) - 1)
    else:
        key = first if second is None else first << 32 | second
        order = np.argsort(key, kind="stable")
        key, ids = key[order], ids[order]
    return ids, np.concatenate([[True], key[1:] != key[:-1]])


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling; the last symbol must be a unique smallest one."""
    n = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    known = max(1, 2 * _PACKED_BITS // bits)
    key = np.zeros(n, np.int64)
    for j in range(known):
        key <<= bits
        key[:max(0, n - j)] |= symbols[j:]
    order, new = _sorted_order(key, None, np.arange(n), n)
    slots = np.arange(n)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, slots, 0))
    while True:
        alone = new & np.concatenate([new[1:], [True]])
        slots, members = slots[~alone], order[slots[~alone]] if len(slots) == n else members[~alone]
        if not len(slots):
            return order
        members, new = _sorted_order(rank[members], rank[members + known], members, n)
        order[slots] = members
        rank[members] = np.maximum.accumulate(np.where(new, slots, 0))
        known *= 2


class _Bits:
    """A bit vector with constant-time rank."""

    def __init__(self, flags: np.ndarray):
        padded = np.zeros((len(flags) // 64 + 1) * 64, bool)
        padded[:len(flags)] = flags
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, i: np.ndarray) -> np.ndarray:
        """Set bits before position i."""
        word = i >> 6
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class FMIndex:
    """Index over ``symbols`` (integers from 0).

    With ``depth`` and ``labels`` (a number for each position) it also answers,
    for every phrase of ``depth`` symbols, the least label among its occurrences.
    """

    def __init__(self, symbols: np.ndarray, sample: int = 16, depth: int = 0, labels: np.ndarray | None = None):
        text = np.concatenate([symbols.astype(np.int64) + 1, [0]])
        suffixes = suffix_array(text)
        self.size, self.depth = len(text), depth
        self.sampled = _Bits(suffixes % sample == 0)
        self.positions = suffixes[suffixes % sample == 0]
        if depth:
            # A new interval begins where neighbouring suffixes differ within the depth.
            self.minima, self.intervals = None, []
            for length in (depth - 1, depth):
                held = window_hashes(text.astype(np.uint64), length)[suffixes]
                begin = np.concatenate([[0], np.flatnonzero(held[1:] != held[:-1]) + 1])
                self.intervals.append((_Bits(np.isin(np.arange(self.size), begin, assume_unique=True)), np.append(begin, self.size)))
                if length == depth:
                    self.minima = np.minimum.reduceat(np.append(labels, np.iinfo(np.int64).max)[suffixes], begin)
        last = text[suffixes - 1]
        counts = np.bincount(text)
        self.levels = []
        for level in reversed(range(int(text.max()).bit_length())):
            high = (last >> level & 1).astype(bool)
            self.levels.append((level, _Bits(high), len(last) - int(high.sum())))
            last = np.concatenate([last[~high], last[high]])
        self.offset = np.zeros(len(counts), np.int64)
        known = np.arange(len(counts))
        self.offset = np.cumsum(counts) - counts - self._descend(known, np.zeros_like(known))

    def _descend(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Where the symbol's occurrence number of row i stands once all levels have sorted it."""
        for level, bits, zeros in self.levels:
            ones = bits.rank(i)
            i = np.where(symbol >> level & 1, zeros + ones, i - ones)
        return i

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of suffixes that begin with the symbol and go on as those of [low, high)."""
        symbol = symbol + 1
        known = symbol < len(self.offset)
        symbol = np.where(known, symbol, 0)
        both = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high])) + np.tile(self.offset[symbol], 2)
        low, high = both[:len(symbol)], both[len(symbol):]
        return low, np.where(known, high, low)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of all phrases (one a row, filled up on the right); returns row intervals."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for column in reversed(range(phrases.shape[1])):
            at = np.flatnonzero((lengths > column) & (low < high))
            low[at], high[at] = self.extend(phrases[at, column], low[at], high[at])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, walking back to the next sampled one."""
        found, steps, left = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        rows = rows.copy()
        while len(left):
            done = self.sampled.get(rows)
            found[left[done]] = self.positions[self.sampled.rank(rows[done])] + steps
            left, rows, steps = left[~done], rows[~done], steps + 1
            symbol, i = np.zeros_like(rows), rows
            for level, bits, zeros in self.levels:
                one, ones = bits.get(i), bits.rank(i)
                symbol |= one.astype(np.int64) << level
                i = np.where(one, zeros + ones, i - ones)
            rows = i + self.offset[symbol]
        return found

    def least_labels(self, phrases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Matching statistics at the index's depth, streaming each phrase from its end.

        Entry [p, i] is the least label among occurrences of the ``depth`` symbols
        of phrase p from i on, or the largest integer where they don't occur.
        Each step forgets the last symbol of the match and adds one in front.
        """
        depth, none = self.depth, np.iinfo(np.int64).max
        least = np.full(phrases.shape, none)
        (shorter, shorter_begin), (longer, _) = self.intervals
        low, high = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64)
        # The ends of all phrases are searched together, however long each phrase is.
        whole = np.flatnonzero(lengths >= depth)
        ends = phrases[whole[:, None], lengths[whole, None] - np.arange(depth - 1, 0, -1)]
        low[whole], high[whole] = self.search(ends, np.full(len(whole), depth - 1))
        for i in reversed(range(phrases.shape[1] - depth + 1)):
            live = lengths >= i + depth
            # A match that broke off is searched from scratch.
            fresh = np.flatnonzero((lengths > i + depth) & (low >= high))
            if len(fresh):
                low[fresh], high[fresh] = self.search(phrases[fresh, i + 1:i + depth], np.full(len(fresh), depth - 1))
            at = np.flatnonzero(live & (low < high))
            a, b = self.extend(phrases[at, i], low[at], high[at])
            hit = a < b
            found = at[hit]
            least[found, i] = self.minima[longer.rank(a[hit] + 1) - 1]
            group = shorter.rank(a[hit] + 1) - 1
            low[at], high[at] = 0, 0
            low[found], high[found] = shorter_begin[group], shorter_begin[group + 1]
        return least
