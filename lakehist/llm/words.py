"""Words of many documents as 64-bit hashes, computed on whole Arrow buffers.

Separators are ASCII bytes, so UTF-8 text is cut at byte level.  A hash is a
random-weighted polynomial of the word's bytes; two different words share one
with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute

# Bytes handled at once: temporary arrays take about 30 times as much.
BLOCK = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(4096, np.uint64(0xD6E8FEB86659FD93)), dtype=np.uint64)


class WordRule(NamedTuple):
    """Which bytes belong to words, and the hash value of each byte (0 for separators)."""

    inside: np.ndarray
    value: np.ndarray


def word_rule(separators: bytes, fold_case: bool) -> WordRule:
    """Words are runs of bytes outside ``separators``; with ``fold_case`` A-Z count as a-z."""
    value = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    if fold_case:
        value[65:91] = value[97:123]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    value[~inside] = 0
    return WordRule(inside, value)


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but digits and letters.
PUNCTUATION = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * _ODD
    h ^= h >> np.uint64(29)
    return h * np.uint64(0xBF58476D1CE4E5B9) ^ (h >> np.uint64(31))


class Words(NamedTuple):
    """Words of several documents one after another; ``first[d]`` is where document d begins."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def document(self) -> np.ndarray:
        """Index of each word's document."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and the offset where each begins (one more at the end); nulls are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _hash_block(data: np.ndarray, breaks: np.ndarray, rule: WordRule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = rule.inside[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[breaks] = False
    after[breaks[breaks > 0] - 1] = False
    begin = np.flatnonzero(inside & ~before)
    if not len(begin):
        return np.zeros(0, np.uint64), begin, begin
    end = np.flatnonzero(inside & ~after) + 1
    place = np.arange(begin[0], len(data)) - np.repeat(begin, np.diff(begin, append=len(data)))
    weight = _POWERS[place & 4095]
    if (end - begin).max() > 4096:
        weight *= mix((place >> 12).astype(np.uint64)) | np.uint64(1)
    return mix(np.add.reduceat(rule.value[data[begin[0]:]] * weight, begin - begin[0])), begin, end


def words_of(column: pa.Array, rule: WordRule) -> Words:
    """All words of a text column, in order, with their byte positions in the column's joined text."""
    data, offsets = text_buffer(column)
    parts, at = [], 0
    while at < len(data):
        stop = min(at + BLOCK, len(data))
        while stop < len(data) and rule.inside[data[stop]]:  # never cut inside a word
            tail = rule.inside[data[stop:stop + 4096]]
            stop += int(np.argmin(tail)) if not tail.all() else len(tail)
        lo, hi = np.searchsorted(offsets, [at, stop])
        hashes, begin, end = _hash_block(data[at:stop], np.unique(offsets[lo:hi] - at), rule)
        parts.append((hashes, begin + at, end + at))
        at = stop
    hashes, begin, end = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)
    return Words(hashes, begin, end, np.searchsorted(begin, offsets))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` values, by doubling; runs past the end are cut short."""
    total, done = np.zeros(len(values), np.uint64), 0
    power, width, scale = values * np.uint64(1), 1, np.uint64(0xD6E8FEB86659FD93)
    shift = np.uint64(1)
    with np.errstate(over="ignore"):
        while True:
            if size & width:
                total[:len(values) - done] += shift * power[done:]
                shift, done = shift * scale, done + width
            if done >= size or done >= len(values):
                return mix(total)
            longer = power.copy()
            longer[:-width or None] += scale * power[width:]
            power, width, scale = longer, width * 2, scale * scale


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds at most ``most`` bytes of text, or one row."""
    for batch in batches:
        text = batch.column(column).cast(pa.large_string())
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int64)
        at = 0
        while at < len(text):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + most, side="right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def _rebuilt(column: pa.Array, data: np.ndarray, offsets: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The texts with only the kept bytes; nulls stay null."""
    place = np.concatenate([[0], np.cumsum(kept)])[offsets].astype(np.int64)
    text = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(place), pa.py_buffer(data[kept]))
    return pa.compute.if_else(column.is_valid(), text, pa.scalar(None, pa.large_string())).cast(pa.string())


def _covered(size: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the half-open ranges."""
    change = np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def cut_ranges(column: pa.Array, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts without the given byte ranges of their joined text."""
    data, offsets = text_buffer(column)
    return _rebuilt(column, data, offsets, ~_covered(len(data), begin, end))


def join_kept(column: pa.Array, words: Words, kept: np.ndarray) -> pa.Array:
    """Of each text the kept words, joined by single spaces."""
    data, offsets = text_buffer(column)
    inside = _covered(len(data), words.begin[kept], words.end[kept])
    document, end = words.document()[kept], words.end[kept]
    gaps = end[:-1][document[1:] == document[:-1]]
    data = data.copy()
    data[gaps], inside[gaps] = 0x20, True
    return _rebuilt(column, data, offsets, inside)


def runs(flags: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Half-open ranges of set flags that don't cross from one group into the next."""
    new = np.concatenate([[True], group[1:] != group[:-1]])
    before = np.concatenate([[False], flags[:-1]]) & ~new
    after = np.concatenate([flags[1:], [False]]) & ~np.append(new[1:], True)
    return np.flatnonzero(flags & ~before), np.flatnonzero(flags & ~after) + 1
