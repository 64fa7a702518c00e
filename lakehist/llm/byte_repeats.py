"""Strings of bytes that repeat across documents, found through families of suffix arrays.

Equal windows of bytes must meet in one task, however far apart their documents
lie.  A window goes where its *anchor* sends it, the group of ``GRAM`` bytes in
it with the least hash.  Neighbouring windows mostly share their anchor and form
a segment.

1. Only hashes travel: each slice of the input sends its anchors, once each, and
   learns which of them occur elsewhere too.  The rest of the text can't repeat.
2. The segments of shared anchors travel with their text.  A task adds them to a
   family of suffix arrays batch by batch, in order of the documents' ids, and
   each batch learns which of its windows an earlier document has.

Segments overlap, so together they are larger than the text.  They travel in
``PARTS`` parts, one after another, and only one part is on disk at a time.

A passage that many documents share is settled within each slice first, so it
travels once per slice.  At its edges each document's segments differ but have
the passage's anchors.  Windows of such crowded anchors travel alone, to the task
of their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehist.llm.storage import stored
from lakehist.llm.suffix_levels import SuffixLevels
from lakehist.llm.words import mix, runs, slices, text_buffer, window_hashes

WINDOW, GRAM = 50, 24
# Text whose anchors, or whose shared segments, meet in one task.
ANCHOR_TEXT_BYTES, SEGMENT_TEXT_BYTES = 64 << 20, 8 << 20
# An anchor is crowded beyond this many segments.  In very large tables the limit grows so that at most CROWDED anchors are.
CROWD, CROWDED = 2_000, 1_000_000
# Bytes of segments that are indexed at once, and parts in which all segments travel.
BATCH, PARTS = 1 << 20, 2
_SLICE = 2 << 20
_LAST = np.iinfo(np.int64).max
_VALUE = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_ANCHORS, _PLACES, _CROWDED = range(3)
_MESSAGE = "shard int, kind int, slice long, keys binary, counts binary, places binary, lengths binary, docs binary, texts binary, firsts binary"
_PIECES = "shard int, bytes binary, lengths binary, docs binary, texts binary, begins binary"
_RANGES = "doc long, text_hash long, begin long, end long"


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in table.column(column)), kind)


def _cells(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The values of each group as one binary cell; ``first`` says where groups begin, and where the last ends."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((first * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _steps(group: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours begins, and the end."""
    return np.append(np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])[:len(group)]), len(group))


def _places(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [begin, begin + size), one range after another."""
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin, size)


def _blocks(pieces: np.ndarray, length: np.ndarray, most: int = BATCH) -> list[np.ndarray]:
    """Cut a list of pieces so that each part has about ``most`` bytes of text."""
    parts = np.split(pieces, np.flatnonzero(np.diff(np.cumsum(length[pieces]) // most)) + 1)
    return [part for part in parts if len(part)]


def _covered(size: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    change = np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def _segments(data: np.ndarray, wanted: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows that share their anchor: the range of their starts among the wanted ones, and the anchor's hash."""
    grams = window_hashes(_VALUE[data], min(GRAM, window))
    # The least hash, and among equals the first place; places only need to differ between neighbours.
    least = (grams >> np.uint64(24)).astype(np.int64) << 23 | np.arange(len(grams)) & (1 << 23) - 1
    width, size = 1, window - min(GRAM, window) + 1
    while width < size:
        step = min(width, size - width)
        np.minimum(least[:-step], least[step:], out=least[:-step])
        width += step
    begin, end = runs(wanted, least)
    return begin, end, mix((least[begin] >> 23).astype(np.uint64))


def _again(keys: np.ndarray, docs: np.ndarray, data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Which pieces of text equal one of a document with a smaller id; keys are their hashes, and the bytes are compared."""
    order = np.lexsort((docs, keys))
    leader = np.empty(len(order), np.int64)
    first = _steps(keys[order])
    leader[order] = np.repeat(order[first[:-1]], np.diff(first))
    repeated = (docs > docs[leader]) & (length == length[leader])
    for at in _blocks(np.flatnonzero(repeated), length):
        same = data[_places(begin[at], length[at])] == data[_places(begin[leader[at]], length[at])]
        repeated[at] = np.logical_and.reduceat(same, np.cumsum(length[at]) - length[at])
    return repeated


def _text_hashes(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A hash of each piece's bytes."""
    found = np.zeros(len(begin), np.uint64)
    for at in _blocks(np.arange(len(begin)), length):
        first = np.cumsum(length[at]) - length[at]
        place = (np.arange(length[at].sum()) - np.repeat(first, length[at])).astype(np.uint64)
        found[at] = np.add.reduceat(_VALUE[data[_places(begin[at], length[at])]] * mix(place), first)
    return found


def _message(shard: np.ndarray, kind: int, number: int, **cells: pa.Array) -> pa.RecordBatch:
    nothing = pa.array([b""] * len(shard), pa.binary())
    names = ["keys", "counts", "places", "lengths", "docs", "texts", "firsts"]
    return pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), pa.array([kind] * len(shard), pa.int32()), pa.array([number] * len(shard), pa.int64()),
                                       *(cells.get(name, nothing) for name in names)], names=["shard", "kind", "slice", *names])


def _sent_anchors(documents: DataFrame, window: int, shards: int) -> DataFrame:
    """The anchors of each slice, and which documents it holds."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", _SLICE):
            data, offsets = text_buffer(batch.column("text"))
            if len(data) < window:
                continue
            number += 1
            wanted = _covered(len(data), offsets[:-1], np.maximum(offsets[1:] - window + 1, offsets[:-1]))
            begin, end, anchor = _segments(data, wanted, window)
            order = np.lexsort((anchor, anchor % np.uint64(shards)))
            begin, length, anchor = begin[order], (end - begin)[order], anchor[order]
            first = _steps(anchor)
            count = np.diff(first)
            # What is in this slice twice is shared already; only its hash travels on.
            alone = np.repeat(count == 1, count)
            yield _message(np.array([number % shards]), _PLACES, number, **{name: _cells(x, np.array([0, len(x)])) for name, x in {
                "places": begin[~alone].astype(np.uint32), "lengths": length[~alone].astype(np.uint16), "firsts": offsets,
                "docs": batch.column("doc").fill_null(_LAST).to_numpy(zero_copy_only=False), "texts": batch.column("text_hash").to_numpy(zero_copy_only=False)}.items()})
            anchor, place, length = anchor[first[:-1]], begin[first[:-1]], length[first[:-1]]
            shard = (anchor % np.uint64(shards)).astype(np.int32)
            groups = _steps(shard)
            yield _message(shard[groups[:-1]], _ANCHORS, number, keys=_cells((anchor >> np.uint64(32)).astype(np.uint32), groups), counts=_cells(count.astype(np.uint32), groups),
                           places=_cells(place.astype(np.uint32), groups), lengths=_cells(length.astype(np.uint16), groups))

    return documents.mapInArrow(send, _MESSAGE)


def _answers(messages: DataFrame, most: int) -> DataFrame:
    """For each slice the places of its anchors that occur elsewhere, and the crowded anchors."""

    def answer(table: pa.Table) -> pa.Table:
        asked, known = (table.filter(pc.equal(table.column("kind"), kind)) for kind in (_ANCHORS, _PLACES))
        keys, counts = _joined(asked, "keys", np.uint32), _joined(asked, "counts", np.uint32)
        distinct, which = np.unique(keys, return_inverse=True)
        total = np.bincount(which, counts, minlength=len(distinct)).astype(np.int64)
        shared = (total[which] > 1) & (counts == 1)
        size = pc.binary_length(asked.column("keys")).to_numpy() // 4
        first = np.concatenate([[0], np.cumsum(np.add.reduceat(np.append(shared, 0), np.cumsum(size) - size) if len(size) else size)])
        many = distinct[total > most]
        crowded = _message(table.column("shard").to_numpy()[:1], _CROWDED, 0, keys=_cells(many, np.array([0, len(many)])))
        places = _message(asked.column("shard").to_numpy(), _PLACES, 0, places=_cells(_joined(asked, "places", np.uint32)[shared], first), lengths=_cells(_joined(asked, "lengths", np.uint16)[shared], first))
        places = places.set_column(2, "slice", asked.column("slice").combine_chunks())
        return pa.concat_tables([known, pa.Table.from_batches([places]), pa.Table.from_batches([crowded])])

    return messages.groupBy("shard").applyInArrow(answer, _MESSAGE)


def _shared_ranges(answers: DataFrame) -> DataFrame:
    """Per document the ranges of window starts whose anchors occur elsewhere."""

    def gather(table: pa.Table) -> pa.Table:
        docs, texts, firsts = (_joined(table, name, np.int64) for name in ("docs", "texts", "firsts"))
        begin = _joined(table, "places", np.uint32).astype(np.int64)
        inside = _covered(firsts[-1], begin, begin + _joined(table, "lengths", np.uint16))
        row = np.repeat(np.arange(len(docs)), np.diff(firsts))
        begin, end = runs(inside, row)
        row = row[begin]
        return pa.table({"doc": docs[row], "text_hash": texts[row], "begin": begin - firsts[row], "end": end - firsts[row]})

    return answers.where(F.col("kind") == _PLACES).groupBy("slice").applyInArrow(gather, _RANGES)


def _with_ranges(documents: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Documents with the list of their ranges."""
    listed = stored(ranges.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("begin", "end")).alias("ranges")), "repeats", free_shuffles=True)
    keyed = listed.withColumnsRenamed({"doc": "__doc", "text_hash": "__hash"})
    return documents.join(keyed, (F.coalesce("doc", F.lit(_LAST)) == F.col("__doc")) & (F.col("text_hash") == F.col("__hash")), how).drop("__doc", "__hash")


def _listed(batch: pa.RecordBatch, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ranges of a slice as places in its joined text."""
    lists = batch.column("ranges")
    row = pc.list_parent_indices(lists).to_numpy()
    return tuple(x.to_numpy() + offsets[row] for x in lists.flatten().flatten())


def _sent_segments(documents: DataFrame, window: int, shards: int, anchor_shards: int, crowded: np.ndarray, part: int, parts: int) -> DataFrame:
    """The text of one part of the segments that may repeat; those settled within their slice travel without text."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            data, offsets = text_buffer(batch.column("text"))
            begin, end = _listed(batch, offsets)
            kept = np.flatnonzero(_covered(len(data), begin, end + window - 1))
            starts = _covered(len(data), begin, end)[kept]
            data = data[kept]
            begin, end, anchor = _segments(data, starts, window)
            row = np.searchsorted(offsets, kept[begin], side="right") - 1
            docs = batch.column("doc").fill_null(_LAST).to_numpy(zero_copy_only=False)
            texts = batch.column("text_hash").to_numpy(zero_copy_only=False)
            held = window_hashes(_VALUE[data], window)

            def pieces(shard: np.ndarray, begin: np.ndarray, length: np.ndarray, row: np.ndarray, with_text: bool = True) -> pa.RecordBatch:
                order = np.flatnonzero(shard % np.uint64(parts) == part)
                order = order[np.argsort(shard[order], kind="stable")]
                shard, begin, length, row = shard[order], begin[order], length[order], row[order]
                first = _steps(shard)
                size = length if with_text else np.zeros_like(length)
                return pa.RecordBatch.from_arrays([
                    pa.array(shard[first[:-1]].astype(np.int32)), _cells(data[_places(begin, size)], np.concatenate([[0], np.cumsum(size)])[first]), _cells(length.astype(np.uint32), first),
                    _cells(docs[row], first), _cells(texts[row], first), _cells((kept[begin] - offsets[row]).astype(np.uint32), first)], names=["shard", "bytes", "lengths", "docs", "texts", "begins"])

            # Settled pieces have shards of their own, beyond those that compare texts.
            aside = lambda row: np.uint64(shards) + mix(texts[row].astype(np.uint64)) % np.uint64(shards)
            length = end - begin + window - 1
            settled = _again(mix(held[begin] + mix(held[end - 1] + length.astype(np.uint64))), docs[row], data, begin, length)
            single = ~settled & np.isin((anchor >> np.uint64(32)) * np.uint64(anchor_shards) + anchor % np.uint64(anchor_shards), crowded)
            whole = ~settled & ~single
            yield pieces(anchor[whole] % np.uint64(shards), begin[whole], length[whole], row[whole])
            yield pieces(aside(row[settled]), begin[settled], length[settled], row[settled], with_text=False)
            if single.any():
                size = (end - begin)[single]
                begin, row = _places(begin[single], size), np.repeat(row[single], size)
                length = np.full(len(begin), window)
                settled = _again(held[begin], docs[row], data, begin, length)
                yield pieces(mix(held[begin[~settled]]) % np.uint64(shards), begin[~settled], length[~settled], row[~settled])
                yield pieces(aside(row[settled]), begin[settled], length[settled], row[settled], with_text=False)

    return documents.mapInArrow(send, _PIECES)


def _repeated_ranges(pieces: DataFrame, window: int) -> DataFrame:
    """Ranges of bytes that an earlier document has too."""

    def compare(table: pa.Table) -> pa.Table:
        length, begin = (_joined(table, name, np.uint32).astype(np.int64) for name in ("lengths", "begins"))
        docs, texts, data = _joined(table, "docs", np.int64), _joined(table, "texts", np.int64), _joined(table, "bytes", np.uint8)
        if len(data):
            first, levels, found = np.cumsum(length) - length, SuffixLevels(window), []
            again = _again(_text_hashes(data, first, length), docs, data, first, length)
            found.append((np.flatnonzero(again), np.zeros(int(again.sum()), np.int64), length[again]))
            # Copies of a whole segment are found; the others are added in order of their documents.
            order = np.flatnonzero(~again)
            order = order[np.argsort(docs[order], kind="stable")]
            for part in _blocks(order, length):
                size = length[part] - window + 1
                text = data[_places(first[part], length[part])]
                starts = _places(np.cumsum(length[part]) - length[part], size)
                owner = np.repeat(np.arange(len(part)), size)
                a, b = runs(levels.add(text, starts, docs[part][owner]), owner)
                inner = starts[a] - (np.cumsum(length[part]) - length[part])[owner[a]]
                found.append((part[owner[a]], inner, b - a + window - 1))
            piece, inner, length = (np.concatenate(x) for x in zip(*found))
            docs, texts, begin = docs[piece], texts[piece], begin[piece] + inner
        return pa.table({"doc": docs, "text_hash": texts, "begin": begin, "end": begin + length})

    return pieces.groupBy("shard").applyInArrow(compare, _RANGES)


def cut_repeated_bytes(documents: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text",
                       anchor_bytes: int = ANCHOR_TEXT_BYTES, segment_bytes: int = SEGMENT_TEXT_BYTES, crowd: int = CROWD, parts: int = PARTS) -> DataFrame:
    """Cut every string of ``window`` bytes that also starts in a document with a smaller id.

    Texts are taken as UTF-8, and strings are judged on the input, not on what
    is left of it.  ``window`` is at least 8.  Returns one row per input row:
    doc_id, kept (the remaining bytes, which may begin or end inside a
    character), n_bytes, n_removed and n_spans (removed stretches).

    A null text is empty; a null id counts as the largest; repeated rows have the
    same id and don't remove each other; other columns are ignored, whatever
    their names.
    """
    rows = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"), F.xxhash64(f"`{text}`").alias("text_hash"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    anchor_shards, shards = size // anchor_bytes + 1, size // segment_bytes + 1
    most = max(crowd, size // CROWDED)
    answers = stored(_answers(_sent_anchors(rows, window, anchor_shards), most), "repeats", free_shuffles=True)
    listed = answers.where((F.col("kind") == _CROWDED) & (F.octet_length("keys") > 0)).select("shard", "keys").collect()
    crowded = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(r.keys, np.uint32).astype(np.uint64) * np.uint64(anchor_shards) + np.uint64(r.shard) for r in listed)])
    shared = _with_ranges(rows, _shared_ranges(answers), "inner")
    sent = (_sent_segments(shared, window, shards, anchor_shards, crowded, part, parts) for part in range(parts))
    found = reduce(DataFrame.union, [stored(_repeated_ranges(pieces, window), "repeats", free_shuffles=True) for pieces in sent])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            data, offsets = text_buffer(batch.column("text"))
            removed = _covered(len(data), *_listed(batch, offsets))
            row = np.repeat(np.arange(len(batch)), np.diff(offsets))
            place = np.concatenate([[0], np.cumsum(~removed)])[offsets]
            counts = np.diff(offsets), np.bincount(row[removed], minlength=len(batch)), np.bincount(row[runs(removed, row)[0]], minlength=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), _cells(data[~removed], place), *(pa.array(c, pa.int64()) for c in counts)], names=["doc", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = _with_ranges(rows, found, "left").select("doc", "text", "ranges")
    return joined.mapInArrow(clean, "doc long, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("doc", doc_id)
