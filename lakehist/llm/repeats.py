"""Passages that repeat across documents, found through one FM-index per content shard.

Two equal runs of ``window`` words must meet in one shard, however far apart
their documents lie.  Every run is therefore sent where its *anchor* (the
group of ``ANCHOR`` neighbouring words with the least hash) sends it.
Consecutive runs mostly share their anchor and travel as one segment, so about
three words are moved for each word of the corpus.

A shard builds compressed FM-indexes over its segments, those of some anchors
at a time, and streams the segments through them: backward search over the
wavelet matrix gives the matching statistics, and each run of words learns the
least document id among its occurrences.  A run that also starts in a document
with a smaller id is removed there.

Copies of a segment within one slice of the input are settled before the
shuffle: all but the one of the least document id are repeats already.  The
inside of a passage that a third of all documents share thus reaches its shard
once per slice.  At the passage's edges each segment also holds words of its
own document, and all of them have the same anchor.  Anchors are therefore
counted first; where one has too many segments for a shard, each run travels
alone, to the shard of its own hash, and copies are settled run by run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehist.llm.fm_index import FMIndex
from lakehist.llm.storage import stored
from lakehist.llm.words import WHITE_SPACE, Words, cut_ranges, join_kept, mix, runs, slices, window_hashes, word_rule, words_of

WINDOW = 13
ANCHOR = 4
# Text whose segments fill one shard: about two million words travel to it.
SHARD_TEXT_BYTES = 5_000_000
# Words that a shard indexes at once, a single anchor's aside: building an index takes over 100 bytes for each.
INDEX_WORDS = 200_000
# In very large tables an anchor counts as crowded later, so that at most this many are.
CROWDED = 1_000_000
# Removal spans are broadcast up to this number (about 50 MB), and joined by shuffle beyond it.
BROADCAST_SPANS = 1_000_000
_RULE = word_rule(WHITE_SPACE, fold_case=False)
_LAST = np.iinfo(np.int64).max
_PIECES = "shard int, kind int, words binary, lengths binary, docs binary, texts binary, begins binary, keys binary"
# Kinds of pieces: segments to search, ranges known to repeat, and single runs to compare by their hash.
_SEGMENT, _SETTLED, _RUN = range(3)
_SPANS = "doc long, text_hash long, begin long, end long"


def _least_in_window(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of ``size`` values, by doubling; valid where the run fits."""
    width = 1
    while width < size:
        step = min(width, size - width)
        longer = values.copy()
        np.minimum(values[:-step], values[step:], out=longer[:-step])
        values, width = longer, width + step
    return values


def _blobs(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The values of each group as one binary cell."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((first * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _repeated_keys(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which entries have an equal key in a document with a smaller id."""
    order = np.lexsort((docs, keys))
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[:len(order)]
    leader = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    repeated = np.zeros(len(order), bool)
    repeated[order] = docs[order] != docs[order][leader]
    return repeated


def _places(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [begin, begin + size), one range after another."""
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin, size)


def _anchored(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments: neighbouring runs that share their anchor, as the range of their first words, and its hash."""
    if len(words.hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    document = words.document()
    count = len(document) - window + 1
    whole = document[:count] == document[window - 1:]
    grams = window_hashes(words.hashes, ANCHOR)
    # The least hash, and among equals the first place, in one number.  Places start again
    # at 0 after 2**23 words: they only need to differ between neighbours.
    packed = (grams >> np.uint64(24)).astype(np.int64) << 23 | np.arange(len(grams)) & (1 << 23) - 1
    least = _least_in_window(packed, window - ANCHOR + 1)[:count]
    begin, end = runs(whole, least)
    return begin, end, mix((least[begin] >> 23).astype(np.uint64))


def _crowded_anchors(documents: DataFrame, window: int, most: int) -> np.ndarray:
    """Hashes of the anchors that more than ``most`` segments share."""

    def often(anchors: list[np.ndarray]) -> pa.RecordBatch:
        anchor, count = np.unique(np.concatenate(anchors), return_counts=True)
        # Rarer ones are left out: that misses up to three segments in a million.
        kept = count > 3
        return pa.RecordBatch.from_arrays([pa.array(anchor[kept].view(np.int64)), pa.array(count[kept])], names=["anchor", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)]
        for batch in slices(batches, "text"):
            held.append(_anchored(words_of(batch.column("text"), _RULE), window)[2])
            if sum(map(len, held)) >= 1_000_000:
                yield often(held)
                held = held[:1]
        yield often(held)

    counted = documents.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") > most).select("anchor").toArrow().column("anchor").to_numpy().view(np.uint64)


def _sent(kind: int, shard: np.ndarray, docs: np.ndarray, texts: np.ndarray, begin: np.ndarray, length: np.ndarray,
          keys: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """Pieces in order of their shard as one row a shard; ``sizes`` says how many of ``words`` go with each."""
    first = np.append(np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]])[:len(shard)]), len(shard))
    keyed = first if len(keys) else np.zeros_like(first)
    return pa.RecordBatch.from_arrays([
        pa.array(shard[first[:-1]].astype(np.int32)), pa.array(np.full(len(first) - 1, kind, np.int32)),
        _blobs(words, np.concatenate([[0], np.cumsum(sizes)])[first]), _blobs(length.astype(np.uint32), first), _blobs(docs, first),
        _blobs(texts, first), _blobs(begin.astype(np.uint32), first), _blobs(keys, keyed),
    ], names=["shard", "kind", "words", "lengths", "docs", "texts", "begins", "keys"])


def _pieces(batch: pa.RecordBatch, window: int, shards: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut the documents of a slice into segments of runs with one anchor, or single runs where the anchor is crowded."""
    words = words_of(batch.column("text"), _RULE)
    begin, end, anchor = _anchored(words, window)
    if not len(begin):
        return
    row = words.document()[begin]
    row_docs = batch.column("doc").fill_null(_LAST).to_numpy(zero_copy_only=False)
    row_texts = batch.column("text_hash").to_numpy(zero_copy_only=False)
    held = window_hashes(words.hashes, window)
    no_keys, no_words = np.zeros(0, np.uint64), np.zeros(0, np.uint32)

    def sent(kind: int, target: np.ndarray, row: np.ndarray, begin: np.ndarray, length: np.ndarray, keys: np.ndarray, with_words: bool = False) -> pa.RecordBatch:
        shard = target % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        row, begin, length = row[order], begin[order], length[order]
        moved = (words.hashes[_places(begin, length)] >> np.uint64(32)).astype(np.uint32) if with_words else no_words
        return _sent(kind, shard[order], row_docs[row], row_texts[row], begin - words.first[row], length,
                     keys[order] if len(keys) else keys, moved, length if with_words else np.zeros_like(length))

    # Of equal segments in this slice only those of the least document travel on.
    settled = _repeated_keys(mix(held[begin] + mix(held[end - 1] + (end - begin).astype(np.uint64))), row_docs[row])
    single = ~settled & np.isin(anchor, crowded)
    whole = ~settled & ~single
    length = end - begin + window - 1
    yield sent(_SEGMENT, anchor[whole], row[whole], begin[whole], length[whole], (anchor[whole] >> np.uint64(32)).astype(np.uint32), with_words=True)
    yield sent(_SETTLED, mix(row_docs[row[settled]].astype(np.uint64)), row[settled], begin[settled], length[settled], no_keys)
    if not single.any():
        return
    size = (end - begin)[single]
    place, segment = _places(begin[single], size), np.repeat(np.flatnonzero(single), size)
    again = _repeated_keys(held[place], row_docs[row[segment]])
    a, b = runs(again, segment)
    yield sent(_SETTLED, mix(row_docs[row[segment[a]]].astype(np.uint64)), row[segment[a]], place[a], b - a + window - 1, no_keys)
    # Equal runs that overlap or touch in one document travel as one piece.
    place, at = place[~again], row[segment[~again]]
    order = np.lexsort((place, held[place]))
    place, at = place[order], at[order]
    new = np.concatenate([[True], (held[place[1:]] != held[place[:-1]]) | (at[1:] != at[:-1]) | (np.diff(place) > window)])[:len(place)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1
    yield sent(_RUN, mix(held[place[first]]), at[first], place[first], place[last] - place[first] + window, held[place[first]])


def _values(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_buffer() for x in table.column(column)), kind)


def _repeated(table: pa.Table, window: int) -> tuple[np.ndarray, ...]:
    """Repeated word ranges among the segments of one shard."""
    lengths, docs, texts, begins, anchors = (_values(table, name, kind) for name, kind in (
        ("lengths", np.uint32), ("docs", np.int64), ("texts", np.int64), ("begins", np.uint32), ("keys", np.uint32)))
    lengths, begins = lengths.astype(np.int64), begins.astype(np.int64)
    first = np.cumsum(lengths) - lengths
    # Runs with different anchors can't be equal: what is alone with its anchor repeats nowhere.
    _, kind, count = np.unique(anchors, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count[kind] > 1)
    if not len(shared):
        return (np.zeros(0, np.int64),) * 4
    # For the same reason the segments of some anchors can be indexed without the others.
    shared = shared[np.argsort(kind[shared], kind="stable")]
    heads = np.flatnonzero(np.diff(kind[shared], prepend=-1))
    portion = (np.cumsum(lengths[shared]) - lengths[shared])[heads] // INDEX_WORDS
    words, found = _values(table, "words", np.uint32), []
    for part in np.split(shared, heads[1:][np.diff(portion) > 0]):
        row, begin, end = _repeated_runs(words[_places(first[part], lengths[part])], lengths[part], docs[part], window)
        row = part[row]
        found.append((docs[row], texts[row], begin + begins[row], end + begins[row]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _repeated_runs(words: np.ndarray, lengths: np.ndarray, docs: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words of which segments repeat those of a smaller document: segment, begin and end."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    symbols = np.unique(words, return_inverse=True)[1] + 1
    text = np.zeros(len(symbols) + len(lengths), np.int64)
    text[np.arange(len(symbols)) + owner] = symbols
    labels = np.zeros(len(text), np.int64)
    labels[np.arange(len(symbols)) + owner] = docs[owner]
    index = FMIndex(text, depth=window, labels=labels)
    streamed = np.zeros((len(lengths), int(lengths.max())), np.int64)
    streamed[owner, inner] = symbols
    earlier = index.least_labels(streamed, lengths) < docs[:, None]
    begin, end = runs(earlier.ravel(), np.repeat(np.arange(len(lengths)), streamed.shape[1]))
    row = begin // streamed.shape[1]
    return row, begin - row * streamed.shape[1], end - row * streamed.shape[1] + window - 1


def _all_pieces(documents: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """The pieces of all documents, each with the shard where it meets its equals."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // shard_bytes + 1
    # The segments of one anchor may hold a tenth as many words as a shard has bytes of text.
    most = max(shard_bytes // (10 * (2 * window - ANCHOR)), size // CROWDED)
    crowded = _crowded_anchors(documents, window, most) if shards > 1 else np.zeros(0, np.uint64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield from _pieces(batch, window, shards, crowded)

    return documents.mapInArrow(cut, _PIECES)


def _spans(documents: DataFrame, window: int, shard_bytes: int = SHARD_TEXT_BYTES) -> DataFrame:
    """Word ranges to remove: doc, text_hash, begin, end; ranges may overlap."""

    def settle(table: pa.Table) -> pa.Table:
        segments, *others = (table.filter(pa.compute.equal(table.column("kind"), kind)) for kind in (_SEGMENT, _SETTLED, _RUN))
        parts = [_repeated(segments, window)] if len(segments) else []
        for other in others:
            begins = _values(other, "begins", np.uint32).astype(np.int64)
            docs, keys = _values(other, "docs", np.int64), _values(other, "keys", np.uint64)
            found = _repeated_keys(keys, docs) if len(keys) else np.ones(len(docs), bool)
            parts.append(tuple(x[found] for x in (docs, _values(other, "texts", np.int64), begins, begins + _values(other, "lengths", np.uint32))))
        return pa.table([pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts)], names=["doc", "text_hash", "begin", "end"])

    return _all_pieces(documents, window, shard_bytes).groupBy("shard").applyInArrow(settle, _SPANS)


def remove_repeats(documents: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text", join_words: bool = False) -> DataFrame:
    """Cut every run of ``window`` words that also starts in a document with a smaller id.

    Words are separated by ASCII white space and compared unchanged.  Runs are
    judged on the input, not on what is left of it.  Returns the input's
    columns with the shortened text, then n_words and n_removed (columns of
    these names in the input are replaced).  With ``join_words`` the kept words
    of every text are joined by single spaces; otherwise texts without repeats
    stay as they are.  A null text stays null and has no words; a null id
    counts as the largest; repeated rows have the same id and don't remove each
    other.
    """
    keyed = documents.drop("n_words", "n_removed").withColumn("__text_hash", F.xxhash64(text))
    found = _spans(keyed.select(F.col(doc_id).cast("long").alias("doc"), F.col("__text_hash").alias("text_hash"), F.col(text).alias("text")), window)
    listed = found.groupBy(F.col("doc").alias("__doc"), F.col("text_hash").alias("__hash")).agg(F.collect_list(F.struct("begin", "end")).alias("__spans"))
    spans = stored(listed, "repeats")
    if (spans.agg(F.sum(F.size("__spans"))).first()[0] or 0) <= BROADCAST_SPANS:
        spans = F.broadcast(spans)
    joined = keyed.join(spans, (F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)) == F.col("__doc")) & (F.col("__text_hash") == F.col("__hash")), "left")
    columns = [c for c in keyed.columns if c != "__text_hash"]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = words_of(batch.column(text), _RULE)
            listed = batch.column("__spans")
            row = pa.compute.list_parent_indices(listed).to_numpy()
            begin, end = (x.to_numpy() + words.first[row] for x in listed.flatten().flatten())
            n = len(words.hashes)
            removed = np.cumsum((np.bincount(begin, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n]) > 0
            document = words.document()
            at = batch.schema.names.index(text)
            if join_words:
                batch = batch.set_column(at, text, join_kept(batch.column(text), words, ~removed))
            elif removed.any():
                a, b = runs(removed, document)
                batch = batch.set_column(at, text, cut_ranges(batch.column(text), words.begin[a], words.end[b - 1]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(np.diff(words.first), pa.int64()), pa.array(np.bincount(document[removed], minlength=len(batch)), pa.int64())],
                names=[*columns, "n_words", "n_removed"])

    schema = keyed.select(*columns).schema.add("n_words", "long").add("n_removed", "long")
    return joined.select(*columns, "__spans").mapInArrow(clean, schema)
