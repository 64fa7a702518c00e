"""Benchmark passages in training documents, found through an FM-index of each shard.

The benchmark's items are cut into phrases of a fixed number of words.  Each
shard of documents (a few MB of text) becomes a sequence of word numbers with
an FM-index over it.  All phrases are searched backwards at once, occurrences
are located by sampled suffix positions, and hits that overlap merge into one
removal span.  Documents never leave their partition.

Words outside the benchmark's vocabulary can't be part of a hit, so the index
holds them as separators only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehist.llm.fm_index import FMIndex
from lakehist.llm.words import PUNCTUATION, cut_ranges, runs, slices, text_buffer, word_rule, words_of

WINDOW = 10
SHARD_BYTES = 8 << 20
# Benchmark text that is broadcast in one piece; a larger benchmark is searched piece by piece.
BLOCK_BYTES = 16 << 20
_RULE = word_rule(PUNCTUATION, fold_case=True)


class Phrases(NamedTuple):
    """Distinct phrases of some benchmark items, as rows of word numbers."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    # Items that hold phrase p: items[first[p]:first[p + 1]].
    items: np.ndarray
    first: np.ndarray


def phrases_of(ids: list[str | None], texts: list[str | None], window: int = WINDOW) -> Phrases | None:
    """All phrases of the items; an item with fewer words than the window is one phrase."""
    words = words_of(pa.array(texts, pa.string()), _RULE)
    if not len(words.hashes):
        return None
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    count = np.diff(words.first)
    item = np.repeat(np.arange(len(texts)), np.where(count, np.maximum(count - window + 1, 1), 0))
    first_of_item = np.concatenate([[True], item[1:] != item[:-1]])
    place = np.arange(len(item))
    start = words.first[item] + place - np.maximum.accumulate(np.where(first_of_item, place, 0))
    lengths = np.minimum(count[item], window)
    steps = np.arange(window)
    symbols = np.where(steps < lengths[:, None], numbers[np.minimum(start[:, None] + steps, len(numbers) - 1)] + 1, 0)
    symbols, phrase = np.unique(symbols, axis=0, return_inverse=True)
    held = np.unique(np.stack([phrase.ravel(), item], axis=1), axis=0)
    return Phrases(vocabulary, symbols, (symbols > 0).sum(axis=1), np.array([x or "" for x in ids], object)[held[:, 1]],
                   np.searchsorted(held[:, 0], np.arange(len(symbols) + 1)))


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the ranges one after another, and the range each is from."""
    size = end - begin
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + begin[owner], owner


def _search(words, document: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, set[tuple[int, str]]]:
    """Word ranges of all occurrences, and the items that occur in each document."""
    nothing = np.zeros(0, np.int64)
    number = np.searchsorted(phrases.vocabulary, words.hashes)
    known = phrases.vocabulary[np.minimum(number, len(phrases.vocabulary) - 1)] == words.hashes
    begin, end = runs(known, document)
    long_enough = end - begin >= phrases.lengths.min()
    word, run = _ranges(begin[long_enough], end[long_enough])
    if not len(word):
        return nothing, nothing, set()
    text = np.zeros(len(word) + run[-1] + 1, np.int64)
    word_at = np.zeros(len(text), np.int64)
    place = np.arange(len(word)) + run
    text[place], word_at[place] = number[word] + 1, word
    index = FMIndex(text)
    low, high = index.search(phrases.symbols, phrases.lengths)
    rows, phrase = _ranges(low, np.maximum(low, high))
    start = word_at[index.locate(rows)]
    pairs = np.unique(document[start] * len(phrases.symbols) + phrase)
    found = {(int(d), x) for d, p in zip(*divmod(pairs, len(phrases.symbols))) for x in phrases.items[phrases.first[p]:phrases.first[p + 1]]}
    return start, start + phrases.lengths[phrase], found


def _marked(text: pa.Array, blocks: list) -> dict:
    """Counts, items and byte spans of benchmark passages for one shard of texts."""
    words = words_of(text, _RULE)
    document, n = words.document(), len(words.hashes)
    change, found = np.zeros(n + 1, np.int64), set()
    for block in blocks if n else []:
        start, end, items = _search(words, document, block.value)
        change += np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1)
        found |= items
    hit = np.cumsum(change[:n]) > 0
    begin, end = runs(hit, document) if n else (np.zeros(0, np.int64),) * 2
    items: list[list[str]] = [[] for _ in range(len(text))]
    for d, item in sorted(found):
        items[d].append(item)
    return {"n_words": np.diff(words.first), "n_hit": np.bincount(document[hit], minlength=len(text)), "items": items,
            "owner": document[begin], "begin": words.begin[begin], "end": words.end[end - 1]}


def _benchmark_blocks(items: DataFrame, id_col: str, text_col: str, window: int) -> list:
    """The benchmark's phrases as broadcast variables, each made from a bounded part of the items."""
    spark = items.sparkSession
    items = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BLOCK_BYTES + 1
    made = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        phrases = phrases_of([r.id for r in rows], [r.text for r in rows], window)
        if phrases:
            made.append(spark.sparkContext.broadcast(phrases))
    return made


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, doc_id: str = "doc_id",
                            text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per document its words, the words inside benchmark passages, the items found and the spans to remove.

    Words are runs of ASCII letters (case ignored), digits and non-ASCII
    characters.  Returns doc_id, n_words, n_hit, items (distinct ids as sorted
    strings; a null id is the empty string) and spans (byte ranges of the UTF-8
    text).  A null or empty text has no words; repeated rows are each
    reported; an empty benchmark marks nothing.  Other columns are ignored.
    """
    blocks = _benchmark_blocks(benchmark, item_id, item_text, window)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SHARD_BYTES):
            found = _marked(batch.column(text), blocks)
            _, offsets = text_buffer(batch.column(text))
            spans = pa.StructArray.from_arrays([pa.array(found[k] - offsets[found["owner"]], pa.int64()) for k in ("begin", "end")], ["begin", "end"])
            first = np.searchsorted(found["owner"], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(doc_id), pa.array(found["n_words"], pa.int64()), pa.array(found["n_hit"], pa.int64()),
                pa.array(found["items"], pa.list_(pa.string())), pa.ListArray.from_arrays(pa.array(first), spans),
            ], names=[doc_id, "n_words", "n_hit", "items", "spans"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, text).mapInArrow(
        mark, f"`{doc_id}` {kind}, n_words long, n_hit long, items array<string>, spans array<struct<begin: long, end: long>>")


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                              item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents with every benchmark passage cut out of their text; all columns stay, other texts are unchanged."""
    blocks = _benchmark_blocks(benchmark, item_id, item_text, window)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SHARD_BYTES):
            found = _marked(batch.column(text), blocks)
            if len(found["begin"]):
                batch = batch.set_column(batch.schema.names.index(text), text, cut_ranges(batch.column(text), found["begin"], found["end"]))
            yield batch

    return documents.mapInArrow(clean, documents.schema)
