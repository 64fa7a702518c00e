"""Packing of documents into training sequences, with similar documents side by side.

Each text's byte-pair counts are projected to three numbers.  Their place on a
Hilbert curve through that space is the sort key, so neighbours on the curve
are alike.  Spark sorts the documents by ranges of the curve, and each range is
cut into full sequences as it streams by.  What is left at a range's end is cut
at powers of two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehist.llm.tokens import token_table
from lakehist.llm.words import BLOCK, slices, text_buffer

LENGTH = 2048
_DIMENSIONS, _BITS = 3, 16
_PAIRS = np.random.default_rng(11).standard_normal((_DIMENSIONS, 1 << 16)).astype(np.float32)
_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def hilbert_index(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Place on the Hilbert curve of integer points (one a row, ``bits`` bits each)."""
    x = [points[:, d].astype(np.int64) for d in range(points.shape[1])]
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for d in range(len(x)):
            high = x[d] >> b & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[d]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[d] = x[d] ^ swap if d else x[0]
    for d in range(1, len(x)):
        x[d] = x[d] ^ x[d - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> b & 1 == 1, (1 << b) - 1, 0)
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for value in x:
            index = index << 1 | ((value ^ flip) >> b & 1)
    return index


def _curve(text: pa.Array) -> np.ndarray:
    """Hilbert key of each text; texts of fewer than two bytes come first."""
    data, offsets = text_buffer(text)
    sums, counts = np.zeros((_DIMENSIONS, len(text) + 1)), np.maximum(np.diff(offsets) - 1, 1)
    for at in range(0, len(data) - 1, BLOCK):
        pair = data[at:at + BLOCK].astype(np.uint16) << 8
        after = data[at + 1:at + BLOCK + 1]
        pair = pair[:len(after)] | after
        # Pairs across two documents shift a key by too little to matter.
        first, last = np.searchsorted(offsets, [at, at + len(pair)], side="right")
        cuts = np.unique(np.concatenate([[0], offsets[first:last] - at]))
        cuts = cuts[cuts < len(pair)]
        owner = np.searchsorted(offsets, cuts + at, side="right") - 1
        for d in range(_DIMENSIONS):
            np.add.at(sums[d], owner, np.add.reduceat(_PAIRS[d][pair], cuts, dtype=np.float64))
    means = np.where(np.diff(offsets) > 1, sums[:, :-1] / counts, -1e9)
    return hilbert_index(np.clip((means.T * 0.5 + 0.5) * (1 << _BITS), 0, (1 << _BITS) - 1))


def _cuts(tokens: int, length: int) -> np.ndarray:
    """Where the sequences of a range begin: full ones, then the powers of two that make up the rest."""
    full, rest = divmod(tokens, length)
    sizes = [length] * full + [1 << b for b in reversed(range(length.bit_length())) if rest >> b & 1]
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def pack_sequences(documents: DataFrame, tokenizer: str, end_token: int, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the token ids of all documents into sequences of ``length`` (a power of two) without padding.

    Each document's ids end with ``end_token``.  Returns one row per piece:
    doc_id, start (ids of the document before it), length, doc_tokens,
    sequence_id, offset in the sequence, and ids (little-endian 32-bit).  The
    last sequences of a range are shorter, each a power of two.  A null text is
    empty and gives its end token only; repeated rows are packed each; other
    columns are ignored.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    kind = documents.schema[doc_id].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([batch.column(doc_id), batch.column(text), pa.array(_curve(batch.column(text)), pa.int64())], names=[doc_id, text, "curve"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, sequence = token_table(tokenizer), TaskContext.get().partitionId() << 40
        # What the open sequence holds so far: ids, and for each document its id, size and ids already cut off.
        ids, owners, sizes, gone = np.zeros(0, np.uint32), [], np.zeros(0, np.int64), 0

        def cut(cuts: np.ndarray) -> pa.RecordBatch:
            """Pieces up to the last cut."""
            ends = np.cumsum(sizes) - gone
            begins = np.maximum(ends - sizes, 0)
            first = np.unique(np.concatenate([begins[begins < cuts[-1]], cuts[:-1]]))
            last = np.append(first[1:], cuts[-1])
            of, within = np.searchsorted(ends, first, side="right"), np.searchsorted(cuts, first, side="right") - 1
            data = pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((np.append(first, cuts[-1]) * 4).astype(np.int32)), pa.py_buffer(ids[:cuts[-1]])])
            columns = [first - (ends - sizes)[of], last - first, sizes[of], sequence + within, first - cuts[within]]
            return pa.RecordBatch.from_arrays([pa.array([owners[i] for i in of], kinds[0]), *(pa.array(x, pa.int64()) for x in columns), data],
                                              names=[doc_id, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        kinds = [pa.int64()]
        for batch in slices(batches, text):
            kinds[0] = batch.column(doc_id).type
            new, counts = table.encode(batch.column(text).to_pylist())
            ids = np.concatenate([ids, np.insert(new, np.cumsum(counts), end_token).astype(np.uint32)])
            owners += batch.column(doc_id).to_pylist()
            sizes = np.concatenate([sizes, counts + 1])
            full = len(ids) // length
            if full:
                yield cut(np.arange(full + 1) * length)
                sequence += full
                keep = int(np.searchsorted(np.cumsum(sizes) - gone, full * length, side="right"))
                gone = int(full * length + gone - sizes[:keep].sum())
                ids, owners, sizes = ids[full * length:].copy(), owners[keep:], sizes[keep:]
        if len(ids):
            yield cut(_cuts(len(ids), length))

    along = documents.select(doc_id, text).mapInArrow(place, f"`{doc_id}` {kind}, `{text}` string, curve long")
    return (along.repartitionByRange("curve", F.xxhash64(doc_id)).sortWithinPartitions("curve", doc_id)
            .select(doc_id, text).mapInArrow(pack, f"`{doc_id}` {kind}, {_SCHEMA}"))
