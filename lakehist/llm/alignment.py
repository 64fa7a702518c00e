"""How two tokenizers cut the same texts, and which of their tokens belong together.

Both tokenizations of a text cover the same bytes.  Where a token of each ends
at the same byte, the text can be cut: the tokens between two such cuts form a
group and are linked with each other.  How many documents hold a pair of ids
linked says which tokens of one vocabulary stand for which of the other.

All steps work on whole Arrow tables of many documents: ids are flattened with
the index of their document, running sums of the tokens' bytes give their ends,
a hash join on (document, end) finds the cuts.  Each task counts the pairs of its groups before
Spark adds them up.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehist.llm.storage import stored
from lakehist.llm.tokens import byte_letters, token_table
from lakehist.llm.words import slices

# Pairs whose counts are broadcast at once, at 16 bytes each; more are looked up in several passes.
PAIRS = 4_000_000
# Pairs that a task holds before it adds equal ones up.
_HELD = 500_000
# Ids that a task remembers for the words it has seen.
_KNOWN = 1_000_000
# Groups of more tokens name each id once, with its number.
_LONG = 16
# Tokens that are aligned at once.
_MOST = 300_000
_SLICE = 1 << 19
_TOKENS = "row long, id long, a binary, b binary"
_PAIR = "pair long, n long"
_FOUND = "row long, id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class _Pieces:
    """The bytes that each token of a vocabulary stands for."""

    def __init__(self, pieces: list[bytes]):
        self.size = np.array([len(p) for p in pieces], np.int64)
        self.begin = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(pieces), np.uint8)

    def kind(self) -> np.dtype:
        """The smallest number that holds every id."""
        return np.dtype(np.uint16 if len(self.size) <= 1 << 16 else np.uint32)

    def texts(self, ids: np.ndarray, counts: np.ndarray) -> Iterator[bytes]:
        """The joined bytes of each document's tokens."""
        size = self.size[ids]
        end = np.concatenate([[0], np.cumsum(size)])
        data = self.data[np.arange(end[-1]) + np.repeat(self.begin[ids] - end[:-1], size)].tobytes()
        stops = end[np.cumsum(counts)].tolist()
        return (data[a:b] for a, b in zip([0, *stops], stops))


@lru_cache(2)
def _byte_level(path: str) -> _Pieces:
    letters = byte_letters()
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    entries = model["model"]["vocab"] | {t["content"]: t["id"] for t in model["added_tokens"]}
    pieces = [b""] * (max(entries.values()) + 1)
    for entry, number in entries.items():
        pieces[number] = bytes(letters[c] for c in entry) if all(c in letters for c in entry) else entry.encode()
    return _Pieces(pieces)


class _PieceModel:
    """A sentence-piece model that encodes each word once.

    No piece holds a space behind another character, so merging never crosses
    from one word into the next.  Texts with several spaces in a row are encoded whole.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = _Pieces([bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)])
        self.by_word = not any("▁" in p.lstrip("▁") for p in names)
        self._clear()

    def _clear(self) -> None:
        self.number, self.ids, self.ends = {}, array("i"), array("q", [0])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of each text's tokens."""
        if len(self.ids) > _KNOWN:
            self._clear()
        split = [text.split(" ") if self.by_word else [text] for text in texts]
        split = [[text] if "" in words else words for text, words in zip(texts, split)]
        number, new = self.number, []
        for words in split:
            for word in words:
                if word not in number:
                    number[word] = len(number)
                    new.append(word)
        for ids in self.model.encode(new, num_threads=1):
            self.ids.extend(ids)
            self.ends.append(len(self.ids))
        which = np.fromiter((number[word] for words in split for word in words), np.int64)
        ends, pool = np.array(self.ends), np.array(self.ids, np.int32)
        size = ends[which + 1] - ends[which]
        total = np.concatenate([[0], np.cumsum(size)])
        flat = pool[np.arange(total[-1]) + np.repeat(ends[which] - total[:-1], size)]
        return flat, np.diff(total[np.cumsum([0, *map(len, split)])])


@lru_cache(2)
def _sentence_pieces(path: str) -> _PieceModel:
    return _PieceModel(path)


@lru_cache(2)
def _token_bytes(byte_bpe: str, piece_bpe: str) -> tuple[_Pieces, _Pieces]:
    """What the tokens of both vocabularies stand for, once all texts are encoded.

    Workers live on from the tasks that encoded, so the tokenizers' memory is given back here.
    """
    found = _byte_level(byte_bpe), _sentence_pieces(piece_bpe).pieces
    token_table.cache_clear()
    _sentence_pieces.cache_clear()
    pa.default_memory_pool().release_unused()
    return found


def _packed(ids: np.ndarray, counts: np.ndarray, pieces: _Pieces) -> pa.Array:
    """Each document's ids as bytes, two for an id if the vocabulary allows it."""
    kind = pieces.kind()
    ends = (np.concatenate([[0], np.cumsum(counts)]) * kind.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype(kind))])


def _unpacked(column: pa.Array, pieces: _Pieces) -> pa.Array:
    """Packed ids as lists."""
    size = pc.binary_length(column).to_numpy() // pieces.kind().itemsize
    ids = np.frombuffer(b"".join(x.as_py() for x in column), pieces.kind())
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()), pa.array(ids.astype(np.int32)))


def _tokens(documents: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """Ids of both tokenizers, none where their bytes aren't those of the text with a space in front."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, model, letters = token_table(byte_bpe, plain_specials=True), _sentence_pieces(piece_bpe), _byte_level(byte_bpe)
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches, "text", _SLICE):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            spaced = [f" {t}" for t in texts]
            a, count_a = table.encode(spaced)
            b, count_b = model.encode(texts)
            whole = np.array([bool(t) and s.encode() == x == y for t, s, x, y in zip(texts, spaced, letters.texts(a, count_a), model.pieces.texts(b, count_b))], bool)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + len(texts))), batch.column("id"),
                _packed(a[np.repeat(whole, count_a)], np.where(whole, count_a, 0), letters),
                _packed(b[np.repeat(whole, count_b)], np.where(whole, count_b, 0), model.pieces),
            ], names=["row", "id", "a", "b"])
            row += len(texts)

    return documents.mapInArrow(encode, _TOKENS)


def _ends(lists: pa.Array, pieces: _Pieces) -> pa.Table:
    """All tokens with their document and the byte where they end in the batch's joined text."""
    ids = pc.list_flatten(lists)
    # Both tokenizers cover the same bytes, so sums that run on over all documents agree at each document's end.
    return pa.table({"document": pc.list_parent_indices(lists), "end": pc.cumulative_sum(pa.array(pieces.size[ids.to_numpy()], pa.int64())), "token": ids})


def _distinct(group: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens with their group and their number; in long groups equal tokens count as one entry."""
    count = np.ones(len(token), np.int64)
    long = np.bincount(group, minlength=1)[group] > _LONG if len(group) else np.zeros(0, bool)
    if not long.any():
        return group, token, count
    merged, times = np.unique(group[long] << 32 | token[long], return_counts=True)
    group, token = np.concatenate([group[~long], merged >> 32]), np.concatenate([token[~long], merged & 0xFFFFFFFF])
    order = np.argsort(group, kind="stable")
    return group[order], token[order], np.concatenate([count[~long], times])[order]


class Aligned:
    """The groups of a batch of documents; ``a`` and ``b`` are its tokens with their group."""

    def __init__(self, batch: pa.RecordBatch, pieces_a: _Pieces, pieces_b: _Pieces):
        self.batch = batch
        lists = _unpacked(batch.column("a"), pieces_a), _unpacked(batch.column("b"), pieces_b)
        self.counts = tuple(map(pc.list_value_length, lists))
        a, b = _ends(lists[0], pieces_a), _ends(lists[1], pieces_b)
        cuts = a.join(b.select(["document", "end"]), keys=["document", "end"], join_type="inner").select(["document", "end"]).sort_by("end")
        self.document, end = cuts.column("document").to_numpy(), cuts.column("end").to_numpy()
        self.a, self.b = (t.append_column("group", pa.array(np.searchsorted(end, t.column("end").to_numpy()))) for t in (a, b))

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of either side in each group."""
        return tuple(np.bincount(t.column("group").to_numpy(), minlength=len(self.document)) for t in (self.a, self.b))

    def pairs(self) -> pa.Table:
        """document, pair (both ids in one number) and times: how often each document links them."""
        (group_a, a, n_a), (group_b, b, n_b) = (_distinct(t.column("group").to_numpy(), t.column("token").to_numpy()) for t in (self.a, self.b))
        size = np.bincount(group_b, minlength=len(self.document))
        partners = size[group_a]
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + np.repeat((np.cumsum(size) - size)[group_a], partners)
        linked = pa.table({"document": self.document[group_a[left]], "pair": a[left].astype(np.int64) << 32 | b[right], "times": n_a[left] * n_b[right]})
        return linked.group_by(["document", "pair"]).aggregate([("times", "sum")]).rename_columns({"times_sum": "times"})

    def written(self) -> pa.Array:
        """The groups of each document as text: ids of a, a bar, ids of b; groups are parted by semicolons."""
        sides = [pc.binary_join(_texts(pc.cast(t.column("token").combine_chunks(), pa.string()), n), ",") for t, n in zip((self.a, self.b), self.sizes())]
        groups = pc.binary_join_element_wise(*sides, "|")
        return pc.binary_join(_texts(groups, np.bincount(self.document, minlength=len(self.batch))), ";")


def _texts(values: pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def _bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most ``_MOST`` tokens, or one document."""
    for batch in batches:
        tokens = np.cumsum(pc.add(pc.binary_length(batch.column("a")), pc.binary_length(batch.column("b"))).to_numpy().astype(np.int64)) // 2
        at = 0
        while at < len(batch):
            done = tokens[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(tokens, done + _MOST, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def _pair_counts(tokens: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """In how many documents each pair of ids is linked, and whether no other pair of its ``a`` is in more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held = _token_bytes(byte_bpe, piece_bpe), []

        def added() -> pa.Table:
            return pa.concat_tables(held).group_by("pair").aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

        for batch in _bounded(batches):
            found = Aligned(batch, *pieces).pairs().group_by("pair").aggregate([([], "count_all")])
            held.append(found.rename_columns({"count_all": "n"}))
            if sum(map(len, held)) > _HELD:
                held = [added()]
                if len(held[0]) > _HELD // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from added().to_batches()

    counts = tokens.select("a", "b").mapInArrow(count, _PAIR).groupBy("pair").agg(F.sum("n").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.shiftright("pair", 32))))


def _scores(known: tuple[np.ndarray, np.ndarray], aligned: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """For each document its links whose pair is the best of its ``a``, and the sum of all links' counts."""
    keys, counts = known
    pairs = aligned.pairs()
    wanted = pairs.column("pair").to_numpy()
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    count = np.where(keys[at] == wanted, counts[at], 0) if len(keys) else np.zeros(len(wanted), np.int64)
    document, times = pairs.column("document").to_numpy(), pairs.column("times").to_numpy()
    best, total = np.zeros(len(aligned.batch), np.int64), np.zeros(len(aligned.batch), np.int64)
    np.add.at(best, document, np.where(count < 0, times, 0))
    np.add.at(total, document, np.abs(count) * times)
    return best, total


def _scorer(known: Broadcast, byte_bpe: str, piece_bpe: str, with_groups: bool) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _token_bytes(byte_bpe, piece_bpe)
        for batch in _bounded(batches):
            aligned = Aligned(batch, *pieces)
            size_a, size_b = aligned.sizes()
            links = np.zeros(len(batch), np.int64)
            np.add.at(links, aligned.document, size_a * size_b)
            counted = [*aligned.counts, np.bincount(aligned.document, minlength=len(batch)), links]
            columns = [*counted, *_scores(known.value, aligned)]
            groups = aligned.written() if with_groups else pa.nulls(len(batch), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), *(pa.array(c).cast(pa.int64()) for c in columns), groups],
                                             names=["row", "id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return score


def align_tokenizers(documents: DataFrame, byte_bpe: str, piece_bpe: str, doc_id: str = "doc_id", text: str = "text", most_pairs: int = PAIRS) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (a) with those of a sentence-piece model (b) in every whole text.

    Both files must be readable by every executor.  Strings of special tokens
    inside texts are plain text.  Returns one row per input row: doc_id, n_a and
    n_b (tokens), n_groups, n_links (pairs of tokens that share a group), n_best
    (links whose pair of ids is in as many documents as any pair of its a),
    count_sum (over all links the documents that hold their pair) and groups
    (``a1,a2|b1;a3|b2,b3``).

    Null and empty texts, and those that a tokenizer doesn't give back byte by
    byte, have no tokens: zeros and an empty string.  Repeated rows count as
    documents each; other columns are ignored, whatever their names.
    """
    rows = documents.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    tokens = stored(_tokens(rows, byte_bpe, piece_bpe), "alignment")
    counts = stored(_pair_counts(tokens, byte_bpe, piece_bpe), "alignment")
    blocks = counts.count() // most_pairs + 1
    spark, found = documents.sparkSession, None
    for block in range(blocks):
        # The pairs of a block are few enough to be sent to every task; a negative count marks the best ones.
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block)
        known = part.select("pair", F.when(F.col("best"), -F.col("n")).otherwise(F.col("n")).alias("n")).toArrow().sort_by("pair")
        sent = spark.sparkContext.broadcast(tuple(known.column(c).to_numpy() for c in ("pair", "n")))
        scored = tokens.mapInArrow(_scorer(sent, byte_bpe, piece_bpe, block == 0), _FOUND)
        if blocks > 1:
            scored = stored(scored, "alignment")
            sent.destroy()
        found = scored if found is None else found.union(scored)
    if blocks > 1:
        first = [F.max(c).alias(c) for c in ("id", "n_a", "n_b", "n_groups", "n_links")]
        found = found.groupBy("row").agg(*first, F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"), F.max("groups").alias("groups"))
    return found.drop("row").withColumnRenamed("id", doc_id)
