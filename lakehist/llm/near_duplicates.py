"""Groups of near-duplicate documents by MinHash, banding and connected components.

1. Every document gets its number of distinct shingles, a key of its whole
   shingle set, and the minima of many universal hashes, cut into bands.
2. Documents with one set form a class; only its representative goes on.  A
   group of exact copies, however large, thus becomes one document.
3. Representatives that agree in a band share a bucket.  Each is compared with
   a few leaders of its bucket, not with all members.
4. Pairs pass a check of their signatures, then one of their full sets.
5. Links become components.  Where members of a bucket are still in different
   components, the bucket is compared block by block, so that no link is lost.
   A block only returns links that join two components, never all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehist.llm.components import connected_components
from lakehist.llm.storage import stored
from lakehist.llm.words import WHITE_SPACE, Words, mix, slices, window_hashes, word_rule, words_of

SHINGLE = 5
SIMILARITY = 0.8
# Chance that a pair right at the threshold shares no band.
MISS = 1e-5
LEADERS = 3
# Members of a bucket in one block; two blocks are compared in one task.
BLOCK_MEMBERS = 2_048
# Ids that are broadcast (8 bytes each); more are joined by shuffle.
BROADCAST_IDS = 2_000_000
_RULE = word_rule(WHITE_SPACE, fold_case=True)


def _bands(similarity: float) -> tuple[int, int]:
    """Number of bands and of minima in each."""
    rows = 8 if similarity >= 0.84 else 6
    return math.ceil(math.log(MISS) / math.log(1 - similarity**rows)), rows


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document in order, and where each document's begin."""
    count = np.diff(words.first)
    document = words.document()
    n = len(words.hashes)
    left = words.first[document + 1] - np.arange(n) if n else np.zeros(0, np.int64)
    hashes = window_hashes(words.hashes, size) if n else words.hashes
    starts = left >= size
    # A document with fewer words than a shingle is one shingle as a whole.
    short = np.flatnonzero((count > 0) & (count < size))
    for length in range(1, size):
        at = words.first[short[count[short] == length]]
        if len(at):
            total = np.zeros(len(at), np.uint64)
            for j in range(length):
                total = mix(total * np.uint64(31) + words.hashes[at + j] + np.uint64(length))
            hashes[at], starts[at] = total, True
    bits = len(count).bit_length()
    packed = np.sort(document[starts].astype(np.uint64) << np.uint64(64 - bits) | hashes[starts] >> np.uint64(bits))
    packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])] if len(packed) else packed
    first = np.searchsorted(packed >> np.uint64(64 - bits), np.arange(len(count) + 1, dtype=np.uint64))
    return packed << np.uint64(bits) >> np.uint64(16), first


def _profiles(documents: DataFrame, size: int, similarity: float) -> DataFrame:
    """doc, n, set_key (2 numbers), bands and sketch (one byte of each minimum)."""
    bands, rows = _bands(similarity)
    odd = np.random.default_rng(5).integers(0, 2**32, (2, bands * rows), dtype=np.uint32) | np.uint32(1)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, first = _shingles(words_of(batch.column("text"), _RULE), size)
            n = np.diff(first)
            full = np.flatnonzero(n)
            keys, found = np.zeros((2, len(n)), np.uint64), np.zeros((len(n), bands), np.uint64)
            minima = np.zeros((bands * rows, len(n)), np.uint32)
            if len(full):
                for k in range(2):
                    keys[k, full] = np.add.reduceat(mix(values + np.uint64(k)), first[full])
                x = (mix(values) >> np.uint64(32)).astype(np.uint32)
                for k in range(bands * rows):
                    minima[k, full] = np.minimum.reduceat(x * odd[0, k] + odd[1, k], first[full])
                for band in range(bands):
                    total = np.full(len(n), band, np.uint64)
                    for k in range(band * rows, band * rows + rows):
                        total = mix(total + minima[k])
                    found[:, band] = total
            sketch = (mix(minima.T.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc"), pa.array(n, pa.int64()), *(pa.array(k.view(np.int64)) for k in keys),
                pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * bands, pa.int32()), pa.array(found.ravel().view(np.int64))),
                pa.array([x.tobytes() for x in sketch], pa.binary()),
            ], names=["doc", "n", "key_a", "key_b", "bands", "sketch"])

    return documents.mapInArrow(profile, "doc long, n long, key_a long, key_b long, bands array<long>, sketch binary")


def _full_sets(documents: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """doc and its sorted distinct shingles, for the documents whose ids are given."""
    ids = stored(ids.distinct(), "ids")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, first = _shingles(words_of(batch.column("text"), _RULE), size)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array([values[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())], names=["doc", "shingles"])

    return stored(documents.join(ids, "doc", "left_semi").mapInArrow(sets, "doc long, shingles binary"), "sets")


def _least_estimate(similarity: float) -> float:
    """Share of equal minima that a linked pair has: five standard deviations below the threshold."""
    return similarity - 5 * math.sqrt(similarity * (1 - similarity) / math.prod(_bands(similarity)))


def _linked(a: pa.Buffer, b: pa.Buffer, similarity: float) -> bool:
    """Whether two full shingle sets are similar enough."""
    both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared * 10_000 >= round(similarity * 10_000) * (len(both) - shared)


def _of_pairs(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """The pairs with both documents' value."""
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("doc").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def _confirmed(pairs: DataFrame, profiles: DataFrame, documents: DataFrame, size: int, similarity: float) -> DataFrame:
    """Pairs whose shingle sets are similar enough: first by signature, then by the full sets."""
    hashes, least = math.prod(_bands(similarity)), _least_estimate(similarity)

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), hashes) for c in ("sketch_a", "sketch_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))

    def equal_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_linked(a.as_buffer(), b.as_buffer(), similarity) for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    likely = stored(_of_pairs(pairs, profiles, "sketch").mapInArrow(alike, "a long, b long"), "pairs")
    sets = _full_sets(documents, likely.select(F.explode(F.array("a", "b")).alias("doc")), size)
    return stored(_of_pairs(likely, sets, "shingles").mapInArrow(equal_enough, "a long, b long"), "links")


def _likely_pairs(table: pa.Table, similarity: float) -> Iterator[tuple[int, int]]:
    """Pairs of rows in different components whose signatures agree, each in the first band that they share."""
    component, n, block, band = (table.column(x).to_numpy() for x in ("component", "n", "block", "band"))
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(table), -1)
    bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    across, least = block.min() != block.max(), _least_estimate(similarity)
    for a in range(len(table) - 1):
        b = np.arange(a + 1, len(table))
        fits = (component[b] != component[a]) & (np.minimum(n[b], n[a]) >= similarity * np.maximum(n[b], n[a]) - 1e-6)
        if across:
            fits &= block[b] != block[a]
        b = b[fits]
        b = b[(sketch[b] == sketch[a]).mean(axis=1) >= least]
        b = b[~(bands[b, :band[a]] == bands[a, :band[a]]).any(axis=1)]
        for other in b.tolist():
            yield a, other


def _missing_links(members: DataFrame, documents: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links between different components within a bucket, at most one fewer than the bucket has members.

    ``members`` has bucket, size, band, doc, component, n, bands and sketch.
    """
    blocks = F.ceil(F.col("size") / BLOCK_MEMBERS)
    members = members.withColumn("block", F.pmod(F.xxhash64("doc"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    members = members.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "size")

    def with_partner(table: pa.Table) -> pa.Table:
        found = {x for pair in _likely_pairs(table, similarity) for x in pair}
        return table.select(["doc"]).take(pa.array(sorted(found), pa.int64()))

    def links(table: pa.Table) -> pa.Table:
        docs, sets = table.column("doc").to_pylist(), [x.as_buffer() for x in table.column("shingles")]
        group = table.column("component").to_numpy().copy()
        found = []
        for a, b in _likely_pairs(table, similarity):
            if group[a] != group[b] and _linked(sets[a], sets[b], similarity):
                found.append((docs[a], docs[b]))
                group[group == group[b]] = group[a]
        return pa.table([pa.array([x[k] for x in found], pa.int64()) for k in range(2)], names=["a", "b"])

    task = ["bucket", "low", "high"]
    sets = _full_sets(documents, members.groupBy(*task).applyInArrow(with_partner, "doc long"), size)
    return stored(members.join(sets, "doc").groupBy(*task).applyInArrow(links, "a long, b long"), "links")


def group_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id (least id of the document's group) and kept (true for that one document).

    Two documents are linked if their sets of ``shingle``-word runs have a
    Jaccard similarity of at least ``similarity``.  Words are separated by
    ASCII white space, A-Z count as a-z.  A document with fewer words is one
    shingle; one without words, or with a null text or id, is alone and kept.
    Rows with one id count as one document.  Other columns are ignored.
    """
    documents = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    profiles = stored(_profiles(documents, shingle, similarity), "profiles")
    worded = profiles.where("n > 0 and doc is not null")
    classes = stored(worded.groupBy("key_a", "key_b").agg(F.min("doc").alias("first")), "classes")
    leaders_only = profiles.join(classes, ["key_a", "key_b"]).where(F.col("doc") == F.col("first"))
    chosen = stored(leaders_only.select("doc", "n", "bands", "sketch").dropDuplicates(["doc"]), "representatives")

    members = chosen.select(F.posexplode("bands").alias("band", "bucket"), "doc")
    leaders = members.groupBy("bucket").agg(*[F.min_by("doc", F.xxhash64("doc", F.lit(k))).alias(f"leader_{k}") for k in range(LEADERS)],
                                            F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(leaders, "bucket"), "buckets")
    pairs = shared.select("doc", F.explode(F.array_distinct(F.array(*[f"leader_{k}" for k in range(LEADERS)]))).alias("leader")).where("doc <> leader")
    pairs = pairs.select(F.least("doc", "leader").alias("a"), F.greatest("doc", "leader").alias("b")).distinct()
    links = _confirmed(pairs, chosen, documents, shingle, similarity)
    groups = connected_components(links)

    # In a bucket of two the only pair is tested already.
    labelled = stored(shared.where("size > 2").select("bucket", "size", "band", "doc").join(groups, F.col("doc") == F.col("node"), "left")
                      .select("bucket", "size", "band", "doc", F.coalesce("component", "doc").alias("component")), "buckets")
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    undecided = stored(labelled.join(mixed.select("bucket"), "bucket", "left_semi").join(chosen, "doc"), "buckets")
    if not undecided.isEmpty():
        more = _missing_links(undecided, documents, shingle, similarity)
        if not more.isEmpty():
            groups = connected_components(links.union(more))

    of_class = classes.join(groups, F.col("first") == F.col("node"), "left").select("key_a", "key_b", F.coalesce("component", "first").alias("component"))
    found = profiles.join(of_class, ["key_a", "key_b"], "left")
    component = F.when((F.col("n") > 0) & F.col("doc").isNotNull(), F.col("component")).otherwise(F.col("doc"))
    return found.select(F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that have a near-duplicate of a smaller id in their group; all columns stay."""
    groups = group_near_duplicates(documents, similarity, shingle, doc_id, text)
    dropped = stored(groups.where("not kept").select(F.col(doc_id).alias("__dropped")).distinct(), "dropped")
    if dropped.count() <= BROADCAST_IDS:
        dropped = F.broadcast(dropped)
    return documents.join(dropped, F.col(doc_id).cast("long") == F.col("__dropped"), "left_anti")
