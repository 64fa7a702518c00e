"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector over hashed letter groups.  Training
clusters each language's vectors into a few centroids; a text takes the
language of the centroid with the greatest cosine, and is rejected when even
that one is too far away for a text of its variety: short or monotonous texts
have few different letter groups, so their cosines are small in every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehist.llm.words import BLOCK, slices, text_buffer

DIMENSIONS = 1 << 12
CENTROIDS = 4
# Labelled texts that training reads at most, for each language.
SAMPLE = 1_500
# A text is too far from every centroid below this share of the usual cosine at its variety.
REJECT_BELOW = 0.3
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: np.ndarray  # of each centroid
    centroids: np.ndarray  # one a row, length 1
    weight: np.ndarray  # inverse document frequency of each dimension
    usual: np.ndarray  # cosine that 95 % of the training texts reach, by variety


def _fold() -> np.ndarray:
    """Byte classes: letters in lower case, everything else in ASCII one class."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[97:123] = np.arange(97, 123)
    table[65:91] = table[97:123]
    return table


_FOLD = _fold()


def _vectors(text: pa.Array) -> np.ndarray:
    """Counts of hashed groups of two and three bytes, one text a row."""
    data, offsets = text_buffer(text)
    found = np.zeros((len(text), DIMENSIONS), np.float32)
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        for at in range(a, b, BLOCK):
            x = _FOLD[data[at:min(b, at + BLOCK + 2)]].astype(np.uint32)
            pairs = x[:-1] * np.uint32(0x9E3779B1) + x[1:] * np.uint32(0x85EBCA6B)
            triples = pairs[:-1] + x[2:] * np.uint32(0xC2B2AE35) + np.uint32(0x27D4EB2F)
            for group in (pairs, triples):
                group ^= group >> np.uint32(15)
                found[row] += np.bincount((group * np.uint32(0x2C1B3C6D)) >> np.uint32(20), minlength=DIMENSIONS)
    return found


def _scaled(counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * weight
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _level(counts: np.ndarray) -> np.ndarray:
    """Variety of each text: its number of different letter groups, in powers of two."""
    return np.log2(1 + np.count_nonzero(counts, axis=1)).astype(np.int64)


def _usual_cosines(level: np.ndarray, cosine: np.ndarray, least: int = 20) -> np.ndarray:
    """Low quantile of the cosines at each level; levels of few texts take that of the level below, or 0."""
    usual = np.zeros(DIMENSIONS.bit_length())
    for k in range(1, len(usual)):
        found = cosine[level == k]
        usual[k] = np.quantile(found, 0.05) if len(found) >= least else usual[k - 1]
    return usual


def train_languages(labelled: DataFrame, text: str = "text", language: str = "lang", sample: int = SAMPLE) -> LanguageModel | None:
    """Fit centroids on at most ``sample`` texts of each language, chosen by a hash of the text.

    Rows with a null text or language are left out; None if nothing is left.
    """
    from pyspark.sql import Window

    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(F.col(language).alias("language"), F.xxhash64(text).alias("at"), F.col(text).alias("text"))
    # The bound of each language's hash range comes from its count; the window then ranks few rows.
    total = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not total:
        return None
    share = F.create_map(*[F.lit(x) for k, n in total.items() for x in (k, min(1.0, 1.5 * sample / n))])
    few = rows.where(F.pmod(F.col("at"), F.lit(1_000_003)) < share[F.col("language")] * 1_000_003)
    picked = few.withColumn("n", F.row_number().over(Window.partitionBy("language").orderBy("at"))).where(F.col("n") <= sample)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = np.minimum(_vectors(batch.column("text")), 65_535).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([batch.column("language"), pa.array([x.tobytes() for x in counts], pa.binary())], names=["language", "counts"])

    languages, counts = [], []
    for row in picked.select("language", "text").mapInArrow(vectors, "language string, counts binary").toLocalIterator():
        languages.append(row["language"])
        counts.append(np.frombuffer(row["counts"], np.uint16))
    order = sorted(range(len(counts)), key=lambda i: (languages[i], counts[i].tobytes()))
    counts, languages = np.stack([counts[i] for i in order]), np.array(languages)[order]
    weight = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1).astype(np.float32)
    centroids, names = [], []
    for name in np.unique(languages):
        found = _clusters(_scaled(counts[languages == name].astype(np.float32), weight))
        centroids.append(found)
        names += [str(name)] * len(found)
    centroids = np.concatenate(centroids)
    cosine = np.concatenate([np.max(_scaled(counts[at:at + 1024].astype(np.float32), weight) @ centroids.T, axis=1) for at in range(0, len(counts), 1024)])
    return LanguageModel(np.array(names), centroids, weight, _usual_cosines(_level(counts), cosine))


def _clusters(vectors: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Centroids of spherical k-means, started from vectors far from one another."""
    chosen = [vectors.mean(axis=0)]
    for _ in range(min(CENTROIDS, len(vectors)) - 1):
        chosen.append(vectors[np.argmin(np.max(vectors @ np.stack(chosen).T, axis=1))])
    centroids = np.stack(chosen)
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        kept = [vectors[nearest == k].mean(axis=0) for k in range(len(centroids)) if (nearest == k).sum() * 50 >= len(vectors)]
        centroids = np.stack(kept or [vectors.mean(axis=0)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids.astype(np.float32)


def identify_language(documents: DataFrame, model: LanguageModel | None, text: str = "text", reject_below: float = REJECT_BELOW) -> DataFrame:
    """The documents with ``language``, its cosine ``score`` (0 to 1) and ``rejected``.

    Texts that are null or have no letter, and all texts if there is no model,
    are ``und`` with score 0 and rejected.  Others get the nearest language and
    are rejected if their cosine is below ``reject_below`` times the one that
    nearly all training texts of that variety reach.  Input columns with
    the three new names are replaced; repeated rows get equal results.
    """
    documents = documents.drop("language", "score", "rejected")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in slices(batches, text):
            lettered = pa.compute.fill_null(pa.compute.match_substring_regex(batch.column(text), r"\pL"), False).to_numpy(zero_copy_only=False)
            names, score, least = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch)), np.zeros(len(batch))
            if fitted is not None:
                for at in range(0, len(batch), 1024):
                    counts = _vectors(batch.column(text)[at:at + 1024])
                    cosine = _scaled(counts, fitted.weight) @ fitted.centroids.T
                    least[at:at + 1024] = reject_below * fitted.usual[_level(counts)]
                    names[at:at + 1024] = fitted.languages[np.argmax(cosine, axis=1)]
                    score[at:at + 1024] = np.clip(np.max(cosine, axis=1), 0, 1)
                names[~lettered], score[~lettered] = UNKNOWN, 0
            known = lettered & (score >= least) & (fitted is not None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(score), pa.array(~known)],
                                             names=[*batch.schema.names, "language", "score", "rejected"])

    schema = documents.select("*").schema.add("language", "string").add("score", "double").add("rejected", "boolean")
    return documents.mapInArrow(identify, schema)
