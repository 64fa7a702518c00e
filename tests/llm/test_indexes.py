"""The FM-index, word hashes and the two operators built on them, against plain searches."""

from __future__ import annotations

import collections
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakehist.llm import repeats
from lakehist.llm.decontaminate import find_benchmark_passages, remove_benchmark_passages
from lakehist.llm.fm_index import FMIndex, suffix_array
from lakehist.llm.repeats import remove_repeats
from lakehist.llm.words import Words


@pytest.mark.parametrize("length,symbols", [(1, 2), (60, 3), (900, 5), (900, 200)])
def test_index_finds_every_occurrence(length, symbols):
    rng = np.random.default_rng(length)
    text = rng.integers(0, symbols, length)
    text = np.concatenate([text, text[:length // 2]])
    ended = np.append(text + 1, 0)
    assert list(suffix_array(ended)) == sorted(range(len(ended)), key=lambda i: tuple(ended[i:]))
    index = FMIndex(text)
    phrases, lengths = rng.integers(0, symbols, (80, 4)), rng.integers(1, 5, 80)
    for phrase, n, low, high in zip(phrases, lengths, *index.search(phrases, lengths)):
        expected = [i for i in range(len(text) - n + 1) if (text[i:i + n] == phrase[:n]).all()]
        assert sorted(index.locate(np.arange(low, max(low, high)))) == expected


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("window", [5, 13])
def test_repeats_match_a_plain_search(documents, rows, window):
    last = 2**63
    least = {}
    for i, text, *_ in rows:
        words = _words(text)
        for j in range(len(words) - window + 1):
            key = tuple(words[j:j + window])
            least[key] = min(least.get(key, last), last if i is None else i)
    expected = collections.Counter()
    for i, text, *_ in rows:
        words = _words(text)
        cut = {k for j in range(len(words) - window + 1) if least[tuple(words[j:j + window])] < (last if i is None else i) for k in range(j, j + window)}
        expected[i, None if text is None else " ".join(w for k, w in enumerate(words) if k not in cut), len(words), len(cut)] += 1
    found = remove_repeats(documents.withColumn("n_words", F.lit("clash")), window, join_words=True)
    assert collections.Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in found.collect()) == expected


def test_texts_without_repeats_stay_as_they_are(documents, rows):
    texts = collections.Counter((r[0], r[1]) for r in rows)
    for r in remove_repeats(documents, 50).collect():
        assert r.n_removed or (r.doc_id, r.text) in texts


def _cut_words(spans):
    """The words to cut of each document and text."""
    cut = collections.defaultdict(set)
    for r in spans.collect():
        cut[r.doc, r.text_hash].update(range(r.begin, r.end))
    return cut


def test_edges_of_a_common_passage_spread_over_shards(spark, documents):
    keyed = lambda df: df.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("text_hash"), "text")
    # Made-up documents: one passage of 40 words between 10 and 10 words of their own.
    passage = " ".join(f"common{i}" for i in range(40))
    own = lambda side: " ".join(f"{{0}}{side}{i}" for i in range(10))
    many = keyed(spark.createDataFrame([(n, f"{own('a')} {passage} {own('b')}".format(n)) for n in range(3_000)], "doc_id long, text string"))
    load = [r.n for r in repeats._all_pieces(many, 13, 30_000).groupBy("shard").agg((F.sum(F.octet_length("docs")) / 8).alias("n")).collect()]
    assert max(load) < 2 * sum(load) / len(load)
    cut = _cut_words(repeats._spans(many, 13, 30_000))
    assert len(cut) == 2_999 and all(doc and words == set(range(10, 50)) for (doc, _), words in cut.items())
    # With hardly any room in a shard nearly all runs travel alone; the result stays the same.
    assert _cut_words(repeats._spans(keyed(documents), 5, 50)) == _cut_words(repeats._spans(keyed(documents), 5))


def test_a_shard_is_indexed_in_portions(monkeypatch):
    # Made-up documents: the second slice of the input repeats all texts of the first.
    rng = np.random.default_rng(4)
    texts = [" ".join(map(str, rng.integers(0, 5_000, 1_000))) for _ in range(300)]
    slices = [pa.RecordBatch.from_pydict({"doc": np.arange(300) + n, "text_hash": np.arange(300), "text": texts}) for n in (0, 300)]
    sent = [next(repeats._pieces(x, 13, 1, np.zeros(0, np.uint64))) for x in slices]
    shard = pa.Table.from_batches(sent)
    words = sum(len(x.as_buffer()) for x in shard.column("words")) // 4

    def repeated():
        tracemalloc.start()
        try:
            return sorted(zip(*(x.tolist() for x in repeats._repeated(shard, 13)))), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    found, peak = repeated()
    assert peak < 50 * words
    covered = np.zeros((300, 1_001), np.int64)
    for doc, text, begin, end in found:
        assert doc == text + 300
        covered[text, begin] += 1
        covered[text, end] -= 1
    assert (np.cumsum(covered, 1)[:, :1_000] > 0).all()
    monkeypatch.setattr(repeats, "INDEX_WORDS", 10 * words)
    assert repeated()[0] == found


def test_passages_far_into_a_long_document_keep_their_anchors():
    hashes = np.random.default_rng(3).integers(0, 2**63, (1 << 23) + 3_000, dtype=np.uint64)
    begin, end, anchor = repeats._anchored(Words(hashes, hashes, hashes, np.array([0, len(hashes)])), 13)
    assert (end - begin).max() <= 13 - repeats.ANCHOR + 1 and (end - begin).sum() == len(hashes) - 12
    for start in ((1 << 23) - 1_000, (1 << 23) + 1_000):
        part = hashes[start:start + 2_000]
        alone = repeats._anchored(Words(part, part, part, np.array([0, len(part)])), 13)
        inside = np.flatnonzero((begin >= start) & (end <= start + len(part) - 12))
        assert len(inside) and set(zip(begin[inside] - start, anchor[inside])) <= set(zip(alone[0], alone[2]))


def test_benchmark_passages(spark, documents, rows, nothing):
    long = next(t for _, t, *_ in rows if t and len(t.split()) > 100)
    items = [(1, " ".join(long.split()[20:45]).upper()), (2, "Two words"), (3, None), (4, "..."), (None, "字 é"), (2, "Two words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = collections.defaultdict(set)
    for item, text in items:
        words = split(text)
        for j in range(max(1, len(words) - 9) if words else 0):
            phrases[tuple(words[j:j + 10])].add("" if item is None else str(item))
    expected = collections.Counter()
    for i, text, *_ in rows:
        words, hit, names = split(text), set(), set()
        for phrase, found in phrases.items():
            for j in range(len(words) - len(phrase) + 1):
                if tuple(words[j:j + len(phrase)]) == phrase:
                    hit |= set(range(j, j + len(phrase)))
                    names |= found
        expected[i, len(words), len(hit), tuple(sorted(names))] += 1
    found = find_benchmark_passages(documents, benchmark)
    assert collections.Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found.collect()) == expected
    cleaned = remove_benchmark_passages(documents, benchmark)
    assert cleaned.columns == documents.columns
    left = find_benchmark_passages(cleaned, benchmark).agg(F.sum("n_words")).first()[0]
    assert left == sum(n * (words - hit) for (_, words, hit, _), n in expected.items())
    assert find_benchmark_passages(documents, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert find_benchmark_passages(nothing, benchmark).count() == remove_repeats(nothing).count() == 0
