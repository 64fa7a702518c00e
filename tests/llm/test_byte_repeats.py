"""Repeated byte strings against a plain search, and the suffix arrays on their own."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakehist.llm.byte_repeats import cut_repeated_bytes
from lakehist.llm.suffix_levels import SuffixLevels


def expected(rows, window):
    """Look every window up in a table of the least document that has it."""
    least, last = {}, float("inf")
    texts = [(last if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    for doc, data in texts:
        for i in range(len(data) - window + 1):
            least[data[i:i + window]] = min(least.get(data[i:i + window], last), doc)
    for (doc, data), row in zip(texts, rows):
        removed = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if least[data[i:i + window]] < doc:
                removed[i:i + window] = b"\x01" * window
        spans = sum(r and not before for r, before in zip(removed, b"\x00" + removed))
        yield row[0], bytes(b for b, r in zip(data, removed) if not r), len(data), sum(removed), spans


@pytest.mark.parametrize("sizes", [{}, {"anchor_bytes": 20_000, "segment_bytes": 9_000, "crowd": 3}, {"segment_bytes": 9_000, "parts": 3}])
def test_equals_plain_search(spark, rows, documents, sizes):
    clashing = documents.withColumns({"ranges": F.lit(1), "doc": F.lit("x"), "text_hash": F.lit(None), "kept": F.lit(2)})
    got = cut_repeated_bytes(clashing, **sizes)
    assert sorted(map(repr, ((r[0], bytes(r[1]), *r[2:]) for r in got.collect()))) == sorted(map(repr, expected(rows, 50)))


def test_what_was_shuffled_is_deleted_step_by_step(spark, documents):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffled()
    cut = cut_repeated_bytes(documents)
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before
    assert cut.count() == documents.count()


def test_empty_table(nothing):
    assert cut_repeated_bytes(nothing).count() == 0


@pytest.mark.parametrize("window", [8, 13, 50])
def test_levels_find_windows_of_earlier_documents(window):
    rnd = random.Random(window)
    levels, seen = SuffixLevels(window), {}
    stock = [bytes(rnd.choice(b"ab\x00") for _ in range(70)) for _ in range(12)]
    for batch in range(20):
        texts = [rnd.choice(stock)[rnd.randrange(20):] for _ in range(rnd.randint(1, 9))]
        docs = [10 * batch + i // 2 for i in range(len(texts))]
        first = np.cumsum([0, *map(len, texts)])
        places = [(first[i] + j, docs[i], t[j:j + window]) for i, t in enumerate(texts) for j in range(len(t) - window + 1)]
        for _, doc, held in places:
            seen.setdefault(held, doc)
        got = levels.add(np.frombuffer(b"".join(texts), np.uint8), np.array([p for p, *_ in places], np.int64), np.array([d for _, d, _ in places], np.int64))
        assert got.tolist() == [seen[held] < doc for _, doc, held in places]
    assert len(levels.levels) < 8
