"""Near-duplicates, shards, languages and fingerprints."""

from __future__ import annotations

import collections
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakehist.llm.components import connected_components
from lakehist.llm.fingerprints import compare_fingerprints, fingerprint_texts
from lakehist.llm.language import identify_language, train_languages
from lakehist.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from lakehist.llm.sharding import shard_documents


def _roots(nodes, links):
    root = {n: n for n in nodes}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components(spark):
    rnd = random.Random(2)
    links = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)] + [(200, i) for i in range(201, 240)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = _roots({n for link in links for n in link}, links)
    assert all(found.get(n, n) == c for n, c in expected.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(documents, rows, nothing):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if i is not None:
            sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = _roots(sets, links)
    found = group_near_duplicates(documents, 0.85).collect()
    assert len(found) == len(rows) and len(set(root.values())) < len(root)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)
    kept = drop_near_duplicates(documents, 0.85)
    assert {r.doc_id for r in kept.collect()} == {None, *root.values()} and kept.columns == documents.columns
    assert group_near_duplicates(nothing).count() == 0


def test_shards_are_even_and_gapless(spark, documents, nothing):
    many = spark.range(4_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "one text of a third of all rows").otherwise(F.repeat(F.sha1(F.col("id").cast("string")), 3)).alias("text"))
    rows = shard_documents(many, 7).collect()
    total = collections.Counter()
    for r in rows:
        total[r.shard] += r["size"]
    assert len(rows) == 4_000 and set(total) == set(range(7)) and max(total.values()) - min(total.values()) <= 0.02 * max(total.values())
    for shard in total:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert shard_documents(documents).count() == documents.count() and shard_documents(nothing).count() == 0


def test_held_out_languages(spark, documents, nothing):
    rnd = random.Random(1)
    # Two invented languages with letters of their own liking.
    text = lambda letters: " ".join("".join(rnd.choice(letters) for _ in range(rnd.randint(2, 8))) for _ in range(rnd.randint(5, 60)))
    made = [(i, text("aaeiknoptu" if i % 2 else "bcdeghrswz"), "aa" if i % 2 else "bb") for i in range(200)]
    labelled = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = train_languages(labelled.where("doc_id < 120"))
    found = identify_language(labelled.where("doc_id >= 120"), model).collect()
    assert all(r.language == r.lang and 0 <= r.score <= 1 and not r.rejected for r in found)
    odd = identify_language(documents.withColumn("score", F.lit("clash")), model).collect()
    assert all((r.language == "und") == (not any(c.isalpha() for c in r.text or "")) for r in odd) and len(odd) == documents.count()
    assert train_languages(nothing) is None and identify_language(documents, None).where("not rejected").isEmpty()


def test_unlearned_language_is_rejected(spark):
    rnd = random.Random(2)
    # Three invented languages, each with words of its own; the model learns two of them.
    stock = {lang: ["".join(rnd.choice(letters) for _ in range(rnd.randint(2, 8))) for _ in range(300)]
             for lang, letters in (("aa", "aaeiknoptu"), ("bb", "bcdeghrswz"), ("cc", "aefjlmoqvy"))}
    made = [(i, " ".join(rnd.choice(stock[lang]) for _ in range(rnd.choice([4, 8, 40, 200]))), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 200)]
    texts = spark.createDataFrame(made, "doc_id long, text string, lang string")
    found = identify_language(texts.where("doc_id >= 300"), train_languages(texts.where("doc_id < 300 and lang != 'cc'"))).collect()
    assert not any(r.rejected for r in found if r.lang != "cc")
    assert all(r.rejected for r in found if r.lang == "cc" and len(r.text.split()) >= 40)


def test_pipeline_refuses_documents_without_labels(spark, documents, nothing):
    with pytest.raises(ValueError, match="language label"):
        corpus_pipeline.identify_languages(spark, documents.withColumn("lang", F.lit(None).cast("string")), "")
    assert corpus_pipeline.identify_languages(spark, nothing, "").isEmpty()


def test_fingerprints_recover_the_difference(spark):
    rnd = random.Random(4)
    lines = [f"line {i} {rnd.random():.17f}".replace(".", "") for i in range(900)]
    pairs = [("", None), (None, "a"), ("same\ntext", "same\ntext"), ("\n".join(lines[:400]), "\n".join(lines[300:])), ("\n".join(lines), "one")]
    pairs += [("\n".join(rnd.sample(lines, rnd.randint(0, 40))), "\n".join(rnd.sample(lines[:50], rnd.randint(0, 40)))) for _ in range(60)]
    df = spark.createDataFrame(pairs, "old string, new string")
    for r in compare_fingerprints(fingerprint_texts(df, ["old", "new"]), "old", "new", "likeness").collect():
        old, new = ({x for x in (t or "").split("\n") if x} for t in (r.old, r.new))
        assert len(r.likeness_changed) == len(old ^ new)
        assert set(r.likeness_changed) == set(r.old_digests) ^ set(r.new_digests)
        assert abs(r.likeness - (1 - len(old ^ new) / max(1, len(old) + len(new)))) < 1e-9


def test_fingerprints_of_very_long_texts(spark):
    """A text of 100,000 lines takes seconds, since each line is dealt to its block in a few steps."""
    lines = F.transform(F.sequence(F.lit(1), F.lit(100_000)), lambda i: F.concat(F.lit("line "), i.cast("string")))
    df = spark.range(1).select(F.array_join(lines, "\n").alias("old")).withColumn("new", F.concat("old", F.lit("\nmore")))
    found = compare_fingerprints(fingerprint_texts(df, ["old", "new"]), "old", "new", "likeness").first()
    assert len(found.likeness_changed) == 1 and 0.99999 < found.likeness < 1
