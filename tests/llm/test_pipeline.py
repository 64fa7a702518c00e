"""The corpus pipeline as a whole, on documents with columns named like those of its operators."""

from __future__ import annotations

import os
import tempfile

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from lakehist.llm.storage import stored

CLASHING = ["doc", "text_hash", "score", "language", "rejected", "n_words", "n_removed"]


@pytest.fixture(scope="module")
def corpus(spark):
    """The smallest test corpus with more columns, and its benchmark."""
    source, target = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    more = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in CLASHING})
    more.write.parquet(f"{target}/documents.parquet")
    spark.read.parquet(f"{source}/benchmark.parquet").write.parquet(f"{target}/benchmark.parquet")
    return target


def test_stages_keep_all_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, corpus), name)
        assert docs.columns == columns, name
        changed = [F.col(c) != F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in CLASHING]
        assert docs.where(F.greatest(*changed)).count() == 0, name
        assert 0 < docs.count() <= rows, name
        rows = docs.count()


def test_the_whole_pipeline_packs_every_token_once(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus)
    documents = pieces.groupBy("doc_id").agg(F.sum("length").alias("got"), F.max("doc_tokens").alias("tokens"), F.min("start").alias("start"))
    assert documents.count() > 100
    assert documents.where("got <> tokens OR start <> 0").count() == 0
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
