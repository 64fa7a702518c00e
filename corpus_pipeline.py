"""From raw documents to packed training sequences.

``run(spark, folder)`` takes the folder's ``documents`` through all stages.
Each stage's result is written to shared storage and read back by the next, so
a stopped or damaged stage never repeats the ones before it.

Up to packing, every stage returns the documents' columns: only ``text`` and
``n_chars`` may change, whatever other columns are called.  An empty table stays empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehist.jobs.common import table
from lakehist.llm.decontaminate import remove_benchmark_passages
from lakehist.llm.language import identify_language, train_languages
from lakehist.llm.near_duplicates import drop_near_duplicates
from lakehist.llm.packing import pack_sequences
from lakehist.llm.repeats import remove_repeats
from lakehist.llm.storage import stored

# Words that a passage must share with an earlier document to be cut.
REPEATED_WORDS = 50
END_TOKEN = 1
# The columns that stages read; any others are only carried along.
KNOWN = ("doc_id", "text", "lang", "source", "n_chars")


def _beside(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator that adds or replaces columns, and give every column of the documents back as it was.

    Columns beyond those of the documents table travel under names that no operator uses.
    """
    aside = {c: f"__own_{i}" for i, c in enumerate(docs.columns) if c not in KNOWN}
    found = operator(docs.withColumnsRenamed(aside))
    return found.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def _with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of documents, with n_chars counted anew."""
    return changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language; the labelled ones train the model.

    Raises ValueError if there are documents but none to learn a language from.
    """
    model = train_languages(docs)
    if model is None and not docs.isEmpty():
        raise ValueError("No document has both a text and a language label, so no language can be learned.")
    return _beside(docs, lambda rows: identify_language(rows, model).where("not rejected"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group; texts without words are in no group and stay."""
    return _beside(docs, drop_near_duplicates)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds too; drop documents that have nothing left.

    Null and empty texts stay; rows with one id don't cut each other.
    """
    left = "n_removed = 0 or n_removed < n_words"
    return _with_length(_beside(docs, lambda rows: remove_repeats(rows, window=REPEATED_WORDS).where(left)), docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the benchmark's passages out of the documents; null texts and an empty benchmark change nothing."""
    return _with_length(_beside(docs, lambda rows: remove_benchmark_passages(rows, table(spark, folder, "benchmark"))), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of 2,048, similar documents side by side; a null or empty text gives its end token."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END_TOKEN)


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark", remove_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
