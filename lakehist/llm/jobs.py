"""The operators applied to the tables of a data folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehist.jobs.common import table
from lakehist.llm.alignment import align_tokenizers
from lakehist.llm.byte_repeats import cut_repeated_bytes
from lakehist.llm.chat import format_conversations, text_under_loss
from lakehist.llm.decontaminate import find_benchmark_passages
from lakehist.llm.fingerprints import compare_fingerprints, fingerprint_texts
from lakehist.llm.language import identify_language, train_languages
from lakehist.llm.manifest import prove_rows
from lakehist.llm.near_duplicates import group_near_duplicates
from lakehist.llm.packing import pack_sequences
from lakehist.llm.repeats import remove_repeats
from lakehist.llm.sharding import shard_documents
from lakehist.llm.token_counts import count_tokens
from lakehist.llm.warc import read_archives, write_archives
from lakehist.sources.tables import run_folder


def _tokenizer(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how much of it lies in benchmark passages, and of which items."""
    found = find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the words left once passages of earlier documents are cut."""
    cleaned = remove_repeats(table(spark, folder, "documents"), join_words=True)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether it exceeds the limit of one sequence."""
    counts = count_tokens(table(spark, folder, "documents"), tokenizer or _tokenizer("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece with a checksum of its ids."""
    pieces = pack_sequences(table(spark, folder, "documents"), tokenizer or _tokenizer("byte_bpe_50k.json"), end_token=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training to measure accuracy."""
    documents = table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    documents = documents.withColumn("held_out", F.coalesce("held_out", F.lit(False)))
    model = train_languages(documents.where(~F.col("held_out")))
    found = identify_language(documents.select("doc_id", "text", "held_out"), model)
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"), "score", "rejected")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return group_near_duplicates(table(spark, folder, "documents"), similarity=0.85)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report, from the output alone, what was read back and what the loss covers."""
    found = format_conversations(turns).withColumn("learnt", text_under_loss())
    read = F.array_join(F.transform("recovered", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select("conv_id", "n_turns", F.sha2(read, 256).alias("turns_sha256"), F.char_length("learnt").cast("long").alias("loss_chars"),
                        F.sha2("learnt", 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"))


def version_fingerprints(versions: DataFrame) -> DataFrame:
    """Fingerprints of ``text``, and its likeness to the versions ``edited`` and ``next``."""
    found = fingerprint_texts(versions, ["text", "edited", "next"])
    found = compare_fingerprints(compare_fingerprints(found, "text", "edited", "near_edited"), "text", "next", "near_next")
    digest = lambda cells: F.lower(F.concat(F.lpad(F.hex(F.xxhash64(cells)), 16, "0"), F.lpad(F.hex(F.xxhash64(F.lit(1), cells)), 16, "0")))
    return found.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        digest("text_cells").alias("fingerprint"), digest("edited_cells").alias("edited_fingerprint"), "near_edited", "near_next")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    found = shard_documents(table(spark, folder, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed web archives and report the records read back."""
    target = run_folder(spark, "warc")
    if "://" not in target and not target.startswith("file:"):
        target = f"file://{target}"
    records = read_archives(write_archives(table(spark, folder, "pages"), target), target)
    return records.select(F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def dataset_manifest(documents: DataFrame) -> DataFrame:
    """Proofs for all documents, and whether the copy in ``received`` of each text still fits them."""
    found = prove_rows(documents, ["doc_id", "source", "lang", "n_chars", "text"], {"text": "received"})
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def tokenizer_alignment(spark: SparkSession, folder: str, byte_bpe: str | None = None, piece_bpe: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, with a digest of the groups."""
    found = align_tokenizers(table(spark, folder, "documents"), byte_bpe or _tokenizer("byte_bpe_50k.json"), piece_bpe or _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the bytes left once strings of earlier documents are cut."""
    cleaned = cut_repeated_bytes(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
