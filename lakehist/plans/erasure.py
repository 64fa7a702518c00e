"""Erase people's personal data from landed files and tables, and log how much changed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehist.functions.columns import ts_lit
from lakehist.operators import changes
from lakehist.plans.ingest import record_number
from lakehist.sources import csv_text, tables


def deleted_keys(feed: DataFrame, key: str, change_col: str, delete_col: str, now: dt.datetime) -> DataFrame:
    """Keys whose latest row carries a delete that is due; keys that came back are not among them."""
    latest = changes.latest_per_key(feed.where(F.col(key).isNotNull()), [key], changes.change_order(change_col))
    return latest.where(F.col(delete_col) <= ts_lit(now, feed.schema[delete_col].dataType)).select(key)


def erase_from_files(files: DataFrame, erased: DataFrame, key: str) -> DataFrame:
    """Landed files without the records of the erased keys; ``removed`` counts them, ``byte_size`` is the new size.

    Only the keys of records and the record numbers found are shuffled; file texts meet those numbers by file_id.
    """
    records = csv_text.records_to_columns(csv_text.parse_files(files), [key], keep=["file_id", "record_no"])
    numbered = records.select("file_id", "record_no", record_number(key).alias(key))
    found = numbered.join(erased, key, "left_semi").groupBy("file_id").agg(F.collect_list("record_no").alias("record_nos"))
    cut = csv_text.remove_records(files.join(found, "file_id", "left"))
    values = {"byte_size": F.octet_length("content").cast("bigint"), "removed": F.greatest(F.size(F.coalesce("record_nos", F.array())), F.lit(0)).cast("bigint")}
    return cut.select(*[values.get(c, F.col(c)).alias(c) for c in files.columns if c != "removed"], values["removed"].alias("removed"))


def erase_from_table(rows: DataFrame, erased: DataFrame, key: str, personal: Sequence[str]) -> tuple[DataFrame, Column]:
    """The table with the personal columns of erased keys NULL, and a condition that tells the changed rows (column ``_erased``)."""
    marked = rows.join(erased.withColumn("_gone", F.lit(True)), key, "left")
    filled = F.lit(False)
    for c in personal:
        filled = filled | F.col(c).isNotNull()
    marked = marked.withColumn("_erased", F.coalesce("_gone", F.lit(False)) & filled)
    cleaned = {c: F.when(F.col("_gone"), None).otherwise(F.col(c)).alias(c) for c in personal}
    return marked.select(*[cleaned.get(c, F.col(c)) for c in rows.columns], "_erased"), F.col("_erased")


def erase(spark: SparkSession, files: DataFrame, stored: dict[str, DataFrame], erased: DataFrame, key: str, file_key: str,
          personal: Sequence[str], root: str) -> DataFrame:
    """Write cleaned copies of the files and tables under ``root``, log the rows changed in each, and return the files.

    The keys to erase are written first, so that all copies leave out the same
    people; that list is itself keys only.  The log ``erasures`` holds a table's name and a count.
    """
    from pyspark.sql import Observation

    tables.write_table(erased, f"{root}/erased_keys", "errorifexists")
    erased = spark.read.parquet(f"{root}/erased_keys")
    log = []
    for name, rows in stored.items():
        cleaned, changed = erase_from_table(rows, erased, key, personal)
        seen = Observation()
        tables.write_table(cleaned.observe(seen, F.count_if(changed).alias("n")).drop("_erased"), f"{root}/{name}", "overwrite")
        log.append((name, int(seen.get["n"] or 0)))
    tables.write_table(erase_from_files(files, erased.withColumnRenamed(key, file_key), file_key), f"{root}/landing_files", "overwrite")
    cleaned_files = spark.read.parquet(f"{root}/landing_files")
    log.append(("landing_files", int(cleaned_files.agg(F.sum("removed")).first()[0] or 0)))
    entries = spark.createDataFrame(log, "table_name string, rows_changed long").withColumn("log_date", F.localtimestamp())
    tables.write_table(entries, f"{root}/monitor/erasures", "append")
    return cleaned_files
