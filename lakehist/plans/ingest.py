"""Raw ingest: landed CSV files to an all-string raw table, and raw records to a change feed."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehist.functions.columns import (
    ACTIVE_COL, ENTITY_COL, FROM_COL, LOAD_COL, ONE_MINUTE, OPEN_END, SOURCE_COL, TO_COL, interval, ts_lit,
)
from lakehist.operators.sequence import repeats, slicer_for, with_neighbors
from lakehist.sources import csv_folder, csv_text, tables


def raw_column_names(records: DataFrame) -> list[str]:
    """Cleaned header names over all files, ordered by position and then by first file.

    Only the distinct names reach the driver; they are the raw table's schema.
    """
    heads = csv_text.header_columns(records).orderBy(F.col("first.pos"), F.col("first.file_id"))
    return [r[0] for r in heads.select("column_name").collect()]


def column_names(headers: DataFrame, declared: list[str] | None = None) -> list[str]:
    """The declared columns, then the header names found beyond them."""
    names = list(declared or [])
    return names + [n for n in raw_column_names(headers) if n not in names]


def raw_records(files: DataFrame, keep: list[str] | None = None, declared: list[str] | None = None) -> DataFrame:
    """Data records of every landed file as all-string columns named by the cleaned header.

    The declared columns come first, whether or not any file has them; header
    names found beyond them are appended.
    """
    return csv_text.records_to_columns(csv_text.parse_files(files), column_names(csv_text.parse_headers(files), declared), keep)


def raw_ingest(spark: SparkSession, files: DataFrame, raw_table: str, preview_view: str = "raw_preview",
               declared: list[str] | None = None) -> DataFrame:
    """Parse every file, overwrite the raw table, preview it through SQL and return it."""
    tables.write_table(raw_records(files, declared=declared), raw_table, "overwrite")
    raw = spark.read.parquet(raw_table)
    tables.sql_preview(spark, raw, preview_view).collect()
    return raw


def to_change_feed(files: DataFrame, source: str, entity: str, declared: list[str] | None = None) -> DataFrame:
    """Raw records with the file's landing time as load time and constant lineage.

    Staging consumes this: it carries the load-time and lineage columns that the
    raw table lacks.
    """
    stamps = files.select("file_id", F.col("landed_at").alias(LOAD_COL))
    records = raw_records(files, keep=["file_id"], declared=declared)
    return (records.join(stamps, on="file_id", how="inner")
            .withColumn(SOURCE_COL, F.lit(source)).withColumn(ENTITY_COL, F.lit(entity))
            .select(*[c for c in records.columns], LOAD_COL, SOURCE_COL, ENTITY_COL))


def malformed_records(files: DataFrame) -> DataFrame:
    """Data records whose field count differs from the header's, before any are dropped or filled."""
    records = csv_text.parse_files(files)
    return records.where((F.col("record_no") > 0) & (F.col("n_fields") != F.col("expected"))).select(
        "file_id", "record_no", "n_fields", "expected")


def source_columns(spark: SparkSession, folder: str, config: DataFrame) -> DataFrame:
    """(source_table_name, pos, column_name) of every configured source table that exists.

    Table schemas are metadata, read on the driver; the config names few tables.
    """
    names = sorted({r[0].strip() for r in config.select("source_table_name").distinct().collect() if r[0]})
    rows = []
    for name in names:
        path = f"{folder.rstrip('/')}/{name}.parquet"
        if tables.path_exists(spark, path):
            rows += [(name, i, c) for i, c in enumerate(spark.read.parquet(path).columns)]
    return spark.createDataFrame(rows, "source_table_name string, pos int, column_name string")


@dataclasses.dataclass(frozen=True)
class LandedFeed:
    """How landed files become history: the key, the state's columns, and names that mean the same column."""

    key: str
    columns: tuple[str, ...]
    entity: str
    same: dict[str, str] = dataclasses.field(default_factory=dict)
    close_gap: dt.timedelta = ONE_MINUTE


def record_number(name: str) -> Column:
    """A raw field as a number: decimal digits that fit a bigint, after trimming; else NULL."""
    digits = F.trim(F.col(name))
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint"))


def usable_records(raw: DataFrame, feed: LandedFeed) -> tuple[DataFrame, DataFrame]:
    """Split raw records into usable ones, with the key as a number, and those to quarantine, with a reason."""
    number = record_number(feed.key)
    reason = F.when(F.col("n_fields") != F.col("expected"), F.lit("field_count")).when(number.isNull(), F.lit("key"))
    judged = raw.withColumn("reason", reason)
    return judged.where("reason IS NULL").drop("reason").withColumn(feed.key, number), judged.where("reason IS NOT NULL")


def file_states(records: DataFrame, feed: LandedFeed) -> DataFrame:
    """Each file's state of each key: its last record there, under the feed's column names."""
    merged = {name: F.coalesce(F.col(name), F.col(other)) for name, other in feed.same.items()}
    columns = [merged.get(c, F.col(c)).alias(c) for c in feed.columns]
    last = records.groupBy("file_id", feed.key).agg(F.max(F.struct("record_no", F.struct(*columns).alias("state"))).alias("last"))
    return last.select("file_id", "last.state.*")


def landed_history(states: DataFrame, arrivals: DataFrame, feed: LandedFeed, hot_key_rows: int | None = None) -> DataFrame:
    """Versions from the states of files in order of their arrival.

    ``arrivals`` has file_id, landed_at and source_system.  A state equal to the
    key's state before it makes no version; a version ends one gap before the next.
    """
    return state_versions(arrived_states(states, arrivals), feed, hot_key_rows)


def arrived_states(states: DataFrame, arrivals: DataFrame) -> DataFrame:
    """States of files with the files' landed_at and source_system."""
    return states.join(arrivals.select("file_id", "landed_at", "source_system"), "file_id")


def state_versions(rows: DataFrame, feed: LandedFeed, hot_key_rows: int | None = None) -> DataFrame:
    """Versions from states that carry file_id, landed_at and source_system; see :func:`landed_history`."""
    order = [F.col("landed_at"), F.col("file_id")]
    sliced = slicer_for(rows, [feed.key], F.col("landed_at"), hot_rows=hot_key_rows)
    rows = with_neighbors(rows, [feed.key], order, feed.columns, sliced)
    rows = with_neighbors(rows.where(~repeats(feed.columns, "_prev")).drop("_prev", "_next"), [feed.key], order, ["landed_at"], sliced)
    start, after = F.col("landed_at"), F.col("_next.landed_at")
    end = F.when(after.isNull(), ts_lit(OPEN_END)).otherwise(F.greatest(after - interval(feed.close_gap), start))
    return rows.select(*feed.columns, start.alias(LOAD_COL), F.col("source_system").alias(SOURCE_COL), F.lit(feed.entity).alias(ENTITY_COL),
                       start.alias(FROM_COL), end.alias(TO_COL), F.when(after.isNull(), 1).otherwise(0).cast("int").alias(ACTIVE_COL))


def files_to_history(spark: SparkSession, landing: str, arrivals: DataFrame, feed: LandedFeed, declared: list[str], root: str, name: str) -> DataFrame:
    """Carry the CSV files of a folder into versioned history, readable as the table ``name``.

    ``arrivals`` names each file (file_name) with its file_id, landed_at and
    source_system.  The raw table, the quarantined records and the history are
    written under ``root``.  Large files are parsed by many tasks.  Returns the history.
    """
    chunks = csv_folder.read_chunks(spark, landing, f"{root}/landed_text/{feed.entity}")
    named = arrivals.select("file_name", "file_id")
    names = column_names(csv_folder.headers(chunks).join(named, "file_name").withColumn("record_no", F.lit(0)), declared)
    records = csv_text.records_to_columns(csv_folder.records(chunks).join(named, "file_name"), names, ["file_id", "record_no", "n_fields", "expected"])
    raw, bad, sink = f"{root}/raw/{feed.entity}", f"{root}/quarantine/{feed.entity}", f"{root}/history/{feed.entity}"
    tables.write_table(records, raw, "overwrite")
    usable, unusable = usable_records(spark.read.parquet(raw), feed)
    tables.write_table(unusable, bad, "overwrite")
    tables.write_history(spark, landed_history(file_states(usable, feed), arrivals, feed), sink)
    tables.publish_history(spark, sink, name)
    return tables.read_history(spark, sink)
