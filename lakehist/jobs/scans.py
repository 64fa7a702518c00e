"""Jobs over sources and sinks: landed CSV, table scans, extraction scans and writes."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehist.functions import columns as C
from lakehist.jobs.common import CUSTOMER_TRACKED, LANDED_CUSTOMER, NOW, RAW_COLUMNS, table
from lakehist.operators import changes
from lakehist.plans import ingest
from lakehist.sources import csv_text, tables

# ---------------------------------------------------------------- landed CSV


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV files read permissively as all-string rows, with their file id."""
    return ingest.raw_records(table(spark, folder, "landing_files"), keep=["file_id"], declared=RAW_COLUMNS)


def raw_customer_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed customer file parsed into the raw table, replacing its old contents."""
    raw = tables.run_folder(spark, "raw_customer_ingest") + "/raw/customer"
    return ingest.raw_ingest(spark, table(spark, folder, "landing_files"), raw, declared=RAW_COLUMNS)


def raw_to_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer records stamped with load time and lineage, appended to the staging source."""
    target = tables.run_folder(spark, "raw_to_change_feed") + "/crm/customer_feed_raw"
    feed = ingest.to_change_feed(table(spark, folder, "landing_files"), source="crm", entity="customer",
                                 declared=RAW_COLUMNS)
    tables.write_table(feed, target, "append")
    return spark.read.parquet(target)


def landing_to_history(spark: SparkSession, landing: str, files: DataFrame, manifest: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """The CRM's CSV files in a folder carried into customer history, with each file's sending system as lineage.

    ``files`` lists them (file_id, file_name, landed_at), and ``manifest`` knows
    the source_system of most.  The history is then also the table ``name``.
    """
    arrivals = files.select("file_id", F.element_at(F.split("file_name", "/"), -1).alias("file_name"), "landed_at").join(manifest, "file_id", "left")
    root = root or tables.run_folder(spark, "landing_to_history")
    return ingest.files_to_history(spark, landing, arrivals, LANDED_CUSTOMER, RAW_COLUMNS, root, name)


def malformed_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records whose field count differs from their file's header, quarantined."""
    bad = ingest.malformed_records(table(spark, folder, "landing_files"))
    target = tables.run_folder(spark, "malformed_csv_rows") + "/quarantine/customer_csv"
    tables.write_table(bad, target, "errorifexists")
    return spark.read.parquet(target)


def sanitize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw header name with its column name (spaces replaced by underscores)."""
    records = csv_text.parse_files(table(spark, folder, "landing_files"))
    names = records.where(F.col("record_no") == 0).select(F.explode("header").alias("header_name")).distinct()
    return names.select("header_name", F.replace(F.col("header_name"), F.lit(" "), F.lit("_")).alias("column_name"))


# ---------------------------------------------------------------- table scans


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """customer_feed restricted to a trimmed, comma-separated column list."""
    return tables.scan_columns(table(spark, folder, "customer_feed"), " customer_id, email ,updated_at")


def sql_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The raw customer feed exposed to SQL; ten of its rows."""
    return tables.sql_preview(spark, table(spark, folder, "customer_feed"), "customer_feed_preview")


def incremental_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows loaded strictly after the stored history's load mark."""
    mark = changes.mark_literal(changes.load_watermark(table(spark, folder, "customer_history")))
    return changes.incremental_rows(table(spark, folder, "customer_feed"), mark)


def tombstone_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows whose delete time fell due since the last delete applied to history."""
    hist = table(spark, folder, "customer_history")
    mark = changes.mark_literal(changes.delete_watermark(hist, "deleted_at", NOW))
    return changes.tombstone_rows(table(spark, folder, "customer_feed"), "deleted_at", mark, NOW)


def load_watermark(spark: SparkSession, folder: str) -> DataFrame:
    return changes.load_watermark(table(spark, folder, "customer_history"))


def delete_watermark(spark: SparkSession, folder: str) -> DataFrame:
    return changes.delete_watermark(table(spark, folder, "customer_history"), "deleted_at", NOW)


# ---------------------------------------------------------------- writes


def table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write modes: overwrite twice, append once, error fails, ignore changes nothing."""
    feed = table(spark, folder, "customer_feed")
    target = tables.run_folder(spark, "table_write") + "/crm/customer_feed_copy"
    tables.write_table(feed, target, "overwrite")
    tables.write_table(feed, target, "overwrite")
    tables.write_table(feed, target, "append")
    try:
        tables.write_table(feed, target, "error")
    except AnalysisException:
        pass
    else:
        raise RuntimeError("a write in error mode succeeded on an existing table")
    tables.write_table(feed.limit(1), target, "ignore")
    return spark.read.parquet(target)


def schema_merge_write(spark: SparkSession, folder: str) -> DataFrame:
    """Append feed rows with a new column to a copy of history, widening its schema first."""
    hist = table(spark, folder, "customer_history")
    feed = table(spark, folder, "customer_feed")
    root = tables.run_folder(spark, "schema_merge_write")
    name = f"lakehist_widen_{root.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root}/db'")
    hist.write.format("parquet").option("path", f"{root}/db/history").saveAsTable(f"{name}.history")
    later = feed.where(F.col(C.LOAD_COL) > C.ts_lit(dt.datetime(2024, 3, 31, 23, 59, 59, 999999)))
    return tables.append_widening(spark, f"{name}.history", later)


def legacy_calendar_write(spark: SparkSession, folder: str) -> DataFrame:
    """Dates before the 1582 calendar switch written for hybrid-calendar readers and read back."""
    feed = table(spark, folder, "customer_feed")
    old = (feed.where(F.col("customer_id").isNotNull() & (F.col("signup_date") < F.lit(dt.date(1582, 10, 15))))
           .select("customer_id", "signup_date").distinct())
    target = tables.run_folder(spark, "legacy_calendar_write") + "/legacy/signup_dates"
    back = tables.write_legacy_dates(spark, old, target)
    return back.select("customer_id", F.date_format("signup_date", "yyyy-MM-dd").alias("signup_date"))


# ---------------------------------------------------------------- column functions


def open_version(spark: SparkSession, folder: str) -> DataFrame:
    return C.open_version(table(spark, folder, "customer_feed"), "updated_at")


def validity_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """The interval bounds derived from each change time."""
    feed = table(spark, folder, "customer_feed")
    t = F.col("updated_at")
    return feed.select("customer_id", "updated_at",
                       t.alias("start_same"),
                       (t + C.interval(C.ONE_SECOND)).alias("start_late"),
                       (t - C.interval(C.ONE_MINUTE)).alias("close_before"),
                       C.ts_lit(C.OPEN_END).alias("open_end"))


def row_checksum(spark: SparkSession, folder: str) -> DataFrame:
    feed = table(spark, folder, "customer_feed")
    return feed.select("customer_id", "updated_at", C.LOAD_COL, C.row_checksum(CUSTOMER_TRACKED).alias("row_checksum"))


def composite_key(spark: SparkSession, folder: str) -> DataFrame:
    feed = table(spark, folder, "contract_feed")
    keys = feed.select("branch_code", "contract_no").distinct()
    return keys.withColumn("key_hash", C.composite_key(["branch_code", "contract_no"]))


def select_tracked(spark: SparkSession, folder: str) -> DataFrame:
    """The columns each config row loads, with their positions."""
    config = table(spark, folder, "load_config").distinct()
    sources = ingest.source_columns(spark, folder, config)
    listed = config.where(F.col("selected_columns").isNotNull()).select(
        "sink_table_name", "source_table_name", "hard_delete_column",
        F.posexplode(F.split("selected_columns", ",")).alias("pos", "name"))
    extra = F.array(F.lit(C.LOAD_COL), F.lit(C.SOURCE_COL), F.lit(C.ENTITY_COL))
    listed_rows = listed.select("sink_table_name", "source_table_name", F.col("pos").cast("int"),
                                F.trim("name").alias("column_name"))
    tails = config.where(F.col("selected_columns").isNotNull()).select(
        "sink_table_name", "source_table_name",
        F.posexplode(F.when(F.col("hard_delete_column").isNotNull(),
                            F.array_append(extra, F.trim("hard_delete_column"))).otherwise(extra)).alias("pos", "column_name"))
    tails = tails.select("sink_table_name", "source_table_name", (F.col("pos") + 100000).cast("int").alias("pos"),
                         "column_name")
    alls = config.where(F.col("selected_columns").isNull()).join(
        sources, on="source_table_name").select("sink_table_name", "source_table_name", "pos", "column_name")
    rows = listed_rows.unionByName(tails).unionByName(alls)
    rows = rows.join(sources.select("source_table_name").distinct(), on="source_table_name", how="left_semi")
    first = rows.groupBy("sink_table_name", "column_name").agg(F.min("pos").alias("pos"))
    w = Window.partitionBy("sink_table_name").orderBy("pos")
    return first.select("sink_table_name", F.row_number().over(w).cast("int").alias("position"), "column_name")
