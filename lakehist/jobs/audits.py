"""Jobs that check loads and history, and report contracts by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehist.jobs.common import CONTRACT, CUSTOMER, table
from lakehist.operators import audits
from lakehist.sources import tables

AUDITED_AT = dt.datetime(2024, 4, 15, 12)
KEPT_SNAPSHOTS = 10
FIRST_MONTH, LAST_MONTH = dt.date(2024, 1, 1), dt.date(2024, 6, 1)


def history_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose stored history disagrees with the feed it was loaded from."""
    return audits.reconcile(table(spark, folder, "customer_history"), table(spark, folder, "customer_feed"), "customer_id", "updated_at", "deleted_at")


def history_time_travel(spark: SparkSession, folder: str) -> DataFrame:
    """The subscription history as a report of 15 April 2024 saw it."""
    return audits.rows_at(*[table(spark, folder, name) for name in ("history_file_rows", "history_files", "history_snapshots")], AUDITED_AT)


def snapshot_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots older than the newest ten, and the space that removing them frees."""
    return audits.expired_snapshots(table(spark, folder, "history_snapshots"), table(spark, folder, "history_files"), KEPT_SNAPSHOTS)


def load_duration_report(spark: SparkSession, folder: str) -> DataFrame:
    """How long the loads of each table take."""
    return audits.load_durations(table(spark, folder, "load_timings"))


def merge_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that merges leave out, per load and reason, written beside the run log."""
    target = tables.run_folder(spark, "merge_rejects_by_reason") + "/monitor/merge_rejects"
    for spec in (CUSTOMER, CONTRACT):
        found = audits.reject_counts(table(spark, folder, spec.source_table), spec.keys, spec.change_col)
        tables.write_table(found.select(F.lit(spec.source_table).alias("source_table"), "*"), target, "append")
    return spark.read.parquet(target)


def monthly_contract_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Active contracts and their fees at each month end of the first half of 2024."""
    return audits.monthly_revenue(table(spark, folder, "contract_feed"), table(spark, folder, "customer_feed"), FIRST_MONTH, LAST_MONTH)
