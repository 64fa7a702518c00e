"""Report jobs over the customer feed, the stored history, the contracts and the run log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakehist.jobs.common import CUSTOMER_TRACKED, CUSTOMER_VALUES, table
from lakehist.operators import reports
from lakehist.operators.merge import version_chain
from lakehist.sources import tables

SNAPSHOT_AT = dt.datetime(2024, 2, 15, 12, 0, 0)
COMPARE_FROM = dt.datetime(2024, 2, 1)
COMPARE_TO = dt.datetime(2024, 3, 1)


def point_in_time_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.valid_at(table(spark, folder, "customer_history"), SNAPSHOT_AT)


def changes_between(spark: SparkSession, folder: str) -> DataFrame:
    return reports.changes_between(table(spark, folder, "customer_history"), "customer_id",
                                   COMPARE_FROM, COMPARE_TO, CUSTOMER_VALUES)


def contract_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each contract row with the customer version valid when it was signed."""
    contracts = table(spark, folder, "contract_feed").select(
        "branch_code", "contract_no", "customer_id", "signed_at", "updated_at", "__data_loaded_at")
    return reports.as_of_versions(contracts, table(spark, folder, "customer_history"), "customer_id", "signed_at",
                                  ["company", "country", "segment"])


def history_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validity problems of the stored history, written to a findings table; history is not changed."""
    findings = reports.integrity_audit(table(spark, folder, "customer_history"), "customer_id")
    target = tables.run_folder(spark, "history_integrity_audit") + "/audit/customer_history_findings"
    tables.write_table(findings, target, "errorifexists")
    return spark.read.parquet(target)


def collapse_redundant_versions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.collapse_versions(table(spark, folder, "customer_history"), "customer_id",
                                     [*CUSTOMER_VALUES, "deleted_at"])


def versions_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return reports.versions_per_key(table(spark, folder, "customer_history"), "customer_id")


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_rows(table(spark, folder, "customer_feed"), "customer_id", "updated_at")


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_deliveries(table(spark, folder, "customer_feed"), "customer_id", "updated_at")


def daily_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_summary(table(spark, folder, "customer_feed"), "customer_id", "updated_at", "deleted_at")


def load_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latency_quantiles(table(spark, folder, "customer_feed"), "updated_at")


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct(table(spark, folder, "customer_feed"), "customer_id")


def attribute_change_frequency(spark: SparkSession, folder: str) -> DataFrame:
    feed = table(spark, folder, "customer_feed")
    chain = version_chain(feed, ["customer_id"], "updated_at", CUSTOMER_TRACKED)
    return reports.attribute_changes(chain, "customer_id", [*CUSTOMER_VALUES, "loyalty_tier"], source=feed.where("customer_id IS NOT NULL"))


def key_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.key_collisions(table(spark, folder, "contract_feed"), ["branch_code", "contract_no"])


def checksum_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.checksum_collisions(table(spark, folder, "customer_feed"), CUSTOMER_TRACKED,
                                       "customer_id", "updated_at")


def latest_run_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.run_status(table(spark, folder, "load_runs"))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"dt", "DataFrame", "SparkSession", "tables"}]
