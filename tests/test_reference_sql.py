"""Each job against its reference SQL over the same sf0.01 tables."""

from __future__ import annotations

import pytest
from comparisons import assert_same_rows

from lakehist.jobs import history, reports, scans
from lakehist.jobs import reference_sql as R

CASES = {
    "table_scan": (scans.table_scan, R.TABLE_SCAN_SQL),
    "incremental_scan": (scans.incremental_scan, R.INCREMENTAL_SCAN_SQL),
    "tombstone_scan": (scans.tombstone_scan, R.TOMBSTONE_SCAN_SQL),
    "load_watermark": (scans.load_watermark, R.LOAD_WATERMARK_SQL),
    "delete_watermark": (scans.delete_watermark, R.DELETE_WATERMARK_SQL),
    "table_write": (scans.table_write, R.TABLE_WRITE_SQL),
    "schema_merge_write": (scans.schema_merge_write, R.SCHEMA_MERGE_WRITE_SQL),
    "legacy_calendar_write": (scans.legacy_calendar_write, R.LEGACY_CALENDAR_WRITE_SQL),
    "open_version": (scans.open_version, R.OPEN_VERSION_SQL),
    "validity_bounds": (scans.validity_bounds, R.VALIDITY_BOUNDS_SQL),
    "row_checksum": (scans.row_checksum, R.ROW_CHECKSUM_SQL),
    "composite_key": (scans.composite_key, R.COMPOSITE_KEY_SQL),
    "split_active": (history.split_active, R.SPLIT_ACTIVE_SQL),
    "split_due_deletes": (history.split_due_deletes, R.SPLIT_DUE_DELETES_SQL),
    "history_layout": (history.history_layout, R.HISTORY_LAYOUT_SQL),
    "detect_new": (history.detect_new, R.DETECT_NEW_SQL),
    "detect_changed": (history.detect_changed, R.DETECT_CHANGED_SQL),
    "expire_superseded": (history.expire_superseded, R.EXPIRE_SUPERSEDED_SQL),
    "apply_hard_deletes": (history.apply_hard_deletes, R.APPLY_HARD_DELETES_SQL),
    "dedup_batch": (history.dedup_batch, R.DEDUP_BATCH_SQL),
    "dedup_soft_deletes": (history.dedup_soft_deletes, R.DEDUP_SOFT_DELETES_SQL),
    "latest_per_key": (history.latest_per_key, R.LATEST_PER_KEY_SQL),
    "current_customers": (history.current_customers, R.CURRENT_CUSTOMERS_SQL),
    "reject_quarantine": (history.reject_quarantine, R.REJECT_QUARANTINE_SQL),
    "feed_version_chain": (history.feed_version_chain, R.FEED_VERSION_CHAIN_SQL),
    "history_initial_load": (history.history_initial_load, R.HISTORY_INITIAL_LOAD_SQL),
    "drift_rebuild": (history.drift_rebuild, R.DRIFT_REBUILD_SQL),
    "keyless_snapshot_load": (history.keyless_snapshot_load, R.KEYLESS_SNAPSHOT_LOAD_SQL),
    "history_merge": (history.history_merge, R.HISTORY_MERGE_SQL),
    "history_merge_hard_delete": (history.history_merge_hard_delete, R.HISTORY_MERGE_HARD_DELETE_SQL),
    "rerun_idempotent_load": (history.rerun_idempotent_load, R.RERUN_IDEMPOTENT_LOAD_SQL),
    "drift_evolve": (history.drift_evolve, R.DRIFT_EVOLVE_SQL),
    "history_merge_composite_key": (history.history_merge_composite_key, R.HISTORY_MERGE_COMPOSITE_KEY_SQL),
    "single_table_incremental_load": (history.single_table_incremental_load, R.SINGLE_TABLE_INCREMENTAL_LOAD_SQL),
    "history_merge_soft_delete": (history.history_merge_soft_delete, R.HISTORY_MERGE_SOFT_DELETE_SQL),
    "change_counts": (history.change_counts, R.CHANGE_COUNTS_SQL),
    "point_in_time_snapshot": (reports.point_in_time_snapshot, R.POINT_IN_TIME_SNAPSHOT_SQL),
    "changes_between": (reports.changes_between, R.CHANGES_BETWEEN_SQL),
    "contract_customer_as_of": (reports.contract_customer_as_of, R.CONTRACT_CUSTOMER_AS_OF_SQL),
    "history_integrity_audit": (reports.history_integrity_audit, R.HISTORY_INTEGRITY_AUDIT_SQL),
    "collapse_redundant_versions": (reports.collapse_redundant_versions, R.COLLAPSE_REDUNDANT_VERSIONS_SQL),
    "late_row_report": (reports.late_row_report, R.LATE_ROW_REPORT_SQL),
    "duplicate_delivery_report": (reports.duplicate_delivery_report, R.DUPLICATE_DELIVERY_REPORT_SQL),
    "versions_per_key": (reports.versions_per_key, R.VERSIONS_PER_KEY_SQL),
    "daily_change_summary": (reports.daily_change_summary, R.DAILY_CHANGE_SUMMARY_SQL),
    "attribute_change_frequency": (reports.attribute_change_frequency, R.ATTRIBUTE_CHANGE_FREQUENCY_SQL),
    "key_collision_report": (reports.key_collision_report, R.KEY_COLLISION_REPORT_SQL),
    "checksum_collision_report": (reports.checksum_collision_report, R.CHECKSUM_COLLISION_REPORT_SQL),
    "latest_run_status": (reports.latest_run_status, R.LATEST_RUN_STATUS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(name, spark, folder, duck):
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), duck, sql)


SLICED = ["history_merge_hard_delete", "drift_evolve", "history_merge_soft_delete", "feed_version_chain",
          "collapse_redundant_versions", "history_integrity_audit", "contract_customer_as_of",
          "attribute_change_frequency"]


@pytest.mark.parametrize("name", SLICED)
def test_time_sliced_scans_match_reference_sql(name, spark, folder, duck, monkeypatch):
    """Force the hot-key path (every key split into hourly slices); results must not change."""
    from lakehist.operators import sequence

    monkeypatch.setattr(sequence, "HOT_KEY_ROWS", 0)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), duck, sql)


@pytest.mark.parametrize("name", ["history_merge_hard_delete", "drift_evolve", "history_merge_soft_delete",
                                  "history_merge", "change_counts"])
def test_merge_without_key_broadcast_matches_reference_sql(name, spark, folder, duck, monkeypatch):
    """Force the path that shuffles all open rows (used when a batch touches too many keys)."""
    from lakehist.operators import merge

    monkeypatch.setattr(merge, "BROADCAST_KEYS", 0)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), duck, sql)


@pytest.mark.parametrize("name", ["history_merge_hard_delete", "dedup_batch", "feed_version_chain",
                                  "contract_customer_as_of"])
def test_jobs_do_not_depend_on_the_session_time_zone(name, spark, folder, duck):
    """Timestamps without time zone must give the same rows under a zone with daylight saving."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        job, sql = CASES[name]
        assert_same_rows(job(spark, folder), duck, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
