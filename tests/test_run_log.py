"""What merges write to the monitoring folder, and new header names in streamed files."""

from __future__ import annotations

import tempfile

import pytest
from comparisons import rows_of_sql

from lakehist.jobs import history
from lakehist.jobs.reference_sql import CHANGE_COUNTS_SQL, REJECT_QUARANTINE_SQL

COUNTS = ["row_count", "new", "updated", "hard_delete", "inactive"]


@pytest.fixture
def monitor():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_merge_logs_its_counts(spark, folder, duck, monitor):
    history.history_merge_hard_delete(spark, folder, monitor)
    logged = spark.read.parquet(f"{monitor}/staging_log").select(*COUNTS).collect()
    assert [tuple(r) for r in logged] == list(rows_of_sql(duck, CHANGE_COUNTS_SQL, COUNTS))
    rejects = {r.reason: r.n_rows for r in spark.read.parquet(f"{monitor}/merge_rejects").collect()}
    batch = """SELECT count(*) FROM customer_feed, (SELECT max(__data_loaded_at) AS m,
        max(deleted_at) FILTER (deleted_at <= TIMESTAMP '2024-07-01') AS d FROM customer_history)
        WHERE (__data_loaded_at > m OR (deleted_at > d AND deleted_at <= TIMESTAMP '2024-07-01')) AND """
    for reason, condition in [("null_key", "customer_id IS NULL"), ("null_change_time", "customer_id IS NOT NULL AND updated_at IS NULL")]:
        assert rejects.get(reason, 0) == duck.sql(batch + condition).fetchall()[0][0]
    assert rejects["late"] > 0


def test_second_run_logs_no_new_rows(spark, folder, monitor):
    history.rerun_idempotent_load(spark, folder, monitor)
    first, second = spark.read.parquet(f"{monitor}/staging_log").orderBy("log_date").collect()
    assert first.new > 0 and (second.new, second.updated) == (0, 0)


def test_single_table_load_logs_both_runs(spark, folder, monitor):
    history.single_table_incremental_load(spark, folder, monitor)
    logged = spark.read.parquet(f"{monitor}/staging_log").orderBy("log_date").collect()
    assert [(r.process_type, r.status) for r in logged] == [("FL", "Success"), ("SCD", "Success")]


def test_quarantined_rows_are_counted_and_the_rest_merged(spark, folder, duck, monitor):
    history.reject_quarantine(spark, folder, monitor)
    rejects = spark.read.parquet(f"{monitor}/merge_rejects").where("reason <> 'late'").groupBy().sum("n_rows").first()[0]
    assert rejects == len(duck.sql(REJECT_QUARANTINE_SQL).fetchall())
    assert spark.read.parquet(f"{monitor}/staging_log").first().status == "Success"
