"""Config validation, column resolution and config-driven loads over the sf0.01 tables."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from lakehist.jobs import loads, reports, scans


def test_config_validation_reports_each_problem(spark, folder):
    got = {(r.sink_table_name, r.problem, r.detail) for r in loads.config_validation(spark, folder).collect()}
    assert ("customer_eu_history", "missing_source", "customer_feed_eu") in got
    assert ("customer_by_code", "unknown_key_column", "cust_code") in got
    assert ("contract_status_history", "duplicate_row", None) in got


def test_select_tracked_appends_audit_columns_once(spark, folder):
    rows = scans.select_tracked(spark, folder).where(F.col("sink_table_name") == "customer_contact_history")
    names = [r.column_name for r in rows.orderBy("position").collect()]
    assert names == ["customer_id", "email", "phone_1", "phone_2", "updated_at", "__data_loaded_at",
                     "__source_name", "__entity_name", "deleted_at"]


def test_staging_load_isolates_failures(spark, folder):
    log = {r.sink_table: r for r in loads.staging_history_load(spark, folder).collect()}
    assert log["customer_eu_history"].status == "Skipped"
    assert log["customer_by_code"].status == "Fail" and log["customer_by_code"].row_count is None
    assert log["customer_history"].process_type == "FL"
    assert log["contract_history"].status == "Success"
    assert log["contract_snapshot"].row_count == spark.read.parquet(f"{folder}/contract_feed.parquet").count()


def test_soft_delete_load_merges_customer_history(spark, folder):
    log = {r.sink_table: r for r in loads.staging_history_load_soft_delete(spark, folder).collect()}
    assert log["customer_history"].process_type == "SCD"
    assert log["customer_history"].status == "Success" and log["customer_history"].hard_delete == 0


def test_latency_quantiles_within_five_percent(spark, folder):
    got = {r.load_date: r for r in reports.load_latency_quantiles(spark, folder).collect()}
    con = duckdb.connect()
    exact = con.sql(f"""
        SELECT CAST(__data_loaded_at AS DATE) AS d,
          quantile_disc(epoch_us(__data_loaded_at) - epoch_us(updated_at), [0.5, 0.9, 0.99]) AS q
        FROM read_parquet('{folder}/customer_feed.parquet') WHERE updated_at IS NOT NULL GROUP BY 1""").fetchall()
    for d, q in exact:
        row = got[d]
        for value, want in zip((row.p50, row.p90, row.p99), q, strict=True):
            want_s = want / 1e6
            assert abs(value - want_s) <= 0.05 * abs(want_s) + 1e-9


def test_approx_distinct_within_five_percent(spark, folder):
    got = {(r["__source_name"], r["load_month"]): r["approx_customers"]
           for r in reports.approx_distinct_customers(spark, folder).collect()}
    con = duckdb.connect()
    exact = con.sql(f"""
        SELECT __source_name, strftime(__data_loaded_at, '%Y-%m'), count(DISTINCT customer_id)
        FROM read_parquet('{folder}/customer_feed.parquet') WHERE customer_id IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(got)
    for src, month, n in exact:
        assert abs(got[(src, month)] - n) <= 0.05 * n
