"""Audit jobs against their reference SQL, on the usual tables and on small odd ones."""

from __future__ import annotations

import os

import duckdb
import pytest
from comparisons import assert_same_rows, data_dir

from lakehist.jobs import audit_sql, audits

JOBS = ["history_source_reconciliation", "history_time_travel", "snapshot_retention", "load_duration_report",
        "merge_rejects_by_reason", "monthly_contract_revenue"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_audit_matches_reference_sql(name, scale, spark):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    for file in os.listdir(folder):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW \"{file[:-8]}\" AS SELECT * FROM read_parquet('{folder}/{file}')")
    assert_same_rows(getattr(audits, name)(spark, folder), con, getattr(audit_sql, f"{name.upper()}_SQL"))
