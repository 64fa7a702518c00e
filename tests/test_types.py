"""Loads whose column types change: safe changes widen the stored history, others are refused before anything is written."""

from __future__ import annotations

import tempfile

import pytest
from comparisons import rows_of_spark
from pyspark.sql import functions as F
from lakehist.jobs import history
from lakehist.jobs.common import table

SAFE = [("bigint", "int"), ("decimal(12,4)", "decimal(10,2)"), ("decimal(19,0)", "bigint"), ("int", "decimal(9,0)"), ("double", "int"), ("timestamp_ntz", "date"),
        ("decimal(10,0)", "int"), ("bigint", "decimal(18,0)")]
UNSAFE = [("decimal(11,4)", "decimal(10,2)"), ("double", "decimal(10,2)"), ("double", "bigint"), ("string", "int"), ("float", "int")]


def test_deliveries(spark, folder):
    feed, root = table(spark, folder, "contract_feed"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = feed.where("__data_loaded_at < TIMESTAMP_NTZ'2024-04-01'")
    wide = feed.withColumns({"branch_code": F.col("branch_code").cast("bigint"), "monthly_fee": F.col("monthly_fee").cast("decimal(12,4)")})
    later = wide.withColumns({"monthly_fee": F.col("monthly_fee").cast("double"), "__data_loaded_at": F.expr("__data_loaded_at + INTERVAL 100 DAYS")})
    got, log = history.contract_deliveries(spark, [early, wide, later], root)
    assert [r["status"] for r in log] == ["Success", "Success", "Fail"]
    assert "monthly_fee from decimal(12,4) to double" in log[2]["status_message"]
    assert dict(got.dtypes)["branch_code"] == "bigint" and dict(got.dtypes)["monthly_fee"] == "decimal(12,4)"
    # The same versions as without a change of types.
    assert rows_of_spark(got) == rows_of_spark(history.single_table_incremental_load(spark, folder))
    report = spark.read.parquet(f"{root}/monitor/type_changes").select("column_name", "stored_type", "new_type", "result_type")
    assert sorted(map(tuple, report.collect()), key=str) == [
        ("branch_code", "int", "bigint", "bigint"), ("monthly_fee", "decimal(10,2)", "decimal(12,4)", "decimal(12,4)"), ("monthly_fee", "decimal(12,4)", "double", None)]
