"""The customer dimension, customer value over time, and erasure of deleted customers' data."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from comparisons import assert_same_rows, data_dir

from lakehist.jobs import core, core_sql
from lakehist.jobs.common import NOW, table
from lakehist.operators.dimension import dimension_versions
from lakehist.operators.timeline import customer_value
from lakehist.sources.csv_text import split_records


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_equal_their_sql(spark, scale):
    folder, con = data_dir(scale), duckdb.connect()
    if not os.path.exists(folder):
        pytest.skip("no such tables here")
    for name in ("customer_feed", "contract_feed"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    assert_same_rows(core.core_customer_dimension(spark, folder), con, core_sql.CORE_CUSTOMER_DIMENSION_SQL)
    assert_same_rows(core.customer_value_history(spark, folder), con, core_sql.CUSTOMER_VALUE_HISTORY_SQL)


def test_keys_with_many_rows_give_the_same(spark, folder, duck):
    """Every key is cut into slices of time here."""
    feed = table(spark, folder, "customer_feed")
    sliced = dimension_versions(feed, ["customer_id"], "updated_at", core.clean_customer(), "is_deleted", hot_key_rows=0)
    assert_same_rows(sliced, duck, core_sql.CORE_CUSTOMER_DIMENSION_SQL)
    assert_same_rows(customer_value(table(spark, folder, "contract_feed"), feed, hot_key_rows=0), duck, core_sql.CUSTOMER_VALUE_HISTORY_SQL)


def test_dimension_is_a_table_by_name(spark, folder):
    rows = core.core_customer_dimension(spark, folder, "core_test.customer")
    assert spark.table("core_test.customer").count() == rows.count() > 0


def test_erasure(spark):
    # Made-up customers: 1 is deleted, 2 was deleted and came back, 3 is due later.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = spark.sql("""
        SELECT id customer_id, name first_name, name last_name, phone phone_1, phone phone_2, name email, at updated_at, gone deleted_at, at __data_loaded_at
        FROM VALUES (1L, 'Ann', '1', TIMESTAMP_NTZ'2024-01-01', CAST(NULL AS TIMESTAMP_NTZ)), (1L, NULL, NULL, TIMESTAMP_NTZ'2024-02-01', TIMESTAMP_NTZ'2024-02-01'),
          (2L, 'Bo', '2', TIMESTAMP_NTZ'2024-01-01', TIMESTAMP_NTZ'2024-01-02'), (2L, 'Bo', '2', TIMESTAMP_NTZ'2024-03-01', NULL),
          (3L, 'Cy', '3', TIMESTAMP_NTZ'2024-01-01', TIMESTAMP_NTZ'2024-08-01'), (NULL, 'Di', '4', TIMESTAMP_NTZ'2024-01-01', TIMESTAMP_NTZ'2024-01-01') t(id, name, phone, at, gone)""")
    text = '﻿Name,Customer Id\r\n"A\r\n""x""", 1 \r\nBo,2\n\nAnn,01,extra\nCy,3\r\nAnn,x1\nAnn'
    files = [(7, text + ",1"), (8, "Customer Id\n1"), (9, "Other\n1\n"), (10, "")]
    for name, rows in {"customer_feed": feed, "customer_history": feed, "landing_files": spark.createDataFrame(
            [(i, f"{i}.csv", NOW, len(t.encode()), t) for i, t in files], "file_id long, file_name string, landed_at timestamp_ntz, byte_size long, content string")}.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    got = {r.file_id: r for r in core.erase_deleted_customers(spark, folder, folder + "/clean").collect()}
    assert {i: (r.content, r.removed) for i, r in got.items()} == {
        7: ("﻿Name,Customer Id\r\nBo,2\n\nCy,3\r\nAnn,x1\n", 3), 8: ("Customer Id\n", 1), 9: ("Other\n1\n", 0), 10: ("", 0)}
    assert all(r.byte_size == len(r.content.encode()) for r in got.values())
    names = spark.read.parquet(f"{folder}/clean/customer_feed").select("customer_id", "first_name").collect()
    assert sorted(map(str, map(tuple, names))) == sorted(map(str, [(1, None), (1, None), (2, "Bo"), (2, "Bo"), (3, "Cy"), (None, "Di")]))
    log = spark.read.parquet(f"{folder}/clean/monitor/erasures").select("table_name", "rows_changed").collect()
    assert sorted(map(tuple, log)) == [("customer_feed", 1), ("customer_history", 1), ("landing_files", 4)]


def test_erased_files_keep_all_other_records(spark, folder):
    """Every landed file, against a loop over its records."""
    gone = {r[0] for r in core.erasure.deleted_keys(table(spark, folder, "customer_feed"), "customer_id", "updated_at", "deleted_at", NOW).collect()}
    before = {r.file_id: r.content for r in table(spark, folder, "landing_files").collect()}
    total = 0
    for row in core.erase_deleted_customers(spark, folder).collect():
        header, *records = split_records(before[row.file_id])
        at = [h.lower().replace(" ", "_") for h in header].index("customer_id")
        ids = [r[at].strip(" ") if at < len(r) else "" for r in records]
        kept = [r for r, i in zip(records, ids, strict=True) if not (i.isascii() and i.isdecimal() and int(i) in gone)]
        assert split_records(row.content) == [header, *kept]
        assert row.removed == len(records) - len(kept)
        total += row.removed
    assert total > 0
