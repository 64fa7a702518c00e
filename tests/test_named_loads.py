"""Loads that go on from the tables of earlier runs, by name, and write closed versions once."""

from __future__ import annotations

import collections
import datetime as dt
import tempfile

import pytest
from comparisons import data_dir, rows_of_spark
from pyspark.sql import functions as F

from lakehist.jobs import loads
from lakehist.jobs.common import CONTRACT_COLUMNS, table
from lakehist.sources import tables

COUNTS = ["row_count", "new", "updated", "hard_delete", "inactive"]


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def scheduled(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return root, loads.scheduled_history_loads(spark, small, root, "kept_").collect()


def test_both_runs_log_every_configured_load(scheduled):
    _, log = scheduled
    got = {(r.run, r.sink_table): (r.process_type, r.status) for r in log}
    assert len(log) == len(got) == 14
    for run, process in ((1, "FL"), (2, "SCD")):
        for sink in ("customer_history", "contract_history", "customer_contact_history", "contract_status_history"):
            assert got[run, sink] == (process, "Success")
        assert got[run, "contract_snapshot"] == ("FL", "Success")
        assert got[run, "customer_by_code"] == ("FL", "Fail")
        assert got[run, "customer_eu_history"] == ("SCD", "Skipped")


def test_logged_counts_are_those_of_the_tables(spark, small, scheduled):
    """Every count again from the sinks before and after the second run."""
    root, log = scheduled
    logged = {(r.run, r.sink_table): tuple(r[c] for c in COUNTS) for r in log}
    first_seen = {"customer_history": ["customer_id"], "customer_contact_history": ["customer_id"],
                  "contract_history": ["branch_code", "contract_no"], "contract_status_history": ["branch_code", "contract_no"]}
    for sink, keys in first_seen.items():
        after = spark.table(f"kept_staging.{sink}")
        path = f"{root}/tables/staging/{sink}"
        before = spark.read.parquet(f"{path}/snapshot-00000001").drop(tables.PART_COL).select(after.columns)
        assert logged[1, sink] == (before.count(), before.count(), None, None, None)
        version = [c for c in after.columns if c not in ("deleted_at", "__data_loaded_at", "__source_name", "__entity_name", "__effective_to_date", "__is_active")]
        seen = {tuple(r) for r in before.select(version).collect()}
        had_open = {tuple(r) for r in before.where("__is_active = 1").select(keys).collect()}
        added = [r for r in after.collect() if tuple(r[c] for c in version) not in seen]
        updated = sum(tuple(r[k] for k in keys) in had_open for r in added)
        closed_before = before.where("__is_active = 0").count()
        deleted = 0
        if "deleted_at" in after.columns:
            due = "__is_active = 0 AND deleted_at = __effective_to_date AND deleted_at <= TIMESTAMP_NTZ '2024-07-01'"
            deleted = after.where(due).count() - before.where(due).count()
        assert logged[2, sink] == (after.count(), len(added) - updated, updated, deleted, closed_before), sink
    assert logged[1, "customer_by_code"] == logged[2, "customer_eu_history"] == (None,) * 5


def test_sinks_and_log_are_tables_by_name(spark, small, scheduled):
    names = {t.name for t in spark.catalog.listTables("kept_staging")}
    assert {"customer_history", "contract_snapshot"} <= names
    log = spark.table("kept_monitor.staging_log")
    assert log.count() == 14 and log.where("status_message IS NULL OR log_date IS NULL").count() == 0
    assert spark.table("kept_staging.contract_snapshot").count() == table(spark, small, "contract_feed").count()


def test_own_names_are_dropped(spark, small):
    before = {d.name for d in spark.catalog.listDatabases()}
    loads.append_only_history_load(spark, small).collect()
    assert {d.name for d in spark.catalog.listDatabases()} == before


def monthly_counts(feed):
    """Newly closed, closed and open versions after each month, one contract at a time."""
    month = lambda r: min(max(r["__data_loaded_at"].strftime("%Y-%m"), loads.MONTHS[0]), loads.MONTHS[-1])
    batches = collections.defaultdict(lambda: collections.defaultdict(set))
    for r in feed:
        if None not in (r.branch_code, r.contract_no, r.updated_at):
            batches[month(r)][r.branch_code, r.contract_no].add((r.updated_at, *(r[c] for c in CONTRACT_COLUMNS)))
    newest, closed, started = {}, 0, False
    for name in loads.MONTHS:
        newly = 0
        for key, states in batches[name].items():
            # The first load takes only the latest state; later ones chain all that are not late.
            if started:
                states = {s for s in states if key not in newest or s[0] >= newest[key][0] and s != newest[key]}
                newly += len(states) - (key not in newest and bool(states))
            if states:
                newest[key] = max(states, key=lambda s: s[0])
        started = started or bool(batches[name])
        closed += newly
        yield name, newly, closed, len(newest)


def test_monthly_loads_close_each_version_once(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = loads.append_only_history_load(spark, small, root, "monthly_")
    assert got.columns == ["month", "newly_closed", "closed_rows", "open_rows"]
    assert sorted(map(tuple, got.collect())) == list(monthly_counts(table(spark, small, "contract_feed").collect()))
    # Each snapshot holds only what its load closed: no closed version is in two of them.
    sink = f"{root}/staging/contract_history"
    written = spark.read.parquet(sink + "/snapshot-*/__part=closed")
    assert max(rows_of_spark(written).values()) == 1
    assert written.count() == spark.table("monthly_staging.contract_history").where("__is_active = 0").count()


def test_a_stopped_load_leaves_the_last_complete_history(spark):
    """Made-up rows: the second snapshot is written but never committed."""
    columns = "k int, __is_active int, __data_loaded_at timestamp_ntz"
    sink, day = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t", dt.datetime(2024, 1, 1)
    tables.write_history(spark, spark.createDataFrame([(1, 1, day), (1, 0, day)], columns), sink)
    spark.createDataFrame([(9, 1, day, "open")], columns + ", __part string").write.partitionBy("__part").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(sink + "/snapshot-00000002")
    assert len(tables.leftover_snapshots(spark, sink)) == 1
    assert tables.read_history(spark, sink).where("k = 9").count() == 0
    tables.extend_history(spark, spark.createDataFrame([(2, 1, day), (1, 0, day)], columns), sink)
    assert sorted((r.k, r["__is_active"]) for r in tables.read_history(spark, sink).collect()) == [(1, 0), (1, 0), (2, 1)]
    empty = sink + "_empty"
    tables.write_history(spark, spark.createDataFrame([], columns), empty)
    tables.publish_history(spark, empty, "monthly_staging.nothing")
    assert spark.table("monthly_staging.nothing").count() == tables.read_history(spark, empty).where(F.lit(True)).count() == 0
