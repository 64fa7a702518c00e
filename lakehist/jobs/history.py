"""Jobs that build, merge and maintain the customer and contract history tables."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehist.functions import columns as C
from lakehist.jobs.common import (
    CONTRACT, CONTRACT_CUTOFF, CUSTOMER, CUSTOMER_TRACKED, NOW, feed_as_history_columns, table,
)
from lakehist.operators import changes
from lakehist.operators.merge import merge_counts, version_chain
from lakehist.plans import history as H
from lakehist.plans import loads
from lakehist.sources import tables

HISTORY_TRACKED = [c for c in CUSTOMER_TRACKED if c != "loyalty_tier"]


def _batch(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows loaded strictly after the stored history's load mark."""
    mark = changes.mark_literal(changes.load_watermark(table(spark, folder, "customer_history")))
    return changes.incremental_rows(table(spark, folder, "customer_feed"), mark)


# ---------------------------------------------------------------- per-key picks and deduplication


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    feed = table(spark, folder, "customer_feed").where(F.col("customer_id").isNotNull())
    return changes.latest_per_key(feed, ["customer_id"], changes.change_order("updated_at"))


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's latest row, unless it is a delete already due."""
    latest = latest_per_key(spark, folder)
    return latest.where(~changes.due_flag("deleted_at", NOW, latest.schema["deleted_at"].dataType))


def dedup_batch(spark: SparkSession, folder: str) -> DataFrame:
    return changes.dedup_batch(_batch(spark, folder), "deleted_at")


def dedup_soft_deletes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.dedup_batch(table(spark, folder, "contract_feed"), None, soft_delete=True)


def reject_quarantine(spark: SparkSession, folder: str, monitor: str | None = None) -> DataFrame:
    """Rows with no key or change time, quarantined, counted in the log and returned; the others are merged."""
    rejected = changes.reject_rows(table(spark, folder, "customer_feed"), ["customer_id"], "updated_at")
    target = tables.run_folder(spark, "reject_quarantine") + "/quarantine/customer_feed"
    tables.write_table(rejected, target, "errorifexists")
    quarantined = spark.read.parquet(target)
    monitor = monitor or tables.run_folder(spark, "reject_quarantine") + "/monitor"
    loads.log_rejects(quarantined.select("reason"), CUSTOMER, monitor)
    accepted = changes.accepted_rows(table(spark, folder, "customer_feed"), ["customer_id"], "updated_at")
    _merge_customer(spark, folder, CUSTOMER, "reject_quarantine", monitor, accepted)
    return quarantined


def feed_version_chain(spark: SparkSession, folder: str) -> DataFrame:
    return version_chain(table(spark, folder, "customer_feed"), ["customer_id"], "updated_at", CUSTOMER_TRACKED)


# ---------------------------------------------------------------- splits and layout


def split_active(spark: SparkSession, folder: str) -> DataFrame:
    return changes.split_active(table(spark, folder, "customer_history"))


def split_due_deletes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.split_due_deletes(table(spark, folder, "customer_history"), "deleted_at", NOW)


def history_layout(spark: SparkSession, folder: str) -> DataFrame:
    return C.history_layout(table(spark, folder, "customer_history"), delete_col="deleted_at")


# ---------------------------------------------------------------- joins against active history


def detect_new(spark: SparkSession, folder: str) -> DataFrame:
    return changes.detect_new(_batch(spark, folder), table(spark, folder, "customer_history"), ["customer_id"])


def detect_changed(spark: SparkSession, folder: str) -> DataFrame:
    return changes.detect_changed(_batch(spark, folder), table(spark, folder, "customer_history"),
                                  ["customer_id"], HISTORY_TRACKED)


def expire_superseded(spark: SparkSession, folder: str) -> DataFrame:
    hist = table(spark, folder, "customer_history")
    batch = changes.accepted_rows(_batch(spark, folder), ["customer_id"], "updated_at")
    active = hist.where(F.col(C.ACTIVE_COL) == 1)
    return changes.expire_superseded(active, batch, ["customer_id"], HISTORY_TRACKED, "updated_at")


def apply_hard_deletes(spark: SparkSession, folder: str) -> DataFrame:
    hist = table(spark, folder, "customer_history")
    feed = table(spark, folder, "customer_feed").where(F.col("customer_id").isNotNull())
    mark = changes.mark_literal(changes.delete_watermark(hist, "deleted_at", NOW))
    tombs = changes.tombstone_rows(feed, "deleted_at", mark, NOW)
    active = hist.where(F.col(C.ACTIVE_COL) == 1)
    return changes.apply_hard_deletes(active, tombs, ["customer_id"], "deleted_at")


# ---------------------------------------------------------------- loads


def history_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the customer history, written as the sink's first snapshot."""
    sink = tables.run_folder(spark, "history_initial_load") + "/staging/customer_history"
    H.write_initial(spark, H.initial_load(table(spark, folder, "customer_feed"), CUSTOMER, NOW), sink)
    return tables.read_history(spark, sink)


def keyless_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Contract rows as open versions; each run replaces the sink."""
    spec = dataclasses.replace(CONTRACT, keys=(), columns=None, sink_table="contract_snapshot")
    sink = tables.run_folder(spark, "keyless_snapshot_load") + "/staging/contract_snapshot"
    source = table(spark, folder, "contract_feed")
    tables.write_table(H.keyless_snapshot(source, spec), sink, "overwrite")
    return spark.read.parquet(sink)


def _merge_customer(spark: SparkSession, folder: str, spec, name: str, monitor: str | None = None, feed: DataFrame | None = None) -> DataFrame:
    hist = table(spark, folder, "customer_history")
    feed = feed_as_history_columns(table(spark, folder, "customer_feed") if feed is None else feed, hist)
    if spec.delete_col is None:
        hist = hist.drop("deleted_at")
        feed = feed.drop("deleted_at")
    root = tables.run_folder(spark, name)
    sink = root + "/staging/customer_history"
    loads.merge_and_log(spark, hist, feed, spec, NOW, sink, monitor or root + "/monitor")
    return tables.read_history(spark, sink)


def history_merge(spark: SparkSession, folder: str, monitor: str | None = None) -> DataFrame:
    """Merge without deletes: the delete column is left out of input and output."""
    return _merge_customer(spark, folder, dataclasses.replace(CUSTOMER, delete_col=None), "history_merge", monitor)


def history_merge_hard_delete(spark: SparkSession, folder: str, monitor: str | None = None) -> DataFrame:
    """Merge with hard deletes; the run and its left-out rows are logged in the monitoring folder."""
    return _merge_customer(spark, folder, CUSTOMER, "history_merge_hard_delete", monitor)


def _contract_merge(spark: SparkSession, folder: str, spec, name: str) -> DataFrame:
    """Stored contract history from loads up to the cutoff, then a merge of later loads."""
    feed = H.select_source(table(spark, folder, "contract_feed"), spec)
    cutoff = C.ts_lit(CONTRACT_CUTOFF, feed.schema[C.LOAD_COL].dataType)
    sink = tables.run_folder(spark, name) + f"/{spec.sink_schema}/{spec.sink_table}"
    H.write_initial(spark, H.initial_load(feed.where(F.col(C.LOAD_COL) <= cutoff), spec, NOW), sink)
    H.merge_into(spark, sink, feed, spec, NOW)
    return tables.read_history(spark, sink)


def history_merge_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    return _contract_merge(spark, folder, CONTRACT, "history_merge_composite_key")


def history_merge_soft_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Versions start one second after the change and carry the soft-delete columns."""
    spec = dataclasses.replace(CONTRACT, columns=None, soft_delete=True, start_offset=C.ONE_SECOND,
                               on_drift="evolve", sink_table="contract_history_soft")
    return _contract_merge(spark, folder, spec, "history_merge_soft_delete")


def drift_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The feed tracks a column the stored history lacks, so history is reloaded from the whole feed."""
    hist = table(spark, folder, "customer_history")
    feed = table(spark, folder, "customer_feed")
    sink = tables.run_folder(spark, "drift_rebuild") + "/staging/customer_history"
    if H.drifted(feed.columns, hist.columns, CUSTOMER):
        H.write_initial(spark, H.initial_load(feed, CUSTOMER, NOW), sink)
    else:
        H.write_merged(spark, H.merge_feed(hist, feed, CUSTOMER, NOW), sink)
    return tables.read_history(spark, sink)


def drift_evolve(spark: SparkSession, folder: str) -> DataFrame:
    """New feed columns are added to stored history as NULL, and the feed is merged with them tracked."""
    spec = dataclasses.replace(CUSTOMER, on_drift="evolve")
    hist = table(spark, folder, "customer_history")
    feed = table(spark, folder, "customer_feed")
    sink = tables.run_folder(spark, "drift_evolve") + "/staging/customer_history"
    H.write_merged(spark, H.merge_feed(hist, feed, spec, NOW), sink)
    return tables.read_history(spark, sink)


def change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What one hard-delete merge did: rows written, new, updated, deleted, previously inactive."""
    hist = table(spark, folder, "customer_history")
    feed = feed_as_history_columns(table(spark, folder, "customer_feed"), hist)
    result = H.merge_feed(hist, feed, CUSTOMER, NOW)
    return result.history.agg(*merge_counts(result.history))


def rerun_idempotent_load(spark: SparkSession, folder: str, monitor: str | None = None) -> DataFrame:
    """The hard-delete merge run twice over the same inputs; the second run changes nothing."""
    hist = table(spark, folder, "customer_history")
    feed = feed_as_history_columns(table(spark, folder, "customer_feed"), hist)
    root = tables.run_folder(spark, "rerun_idempotent_load")
    sink, monitor = root + "/staging/customer_history", monitor or root + "/monitor"
    loads.merge_and_log(spark, hist, feed, CUSTOMER, NOW, sink, monitor)
    second = loads.merge_and_log(spark, None, feed, CUSTOMER, NOW, sink, monitor)
    if second.new or second.updated:
        raise RuntimeError(f"the second run changed history: {second}")
    return tables.read_history(spark, sink)


def single_table_incremental_load(spark: SparkSession, folder: str, monitor: str | None = None) -> DataFrame:
    """The contract history loaded end to end twice: a first load, then an incremental run."""
    feed = table(spark, folder, "contract_feed")
    cutoff = C.ts_lit(CONTRACT_CUTOFF, feed.schema[C.LOAD_COL].dataType)
    early = feed.where(F.col(C.LOAD_COL) <= cutoff)
    root = tables.run_folder(spark, "single_table_incremental_load")
    log = []
    for source in (early, feed):
        catalog = loads.Catalog(sources=lambda _s, _t, src=source: src, sink_root=root)
        log.append(loads.load_table(spark, CONTRACT, catalog, NOW))
    loads.append_log(spark, log, monitor or root + "/monitor")
    failed = [r for r in log if r["status"] == "Fail"]
    if failed:
        raise RuntimeError(failed[0]["status_message"])
    return tables.read_history(spark, tables.table_path(root, CONTRACT.sink_schema, CONTRACT.sink_table))


def contract_deliveries(spark: SparkSession, deliveries: list[DataFrame], root: str) -> tuple[DataFrame, list[dict]]:
    """Contract history after a series of deliveries, and the run log.

    A delivery whose column types lose no value widens the history; any other is refused as a whole.
    """
    log = []
    for source in deliveries:
        catalog = loads.Catalog(sources=lambda _s, _t, src=source: src, sink_root=root)
        log.append(loads.load_table(spark, CONTRACT, catalog, NOW, root + "/monitor"))
    loads.append_log(spark, log, root + "/monitor")
    return tables.read_history(spark, tables.table_path(root, CONTRACT.sink_schema, CONTRACT.sink_table)), log


def history_backfill_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Customer history rebuilt by replaying every load batch in order."""
    sink = tables.run_folder(spark, "history_backfill_replay") + "/staging/customer_history"
    return H.replay_batches(spark, table(spark, folder, "customer_feed"), CUSTOMER, sink)


def history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy history defects repaired by rebuilding each key from its stored versions and feed rows."""
    hist = table(spark, folder, "customer_history")
    feed = feed_as_history_columns(table(spark, folder, "customer_feed"), hist)
    sink = tables.run_folder(spark, "history_repair") + "/staging/customer_history"
    tables.write_history(spark, H.repair_history(hist, feed, CUSTOMER, NOW), sink)
    return tables.read_history(spark, sink)


def assemble_history(spark: SparkSession, folder: str) -> DataFrame:
    """The parts one hard-delete merge unions into the new history, each row tagged with its part.

    part is 'passed' (open, untouched), 'closed_before' (closed before the run),
    're_ended' (the newest stored version, possibly closed now), 'new' (a version
    of a key with no open row before) or 'updated' (a version of a key that had one).
    """
    hist = table(spark, folder, "customer_history")
    feed = feed_as_history_columns(table(spark, folder, "customer_feed"), hist)
    result = H.merge_feed(hist, feed, CUSTOMER, NOW)
    return result.history.select(*result.columns, F.col("_change").alias("part"))
