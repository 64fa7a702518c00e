"""Checks on what loads did: history against its source, snapshots and their files, rejected rows, load times."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakehist.functions.columns import ACTIVE_COL, ENTITY_COL, LOAD_COL, SOURCE_COL, null_safe_equal, ts_lit, value_lit
from lakehist.operators import changes


def reconcile(history: DataFrame, feed: DataFrame, key: str, change_col: str, delete_col: str) -> DataFrame:
    """Keys whose open history rows disagree with the source as of the latest load.

    finding is 'missing' (live in the source, no open row), 'unknown' (open rows
    only), 'not_closed' (deleted in the source, still open) or 'differs' (another
    value in a column that both tables have).  Rows without a key are left out.
    """
    mark = history.agg(F.max(LOAD_COL)).first()[0]
    seen = feed.where(F.col(LOAD_COL) <= value_lit(mark, feed.schema[LOAD_COL].dataType))
    latest = changes.latest_per_key(changes.accepted_rows(seen, [key], change_col), [key], changes.change_order(change_col))
    deleted = F.coalesce(F.col(delete_col) <= value_lit(mark, feed.schema[delete_col].dataType), F.lit(False))
    compared = [c for c in history.columns if c in feed.columns and c not in (key, delete_col, LOAD_COL, SOURCE_COL, ENTITY_COL)]
    source = latest.select(key, deleted.alias("_deleted"), F.struct(*compared).alias("_source"))
    opened = history.where((F.col(ACTIVE_COL) == 1) & F.col(key).isNotNull()).select(key, *compared)
    same = null_safe_equal([F.col(c) for c in compared], [F.col("_source")[c] for c in compared])
    # The source has one row a key, so only the open rows can be skewed, and Spark may split them.
    checked = (opened.join(source, key, "left")
               .groupBy(key).agg(F.count("*").alias("open_rows"), F.first("_deleted").alias("_deleted"), F.bool_and(same).alias("_same")))
    finding = (F.when(F.col("_deleted").isNull(), "unknown").when(F.col("_deleted"), "not_closed").when(~F.col("_same"), "differs"))
    missing = source.where(~F.col("_deleted")).join(opened, key, "left_anti").select(key, F.lit("missing").alias("finding"), F.lit(0).cast("long").alias("open_rows"))
    return checked.select(key, finding.alias("finding"), "open_rows").where("finding is not null").union(missing)


def rows_at(rows: DataFrame, files: DataFrame, snapshots: DataFrame, at: dt.datetime) -> DataFrame:
    """The rows a table held at an instant, from its log of snapshots and of files added and removed."""
    counted = snapshots.where(F.col("committed_at") <= ts_lit(at, snapshots.schema["committed_at"].dataType))
    log = files.join(counted, "snapshot_id", "left_semi")
    live = (log.groupBy("file_id").agg(F.bool_or(F.col("action") == "add").alias("_added"), F.bool_or(F.col("action") == "remove").alias("_removed"))
            .where("_added and not _removed"))
    return rows.join(live, "file_id", "left_semi").drop("file_id")


def expired_snapshots(snapshots: DataFrame, files: DataFrame, keep: int) -> DataFrame:
    """Committed snapshots before the newest ``keep``, their files and sizes, and what removing them all frees.

    A file belongs to the snapshots from the one that adds it up to the one that
    removes it.  So each file counts at two places of the order, and running
    totals give the sizes; files are never expanded to all their snapshots.
    """
    # One row per load run: small enough for one ordered window.
    commits = snapshots.where("committed_at is not null").groupBy("snapshot_id").agg(F.min("committed_at").alias("committed_at"))
    order = Window.orderBy("committed_at", "snapshot_id")
    commits = commits.withColumn("place", F.row_number().over(order))
    place = lambda action: F.min(F.when(F.col("action") == action, F.col("place")))
    spans = (files.join(commits.select("snapshot_id", "place"), "snapshot_id", "left").groupBy("file_id")
             .agg(place("add").alias("begin"), place("remove").alias("end"),
                  F.coalesce(F.max(F.when(F.col("action") == "add", F.col("byte_size"))), F.lit(0)).alias("size"))
             .where("begin is not null and (end is null or end > begin)"))
    steps = spans.select(F.inline(F.array(
        F.struct(F.col("begin").alias("place"), F.lit(1).alias("files"), F.col("size").alias("bytes"), F.lit(0).cast("long").alias("freed")),
        F.struct(F.col("end").alias("place"), F.lit(-1).alias("files"), (-F.col("size")).alias("bytes"), F.lit(0).cast("long").alias("freed")),
        F.struct((F.col("end") - 1).alias("place"), F.lit(0).alias("files"), F.lit(0).cast("long").alias("bytes"), F.col("size").alias("freed")))))
    steps = steps.where("place is not null").groupBy("place").agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"), F.sum("freed").alias("freed"))
    total = lambda name: F.coalesce(F.sum(name).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0)).alias
    sized = commits.join(steps, "place", "left").select(
        "snapshot_id", "committed_at", total("files")("n_files"), total("bytes")("total_bytes"), F.coalesce("freed", F.lit(0)).alias("freed_bytes"),
        F.row_number().over(Window.orderBy(F.desc("committed_at"), F.desc("snapshot_id"))).alias("_newer"))
    return sized.where(F.col("_newer") > keep).drop("_newer")


def load_durations(timings: DataFrame) -> DataFrame:
    """Runs of each sink table and how many seconds finished runs take: sum, mean, 95th percentile, longest."""
    table = ["sink_schema", "sink_table"]
    took = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at"))
    same = timings.groupBy(*table, F.col("ended_at").isNull().alias("open"), took.alias("took")).agg(F.count("*").alias("n"))
    finished = F.when(F.col("took").isNotNull(), F.col("n"))
    whole = Window.partitionBy(*table)
    upto = F.sum(finished).over(whole.orderBy("took"))
    same = same.withColumn("enough", upto * 100 >= F.sum(finished).over(whole) * 95)
    seconds = lambda micros: micros / F.lit(1e6)
    total = F.sum(F.col("took") * F.col("n"))
    return same.groupBy(*table).agg(
        F.sum("n").alias("runs"), F.coalesce(F.sum(F.when(F.col("open"), F.col("n"))), F.lit(0)).alias("unfinished"),
        seconds(total).alias("total_seconds"), seconds(total / F.sum(finished)).alias("mean_seconds"),
        seconds(F.min(F.when(F.col("enough"), F.col("took")))).alias("p95_seconds"), seconds(F.max("took")).alias("max_seconds"))


def reject_counts(feed: DataFrame, keys: Sequence[str], change_col: str) -> DataFrame:
    """Rows of each load that a merge leaves out, by reason: 'null_key', 'null_change_time' or 'late'.

    A row is late if an earlier load brought a greater change time for its key.
    """
    newest = (changes.accepted_rows(feed, keys, change_col).where(F.col(LOAD_COL).isNotNull())
              .groupBy(*keys, LOAD_COL).agg(F.max(change_col).alias("_newest")))
    before = Window.partitionBy(*keys).orderBy(LOAD_COL).rowsBetween(Window.unboundedPreceding, -1)
    marks = newest.select(*keys, LOAD_COL, F.max("_newest").over(before).alias("_mark")).where("_mark is not null")
    rows = feed.select(*keys, LOAD_COL, change_col).join(marks, [*keys, LOAD_COL], "left")
    no_key: Column = F.lit(False)
    for k in keys:
        no_key = no_key | F.col(k).isNull()
    reason = (F.when(no_key, "null_key").when(F.col(change_col).isNull(), "null_change_time").when(F.col("_mark") > F.col(change_col), "late"))
    return rows.groupBy(LOAD_COL, reason.alias("reason")).agg(F.count("*").alias("n_rows")).where("reason is not null")


def _month(col: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(col) * 12 + F.month(col) - 1


def state_per_month(feed: DataFrame, keys: Sequence[str], change_col: str, first: int, last: int) -> DataFrame:
    """Each key's latest row at the end of every month from ``first`` to ``last``, with that month as ``_month``.

    Months are counted as by :func:`_month`.  The latest row within each month is
    chosen first, so at most one row per key and month is carried on.
    """
    rows = feed.withColumn("_month", F.greatest(_month(F.col(change_col)), F.lit(first)))
    rows = changes.accepted_rows(rows, keys, change_col).where(F.col("_month") <= last)
    order = changes.change_order(change_col)
    monthly = changes.latest_per_key(rows, [*keys, "_month"], order)
    carried = monthly.withColumn("_month", F.explode(F.sequence("_month", F.lit(last))))
    return changes.latest_per_key(carried, [*keys, "_month"], order)


def tidy_code(name: str) -> Column:
    """A code such as a currency, trimmed and in upper case; NULL if empty."""
    return F.nullif(F.upper(F.trim(F.col(name))), F.lit(""))


def is_active_contract() -> Column:
    return F.coalesce((F.lower(F.trim("status")) == "active") & ~F.col("__is_deleted").eqNullSafe(1), F.lit(False))


def monthly_revenue(contracts: DataFrame, customers: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Active contracts and fees at the end of each month, by the owner's segment then and by currency."""
    span = [d.year * 12 + d.month - 1 for d in (first, last)]
    held = state_per_month(contracts, ["branch_code", "contract_no"], "updated_at", *span)
    held = held.where(is_active_contract())
    # One row per owner before the join, so that an owner of very many contracts doesn't burden one task.
    owned = held.groupBy("_month", "customer_id", tidy_code("currency").alias("currency")).agg(
        F.count("*").alias("contracts"), F.sum(F.coalesce("monthly_fee", F.lit(0))).alias("fees"))
    owners = state_per_month(customers, ["customer_id"], "updated_at", *span).select("_month", "customer_id", tidy_code("segment").alias("segment"))
    month = F.format_string("%04d-%02d", F.floor(F.col("_month") / 12), F.col("_month") % 12 + 1)
    return owned.join(owners, ["_month", "customer_id"], "left").groupBy(month.alias("month"), "segment", "currency").agg(
        F.sum("contracts").alias("contracts"), F.count("customer_id").alias("customers"), F.sum("fees").cast("decimal(20,2)").alias("monthly_revenue"))
