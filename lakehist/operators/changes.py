"""Change-detection building blocks, each usable on its own.

Marks, extraction scans, splits, deduplication, latest row per key, and the
joins that find new, changed, superseded and deleted keys.  Per-key choices are
written as aggregations (``max`` over a struct) rather than windows, so Spark
combines them map-side and a key holding a large share of rows stays cheap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehist.functions.columns import (
    ACTIVE_COL, ENTITY_COL, FROM_COL, LOAD_COL, NO_DELETE_MARK, ONE_MINUTE, SOURCE_COL, TO_COL,
    epoch_micros, null_safe_equal, ts_lit, value_lit,
)


def desc_time(col: Column) -> Column:
    """A sort key that puts later timestamps first."""
    return F.lit(0) - epoch_micros(col)


# ---------------------------------------------------------------- marks and scans


def load_watermark(history: DataFrame) -> DataFrame:
    """One row: the latest load time over all history rows, NULL for an empty table."""
    return history.agg(F.max(LOAD_COL).alias("mark"))


def delete_watermark(history: DataFrame, delete_col: str, now: dt.datetime) -> DataFrame:
    """One row: the latest delete time already due, or 1900-01-01 when there is none.

    NULL, the open sentinel and future delete times are ignored.
    """
    dtype = history.schema[delete_col].dataType
    due = F.col(delete_col) <= ts_lit(now, dtype)
    return history.agg(F.coalesce(F.max(F.when(due, F.col(delete_col))), ts_lit(NO_DELETE_MARK, dtype)).alias("mark"))


def incremental_rows(feed: DataFrame, mark: Column | None) -> DataFrame:
    """Feed rows loaded strictly after the mark; a NULL mark keeps every row."""
    if mark is None:
        return feed
    return feed.where(mark.isNull() | (F.col(LOAD_COL) > mark))


def tombstone_rows(feed: DataFrame, delete_col: str, mark: Column, now: dt.datetime) -> DataFrame:
    """Feed rows whose delete time fell due after the mark: mark < delete <= now."""
    dtype = feed.schema[delete_col].dataType
    d = F.col(delete_col)
    return feed.where((d > mark) & (d <= ts_lit(now, dtype)))


def mark_literal(df: DataFrame, name: str = "mark") -> Column:
    """The single value of a one-row mark as a typed literal.

    Only this scalar reaches the driver; as a literal it is pushed down to the
    Parquet scan of the feed.
    """
    value = df.select(name).first()[0]
    return value_lit(value, df.schema[name].dataType)


# ---------------------------------------------------------------- splits


def split_active(history: DataFrame) -> DataFrame:
    """Every history row with part 'current' (active 1) or 'closed' (active 0)."""
    return history.withColumn("part", F.when(F.col(ACTIVE_COL) == 1, F.lit("current")).otherwise(F.lit("closed")))


def due_flag(delete_col: str, now: dt.datetime, dtype) -> Column:
    """True when the delete time is at or before now; NULL delete times are live."""
    return F.coalesce(F.col(delete_col) <= ts_lit(now, dtype), F.lit(False))


def split_due_deletes(history: DataFrame, delete_col: str, now: dt.datetime) -> DataFrame:
    """Active history rows with due = the delete time has fallen due."""
    dtype = history.schema[delete_col].dataType
    return history.where(F.col(ACTIVE_COL) == 1).withColumn("due", due_flag(delete_col, now, dtype))


def reject_rows(feed: DataFrame, keys: Sequence[str], change_col: str) -> DataFrame:
    """Rows that cannot enter history, with reason 'null_key' or 'null_change_time'."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    reason = F.when(null_key, F.lit("null_key")).when(F.col(change_col).isNull(), F.lit("null_change_time"))
    return feed.withColumn("reason", reason).where(F.col("reason").isNotNull())


def accepted_rows(feed: DataFrame, keys: Sequence[str], change_col: str) -> DataFrame:
    cond = F.col(change_col).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return feed.where(cond)


# ---------------------------------------------------------------- deduplication


def _latest_lineage(lineage: Sequence[str]) -> Column:
    """Lineage of the latest-loaded row, ties to the smallest values."""
    order = F.struct(desc_time(F.col(LOAD_COL)), *[F.col(c) for c in lineage])
    return F.min_by(F.struct(*[F.col(c) for c in lineage]), order)


def dedup_batch(batch: DataFrame, delete_col: str | None, soft_delete: bool = False) -> DataFrame:
    """One row per distinct set of tracked values.

    Keeps the largest load time and delete time (so a live copy's 9999-12-01
    wins over a real time), the largest soft-delete flag and time, and the
    lineage of the latest-loaded copy.  Column order is unchanged.
    """
    lineage = [c for c in (SOURCE_COL, ENTITY_COL) if c in batch.columns]
    maxed = [LOAD_COL]
    if delete_col:
        maxed.append(delete_col)
    if soft_delete:
        maxed += [c for c in ("__is_deleted", "__deleted_at") if c in batch.columns]
    group = [c for c in batch.columns if c not in set(maxed) | set(lineage)]
    aggs = [F.max(c).alias(c) for c in maxed]
    if lineage:
        aggs.append(_latest_lineage(lineage).alias("_lin"))
    out = batch.groupBy(*group).agg(*aggs)
    if lineage:
        out = out.select("*", *[F.col("_lin")[c].alias(c) for c in lineage]).drop("_lin")
    return out.select(*batch.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Each key's greatest row by ``order``, then by all its columns in table order (NULL lowest).

    Written as a max over a struct, which Spark combines before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    best = F.max(F.struct(F.struct(*order).alias("o"), row.alias("r"))).alias("_best")
    out = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(best)
    return out.select("_best.r.*")


def delivered_values(columns: Sequence[str]) -> list[str]:
    """The columns that tell rows apart when the same row is delivered again: all but load time and lineage."""
    return [c for c in columns if c not in (LOAD_COL, SOURCE_COL, ENTITY_COL)]


def latest_delivery(rows: DataFrame) -> DataFrame:
    """Rows that are equal in all but load time and lineage once, as the latest load brought them."""
    values = delivered_values(rows.columns)
    lineage = [c for c in (SOURCE_COL, ENTITY_COL) if c in rows.columns]
    last = F.max(F.struct(LOAD_COL, *lineage)).alias("_l")
    return rows.groupBy(*values).agg(last).select(*[F.col(f"_l.{c}").alias(c) if c in (LOAD_COL, *lineage) else F.col(c) for c in rows.columns])


def change_order(change_col: str) -> list[Column]:
    """Latest change first, NULL change times last, then the latest load."""
    return [F.col(change_col).isNotNull(), F.col(change_col), F.col(LOAD_COL)]


# ---------------------------------------------------------------- joins against active history


def detect_new(batch: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key has no active history row; keys with only closed rows count as new."""
    active = history.where(F.col(ACTIVE_COL) == 1).select(*keys)
    rows = batch
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.join(active, on=list(keys), how="left_anti")


def detect_changed(batch: DataFrame, history: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Batch rows whose key has an active history row that differs in a tracked column."""
    act = history.where(F.col(ACTIVE_COL) == 1).select(*[F.col(c).alias(f"_h_{c}") for c in tracked])
    key_eq = [F.col(k) == F.col(f"_h_{k}") for k in keys]
    differs = ~null_safe_equal([F.col(c) for c in tracked], [F.col(f"_h_{c}") for c in tracked])
    cond = key_eq[0]
    for c in key_eq[1:]:
        cond = cond & c
    return batch.join(act, on=cond & differs, how="left_semi")


def _row_struct(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in df.columns])


def expire_superseded(active: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                      change_col: str, close_gap: dt.timedelta = ONE_MINUTE) -> DataFrame:
    """Close active rows superseded by a differing batch row at or after their start.

    The end becomes the earliest such change time minus the gap, never before
    the start.  Other active rows are returned unchanged.
    """
    cols = active.columns
    cand = batch.select(*tracked).distinct().select(*[F.col(c).alias(f"_b_{c}") for c in tracked])
    rows = active.select(F.monotonically_increasing_id().alias("_rid"), _row_struct(active).alias("_row"),
                         *[F.col(c) for c in tracked], F.col(FROM_COL))
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_b_{k}"))
    cond = cond & ~null_safe_equal([F.col(c) for c in tracked], [F.col(f"_b_{c}") for c in tracked])
    cond = cond & (F.col(f"_b_{change_col}") >= F.col(FROM_COL))
    joined = rows.join(cand, on=cond, how="left")
    firsts = joined.groupBy("_rid", "_row").agg(F.min(f"_b_{change_col}").alias("_t"))
    firsts = firsts.select("_row.*", "_t")
    new_to = F.greatest(F.col("_t") - F.lit(close_gap), F.col(FROM_COL))
    return firsts.select(*[
        (F.when(F.col("_t").isNotNull(), new_to).otherwise(F.col(TO_COL)).alias(TO_COL) if c == TO_COL else
         F.when(F.col("_t").isNotNull(), F.lit(0)).otherwise(F.col(ACTIVE_COL)).cast("int").alias(ACTIVE_COL)
         if c == ACTIVE_COL else F.col(c))
        for c in cols
    ])


def apply_hard_deletes(active: DataFrame, tombstones: DataFrame, keys: Sequence[str], delete_col: str) -> DataFrame:
    """Close active rows whose key has a tombstone at or after their start.

    The delete time and the end bound become the earliest such delete time with
    no gap, the flag 0, and the stored values stay.  Other rows are unchanged.
    """
    cols = active.columns
    tomb = tombstones.select(*[F.col(k).alias(f"_t_{k}") for k in keys],
                             F.col(delete_col).alias("_t_del")).distinct()
    rows = active.select(F.monotonically_increasing_id().alias("_rid"), _row_struct(active).alias("_row"),
                         *[F.col(k) for k in keys], F.col(FROM_COL))
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_t_{k}"))
    cond = cond & (F.col("_t_del") >= F.col(FROM_COL))
    firsts = rows.join(tomb, on=cond, how="left").groupBy("_rid", "_row").agg(F.min("_t_del").alias("_t"))
    firsts = firsts.select("_row.*", "_t")
    hit = F.col("_t").isNotNull()
    return firsts.select(*[
        F.when(hit, F.col("_t")).otherwise(F.col(c)).alias(c) if c in (delete_col, TO_COL) else
        F.when(hit, F.lit(0)).otherwise(F.col(c)).cast("int").alias(c) if c == ACTIVE_COL else F.col(c)
        for c in cols
    ])

