"""The history merge: new, changed and deleted keys become versions.

Every batch row becomes an event.  A row whose delete time is due is a
tombstone at the later of its delete and change times; any other row is a
state at its change time, and identical states count once.  Each affected key
is seeded with its newest stored row; events earlier than the seed are late
and dropped.  Per key, events are ordered by time (seed first, then states,
then tombstones), then load time, then values.  A state equal to the event
before it and a tombstone after a tombstone (or after nothing) are skipped.
Each remaining state, and the seed, is a version ending at the next event:

    next state      its time minus the gap, never before the version's start
    next tombstone  its time, which is also copied into the delete column
    none            9999-12-01, still active

The end of a closed seed counts as a tombstone at that instant.  A state at the
same instant that repeats the seed's values is a repeated delivery and is
dropped; any other state there comes before the close and ends with it.

Stored rows of keys outside the batch, and older rows of affected keys, pass
through unchanged.  The per-key ordering uses the time-sliced scan of
``lakehist.operators.sequence`` so a key with a large share of the batch is
spread over many tasks.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakehist.functions.columns import (
    ACTIVE_COL, FROM_COL, LOAD_COL, ONE_MINUTE, OPEN_END, TO_COL, interval, null_safe_equal, ts_lit,
)
from lakehist.operators import changes
from lakehist.operators.sequence import DEFAULT_SLICE_SECONDS, HOT_KEY_ROWS, key_profile, repeats, slicer_for, with_neighbors, with_slices

# A batch touching at most this many keys has them broadcast (about 16 bytes a key
# for a bigint key), so stored rows of other keys skip the shuffle.
BROADCAST_KEYS = 2_000_000
# Event kinds, in their order at equal times.
SEED, STATE, TOMBSTONE = 0, 1, 2
# Marker values of the _change column on merged rows.
PASSED, CLOSED_BEFORE, RE_ENDED, NEW, UPDATED = "passed", "closed_before", "re_ended", "new", "updated"
# Rows of MergeResult.counted that are no versions: they only carry numbers of rows left out.
COUNT_ONLY = "count_only"


@dataclasses.dataclass(frozen=True)
class MergeOptions:
    keys: tuple[str, ...]
    change_col: str
    delete_col: str | None = None
    soft_delete: bool = False
    start_offset: dt.timedelta = dt.timedelta(0)
    close_gap: dt.timedelta = ONE_MINUTE
    now: dt.datetime | None = None
    slice_seconds: int | None = DEFAULT_SLICE_SECONDS
    hot_key_rows: int | None = None
    broadcast_keys: int | None = None


@dataclasses.dataclass
class MergeResult:
    """history carries two scratch columns, _change and _by_tombstone, for counting.

    counted has the same rows, and a few more with _change = 'count_only'.  Their
    columns _late, _null_key and _null_change_time say how many batch rows were
    left out, so that one pass over it writes and counts everything.
    """

    history: DataFrame
    rejected: DataFrame
    late: DataFrame
    columns: list[str]
    batch: DataFrame | None = None
    counted: DataFrame | None = None

    def final(self) -> DataFrame:
        return self.history.select(*self.columns)


def tracked_columns(columns: Sequence[str], opts: MergeOptions) -> list[str]:
    skip = {LOAD_COL, "__source_name", "__entity_name", FROM_COL, TO_COL, ACTIVE_COL, "__is_deleted", "__deleted_at"}
    if opts.delete_col:
        skip.add(opts.delete_col)
    return [c for c in columns if c not in skip]


def _align(df: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    types = {f.name: f.dataType for f in target.schema.fields}
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c) for c in columns])


def merge_history(history: DataFrame, batch: DataFrame, opts: MergeOptions, first: bool = False) -> MergeResult:
    """Merge batch rows (new changes and due tombstones together) into stored history.

    ``first`` says that history is empty, so that no stored rows need to be looked up.
    """
    columns = list(history.columns)
    data_cols = [c for c in columns if c not in (FROM_COL, TO_COL, ACTIVE_COL)]
    tracked = tracked_columns(data_cols, opts)
    keys = list(opts.keys)
    ch = opts.change_col
    open_end = ts_lit(OPEN_END, history.schema[TO_COL].dataType)

    rows = _align(batch, history, data_cols)
    rejected = changes.reject_rows(rows, keys, ch)
    rows = changes.accepted_rows(rows, keys, ch)

    # 1. events
    if opts.delete_col and opts.now is not None:
        due = changes.due_flag(opts.delete_col, opts.now, rows.schema[opts.delete_col].dataType)
    else:
        due = F.lit(False)
    rows = rows.withColumn("_due", due)
    states = changes.dedup_batch(rows.where(~F.col("_due")).drop("_due"), opts.delete_col, opts.soft_delete)
    states = states.withColumns({"_kind": F.lit(STATE), "_time": F.col(ch)})
    tombs = rows.where(F.col("_due"))
    if opts.delete_col:
        tombs = (tombs.withColumn("_time", F.greatest(F.col(opts.delete_col), F.col(ch)))
                 .groupBy(*keys, "_time").agg(F.max(LOAD_COL).alias(LOAD_COL)))
    else:
        tombs = tombs.select(*keys, F.col(ch).alias("_time"), LOAD_COL)
    tombs = tombs.withColumn("_kind", F.lit(TOMBSTONE))
    events = states.unionByName(tombs, allowMissingColumns=True)

    # Events per key are at most the key's batch rows plus its seed, so the raw batch decides.
    hot = HOT_KEY_ROWS if opts.hot_key_rows is None else opts.hot_key_rows
    profile = key_profile(rows, keys) if hot >= 0 else None
    slicer = slicer_for(rows, keys, F.col("_time"), opts.slice_seconds, opts.hot_key_rows, profile)
    if slicer is None:
        limit = BROADCAST_KEYS if opts.broadcast_keys is None else opts.broadcast_keys
        few_keys = profile is not None and profile[1] <= limit
        affected = rows.select(*keys).distinct() if few_keys else None
        merged, late = _merge_by_key(history, events, opts, columns, data_cols, tracked, affected)
        counted = _with_left_out(merged, columns, rejected)
        return MergeResult(history=merged.where(F.col("_change") != COUNT_ONLY).drop("_late"), rejected=rejected, late=late,
                           columns=columns, batch=batch, counted=counted)

    # 2. one ordered sequence per key: seed (or the close of a closed seed), then events
    if first:
        items, late, passed = events.withColumns({"_had_active": F.lit(0), FROM_COL: F.lit(None).cast(history.schema[FROM_COL].dataType)}), None, None
    else:
        items, late, passed = _seeded(history, rows, events, opts, columns, data_cols, tracked)
    # Keys without stored rows have no seed, so _had_active is NULL there.
    items = items.withColumn("_had_active", F.coalesce(F.col("_had_active"), F.lit(0)))
    items, slices = with_slices(items, keys, slicer)
    order = [F.col("_time"), F.col("_kind"), F.col(LOAD_COL), F.struct(*[F.col(c) for c in tracked])]
    items = with_neighbors(items, keys, order, ["_kind", *tracked], slices, prev_name="_p", next_name="_n")
    prev_is_state = F.coalesce(F.col("_p._kind").isin(SEED, STATE), F.lit(False))
    same_as_prev = prev_is_state & F.struct(F.col("_p._kind"), *tracked).eqNullSafe(F.col("_p"))
    skip_state = (F.col("_kind") == STATE) & same_as_prev
    skip_tomb = (F.col("_kind") == TOMBSTONE) & F.coalesce(F.col("_p._kind") == TOMBSTONE, F.lit(True))
    kept = items.where(~(skip_state | skip_tomb)).drop("_p", "_n")

    # 3. versions end at the next kept event
    kept = with_neighbors(kept, keys, order, ["_kind", "_time"], slices, prev_name="_p", next_name="_n")
    versions = kept.where(F.col("_kind").isin(SEED, STATE))
    start = F.when(F.col("_kind") == SEED, F.col(FROM_COL)).otherwise(F.col("_time") + interval(opts.start_offset))
    nk, nt = F.col("_n._kind"), F.col("_n._time")
    end = (F.when(nk.isNull(), open_end)
           .when(nk == TOMBSTONE, F.greatest(nt, F.col("_start")))
           .otherwise(F.greatest(nt - interval(opts.close_gap), F.col("_start"))))
    versions = versions.withColumn("_start", start).withColumns({
        FROM_COL: F.col("_start"),
        TO_COL: end,
        ACTIVE_COL: F.when(nk.isNull(), F.lit(1)).otherwise(F.lit(0)).cast("int"),
        "_by_tombstone": F.coalesce(nk == TOMBSTONE, F.lit(False)),
        "_change": F.when(F.col("_kind") == SEED, F.lit(RE_ENDED))
                    .when(F.col("_had_active") == 1, F.lit(UPDATED)).otherwise(F.lit(NEW)),
    })
    if opts.delete_col:
        versions = versions.withColumn(
            opts.delete_col, F.when(F.col("_by_tombstone"), nt).otherwise(F.col(opts.delete_col)))
    versions = versions.select(*columns, "_change", "_by_tombstone")

    merged = versions if passed is None else passed.unionByName(versions)
    late = rows.where(F.lit(False)) if late is None else late
    counted = _with_left_out(merged.withColumn("_late", F.lit(0).cast("long")), columns, rejected, late)
    return MergeResult(history=merged, rejected=rejected, late=late, columns=columns, batch=batch, counted=counted)


def _seeded(history: DataFrame, rows: DataFrame, events: DataFrame, opts: MergeOptions, columns: list[str], data_cols: list[str],
            tracked: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The events of keys together with their seeds, the late events, and the stored rows that pass through unchanged."""
    keys, ch = list(opts.keys), opts.change_col
    ctype = history.schema[ch].dataType
    # The newest stored row of each affected key.  Closed rows never
    # change, so only the newest closed row of a key (combined map-side) competes
    # with its open rows, and closed rows are never shuffled themselves.
    is_open = F.col(ACTIVE_COL) == 1
    closed = history.where(~is_open | F.col(ACTIVE_COL).isNull())
    open_rows = history.where(is_open).withColumn("_rid", F.monotonically_increasing_id())
    affected = rows.select(*keys).distinct()
    vals = F.struct(*[F.col(c) for c in data_cols])
    newest_closed = (closed.groupBy(*keys)
                     .agg(F.max(F.struct(F.col(FROM_COL).alias("a"), F.col(ACTIVE_COL).alias("b"),
                                         F.col(LOAD_COL).alias("c"), vals.alias("d"),
                                         F.struct(*[F.col(c) for c in columns]).alias("r"))).alias("_m"))
                     .select("_m.r.*").withColumn("_rid", F.lit(None).cast("long")))
    stored = (open_rows.join(affected, on=keys, how="left_semi")
              .unionByName(newest_closed.join(affected, on=keys, how="left_semi")))
    seed_order = F.struct(F.col(FROM_COL), F.col(ACTIVE_COL), F.col(LOAD_COL), vals, F.col("_rid"))
    seeds = (stored.groupBy(*keys)
             .agg(F.max(F.struct(seed_order.alias("o"), F.struct(*[F.col(c) for c in columns], F.col("_rid")).alias("r")))
                  .alias("_s"), F.max(ACTIVE_COL).alias("_had_active"))
             .select("_s.r.*", "_had_active"))
    seed_time = F.coalesce(F.col(ch).cast(ctype), F.col(FROM_COL) - interval(opts.start_offset))
    seeds = seeds.withColumn("_seed_time", seed_time).withColumn(
        "_seed_last", F.when(F.col(ACTIVE_COL) == 1, F.col("_seed_time"))
        .otherwise(F.greatest(F.col(TO_COL), F.col("_seed_time"))))
    seeds = seeds.withColumn("_closed_values", F.when(F.col(ACTIVE_COL) != 1, F.struct(*tracked)))

    # Late events are earlier than the seed's last event.
    marks = seeds.select(*keys, "_seed_last", "_had_active", "_closed_values")
    events = events.join(marks, on=keys, how="left")
    on_time = F.col("_seed_last").isNull() | (F.col("_time") >= F.col("_seed_last"))
    late = events.where(~on_time).drop("_seed_last", "_had_active", "_closed_values")
    events = events.where(on_time & ~_repeats_closed(tracked, F.col("_closed_values"))).drop("_closed_values")

    open_seeds = seeds.where(F.col(ACTIVE_COL) == 1)
    seed_items = open_seeds.select(*data_cols, FROM_COL, "_rid", "_had_active", F.lit(SEED).alias("_kind"),
                                   F.col("_seed_time").alias("_time"))
    closes = seeds.where(F.col(ACTIVE_COL) != 1).select(
        *keys, F.col(LOAD_COL), "_had_active", F.lit(TOMBSTONE).alias("_kind"), F.col("_seed_last").alias("_time"))
    items = (events.drop("_seed_last").unionByName(seed_items, allowMissingColumns=True)
             .unionByName(closes, allowMissingColumns=True))
    # Closed rows go straight from the scan to the output, as do open rows unless they were re-ended as seeds.
    kept_open = (open_rows.join(open_seeds.select(*keys, "_rid"), on=[*keys, "_rid"], how="left_anti")
                 .select(*columns, F.lit(PASSED).alias("_change"), F.lit(False).alias("_by_tombstone")))
    passed = closed.select(*columns, F.lit(CLOSED_BEFORE).alias("_change"), F.lit(False).alias("_by_tombstone"))
    return items, late, passed.unionByName(kept_open)


def _with_left_out(merged: DataFrame, columns: list[str], rejected: DataFrame, late: DataFrame | None = None) -> DataFrame:
    """Add rows that carry the numbers of rejected rows, and of late ones unless the merged rows carry them already."""
    numbers = {"_late": F.count(F.lit(1)).cast("long")}
    reasons = {f"_{r}": F.count_if(F.col("reason") == r).cast("long") for r in ("null_key", "null_change_time")}
    parts = [rejected.agg(*[c.alias(n) for n, c in reasons.items()])]
    if late is not None:
        parts.append(late.agg(numbers["_late"].alias("_late")))
    for part in parts:
        merged = merged.unionByName(part.withColumns({"_change": F.lit(COUNT_ONLY), "_by_tombstone": F.lit(False)}), allowMissingColumns=True)
    return merged.select(*columns, "_change", "_by_tombstone", "_late", *reasons)


def _repeats_closed(tracked: Sequence[str], closed_values: Column) -> Column:
    """Whether an event delivers a closed seed's values again at its closing instant."""
    same = F.struct(*tracked).eqNullSafe(closed_values)
    return F.coalesce((F.col("_kind") == STATE) & closed_values.isNotNull() & (F.col("_time") == F.col("_seed_last")) & same, F.lit(False))


STORED, CLOSE = -1, 3


def _merge_by_key(history: DataFrame, events: DataFrame, opts: MergeOptions, columns: list[str],
                  data_cols: list[str], tracked: list[str], affected: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The merge as one per-key window, used when no key is hot.

    Closed rows never change, so they go from the scan straight to the output
    without a shuffle.  Only open rows, the newest closed row of each key (a
    map-side-combined aggregate) and the batch events are shuffled by key; the
    last stored row of a key is its seed.  When ``affected`` is given (the
    batch's distinct keys, counted and small enough to broadcast) it is
    broadcast and only the stored rows of those keys enter the window, so the
    shuffle is as large as the batch, not the history.
    """
    keys = list(opts.keys)
    ctype = history.schema[opts.change_col].dataType
    open_end = ts_lit(OPEN_END, history.schema[TO_COL].dataType)
    vals = F.struct(*[F.col(c) for c in data_cols])
    is_open = F.col(ACTIVE_COL) == 1
    closed = history.where(~is_open | F.col(ACTIVE_COL).isNull())
    open_rows = history.where(is_open)
    untouched = None
    candidates = closed
    if affected is not None:
        affected = F.broadcast(affected)
        untouched = open_rows.join(affected, on=keys, how="left_anti")
        open_rows = open_rows.join(affected, on=keys, how="left_semi")
        candidates = closed.join(affected, on=keys, how="left_semi")
    newest_closed = (candidates.groupBy(*keys)
                     .agg(F.max(F.struct(F.col(FROM_COL).alias("a"), F.col(ACTIVE_COL).alias("b"),
                                         F.col(LOAD_COL).alias("c"), vals.alias("d"),
                                         F.struct(*[F.col(c) for c in columns]).alias("r"))).alias("_m"))
                     .select("_m.r.*").withColumn("_copy", F.lit(True)))
    stored = (open_rows.withColumn("_copy", F.lit(False)).unionByName(newest_closed)
              .withColumns({"_phase": F.lit(0), "_kind": F.lit(STORED), "_time": F.col(FROM_COL)}))
    ev = events.withColumns({"_phase": F.lit(1), "_copy": F.lit(False)})
    items = stored.unionByName(ev, allowMissingColumns=True)
    t2 = F.when(F.col("_phase") == 0, F.col(ACTIVE_COL)).otherwise(F.col("_kind"))
    t1 = F.when(F.col("_phase") == 0, F.col(FROM_COL)).otherwise(F.col("_time"))
    items = items.withColumn("_o", F.struct(F.col("_phase"), t1.alias("t1"), t2.alias("t2"),
                                            F.col(LOAD_COL).alias("t3"), vals.alias("v")))
    w = Window.partitionBy(*keys).orderBy("_o")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seed_time = F.coalesce(F.col(opts.change_col).cast(ctype), F.col(FROM_COL) - interval(opts.start_offset))
    seed_last = F.when(is_open, seed_time).otherwise(F.greatest(F.col(TO_COL), seed_time))
    stored_row = F.col("_phase") == 0
    items = items.select(
        "*",
        (stored_row & F.coalesce(F.lead("_phase").over(w) == 1, F.lit(False))).alias("_seed"),
        F.last(F.when(stored_row, seed_last), ignorenulls=True).over(upto).alias("_seed_last"),
        F.last(F.when(stored_row, F.struct(F.coalesce(is_open, F.lit(False)).alias("_open"), F.struct(*tracked).alias("_values"))), ignorenulls=True)
        .over(upto).alias("_seed_values"),
        F.coalesce(F.max(F.when(stored_row, F.col(ACTIVE_COL))).over(upto), F.lit(0)).alias("_had_active"))
    kind = (F.when(~stored_row, F.col("_kind"))
            .when(F.col("_seed") & is_open, F.lit(SEED)).when(F.col("_seed"), F.lit(CLOSE)).otherwise(F.lit(STORED)))
    items = items.withColumn("_kind", kind)
    on_time = stored_row | F.col("_seed_last").isNull() | (F.col("_time") >= F.col("_seed_last"))
    late = items.where(~on_time).select(*data_cols, "_time", "_kind")
    # A key's late events exist only beside a seed, which takes their number along.
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    items = items.withColumn("_late", F.when(F.col("_seed"), F.sum(F.when(on_time, F.lit(0)).otherwise(F.lit(1))).over(whole)))
    closed_values = F.when(~F.col("_seed_values._open"), F.col("_seed_values._values"))
    items = items.where(on_time & ~_repeats_closed(tracked, closed_values))
    at_close = F.coalesce((F.col("_kind") == STATE) & ~F.col("_seed_values._open") & (F.col("_time") == F.col("_seed_last")), F.lit(False))
    items = items.withColumn("_at_close", at_close).drop("_seed_values")

    prev = F.lag(F.struct(F.col("_kind").alias("_pk"), F.col("_at_close").alias("_pc"), *[F.col(c) for c in tracked])).over(w)
    items = items.withColumn("_p", prev)
    # The close stands between a state at the closing instant and later events.
    shut_before = F.coalesce(F.col("_p._pc"), F.lit(False)) & ~F.col("_at_close")
    prev_is_state = F.coalesce(F.col("_p._pk").isin(SEED, STATE), F.lit(False)) & ~shut_before
    same = prev_is_state & null_safe_equal([F.col(c) for c in tracked], [F.col(f"_p.{c}") for c in tracked])
    skip = (((F.col("_kind") == STATE) & same)
            | ((F.col("_kind") == TOMBSTONE) & F.coalesce(F.col("_p._pk").isin(TOMBSTONE, CLOSE), F.lit(True))))
    kept = items.where(~skip)
    kept = kept.withColumn("_n", F.lead(F.struct(F.col("_kind").alias("_nk"), F.col("_time").alias("_nt"))).over(w))

    only_counts = (F.col("_kind") == CLOSE) & (F.col("_late") > 0)
    out = kept.where(F.col("_kind").isin(SEED, STATE) | ((F.col("_kind") == STORED) & ~F.col("_copy")) | only_counts)
    version = F.col("_kind").isin(SEED, STATE)
    start = F.when(F.col("_kind") == STATE, F.col("_time") + interval(opts.start_offset)).otherwise(F.col(FROM_COL))
    shut = F.col("_at_close") & (F.col("_n").isNull() | (F.col("_n._nt") > F.col("_time")))
    nk = F.when(shut, F.lit(TOMBSTONE)).otherwise(F.col("_n._nk"))
    nt = F.when(shut, F.col("_time")).otherwise(F.col("_n._nt"))
    end = (F.when(nk.isNull(), open_end)
           .when(nk == TOMBSTONE, F.greatest(nt, start))
           .otherwise(F.greatest(nt - interval(opts.close_gap), start)))
    by_tomb = version & F.coalesce(nk == TOMBSTONE, F.lit(False))
    exprs = {
        FROM_COL: F.when(version, start).otherwise(F.col(FROM_COL)),
        TO_COL: F.when(version, end).otherwise(F.col(TO_COL)),
        ACTIVE_COL: F.when(version, F.when(nk.isNull(), F.lit(1)).otherwise(F.lit(0))).otherwise(F.col(ACTIVE_COL))
        .cast("int"),
    }
    if opts.delete_col:
        exprs[opts.delete_col] = F.when(by_tomb, nt).otherwise(F.col(opts.delete_col))
    change = (F.when(only_counts, F.lit(COUNT_ONLY)).when(F.col("_kind") == STORED, F.lit(PASSED)).when(F.col("_kind") == SEED, F.lit(RE_ENDED))
              .when(F.col("_had_active") == 1, F.lit(UPDATED)).otherwise(F.lit(NEW)))
    out = out.select(*[exprs.get(c, F.col(c)).alias(c) for c in columns],
                     change.alias("_change"), by_tomb.alias("_by_tombstone"), F.coalesce("_late", F.lit(0)).cast("long").alias("_late"))
    as_is = lambda df, change: df.select(*columns, F.lit(change).alias("_change"), F.lit(False).alias("_by_tombstone"), F.lit(0).cast("long").alias("_late"))
    passed = as_is(closed, CLOSED_BEFORE)
    if untouched is not None:
        passed = passed.unionByName(as_is(untouched, PASSED))
    return passed.unionByName(out), late


def merge_counts(merged: DataFrame) -> list[Column]:
    """Aggregates giving row_count, new, updated, hard_delete and inactive of a merge."""
    ch = F.col("_change")
    return [
        F.count_if(ch != COUNT_ONLY).cast("long").alias("row_count"),
        F.count_if(ch == NEW).cast("long").alias("new"),
        F.count_if(ch == UPDATED).cast("long").alias("updated"),
        F.count_if(F.col("_by_tombstone")).cast("long").alias("hard_delete"),
        F.count_if(ch == CLOSED_BEFORE).cast("long").alias("inactive"),
    ]


def version_chain(feed: DataFrame, keys: Sequence[str], change_col: str, tracked: Sequence[str],
                  close_gap: dt.timedelta = ONE_MINUTE, start_offset: dt.timedelta = dt.timedelta(0),
                  slice_seconds: int | None = DEFAULT_SLICE_SECONDS, hot_key_rows: int | None = None) -> DataFrame:
    """All changes of each key as a chain of versions; deletes are not applied.

    Rows equal in all columns but load time and lineage count once (latest
    load).  Per key, rows are ordered by change time, load time, then values;
    a row equal to the one before it in the tracked columns is dropped.  Each
    version ends one gap before its successor's change time (never before its
    own start); the last stays open.
    """
    columns = list(feed.columns)
    rows = changes.accepted_rows(feed, keys, change_col)
    # Repeats are counted too: at most that slices a key that a plain window could still hold.
    slicer = slicer_for(rows, keys, F.col(change_col), slice_seconds, hot_key_rows)
    # Equal rows share key and slice, so one shuffle serves the removal of repeats and both scans.
    rows, slices = with_slices(rows, keys, slicer)
    rows = changes.latest_delivery(rows)
    values = F.struct(*[F.col(c) for c in changes.delivered_values(columns)])
    order = [F.col(change_col), F.col(LOAD_COL), values]
    rows = with_neighbors(rows, keys, order, list(tracked), slices, prev_name="_p", next_name="_n")
    kept = rows.where(~repeats(tracked, "_p")).drop("_p", "_n")
    kept = with_neighbors(kept, keys, order, [change_col], slices, prev_name="_p", next_name="_n")
    dtype = feed.schema[change_col].dataType
    start = F.col(change_col) + interval(start_offset)
    nxt = F.col(f"_n.{change_col}")
    return kept.select(
        *columns,
        start.alias(FROM_COL),
        F.when(nxt.isNull(), ts_lit(OPEN_END, dtype))
        .otherwise(F.greatest(nxt - interval(close_gap), start)).alias(TO_COL),
        F.when(nxt.isNull(), F.lit(1)).otherwise(F.lit(0)).cast("int").alias(ACTIVE_COL),
    )
