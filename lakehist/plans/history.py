"""History loads: first load, keyless snapshot, incremental merge, drift handling, replay."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehist.functions.columns import (
    ACTIVE_COL, FROM_COL, LOAD_COL, OPEN_END, TO_COL, VALIDITY_COLS, open_version, ts_lit, value_lit,
)
from lakehist.operators import changes
from lakehist.operators.merge import (
    CLOSED_BEFORE, COUNT_ONLY, MergeOptions, MergeResult, merge_counts, merge_history, tracked_columns,
)
from lakehist.operators.replay import merge_load_batches
from lakehist.sources import tables
from lakehist.spec import TableSpec


def options(spec: TableSpec, now: dt.datetime | None) -> MergeOptions:
    return MergeOptions(keys=spec.keys, change_col=spec.change_col, delete_col=spec.delete_col,
                        soft_delete=spec.soft_delete, start_offset=spec.start_offset,
                        close_gap=spec.close_gap, now=now)


def select_source(source: DataFrame, spec: TableSpec) -> DataFrame:
    """The columns the spec loads, failing on names the source lacks."""
    cols = spec.selected(source.columns)
    missing = [c for c in cols if c not in source.columns]
    if missing:
        raise ValueError(f"unknown columns {missing} in {spec.source_schema}.{spec.source_table}")
    return source.select(*cols)


def initial_load(source: DataFrame, spec: TableSpec, now: dt.datetime | None) -> DataFrame:
    """First load: each key's latest row opens its history; a due delete closes it at once.

    Latest means greatest change time, then load time, then a due delete, then
    the greatest tracked values in table order.  Rows with a NULL key part or
    change time are left out.
    """
    rows = changes.accepted_rows(source, spec.keys, spec.change_col)
    tracked = tracked_columns(rows.columns, options(spec, now))
    if spec.delete_col and now is not None:
        due = changes.due_flag(spec.delete_col, now, rows.schema[spec.delete_col].dataType)
    else:
        due = F.lit(False)
    order = [F.col(spec.change_col), F.col(LOAD_COL), due, F.struct(*[F.col(c) for c in tracked])]
    latest = changes.latest_per_key(rows, spec.keys, order)
    opened = open_version(latest, spec.change_col, spec.start_offset)
    if spec.delete_col and now is not None:
        due = changes.due_flag(spec.delete_col, now, rows.schema[spec.delete_col].dataType)
        opened = opened.withColumns({
            TO_COL: F.when(due, F.col(spec.delete_col)).otherwise(F.col(TO_COL)),
            ACTIVE_COL: F.when(due, F.lit(0)).otherwise(F.col(ACTIVE_COL)).cast("int"),
        })
    return opened


def keyless_snapshot(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Every source row as an open version, duplicates kept; the sink is replaced each run."""
    return open_version(source, spec.change_col, spec.start_offset)


def tracked_set(columns: list[str], spec: TableSpec) -> set[str]:
    return set(tracked_columns([c for c in columns if c not in VALIDITY_COLS], options(spec, None)))


def drifted(source_cols: list[str], history_cols: list[str], spec: TableSpec) -> bool:
    """Whether the tracked column names differ; order and types are ignored."""
    return tracked_set(source_cols, spec) != tracked_set(history_cols, spec)


def evolve_history(history: DataFrame, source: DataFrame) -> DataFrame:
    """Stored history widened to the source's columns, new ones NULL; no column is removed.

    Columns follow the source order, then stored columns the source lacks, then validity.
    """
    types = {f.name: f.dataType for f in history.schema.fields}
    src_types = {f.name: f.dataType for f in source.schema.fields}
    body = [c for c in source.columns if c not in VALIDITY_COLS]
    kept = [c for c in history.columns if c not in body and c not in VALIDITY_COLS]
    cols = [F.col(c) if c in types else F.lit(None).cast(src_types[c]).alias(c) for c in body]
    return history.select(*cols, *kept, *VALIDITY_COLS)


def history_marks(history: DataFrame, spec: TableSpec, now: dt.datetime | None) -> dict:
    """The load mark and (with a delete column) the delete mark of stored history, in one job."""
    aggs = [F.max(LOAD_COL).alias("load_mark")]
    if spec.delete_col and now is not None:
        aggs.append(_delete_mark_expr(history, spec.delete_col, now).alias("delete_mark"))
    return history.agg(*aggs).first().asDict()


def batch_rows(feed: DataFrame, history: DataFrame, spec: TableSpec, now: dt.datetime | None,
               upto: Column | None = None, marks: dict | None = None) -> DataFrame:
    """Rows to merge: loaded after the load mark, or with a delete newly due.

    Both marks come from the stored rows and reach the scan as literals.  upto
    bounds the load time, for replays: rows delivered later are not read.
    """
    got = marks if marks is not None else history_marks(history, spec, now)
    ltype = history.schema[LOAD_COL].dataType
    if got["load_mark"] is None:
        # Empty history: every row is new.
        cond = F.lit(True) if upto is None else F.col(LOAD_COL) <= upto
        return feed.where(cond)
    # Plain comparisons against literals, so Parquet gets them as pushed filters.
    cond = F.col(LOAD_COL) > value_lit(got["load_mark"], ltype)
    if spec.delete_col and now is not None:
        dtype = feed.schema[spec.delete_col].dataType
        d = F.col(spec.delete_col)
        cond = cond | ((d > value_lit(got["delete_mark"], dtype)) & (d <= ts_lit(now, dtype)))
    return feed.where(cond if upto is None else cond & (F.col(LOAD_COL) <= upto))


def _delete_mark_expr(history: DataFrame, delete_col: str, now: dt.datetime) -> Column:
    dtype = history.schema[delete_col].dataType
    due = F.col(delete_col) <= ts_lit(now, dtype)
    return F.coalesce(F.max(F.when(due, F.col(delete_col))), ts_lit(changes.NO_DELETE_MARK, dtype))


def merge_feed(history: DataFrame, source: DataFrame, spec: TableSpec, now: dt.datetime | None,
               upto: Column | None = None, marks: dict | None = None, hot_key_rows: int | None = None) -> MergeResult:
    """Incremental merge of a source into stored history (history_merge rules)."""
    if spec.on_drift == "evolve":
        history = evolve_history(history, source)
    batch = batch_rows(source, history, spec, now, upto, marks)
    opts = dataclasses.replace(options(spec, now), hot_key_rows=hot_key_rows)
    return merge_history(history, batch, opts)


@dataclasses.dataclass
class LoadCounts:
    """What a load did; left_out holds the numbers of late and rejected rows by reason."""

    row_count: int
    new: int
    updated: int
    hard_delete: int
    inactive: int
    left_out: dict[str, int] = dataclasses.field(default_factory=dict)


LEFT_OUT = ("late", "null_key", "null_change_time")


def write_merged(spark: SparkSession, result: MergeResult, sink: str, stored: tables.HistoryParts | None = None) -> tuple[str, LoadCounts]:
    """Write a merge result as the sink's next snapshot, counting while writing.

    ``stored`` are the parts of the sink that were merged.  The versions closed
    before then stay where they are, and only open and newly closed ones are
    written.  Without it, or if the merge changed the columns, the snapshot is complete.
    """
    from pyspark.sql import Observation

    rows, inactive = result.counted, 0
    extends = stored is not None and stored.schema.simpleString() == result.final().schema.simpleString()
    if extends:
        rows, inactive = rows.where(F.col("_change") != CLOSED_BEFORE), stored.read(spark, stored.closed).count()
    obs = Observation()
    observed = rows.observe(obs, *merge_counts(rows), *[F.sum(f"_{r}").alias(r) for r in LEFT_OUT])
    written = observed.where(F.col("_change") != COUNT_ONLY).select(*result.columns)
    path = (tables.extend_history if extends else tables.write_history)(spark, written, sink)
    got = {k: int(v or 0) for k, v in obs.get.items()}
    return path, LoadCounts(got["row_count"] + inactive, got["new"], got["updated"], got["hard_delete"], got["inactive"] + inactive, {r: got[r] for r in LEFT_OUT})


def merge_into(spark: SparkSession, sink: str, source: DataFrame, spec: TableSpec, now: dt.datetime | None, **options) -> LoadCounts:
    """Merge a source into the history that the sink holds; versions closed before aren't written again."""
    stored = tables.history_parts(spark, sink)
    return write_merged(spark, merge_feed(stored.read(spark), source, spec, now, **options), sink, stored)[1]


def write_initial(spark: SparkSession, df: DataFrame, sink: str) -> tuple[str, LoadCounts]:
    from pyspark.sql import Observation

    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("n"), F.count_if(F.col(ACTIVE_COL) == 0).alias("closed"))
    path = tables.write_history(spark, observed, sink)
    got = obs.get
    n = int(got["n"] or 0)
    return path, LoadCounts(row_count=n, new=n, updated=0, hard_delete=int(got["closed"] or 0), inactive=0)


def replay_batches(spark: SparkSession, feed: DataFrame, spec: TableSpec, sink: str, hot_key_rows: int | None = None) -> DataFrame:
    """Rebuild history from every load batch in order, or go on from what the sink holds.

    The first batch is a first load and each later batch a merge, with now
    equal to the batch's load time; a step sees only rows delivered by then.
    All batches are merged in one pass over the sorted rows, in which many tasks
    share a key with very many rows.  If ``hot_key_rows`` is given and a key has
    more rows, batches are merged one by one instead, which gives the same rows.
    """
    from lakehist.operators.sequence import heaviest_key_rows

    history = tables.read_history(spark, sink)
    mark = None if history is None else history.agg(F.max(LOAD_COL)).first()[0]
    rows = feed if mark is None else feed.where(F.col(LOAD_COL) > value_lit(mark, feed.schema[LOAD_COL].dataType))
    hot = hot_key_rows is not None and heaviest_key_rows(changes.accepted_rows(rows, spec.keys, spec.change_col), spec.keys) > hot_key_rows
    merge_batches(spark, rows, feed, spec, sink, one_by_one=hot)
    return tables.read_history(spark, sink)


def merge_batches(spark: SparkSession, rows: DataFrame, feed: DataFrame, spec: TableSpec, sink: str, one_by_one: bool = False) -> None:
    """Merge the load batches in ``rows`` into the sink, in order.

    ``feed`` gives the rows of earlier batches, whose deletes may fall due now.
    Batches at or before the sink's load mark were merged already and are skipped.
    """
    ltype = feed.schema[LOAD_COL].dataType
    loads = [r[0] for r in rows.select(LOAD_COL).where(F.col(LOAD_COL).isNotNull()).distinct().orderBy(LOAD_COL).collect()]
    history = tables.read_history(spark, sink)
    if history is None:
        if not loads:
            return
        first = initial_load(rows.where(F.col(LOAD_COL) == value_lit(loads[0], ltype)), spec, loads[0])
        tables.write_history(spark, first, sink)
        history, done = tables.read_history(spark, sink), loads[0]
    else:
        done = history.agg(F.max(LOAD_COL)).first()[0]
    loads = [x for x in loads if done is None or x > done]
    if one_by_one:
        for when in loads:
            merge_into(spark, sink, feed, spec, when, upto=value_lit(when, ltype), hot_key_rows=0)
    elif loads:
        start = value_lit(loads[0], ltype)
        earlier = feed.where(F.col(LOAD_COL) < start)
        with merge_load_batches(history, rows.where(F.col(LOAD_COL) >= start), options(spec, None), loads, earlier) as merged:
            tables.write_history(spark, merged, sink)


def repair_history(history: DataFrame, feed: DataFrame, spec: TableSpec, now: dt.datetime, hot_key_rows: int | None = None) -> DataFrame:
    """Rebuild a damaged history from everything known about each key.

    Every stored version becomes a state at its change time (and, when it was
    closed by a due delete, also a tombstone at its delete time); every feed
    row, late ones included, becomes an event as in a merge.  Merging all of
    them into an empty history gives at most one open row per key, intervals
    that neither invert nor overlap, missing delete times filled with the open
    sentinel, and late rows applied in change-time order.  Keys that appear only
    in history keep their stored versions.
    """
    data_cols = [c for c in history.columns if c not in VALIDITY_COLS]
    feed_rows = feed.select(*[c for c in data_cols if c in feed.columns])
    dtype = history.schema[spec.delete_col].dataType if spec.delete_col else None
    stored = history
    if spec.delete_col:
        live = ts_lit(OPEN_END, dtype)
        deleted = (F.col(ACTIVE_COL) == 0) & changes.due_flag(spec.delete_col, now, dtype)
        states = history.select(*[
            F.when(deleted | F.col(spec.delete_col).isNull(), live).otherwise(F.col(c)).alias(c)
            if c == spec.delete_col else F.col(c) for c in data_cols])
        tombs = history.where(deleted).select(*data_cols)
        stored = states.unionByName(tombs)
    else:
        stored = history.select(*data_cols)
    evidence = stored.unionByName(feed_rows, allowMissingColumns=True)
    empty = history.where(F.lit(False))
    return merge_history(empty, evidence, dataclasses.replace(options(spec, now), hot_key_rows=hot_key_rows), first=True).final()


__all__ = [
    "initial_load", "keyless_snapshot", "merge_feed", "batch_rows", "drifted", "evolve_history",
    "write_merged", "merge_into", "write_initial", "replay_batches", "LoadCounts", "select_source", "OPEN_END", "FROM_COL",
]
