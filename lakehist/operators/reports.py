"""Reports over feeds and history: point-in-time views, audits, profiles and collisions.

Per-key questions are answered by aggregations (combined map-side) or by the
time-sliced scans of ``lakehist.operators.sequence``; none collects a key's
rows into one task or emits all pairs of rows within a key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakehist.functions.columns import (
    ACTIVE_COL, FROM_COL, LOAD_COL, OPEN_END, TO_COL, null_safe_equal, row_checksum, ts_lit,
)
from lakehist.operators.sequence import slicer_for, with_neighbors, with_running


def _row(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in df.columns])


def valid_at(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """History rows whose closed interval [from, to] contains the instant."""
    t = ts_lit(instant, history.schema[FROM_COL].dataType)
    return history.where((F.col(FROM_COL) <= t) & (t <= F.col(TO_COL)))


def state_at(history: DataFrame, key: str, instant: dt.datetime) -> DataFrame:
    """Each key's single state at an instant: the covering row with the latest start, active first."""
    rows = valid_at(history, instant)
    best = F.max(F.struct(F.col(FROM_COL), F.col(ACTIVE_COL), _row(rows).alias("r")))
    return rows.groupBy(key).agg(best.alias("_b")).select("_b.r.*")


def changes_between(history: DataFrame, key: str, t1: dt.datetime, t2: dt.datetime, compare: Sequence[str]) -> DataFrame:
    """Keys whose state differs between two instants: 'added', 'removed' or 'changed'."""
    a = state_at(history, key, t1).select(key, F.struct(*[F.col(c) for c in compare]).alias("_a"))
    b = state_at(history, key, t2).select(key, F.struct(*[F.col(c) for c in compare]).alias("_b"))
    j = a.join(b, on=key, how="full_outer")
    same = null_safe_equal([F.col(f"_a.{c}") for c in compare], [F.col(f"_b.{c}") for c in compare])
    kind = (F.when(F.col("_a").isNull(), F.lit("added")).when(F.col("_b").isNull(), F.lit("removed"))
            .when(~same, F.lit("changed")))
    return j.select(key, kind.alias("change_kind")).where(F.col("change_kind").isNotNull())


def as_of_versions(events: DataFrame, versions: DataFrame, key: str, at: str, carry: Sequence[str],
                   order: Sequence[str] = (ACTIVE_COL, LOAD_COL), hot_key_rows: int | None = None) -> DataFrame:
    """Attach to each event row the version valid at its time ``at``.

    The version is the one with from <= at <= to; among several, the latest
    start, then ``order`` descending.  Returns the event columns plus the
    carried version columns and version_from, NULL when nothing matches.

    Events and versions are merged into one time-ordered sequence per key and
    the last version started is carried forward, with sliced scans so a large
    key is spread over tasks.  When that version ended before the event, a
    running maximum of earlier end times shows whether any version still covers
    it; only such events (possible solely under overlapping legacy intervals)
    are matched directly against the overlapping versions of their key.
    """
    ev = events.withColumn("_eid", F.monotonically_increasing_id())
    vs = versions.where(F.col(key).isNotNull() & (F.col(FROM_COL) <= F.col(TO_COL)))
    vcols = [FROM_COL, TO_COL, *order, *carry]
    v_items = vs.select(key, F.col(FROM_COL).alias("_t"), F.lit(0).alias("_k"),
                        F.struct(*[F.col(c) for c in vcols]).alias("_v"), F.lit(None).cast("long").alias("_eid"))
    e_items = ev.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        key, F.col(at).alias("_t"), F.lit(1).alias("_k"),
        F.lit(None).cast(v_items.schema["_v"].dataType).alias("_v"), "_eid")
    items = v_items.unionByName(e_items)
    ordering = [F.col("_t"), F.col("_k"), *[F.col(f"_v.{c}") for c in order], F.col("_eid")]
    slicer = slicer_for(items, [key], F.col("_t"), hot_rows=hot_key_rows)
    # The last version started at or before each item, and the latest end among versions before it.
    items = with_running(items, [key], ordering, {
        "_last_start": ("max", F.when(F.col("_k") == 0, F.struct(*ordering[:1], *ordering[2:-1], F.col("_v")))),
        "_max_to": ("max", F.col(f"_v.{TO_COL}")),
    }, slicer)
    probes = items.where(F.col("_k") == 1)
    lv = F.col("_last_start._v")
    covered = lv.isNotNull() & (lv.getField(TO_COL) >= F.col("_t"))
    maybe = ~covered & F.coalesce(F.col("_max_to") >= F.col("_t"), F.lit(False))
    direct = probes.where(covered).select("_eid", lv.alias("_m"))
    # Rare: an earlier, overlapping version still covers the event.
    pending = probes.where(maybe).select(key, "_t", "_eid")
    overlap_vs = _holding_later_start(vs, key, hot_key_rows).select(key, F.struct(*[F.col(c) for c in vcols]).alias("_v"))
    fallback = (pending.join(overlap_vs.withColumnRenamed(key, "_vk"),
                             on=(F.col(key) == F.col("_vk")) & (F.col(f"_v.{FROM_COL}") <= F.col("_t"))
                             & (F.col("_t") <= F.col(f"_v.{TO_COL}")), how="inner")
                .groupBy("_eid")
                .agg(F.max(F.struct(F.col(f"_v.{FROM_COL}"), *[F.col(f"_v.{c}") for c in order], F.col("_v"))).alias("_b"))
                .select("_eid", F.col("_b._v").alias("_m")))
    matches = direct.unionByName(fallback)
    out = ev.join(matches, on="_eid", how="left")
    return out.select(*events.columns, *[F.col(f"_m.{c}").alias(c) for c in carry],
                      F.col(f"_m.{FROM_COL}").alias("version_from"))


def _holding_later_start(versions: DataFrame, key: str, hot_key_rows: int | None = None) -> DataFrame:
    """Versions within whose [from, to] another version of their key starts."""
    rows = versions.withColumn("_rid", F.monotonically_increasing_id())
    order = [F.col(FROM_COL), F.col(TO_COL), F.col("_rid")]
    slicer = slicer_for(rows, [key], F.col(FROM_COL), hot_rows=hot_key_rows)
    rows = with_neighbors(rows, [key], order, [FROM_COL], slicer, prev_name="_p", next_name="_n")
    return rows.where(F.coalesce(F.col(f"_n.{FROM_COL}") <= F.col(TO_COL), F.lit(False))).drop("_p", "_n", "_rid")


def overlapping_rows(history: DataFrame, key: str, hot_key_rows: int | None = None) -> DataFrame:
    """Rows whose [from, to] shares more than one instant with another row of the same key.

    Rows are ordered by start; a row overlaps an earlier one when the latest end
    before it lies after its start, and a later one when the next start lies
    before its end.  Inverted and zero-length rows share at most one instant.
    """
    rows = history.where(F.col(FROM_COL) < F.col(TO_COL)).withColumn("_rid", F.monotonically_increasing_id())
    order = [F.col(FROM_COL), F.col(TO_COL), F.col("_rid")]
    slicer = slicer_for(rows, [key], F.col(FROM_COL), hot_rows=hot_key_rows)
    rows = with_running(rows, [key], order, {"_prev_to": ("max", F.col(TO_COL))}, slicer, include_current=False)
    rows = with_neighbors(rows, [key], order, [FROM_COL], slicer, prev_name="_p", next_name="_n")
    hit = F.coalesce(F.col("_prev_to") > F.col(FROM_COL), F.lit(False)) | F.coalesce(
        F.col(f"_n.{FROM_COL}") < F.col(TO_COL), F.lit(False))
    return rows.where(hit).drop("_prev_to", "_p", "_n", "_rid")


def integrity_audit(history: DataFrame, key: str, hot_key_rows: int | None = None) -> DataFrame:
    """Problems per key: several_open, inverted, overlap and flag_mismatch, with rows involved."""
    open_end = ts_lit(OPEN_END, history.schema[TO_COL].dataType)
    per_key = history.groupBy(key).agg(
        F.count_if(F.col(ACTIVE_COL) == 1).alias("several_open"),
        F.count_if(F.col(TO_COL) < F.col(FROM_COL)).alias("inverted"),
        F.count_if(((F.col(ACTIVE_COL) == 1) & (F.col(TO_COL) != open_end))
                   | ((F.col(ACTIVE_COL) == 0) & (F.col(TO_COL) == open_end))).alias("flag_mismatch"))
    stacked = per_key.select(key, F.expr(
        "stack(3, 'several_open', several_open, 'inverted', inverted, 'flag_mismatch', flag_mismatch)"
    ).alias("problem", "n_rows"))
    stacked = stacked.where(F.when(F.col("problem") == "several_open", F.col("n_rows") > 1).otherwise(F.col("n_rows") > 0))
    overlaps = (overlapping_rows(history, key, hot_key_rows).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
                .select(key, F.lit("overlap").alias("problem"), "n_rows"))
    return stacked.select(key, "problem", F.col("n_rows").cast("long")).unionByName(
        overlaps.select(key, "problem", F.col("n_rows").cast("long")))


def collapse_versions(history: DataFrame, key: str, compare: Sequence[str],
                      hot_key_rows: int | None = None) -> DataFrame:
    """Merge consecutive versions of a key equal in ``compare`` into one.

    Each run keeps its first row's values, with the end bound and flag of its last row.
    """
    cols = history.columns
    rows = history.withColumn("_rid", F.monotonically_increasing_id())
    order = [F.col(FROM_COL), F.col(TO_COL), F.col(LOAD_COL), _row(history), F.col("_rid")]
    slicer = slicer_for(rows, [key], F.col(FROM_COL), hot_rows=hot_key_rows)
    rows = with_neighbors(rows, [key], order, list(compare), slicer, prev_name="_p", next_name="_n")
    starts = ~F.coalesce(F.col("_p").isNotNull() & null_safe_equal(
        [F.col(c) for c in compare], [F.col(f"_p.{c}") for c in compare]), F.lit(False))
    rows = rows.withColumn("_start", starts.cast("long")).drop("_p", "_n")
    rows = with_running(rows, [key], order, {"_run": ("sum", F.col("_start"))}, slicer)
    ostruct = F.struct(*order)
    runs = rows.groupBy(key, "_run").agg(
        F.min_by(_row(history), ostruct).alias("_first"),
        F.max_by(F.struct(F.col(TO_COL), F.col(ACTIVE_COL)), ostruct).alias("_last"))
    return runs.select(*[F.col(f"_last.{c}").alias(c) if c in (TO_COL, ACTIVE_COL) else F.col(f"_first.{c}").alias(c)
                         for c in cols])


def versions_per_key(history: DataFrame, key: str) -> DataFrame:
    return history.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col(ACTIVE_COL) == 1).cast("long").alias("open_versions"),
        F.min(FROM_COL).alias("first_from"), F.max(FROM_COL).alias("last_from"))


def late_rows(feed: DataFrame, key: str, change_col: str) -> DataFrame:
    """Rows loaded after an earlier load already carried a newer change for their key.

    Per (key, load) the latest change time is aggregated first; a small window
    over each key's loads gives the newest change seen before each load.
    """
    rows = feed.where(F.col(key).isNotNull() & F.col(change_col).isNotNull())
    per_load = rows.groupBy(key, LOAD_COL).agg(F.max(change_col).alias("_mx"))
    w = Window.partitionBy(key).orderBy(LOAD_COL).rowsBetween(Window.unboundedPreceding, -1)
    seen = per_load.select(key, LOAD_COL, F.max("_mx").over(w).alias("newer_seen"))
    out = rows.select(key, change_col, LOAD_COL).join(seen, on=[key, LOAD_COL], how="inner")
    return out.where(F.col(change_col) < F.col("newer_seen")).select(key, change_col, LOAD_COL, "newer_seen")


def duplicate_deliveries(feed: DataFrame, key: str, change_col: str) -> DataFrame:
    """Groups of rows equal in every column but load time that were delivered more than once."""
    group = [c for c in feed.columns if c != LOAD_COL]
    g = feed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct(LOAD_COL).alias("batches"),
        F.min(LOAD_COL).alias("first_loaded_at"), F.max(LOAD_COL).alias("last_loaded_at"))
    return g.where(F.col("deliveries") > 1).select(
        key, change_col, "deliveries", F.col("batches").cast("long"), "first_loaded_at", "last_loaded_at")


def daily_summary(feed: DataFrame, key: str, change_col: str, delete_col: str) -> DataFrame:
    """Per load batch: rows, customers, first-time customers, due tombstones and rejected rows."""
    per_batch = feed.groupBy(F.col(LOAD_COL).alias("batch")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("customers"),
        F.count_if(F.col(delete_col) <= F.col(LOAD_COL)).cast("long").alias("tombstones"),
        F.count_if(F.col(key).isNull() | F.col(change_col).isNull()).cast("long").alias("rejected"))
    firsts = (feed.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(LOAD_COL).alias("batch"))
              .groupBy("batch").agg(F.count(F.lit(1)).alias("new_customers")))
    out = per_batch.join(firsts, on="batch", how="left")
    return out.select("batch", "rows", F.col("customers").cast("long"),
                      F.coalesce(F.col("new_customers"), F.lit(0)).cast("long").alias("new_customers"),
                      "tombstones", "rejected")


def latency_quantiles(feed: DataFrame, change_col: str, accuracy: int = 100_000) -> DataFrame:
    """Per load day, the 50th, 90th and 99th percentile of load time minus change time, in seconds."""
    lag = F.timestamp_diff("MICROSECOND", F.col(change_col), F.col(LOAD_COL)) / 1e6
    rows = feed.where(F.col(change_col).isNotNull()).select(F.to_date(LOAD_COL).alias("load_date"), lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("load_date").agg(q.alias("q")).select(
        "load_date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct(feed: DataFrame, key: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct keys per source system and load month (HyperLogLog++)."""
    rows = feed.where(F.col(key).isNotNull())
    return rows.groupBy("__source_name", F.date_format(LOAD_COL, "yyyy-MM").alias("load_month")).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_customers"))


def attribute_changes(versions: DataFrame, key: str, columns: Sequence[str],
                      hot_key_rows: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Per attribute, how many versions (other than a key's first) changed it.

    ``source`` are the rows from which the versions were made; counting a key's rows there is cheaper.
    """
    order = [F.col(FROM_COL), F.col(LOAD_COL), F.struct(*[F.col(c) for c in versions.columns])]
    slicer = slicer_for(versions if source is None else source, [key], F.col(FROM_COL), hot_rows=hot_key_rows)
    rows = with_neighbors(versions, [key], order, list(columns), slicer, prev_name="_p", next_name="_n")
    counts = rows.where(F.col("_p").isNotNull()).agg(
        *[F.count_if(~F.col(c).eqNullSafe(F.col(f"_p.{c}"))).cast("long").alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(F.expr(f"stack({len(columns)}, {pairs})").alias("column_name", "changes"))


def key_collisions(df: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Distinct multi-part keys whose parts, concatenated without a separator, equal another key's."""
    keys = df
    for p in parts:
        keys = keys.where(F.col(p).isNotNull())
    keys = keys.select(*parts).distinct().withColumn("key_text", F.concat(*[F.col(p).cast("string") for p in parts]))
    shared = keys.groupBy("key_text").agg(F.count(F.lit(1)).alias("n_keys")).where(F.col("n_keys") > 1)
    return keys.join(shared, on="key_text").select(*parts, "key_text", "n_keys")


def checksum_collisions(feed: DataFrame, tracked: Sequence[str], key: str, change_col: str) -> DataFrame:
    """Distinct tracked-value combinations that share a checksum with another combination."""
    combos = feed.select(*tracked).distinct().withColumn("row_checksum", row_checksum(tracked))
    shared = combos.groupBy("row_checksum").agg(F.count(F.lit(1)).alias("n_variants")).where(F.col("n_variants") > 1)
    return combos.join(shared, on="row_checksum").select(key, change_col, "row_checksum", "n_variants")


def run_status(runs: DataFrame) -> DataFrame:
    """Per sink table: runs, failures, latest status and time, and the last success."""
    rank = F.when(F.col("status") == "Fail", 3).when(F.col("status") == "Skipped", 2).otherwise(1)
    return runs.groupBy("sink_schema", "sink_table").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "Fail").cast("long").alias("failures"),
        F.max(F.struct(F.col("log_date"), rank, F.col("status"))).alias("_l"),
        F.max(F.when(F.col("status") == "Success", F.col("log_date"))).alias("last_success_at"),
    ).select("sink_schema", "sink_table", "runs", "failures", F.col("_l.status").alias("last_status"),
             F.col("_l.log_date").alias("last_log_date"), "last_success_at")
