"""Config-driven loads: validate config rows, load each table, and keep a run log.

The config and the log are small control tables; each config row becomes one
set of Spark jobs over its own source and sink.  A failing table is logged as
'Fail' and never stops the others.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from lakehist.functions.columns import LOAD_COL, ts_lit
from lakehist.functions.types import TypeChange, type_changes, with_types
from lakehist.plans import history as H
from lakehist.sources import tables
from lakehist.spec import TableSpec, spec_from_config

LOG_SCHEMA = StructType([
    StructField("process_type", StringType()),
    StructField("source_schema", StringType()),
    StructField("source_table", StringType()),
    StructField("sink_schema", StringType()),
    StructField("sink_table", StringType()),
    StructField("row_count", IntegerType()),
    StructField("new", IntegerType()),
    StructField("updated", IntegerType()),
    StructField("hard_delete", IntegerType()),
    StructField("inactive", IntegerType()),
    StructField("status", StringType()),
    StructField("status_message", StringType()),
    StructField("log_date", TimestampNTZType()),
])
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
CONFIG_COLUMNS = ["source_lh", "sink_lh", "source_schema", "sink_schema", "source_table_name", "sink_table_name",
                  "primary_key", "incremental_column", "hard_delete_column", "selected_columns"]

# (schema, table) -> source DataFrame, or None when the table does not exist.
SourceResolver = Callable[[str, str], DataFrame | None]


@dataclasses.dataclass
class Catalog:
    """Where sources are read and sinks live.

    sources resolves a source table; sink_root holds written history tables;
    seeded maps (schema, table) of sinks that already exist elsewhere to a
    reader for their current contents.
    """

    sources: SourceResolver
    sink_root: str
    seeded: dict[tuple[str, str], Callable[[], DataFrame]] = dataclasses.field(default_factory=dict)

    def sink_path(self, spec: TableSpec) -> str:
        return tables.table_path(self.sink_root, spec.sink_schema, spec.sink_table)

    def read_sink(self, spark: SparkSession, spec: TableSpec) -> tuple[DataFrame | None, tables.HistoryParts | None]:
        """The sink's history, and its parts if it was written here."""
        parts = tables.history_parts(spark, self.sink_path(spec))
        if parts is not None:
            return parts.read(spark), parts
        reader = self.seeded.get((spec.sink_schema, spec.sink_table))
        return (reader() if reader else None), None

    def process_of_failure(self, spark: SparkSession, spec: TableSpec) -> str:
        """What the log calls a load that failed before its sink was looked up."""
        return "SCD"

    def loaded(self, spark: SparkSession, spec: TableSpec) -> None:
        """Called after a sink was written."""


@dataclasses.dataclass
class NamedCatalog(Catalog):
    """Sources and sinks as tables by name: ``<namespace><schema>.<table>``.

    Sinks keep their files under sink_root and stay in place between runs, so
    that a run goes on from what the last one left.  After each load the sink's
    name shows its new state.
    """

    namespace: str = ""

    def name(self, schema: str, table: str) -> str:
        return f"{self.namespace}{schema}.{table}"

    def process_of_failure(self, spark: SparkSession, spec: TableSpec) -> str:
        return "SCD" if tables.history_parts(spark, self.sink_path(spec)) else "FL"

    def loaded(self, spark: SparkSession, spec: TableSpec) -> None:
        tables.publish_history(spark, self.sink_path(spec), self.name(spec.sink_schema, spec.sink_table))


def named_catalog(spark: SparkSession, sink_root: str, namespace: str = "") -> NamedCatalog:
    """A catalog whose sources are whatever tables and views the session knows by name."""

    def source(schema: str, name: str) -> DataFrame | None:
        full = f"{namespace}{schema}.{name}"
        return spark.table(full) if spark.catalog.tableExists(full) else None

    return NamedCatalog(sources=source, sink_root=sink_root, namespace=namespace)


def _row(spec: TableSpec, process: str, status: str, message: str, counts: H.LoadCounts | None = None,
         soft: bool = False) -> dict:
    row = dict(process_type=process, source_schema=spec.source_schema, source_table=spec.source_table,
               sink_schema=spec.sink_schema, sink_table=spec.sink_table, row_count=None, new=None, updated=None,
               hard_delete=None, inactive=None, status=status, status_message=message,
               log_date=dt.datetime.now())
    if counts is not None:
        row.update(row_count=counts.row_count, new=counts.new, updated=counts.updated,
                   hard_delete=counts.hard_delete, inactive=counts.inactive)
    return row


def config_problems(spec: TableSpec, source_columns: list[str] | None) -> list[tuple[str, str | None]]:
    """Problems of one spec against its source's columns (None: the source is missing)."""
    if source_columns is None:
        return [("missing_source", spec.source_table)]
    have = set(source_columns)
    found = []
    found += [("unknown_key_column", k) for k in spec.keys if k not in have]
    if spec.change_col not in have:
        found.append(("unknown_incremental_column", spec.change_col))
    if spec.delete_col and spec.delete_col not in have:
        found.append(("unknown_delete_column", spec.delete_col))
    found += [("unknown_selected_column", c) for c in (spec.columns or ()) if c not in have]
    return found


def log_type_changes(spark: SparkSession, changed: list[TypeChange], spec: TableSpec, monitor: str) -> None:
    """Append each column whose type changed to ``type_changes`` in the monitoring folder; result_type NULL means refused."""
    rows = [(spec.sink_schema, spec.sink_table, c.column, c.stored.simpleString(), c.new.simpleString(),
             c.result.simpleString() if c.result else None) for c in changed]
    log = spark.createDataFrame(rows, "sink_schema string, sink_table string, column_name string, stored_type string, new_type string, result_type string")
    log.withColumn("log_date", F.localtimestamp()).write.mode("append").parquet(f"{monitor}/type_changes")


def load_table(spark: SparkSession, spec: TableSpec, catalog: Catalog, now: dt.datetime | None, monitor: str | None = None) -> dict:
    """Load one table: first load when the sink is absent, keyless or drifted, else merge.

    Returns the run-log row.  Skips an empty or missing source and a merge with
    nothing new or due.  Columns whose type changed are reported in the monitoring
    folder first; a merge widens them if one of the two types holds every value
    of the other, and fails before it writes anything if not.
    """
    process = "SCD"
    soft = spec.soft_delete
    try:
        source = catalog.sources(spec.source_schema, spec.source_table)
        if source is None:
            return _row(spec, process, "Skipped", "Source table does not exist")
        problems = config_problems(spec, source.columns)
        if problems:
            text = "; ".join(f"{p}: {d}" for p, d in problems)
            return _row(spec, catalog.process_of_failure(spark, spec), "Fail", f"ValueError: invalid config row ({text})")
        if source.isEmpty():
            return _row(spec, process, "Skipped", "Source table is empty")
        selected = H.select_source(source, spec)
        sink = catalog.sink_path(spec)
        stored, parts = (None, None) if spec.keyless else catalog.read_sink(spark, spec)
        rebuild = stored is not None and spec.on_drift == "rebuild" and H.drifted(selected.columns, stored.columns, spec)
        if stored is None or rebuild:
            process = "FL"
            built = H.keyless_snapshot(selected, spec) if spec.keyless else H.initial_load(selected, spec, now)
            _path, counts = H.write_initial(spark, built, sink)
            catalog.loaded(spark, spec)
            counts = H.LoadCounts(counts.row_count, counts.row_count, None, 0 if soft else None, None)
            return _row(spec, process, "Success", "Loaded", counts, soft)
        changed = type_changes(stored, selected)
        if changed and monitor:
            log_type_changes(spark, changed, spec, monitor)
        unsafe = [str(c) for c in changed if c.result is None]
        if unsafe:
            return _row(spec, process, "Fail", f"TypeError: values could be lost by changing {'; '.join(unsafe)}")
        stored, selected = with_types(stored, changed), with_types(selected, changed)
        leftovers = tables.leftover_snapshots(spark, sink)
        note = f"; ignored {len(leftovers)} uncommitted snapshot(s) of a stopped run" if leftovers else ""
        result = H.merge_feed(stored, selected, spec, now)
        if result.batch.isEmpty():
            return _row(spec, process, "Skipped", "No new changes detected" + note)
        _path, counts = H.write_merged(spark, result, sink, parts)
        catalog.loaded(spark, spec)
        if soft:
            counts = dataclasses.replace(counts, hard_delete=0)
        return _row(spec, process, "Success", "Merged" + note, counts, soft)
    except Exception as exc:
        message = f"{type(exc).__name__}: {exc}\n{traceback.format_exc()}"
        return _row(spec, process, "Fail", message)


def distinct_config(config: DataFrame) -> list[dict]:
    """Config rows once each, in first-seen order; the config is a small control table."""
    seen: dict[tuple, dict] = {}
    for r in config.select(*CONFIG_COLUMNS).collect():
        d = r.asDict()
        seen.setdefault(tuple(d.values()), d)
    return list(seen.values())


def append_log(spark: SparkSession, rows: list[dict], monitor: str) -> None:
    """Append run-log rows to the log in the monitoring folder."""
    log = spark.createDataFrame([tuple(r[c] for c in LOG_COLUMNS) for r in rows], LOG_SCHEMA)
    log.write.mode("append").parquet(f"{monitor}/staging_log")


def merge_and_log(spark: SparkSession, history: DataFrame | None, source: DataFrame, spec: TableSpec, now: dt.datetime | None,
                  sink: str, monitor: str) -> H.LoadCounts:
    """Merge a source into a history, write it, and log the run.

    Without a history the one that the sink holds is merged.  The monitoring
    folder gets a run-log row, and in ``merge_rejects`` the number of rejected and
    late rows by reason; all are counted by the pass that writes.
    """
    if history is None:
        counts = H.merge_into(spark, sink, source, spec, now)
    else:
        _path, counts = H.write_merged(spark, H.merge_feed(history, source, spec, now), sink)
    append_log(spark, [_row(spec, "SCD", "Success", "Merged", counts)], monitor)
    left_out = [(reason, n) for reason, n in counts.left_out.items() if n]
    _append_rejects(spark.createDataFrame(left_out, "reason string, n_rows long"), spec, monitor)
    return counts


def log_rejects(reasons: DataFrame, spec: TableSpec, monitor: str) -> None:
    """Append the number of left-out rows by reason, from a table with one ``reason`` per row."""
    _append_rejects(reasons.groupBy("reason").agg(F.count("*").alias("n_rows")), spec, monitor)


def _append_rejects(counted: DataFrame, spec: TableSpec, monitor: str) -> None:
    (counted.select(F.lit(spec.sink_schema).alias("sink_schema"), F.lit(spec.sink_table).alias("sink_table"), "reason", "n_rows",
                    F.localtimestamp().alias("log_date")).write.mode("append").parquet(f"{monitor}/merge_rejects"))


def run_config(spark: SparkSession, config: DataFrame, catalog: Catalog, now: dt.datetime | None,
               soft_delete: bool = False, log_path: str | None = None) -> DataFrame:
    """Load every distinct config row once and return (and append) their run-log rows."""
    rows = [load_table(spark, spec_from_config(c, soft_delete), catalog, now) for c in distinct_config(config)]
    log = spark.createDataFrame([tuple(r[c] for c in LOG_COLUMNS) for r in rows], LOG_SCHEMA)
    if log_path:
        log.write.mode("append").parquet(log_path)
        return spark.read.parquet(log_path)
    return log


def load_by_period(spark: SparkSession, source: DataFrame, spec: TableSpec, ends: list[tuple[str, dt.datetime | None]], catalog: Catalog) -> DataFrame:
    """Load a history period by period, each merge writing only open and newly closed versions.

    ``ends`` names the periods and gives the last load time of each (None: no
    limit).  Returns one row per period, also for those without rows: period,
    newly_closed (closed versions that the load wrote), closed_rows and open_rows
    (of the whole history after it).  The counts come from the files' row counts.
    """
    found, ltype, sink = [], source.schema[LOAD_COL].dataType, catalog.sink_path(spec)
    closed = 0
    for period, end in ends:
        due = source if end is None else source.where(F.col(LOAD_COL) <= ts_lit(end, ltype))
        row = load_table(spark, spec, dataclasses.replace(catalog, sources=lambda _s, _t, due=due: due), end)
        if row["status"] == "Fail":
            raise RuntimeError(row["status_message"])
        parts = tables.history_parts(spark, sink)
        before, closed = closed, parts.read(spark, parts.closed).count() if parts else 0
        found.append((period, closed - before, closed, parts.read(spark, parts.open).count() if parts else 0))
    return spark.createDataFrame(found, "period string, newly_closed long, closed_rows long, open_rows long")


def latest_runs(runs: DataFrame) -> DataFrame:
    """Each sink table's latest log row; at equal times 'Fail' before 'Skipped' before 'Success'."""
    rank = F.when(F.col("status") == "Fail", 3).when(F.col("status") == "Skipped", 2).otherwise(1)
    best = F.max(F.struct(F.col("log_date"), rank.alias("r"), F.struct(*[F.col(c) for c in runs.columns]).alias("row")))
    return runs.groupBy("sink_schema", "sink_table").agg(best.alias("_b")).select("_b.row.*")


def failed_config(config: DataFrame, runs: DataFrame) -> DataFrame:
    """Config rows of tables whose latest logged run failed."""
    failed = latest_runs(runs).where(F.col("status") == "Fail").select(
        F.col("sink_schema").alias("_s"), F.col("sink_table").alias("_t"))
    cond = (F.trim(F.col("sink_schema")) == F.col("_s")) & (F.trim(F.col("sink_table_name")) == F.col("_t"))
    return config.join(failed, on=cond, how="left_semi")
