"""Config-driven staging loads over the data folder, and their run log."""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehist.functions.columns import LOAD_COL
from lakehist.jobs.common import CONTRACT, CONTRACT_CUTOFF, NOW, has_table, table
from lakehist.plans import loads
from lakehist.sources import tables
from lakehist.spec import spec_from_config

LOG_OUTPUT = [c for c in loads.LOG_COLUMNS if c not in ("status_message", "log_date")]


def data_catalog(spark: SparkSession, folder: str, sink_root: str) -> loads.Catalog:
    """Sources are the folder's tables by name; staging.customer_history already exists."""

    def source(_schema: str, name: str) -> DataFrame | None:
        return table(spark, folder, name) if name and has_table(spark, folder, name) else None

    return loads.Catalog(sources=source, sink_root=sink_root,
                         seeded={("staging", "customer_history"): lambda: table(spark, folder, "customer_history")})


def _run(spark: SparkSession, folder: str, config: DataFrame, name: str, soft: bool) -> DataFrame:
    root = tables.run_folder(spark, name)
    log = loads.run_config(spark, config, data_catalog(spark, folder, root + "/tables"), NOW, soft_delete=soft,
                           log_path=root + "/monitor/staging_log")
    return log.select(*LOG_OUTPUT)


def staging_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every config row loaded once (hard-delete mode), one run-log row per table."""
    return _run(spark, folder, table(spark, folder, "load_config"), "staging_history_load", soft=False)


def staging_history_load_soft_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Every config row loaded once in soft-delete mode, with drift evolving history."""
    return _run(spark, folder, table(spark, folder, "load_config"), "staging_history_load_soft_delete", soft=True)


# Scheduled runs: the last load time that the sources hold by then (None: all), and the moment at which deletes are judged due.
SCHEDULE = ((CONTRACT_CUTOFF.replace(microsecond=0), CONTRACT_CUTOFF.replace(microsecond=0)), (None, NOW))
MONTHS = [f"2024-{m:02d}" for m in range(1, 7)]


def _show_sources(spark: SparkSession, folder: str, config: DataFrame, namespace: str, upto: dt.datetime | None) -> None:
    """Make the folder's tables readable as ``<namespace><schema>.<table>``, with the rows loaded up to a time."""
    for schema, name in {(r[0].strip(), r[1].strip()) for r in config.select("source_schema", "source_table_name").collect()}:
        if has_table(spark, folder, name):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}{schema}`")
            until = f" WHERE {LOAD_COL} <= TIMESTAMP_NTZ '{upto}'" if upto else ""
            spark.sql(f"CREATE OR REPLACE VIEW `{namespace}{schema}`.`{name}` AS SELECT * FROM parquet.`{folder.rstrip('/')}/{name}.parquet`{until}")


@contextlib.contextmanager
def _names(spark: SparkSession, namespace: str | None) -> Iterator[str]:
    """The given namespace, or one of this run's own that is dropped at the end (files stay)."""
    own = namespace is None
    namespace = f"run_{uuid.uuid4().hex[:8]}_" if own else namespace
    try:
        yield namespace
    finally:
        if own:
            for database in spark.catalog.listDatabases(f"{namespace}*"):
                spark.sql(f"DROP DATABASE `{database.name}` CASCADE")


def scheduled_history_loads(spark: SparkSession, folder: str, sink_root: str | None = None, namespace: str | None = None) -> DataFrame:
    """All configured loads on two dates; the second run goes on from the first one's tables.

    Sources and sinks are tables by name, and both runs append to one log, which
    is also readable as ``<namespace>monitor.staging_log``.  With a sink_root and a
    namespace of your own the tables outlive the call.
    """
    root = sink_root or tables.run_folder(spark, "scheduled_history_loads")
    log, config = f"{root}/monitor/staging_log", table(spark, folder, "load_config")
    with _names(spark, namespace) as names:
        catalog = loads.named_catalog(spark, f"{root}/tables", names)
        for run, (upto, now) in enumerate(SCHEDULE, 1):
            _show_sources(spark, folder, config, names, upto)
            loads.run_config(spark, config, catalog, now, log_path=f"{log}/run={run}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{names}monitor`")
        spark.sql(f"CREATE OR REPLACE VIEW `{names}monitor`.staging_log AS SELECT * FROM parquet.`{log}`")
    return spark.read.parquet(log).select("run", *LOG_OUTPUT)


def append_only_history_load(spark: SparkSession, folder: str, sink_root: str | None = None, namespace: str | None = None) -> DataFrame:
    """Contract history loaded month by month; versions closed before are never written again."""
    root = sink_root or tables.run_folder(spark, "append_only_history_load")
    starts = [dt.datetime.strptime(m, "%Y-%m") for m in MONTHS]
    ends = [*(start - dt.timedelta(microseconds=1) for start in starts[1:]), None]
    with _names(spark, namespace) as names:
        catalog = loads.named_catalog(spark, root, names)
        found = loads.load_by_period(spark, table(spark, folder, "contract_feed"), CONTRACT, list(zip(MONTHS, ends)), catalog)
    return found.withColumnRenamed("period", "month")


def rerun_failed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Tables whose latest logged run failed, rerun from their config rows."""
    config = loads.failed_config(table(spark, folder, "load_config"), table(spark, folder, "load_runs"))
    return _run(spark, folder, config, "rerun_failed_loads", soft=False)


def config_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem of every config row, found before any load runs."""
    rows = [r.asDict() for r in table(spark, folder, "load_config").select(*loads.CONFIG_COLUMNS).collect()]
    out, seen = [], set()
    for row in rows:
        spec = spec_from_config(row)
        ident = tuple(row.values())
        if ident in seen:
            out.append((spec.sink_schema, spec.sink_table, "duplicate_row", None))
            continue
        seen.add(ident)
        source = table(spark, folder, spec.source_table) if has_table(spark, folder, spec.source_table) else None
        for problem, detail in loads.config_problems(spec, None if source is None else source.columns):
            out.append((spec.sink_schema, spec.sink_table, problem, detail))
    schema = "sink_schema string, sink_table_name string, problem string, detail string"
    return spark.createDataFrame(out, schema)


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The full run log appended by one config-driven load: 13 columns, message and time included."""
    root = tables.run_folder(spark, "run_log")
    return loads.run_config(spark, table(spark, folder, "load_config"), data_catalog(spark, folder, root + "/tables"),
                            NOW, log_path=root + "/monitor/staging_log")
