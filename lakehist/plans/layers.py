"""Carry newly landed files through raw, staging, core and report tables, run after run.

Each layer is a table readable by name, and each file is loaded once.  A layer is
refreshed only if the one below changed since.  Its new state is written beside
the old one and its name moves last, so a layer that fails leaves itself and all
later layers as they were, and the next run goes on from there.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehist.functions.columns import ACTIVE_COL, FROM_COL, SOURCE_COL
from lakehist.plans import ingest
from lakehist.plans.ingest import LandedFeed
from lakehist.sources import csv_text, tables

_LOG = "run string, layer string, n_rows long, status string, message string, path string, source string"
_RECORD_COLUMNS = ["file_id", "record_no", "n_fields", "expected"]


@dataclasses.dataclass(frozen=True)
class Layers:
    """Where the layers live, and what core and report make of the layer below."""

    root: str
    feed: LandedFeed
    declared: list[str]
    core: Callable[[DataFrame], DataFrame]
    report: Callable[[DataFrame], DataFrame]

    def path(self, layer: str, part: str = "") -> str:
        return f"{self.root}/{layer}/{self.feed.entity}/{part}".rstrip("/")

    def name(self, layer: str) -> str:
        return f"{layer}.{self.feed.entity}"


def _batches(spark: SparkSession, layers: Layers) -> list[str]:
    """Names of the batches of files that were loaded completely, in order; their arrivals are written last."""
    return tables.committed_folders(spark, layers.path("arrivals"))


def _read(spark: SparkSession, layers: Layers, layer: str, batches: list[str]) -> DataFrame:
    return spark.read.parquet(*[layers.path(layer, b) for b in batches])


def _last_success(spark: SparkSession, layers: Layers, layer: str) -> tuple[str | None, str | None]:
    """The state that a layer's last successful refresh wrote, and the state below that it was made from."""
    if not tables.path_exists(spark, layers.path("log")):
        return None, None
    rows = spark.read.parquet(layers.path("log")).where((F.col("layer") == layer) & (F.col("status") == "Success"))
    last = rows.agg(F.max_by(F.struct("path", "source"), "log_date").alias("s")).first().s
    return (last.path, last.source) if last else (None, None)


def _refresh_raw(spark: SparkSession, layers: Layers, files: DataFrame) -> tuple[str | None, int | None]:
    done = _batches(spark, layers)
    new = files.join(_read(spark, layers, "arrivals", done).select("file_id"), "file_id", "left_anti") if done else files
    if new.isEmpty():
        return (done[-1] if done else None), None
    batch = f"{int(done[-1]) + 1 if done else 1:08d}"
    # Columns that nobody declared stay in a map, so that all batches have the same schema.
    records = csv_text.records_to_columns(csv_text.parse_files(new), layers.declared, _RECORD_COLUMNS, rest="other_fields")
    tables.write_table(records, layers.path("raw", batch), "overwrite")
    tables.write_table(new.select("file_id", "landed_at", "source_system"), layers.path("arrivals", batch), "overwrite")
    tables.publish_folders(spark, layers.path("raw"), [*done, batch], layers.name("raw"))
    return batch, spark.read.parquet(layers.path("raw", batch)).count()


def _refresh_staging(spark: SparkSession, layers: Layers) -> tuple[str, int]:
    """Add the new batches to history, or rebuild it if a file arrived before one that was loaded already."""
    feed, sink, batches = layers.feed, layers.path("staging"), _batches(spark, layers)
    stored, (path, done) = tables.history_parts(spark, sink), _last_success(spark, layers, "staging")
    # A snapshot that the log doesn't know comes from a run that was stopped in between; it isn't built upon.
    if stored is None or stored.snapshot != path:
        done = None
    new = [b for b in batches if done is None or b > done]
    if done is not None:
        newest = _read(spark, layers, "arrivals", [b for b in batches if b <= done]).agg(F.max("landed_at")).first()[0]
        if _read(spark, layers, "arrivals", new).agg(F.min("landed_at")).first()[0] <= newest:
            done, new = None, batches
    usable, unusable = ingest.usable_records(_read(spark, layers, "raw", new), feed)
    tables.write_table(unusable, layers.path("quarantine", "all" if done is None else new[-1]), "overwrite")
    states = ingest.arrived_states(ingest.file_states(usable, feed), _read(spark, layers, "arrivals", new))
    if done is None:
        tables.write_history(spark, ingest.state_versions(states, feed), sink)
    else:
        current = stored.read(spark, stored.open)
        touched = states.select(feed.key).distinct()
        seeds = current.join(touched, feed.key, "left_semi").select(
            F.lit(-1).cast("long").alias("file_id"), *feed.columns, F.col(FROM_COL).alias("landed_at"), F.col(SOURCE_COL).alias("source_system"))
        versions = ingest.state_versions(seeds.unionByName(states), feed)
        tables.extend_history(spark, current.join(touched, feed.key, "left_anti").select(*current.columns).unionByName(versions), sink)
    tables.publish_history(spark, sink, layers.name("staging"))
    found = tables.history_parts(spark, sink)
    written = [p for p in found.open + found.closed if p.startswith(found.snapshot)]
    return found.snapshot, found.read(spark, written).count()


def _replace(spark: SparkSession, layers: Layers, layer: str, rows: DataFrame) -> tuple[str, int]:
    """Write a layer's new state beside the old ones and move its name there."""
    done = tables.committed_folders(spark, layers.path(layer))
    part = f"{int(done[-1]) + 1 if done else 1:08d}"
    tables.write_table(rows, layers.path(layer, part), "overwrite")
    tables.publish_folders(spark, layers.path(layer), [part], layers.name(layer))
    return part, spark.read.parquet(layers.path(layer, part)).count()


def refresh(spark: SparkSession, layers: Layers, files: DataFrame, run: str) -> bool:
    """Bring all layers up to date with the landed files; False if one failed.

    ``files`` has file_id, content, landed_at and source_system; those loaded
    before are passed over.  Rows and status of every layer are logged.
    """
    steps = {
        "raw": lambda: _refresh_raw(spark, layers, files),
        "staging": lambda: _refresh_staging(spark, layers),
        "core": lambda: _replace(spark, layers, "core", layers.core(spark.table(layers.name("staging")).where(F.col(ACTIVE_COL) == 1))),
        "report": lambda: _replace(spark, layers, "report", layers.report(spark.table(layers.name("core")))),
    }
    below, failed = None, False
    for layer, step in steps.items():
        path, source = _last_success(spark, layers, layer)
        rows, message = None, None
        try:
            if layer == "raw" or source != below:
                path, rows = step()
            status = "Skipped" if rows is None else "Success"
        except Exception as exc:
            status, message, failed = "Fail", f"{type(exc).__name__}: {exc}", True
        entry = spark.createDataFrame([(run, layer, rows, status, message, path, below)], _LOG)
        tables.write_table(entry.withColumn("log_date", F.localtimestamp()), layers.path("log"), "append")
        if failed or path is None:
            break
        below = path
    return not failed
