"""Reading and writing tables: scans, write modes, schema widening, legacy dates,
and crash-safe history snapshots.

History sinks are directories of numbered snapshots.  A snapshot holds all open
versions, and of the closed ones only those that its load closed.  The history is
thus the open part of the newest snapshot and the closed parts of all snapshots
since the last complete one: closed versions are written once and never moved,
and only the open ones are replaced.

A snapshot counts once Spark commits its write (the ``_SUCCESS`` marker
appears).  A stopped write leaves an uncommitted snapshot that readers ignore, so
a restart can neither lose the old history nor mistake a briefly missing sink for
a first load.  Open parts of older snapshots stay in place for time travel until a
retention job removes them.
"""

from __future__ import annotations

import dataclasses
import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakehist.functions.columns import ACTIVE_COL

# Folders of a snapshot: versions that are open, and those that its load closed.
PART_COL = "__part"
_SNAPSHOT = re.compile(r"^snapshot-(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: spark.checkpoint.dir, else the warehouse directory.

    Both name storage every executor can reach on a cluster.
    """
    root = (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir", None))
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work root for one run of one job."""
    return f"{work_root(spark)}/lakehist-runs/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, schema: str, table: str) -> str:
    return f"{root.rstrip('/')}/{schema}/{table}"


# ---------------------------------------------------------------- scans


def scan_columns(df: DataFrame, columns: str = "*") -> DataFrame:
    """Restrict a table to a comma-separated, trimmed column list; '*' keeps all.

    A name the table lacks raises ValueError instead of returning an empty result.
    """
    if columns.strip() == "*":
        return df
    names = [c.strip() for c in columns.split(",")]
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; the table has {df.columns}")
    return df.select(*names)


def table_scan(spark: SparkSession, path: str, columns: str = "*", fmt: str = "parquet") -> DataFrame:
    return scan_columns(spark.read.format(fmt).load(path), columns)


def sql_preview(spark: SparkSession, df: DataFrame, view: str, rows: int = 10) -> DataFrame:
    """Expose a DataFrame to SQL as a temporary view and return a few of its rows."""
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM `{view}` LIMIT {int(rows)}")


# ---------------------------------------------------------------- writes


def write_table(df: DataFrame, path: str, mode: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Write in 'overwrite', 'append', 'error' (fail if it exists) or 'ignore' mode."""
    if mode not in {"overwrite", "append", "error", "errorifexists", "ignore"}:
        raise ValueError(f"unknown write mode {mode!r}")
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_widening(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Append rows to a catalog table, first adding the columns it lacks.

    Existing rows read the added columns as NULL.  Returns the table read back.
    """
    current = spark.table(table)
    new_cols = [f for f in rows.schema.fields if f.name not in current.columns]
    if new_cols:
        spec = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_cols)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({spec})")
    target = spark.table(table)
    aligned = rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.schema.fields
    ])
    aligned.write.insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def write_legacy_dates(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write with dates and timestamps rebased to the hybrid Julian calendar, for old readers.

    The rebase setting is switched on for this write only.  Returns the data read
    back with the same rebasing, which gives the original proleptic dates.
    """
    key = "spark.sql.parquet.datetimeRebaseModeInWrite"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "LEGACY")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    return spark.read.option("datetimeRebaseMode", "LEGACY").parquet(path)


# ---------------------------------------------------------------- history snapshots


def _snapshots(spark: SparkSession, table: str) -> list[tuple[int, str, bool]]:
    """(number, path, committed) of every snapshot folder of a history table."""
    fs, jpath = _fs(spark, table)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        m = _SNAPSHOT.match(name)
        if m and status.isDirectory():
            sub = status.getPath().toString()
            found.append((int(m.group(1)), sub, path_exists(spark, sub + "/_SUCCESS")))
    return sorted(found)


def leftover_snapshots(spark: SparkSession, table: str) -> list[str]:
    """Uncommitted snapshots newer than the current one: traces of a stopped write."""
    snaps = _snapshots(spark, table)
    last_ok = max((n for n, _p, ok in snaps if ok), default=-1)
    return [p for n, p, ok in snaps if not ok and n > last_ok]


def _schema_file(table: str, number: int) -> str:
    """Where the columns of a complete snapshot, and of those that go on from it, are written down."""
    return f"{table.rstrip('/')}/_schema-{number:08d}.json"


@dataclasses.dataclass
class HistoryParts:
    """The folders that make up a history table now, and its columns."""

    schema: StructType
    open: list[str]
    closed: list[str]
    snapshot: str

    def read(self, spark: SparkSession, paths: list[str] | None = None) -> DataFrame:
        paths = self.open + self.closed if paths is None else paths
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)


def history_parts(spark: SparkSession, table: str) -> HistoryParts | None:
    """The parts of a history table, or None when it does not exist."""
    done = [(n, p) for n, p, ok in _snapshots(spark, table) if ok]
    if not done:
        return None
    base = max(n for n, _p in done if path_exists(spark, _schema_file(table, n)))
    fs, jpath = _fs(spark, _schema_file(table, base))
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(fs.open(jpath), "UTF-8")
    parts = [[f"{p}/{PART_COL}={name}" for p in paths] for name, paths in (("open", [done[-1][1]]), ("closed", [p for n, p in done if n >= base]))]
    return HistoryParts(StructType.fromJson(json.loads(text)), *([p for p in paths if path_exists(spark, p)] for paths in parts), snapshot=done[-1][1])


def read_history(spark: SparkSession, table: str) -> DataFrame | None:
    """All versions of a history table, or None when it does not exist."""
    parts = history_parts(spark, table)
    return parts.read(spark) if parts else None


def _write_snapshot(spark: SparkSession, df: DataFrame, table: str, complete: bool) -> str:
    snaps = _snapshots(spark, table)
    number = (snaps[-1][0] + 1) if snaps else 1
    path = f"{table.rstrip('/')}/snapshot-{number:08d}"
    if complete:
        fs, jpath = _fs(spark, _schema_file(table, number))
        out = fs.create(jpath, True)
        out.write(bytearray(df.schema.json().encode()))
        out.close()
    part = F.when(F.col(ACTIVE_COL) == 1, F.lit("open")).otherwise(F.lit("closed"))
    df.withColumn(PART_COL, part).write.partitionBy(PART_COL).mode("errorifexists").parquet(path)
    return path


def write_history(spark: SparkSession, df: DataFrame, table: str) -> str:
    """Write a complete history as the next snapshot of a table; it is current once committed."""
    return _write_snapshot(spark, df, table, complete=True)


def extend_history(spark: SparkSession, df: DataFrame, table: str) -> str:
    """Write the next snapshot from all open versions and only the newly closed ones.

    Versions closed before stay where they are.  The columns must be those that the table has.
    """
    return _write_snapshot(spark, df, table, complete=False)


def publish_history(spark: SparkSession, table: str, name: str) -> None:
    """Make the current history readable in SQL as ``database.table``, in one step; readers see the old or the new state."""
    parts = history_parts(spark, table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    quoted = ".".join(f"`{x}`" for x in name.split("."))
    root = _fs(spark, table)[0].makeQualified(_fs(spark, table)[1]).toString()
    inside = ",".join("/".join(p.split("/")[-2:]) for p in parts.open + parts.closed)
    columns = ", ".join(f"`{c}`" for c in parts.schema.names)
    if inside:
        spark.sql(f"CREATE OR REPLACE VIEW {quoted} AS SELECT {columns} FROM parquet.`{root}/{{{inside}}}`")
    else:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in parts.schema.fields)
        spark.sql(f"CREATE OR REPLACE VIEW {quoted} AS SELECT {nothing} WHERE false")


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders in ``root`` whose write was finished, in order."""
    fs, jpath = _fs(spark, root)
    found = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return sorted(name for name in found if path_exists(spark, f"{root}/{name}/_SUCCESS"))


def publish_folders(spark: SparkSession, root: str, folders: list[str], name: str) -> None:
    """Make the Parquet files of some folders in ``root`` readable in SQL as ``database.table``, in one step."""
    database, table = name.split(".")
    fs, jpath = _fs(spark, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS SELECT * FROM parquet.`{fs.makeQualified(jpath).toString()}/{{{','.join(folders)}}}`")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders)."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()
