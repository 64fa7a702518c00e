"""Landed files carried through all layers: two runs leave what one run over all files gives."""

from __future__ import annotations

import dataclasses
import tempfile

from comparisons import rows_of_spark
from pyspark.sql import functions as F

from lakehist.jobs import core
from lakehist.jobs.common import table
from lakehist.plans.layers import refresh
from lakehist.sources import tables

LAYERS = ("staging", "core", "report")


def _state(spark, layers):
    return [rows_of_spark(spark.table(layers.name(layer))) for layer in LAYERS]


def _files(spark, folder):
    return table(spark, folder, "landing_files").join(table(spark, folder, "landing_manifest"), "file_id", "left")


def _status(spark, layers, run):
    log = spark.read.parquet(layers.path("log")).where(F.col("run") == run)
    return {r.layer: r.status for r in log.collect()}


def test_runs_add_up(spark, folder):
    once, twice = (core.customer_layers(tempfile.mkdtemp(prefix="run-", dir="/tmp")) for _ in range(2))
    files = _files(spark, folder)
    assert refresh(spark, once, files, "all")
    want, raw = _state(spark, once), spark.table("raw.customer").count()
    got = core.refresh_all_layers(spark, folder, twice.root)
    assert _state(spark, twice) == want and spark.table("raw.customer").count() == raw
    assert rows_of_spark(got.where("run = 2").drop("run")) == want[2]
    assert 0 < got.where("run = 1").agg(F.sum("customers")).first()[0] < got.where("run = 2").agg(F.sum("customers")).first()[0]
    # Nothing new: every layer is passed over.
    assert refresh(spark, twice, files, "3")
    assert _status(spark, twice, "3") == dict.fromkeys(("raw", *LAYERS), "Skipped")


def test_late_files_and_failures(spark, folder):
    files = _files(spark, folder)
    layers = core.customer_layers(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert refresh(spark, layers, files, "all")
    want = _state(spark, layers)
    layers = core.customer_layers(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    late = F.col("landed_at") < F.lit(core.SECOND_RUN).cast("timestamp_ntz")
    assert refresh(spark, layers, files.where(~late), "1")
    before = _state(spark, layers)

    def broken(_versions):
        raise ValueError("made to fail by the test")

    assert not refresh(spark, dataclasses.replace(layers, core=broken), files, "2")
    assert _status(spark, layers, "2") == {"raw": "Success", "staging": "Success", "core": "Fail"}
    assert _state(spark, layers)[1:] == before[1:]
    # The next run has no new files, yet brings the failed layer and those after it up to date.
    assert refresh(spark, layers, files, "3")
    assert _status(spark, layers, "3") == {"raw": "Skipped", "staging": "Skipped", "core": "Success", "report": "Success"}
    assert _state(spark, layers) == want
    assert len(tables.committed_folders(spark, layers.path("arrivals"))) == 2


def test_files_without_records(spark):
    """A first run whose files hold nothing but headers leaves empty layers, which the next run fills."""
    layers = core.customer_layers(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # Made-up files.
    files = spark.sql("""SELECT * FROM VALUES (1L, 'Customer Id,Country\\n', TIMESTAMP_NTZ'2024-01-01', 'crm'),
                         (2L, 'Customer Id,Country\\n7, Peru \\n', TIMESTAMP_NTZ'2024-01-02', 'crm') t(file_id, content, landed_at, source_system)""")
    assert refresh(spark, layers, files.where("file_id = 1"), "1")
    assert spark.table("report.customer").count() == 0
    assert refresh(spark, layers, files, "2")
    assert [tuple(r) for r in spark.table("report.customer").collect()] == [("Peru", 1, 0)]
