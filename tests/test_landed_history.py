"""Landed CSV files carried into history, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from comparisons import data_dir, rows_of_spark

from lakehist.jobs import scans
from lakehist.jobs.common import RAW_COLUMNS, table
from lakehist.plans import ingest
from lakehist.sources import csv_text

D = dt.datetime
OPEN = D(9999, 12, 1)
# Made-up files: repeated customers, a quoted line break, a changed order of columns, bad keys and field counts.
FILES = {
    "a b+%.csv": '﻿Customer Id,First Name,Notes \r\n1,Ann,"two\r\nlines"\r\n2,Bo,\r\n1,Anna,"two\r\nlines"\r\n x3,Cy,\r\n4,Di\r\n',
    "b.csv": "\nFirst Name,Customer Id,Notes,Web Site\nAnna, 1 ,\"two\r\nlines\",\nBo,2,x,\n,5,,\n,99999999999999999999,,",
    "c.csv": "Customer Id,First Name,Notes\n2,Bo,x\n1,anna,\n5,,\n6,\"Ed",
    "d.csv": "Customer Id,First Name,Notes\n",
}
ARRIVED = {"a b+%.csv": (10, D(2024, 1, 1)), "b.csv": (12, D(2024, 1, 2)), "c.csv": (11, D(2024, 1, 2, 0, 0, 30)), "d.csv": (13, D(2024, 1, 3))}


@pytest.fixture(scope="module")
def landed(spark):
    landing, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name, text in FILES.items():
        with open(os.path.join(landing, name), "w", newline="", encoding="utf-8") as out:
            out.write(text)
    files = spark.createDataFrame([(i, f"crm/{n}", t) for n, (i, t) in ARRIVED.items()], "file_id long, file_name string, landed_at timestamp_ntz")
    manifest = spark.createDataFrame([(10, "crm"), (11, "web_shop"), (99, "crm")], "file_id long, source_system string")
    return scans.landing_to_history(spark, landing, files, manifest, "landed.by_hand", root), root


def test_versions(spark, landed):
    got = landed[0].select("customer_id", "first_name", "notes", "__source_name", "__effective_from_date", "__effective_to_date", "__is_active")
    first, second, third = (D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 2, 0, 0, 30))
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[4])) == [
        (1, "Anna", "two\r\nlines", "crm", first, D(2024, 1, 1, 23, 59, 30), 0),
        (1, "anna", None, "web_shop", third, OPEN, 1),
        (2, "Bo", None, "crm", first, D(2024, 1, 1, 23, 59), 0),
        (2, "Bo", "x", None, second, OPEN, 1),
        (5, None, None, None, second, OPEN, 1),
    ]
    assert rows_of_spark(spark.table("landed.by_hand")) == rows_of_spark(landed[0])


def test_quarantine_and_raw_table(spark, landed):
    bad = spark.read.parquet(f"{landed[1]}/quarantine/customer").select("file_id", "customer_id", "reason")
    assert sorted(map(tuple, bad.collect())) == [(10, " x3", "key"), (10, "4", "field_count"), (11, "6", "field_count"), (12, "99999999999999999999", "key")]
    assert spark.read.parquet(f"{landed[1]}/raw/customer").count() == 13


@pytest.mark.parametrize("hot", [None, 0])
def test_history_of_all_landed_files_equals_a_loop(spark, hot):
    """One customer and one file at a time, also with hot customers cut into slices of time."""
    from lakehist.jobs.common import LANDED_CUSTOMER

    folder = data_dir("sf0.01")
    files, arrivals = table(spark, folder, "landing_files"), table(spark, folder, "landing_files").join(table(spark, folder, "landing_manifest"), "file_id", "left")
    raw = ingest.raw_records(files, keep=["file_id", "record_no", "n_fields", "expected"], declared=RAW_COLUMNS)
    states = ingest.file_states(ingest.usable_records(raw, LANDED_CUSTOMER)[0], LANDED_CUSTOMER)
    got = ingest.landed_history(states, arrivals, LANDED_CUSTOMER, hot)
    versions = {}
    for file in sorted(files.collect(), key=lambda f: (f.landed_at, f.file_id)):
        header, *records = csv_text.split_records(file.content)
        names = [h.lower().replace(" ", "_").replace("-", "_") for h in header]
        last = {}
        for record in records:
            fields = dict(zip(names, (v or None for v in record)))
            key = (fields["customer_id"] or "").strip(" ")
            if len(record) == len(header) and key.isdecimal() and int(key) < 2**63:
                fields["notes"] = fields.get("notes") or fields.get("notes_")
                last[int(key)] = (int(key), *(fields.get(c) for c in LANDED_CUSTOMER.columns[1:]))
        for key, state in last.items():
            if not versions.get(key) or versions[key][-1][0] != state:
                versions.setdefault(key, []).append((state, file.landed_at))
    want = [(*state, start) for found in versions.values() for state, start in found]
    columns = [*LANDED_CUSTOMER.columns, "__effective_from_date"]
    assert sorted(map(repr, map(tuple, got.select(columns).collect()))) == sorted(map(repr, want))
    assert got.where("__is_active = 1").count() == len(versions)
