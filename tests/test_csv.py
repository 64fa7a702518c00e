"""The landed-CSV parser on awkward files, and raw ingest against a direct parse of the data."""

from __future__ import annotations

import csv
import io
import sys

from comparisons import rows_of_spark
from pyspark.sql import functions as F

from lakehist.jobs import common, scans
from lakehist.sources.csv_text import parse_files, records_to_columns, split_records

# Made-up CSV texts for the test, each with one awkward trait.
BOM_CRLF = '﻿Id,Name\r\n1,"Smith, J"\r\n2,"say ""hi"""\r\n'
MULTILINE = 'Id,Note\n1,"line one\nline two"\n2,plain\n'
RAGGED = "Id,A,B\n1,x\n2,x,y,z\n3,,\n"
UNTERMINATED = 'Id,Note\n1,ok\n2,"runs to the end\n3,still inside'
HEADER_ONLY = "Id,Name"


def test_split_records_handles_bom_crlf_and_doubled_quotes():
    assert split_records(BOM_CRLF) == [["Id", "Name"], ["1", "Smith, J"], ["2", 'say "hi"']]


def test_quoted_field_keeps_its_line_break():
    assert split_records(MULTILINE)[1] == ["1", "line one\nline two"]


def test_unterminated_quote_runs_to_end_of_file():
    recs = split_records(UNTERMINATED)
    assert recs[-1] == ["2", "runs to the end\n3,still inside"]


def test_parsed_columns_pad_missing_drop_extra_and_null_empty(spark):
    files = spark.createDataFrame([(1, RAGGED), (2, HEADER_ONLY)], "file_id long, content string")
    records = parse_files(files)
    counts = sorted((r.record_no, r.n_fields, r.expected) for r in records.where("file_id = 1").collect())
    assert counts == [(0, 3, 3), (1, 2, 3), (2, 4, 3), (3, 3, 3)]
    rows = sorted(records_to_columns(records, ["id", "a", "b"]).collect())
    assert [tuple(r) for r in rows] == [("1", "x", None), ("2", "x", "y"), ("3", None, None)]


def _direct_parse(content: str) -> list[dict]:
    csv.field_size_limit(sys.maxsize)
    text = content[1:] if content.startswith("﻿") else content
    recs = [r for r in csv.reader(io.StringIO(text, newline=""), strict=False) if r]
    if not recs:
        return []
    names = [h.lower().replace(" ", "_").replace("-", "_") for h in recs[0]]
    out = []
    for rec in recs[1:]:
        d = {}
        for i, n in enumerate(names):
            v = rec[i] if i < len(rec) else None
            d.setdefault(n, v if v != "" else None)
        out.append(d)
    return out


def test_raw_ingest_matches_direct_parse(spark, folder):
    files = common.table(spark, folder, "landing_files").select("file_id", "content").collect()
    cols = common.RAW_COLUMNS
    expected = []
    for f in files:
        for d in _direct_parse(f.content):
            expected.append(tuple(d.get(c) for c in cols) + (f.file_id,))
    got = rows_of_spark(scans.csv_scan(spark, folder).select(*cols, "file_id"))
    import collections

    assert got == collections.Counter(expected)


def test_malformed_rows_are_reported(spark, folder):
    bad = scans.malformed_csv_rows(spark, folder)
    assert bad.where(F.col("n_fields") == F.col("expected")).count() == 0
    assert bad.count() > 0
