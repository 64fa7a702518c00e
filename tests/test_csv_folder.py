"""Files read in many chunks give the records of a parser that sees each file whole."""

from __future__ import annotations

import os
import tempfile

import pytest
from test_csv import BOM_CRLF, HEADER_ONLY, MULTILINE, RAGGED, UNTERMINATED

from lakehist.sources import csv_folder
from lakehist.sources.csv_text import split_records

# Made-up CSV texts, each with one awkward trait.
TEXTS = [BOM_CRLF, MULTILINE, RAGGED, UNTERMINATED, UNTERMINATED + "\n", HEADER_ONLY, "\n\r\n\nId\n\n1\n", "", "\n", '"Id\n\nx","B\n"\n1,2\n',
         'Id,Note\n1,a"b\n2,"x"y"\n3,"a\n""\n,""\n"\n4,"\n"\n5,\n', 'Id\n"\n\n\n\n\n"\r\n7\r8\n"é\n,"" \U0001F600\n', '﻿"Id",B\n1,"open\n\n']


@pytest.mark.parametrize("block,chunk", [(None, 1 << 20), (None, 1), (7, 1), (16, 9)])
def test_records_do_not_depend_on_sizes(spark, block, chunk):
    landing, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for i, text in enumerate(TEXTS):
        with open(os.path.join(landing, f"{i}.csv"), "w", newline="", encoding="utf-8") as out:
            out.write(text)
    sizes = {"spark.sql.files.maxPartitionBytes": str(block or 1 << 27)}
    before = {k: spark.conf.get(k) for k in sizes}
    for k, v in sizes.items():
        spark.conf.set(k, v)
    try:
        chunks = csv_folder.read_chunks(spark, landing, f"{work}/chunks", chunk)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    if block:
        assert chunks.where("block > 0").count() > 0
    got = {}
    for r in csv_folder.records(chunks).collect():
        assert (r.n_fields, r.expected) == (len(r.fields), len(r.header))
        got.setdefault(int(r.file_name[:-4]), {})[r.record_no] = (r.header, r.fields)
    want = {}
    for i, text in enumerate(TEXTS):
        records = split_records(text)
        if records:
            want[i] = {n: (records[0], [v or None for v in r]) for n, r in enumerate(records)}
    assert got == want
