"""Keys with very many rows: the work that they add stays small, and the results stay the same."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakehist.jobs import common, core
from lakehist.operators import reports, timeline
from lakehist.operators.dimension import dimension_versions
from lakehist.operators.merge import version_chain
from lakehist.operators.sequence import slicer_for
from lakehist.plans import history as H
from lakehist.sources import csv_text

DAY = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def feed(spark, folder):
    return common.table(spark, folder, "customer_feed").where("customer_id % 7 = 1 OR customer_id = 1000001")


def _chain(feed, hot):
    return version_chain(feed, ["customer_id"], "updated_at", common.CUSTOMER_TRACKED, hot_key_rows=hot)


def _same(a, b):
    assert Counter(a.collect()) == Counter(b.collect())


def test_only_large_keys_are_cut(spark):
    rows = spark.createDataFrame([(1, DAY)] * 5 + [(2, DAY)], "k int, at timestamp_ntz")
    cut = rows.withColumn("s", slicer_for(rows, ["k"], F.col("at"), hot_rows=3))
    assert {(r.k, r.s is None) for r in cut.collect()} == {(1, False), (2, True)}


def test_chain_with_a_large_key(feed):
    _same(_chain(feed, 500), _chain(feed, -1))


def test_attribute_changes_with_a_large_key(feed):
    count = lambda hot: reports.attribute_changes(_chain(feed, hot), "customer_id", ["city", "email"], hot, feed.where("customer_id IS NOT NULL"))
    _same(count(500), count(-1))


def test_dimension_with_a_large_key(feed):
    build = lambda hot: dimension_versions(feed, ["customer_id"], "updated_at", core.clean_customer(), "is_deleted", hot)
    _same(build(500), build(-1))


def test_repair_with_a_large_key_is_planned_quickly(spark, folder):
    """Conditions on many columns must not multiply in the planner; that took a minute and much memory."""
    hist = common.table(spark, folder, "customer_history")
    rows = common.feed_as_history_columns(common.table(spark, folder, "customer_feed"), hist)
    repair = lambda hot: H.repair_history(hist, rows, common.CUSTOMER, common.NOW, hot)
    sliced = repair(500)
    begin = dt.datetime.now()
    sliced._jdf.queryExecution().executedPlan()
    assert dt.datetime.now() - begin < dt.timedelta(seconds=20)
    _same(sliced, repair(-1))


def test_texts_are_parsed_without_holding_them_all():
    """The first records come out before later lines are read."""
    read = itertools.count()
    lines = (pd.DataFrame({"file_id": [1], "pos": [i], "piece": ["a,b" if next(read) >= 0 else ""]}) for i in range(20_000))
    first = next(csv_text._parse_batches(lines))
    assert len(first) == 4096 and next(read) < 5000


def test_line_ends_of_every_kind(spark):
    texts = ['a,b\r1,"x\r\ny"\r2,z', "﻿a,b\n\n1,\"x\ny", "a\r\n1\r\n", "", "\n"]
    files = spark.createDataFrame(list(enumerate(texts)), "file_id long, content string").coalesce(1)
    got = [(r.file_id, r.fields) for r in csv_text.parse_files(files).orderBy("file_id", "record_no").collect()]
    assert got == [(0, ["a", "b"]), (0, ["1", "x\r\ny"]), (0, ["2", "z"]), (1, ["a", "b"]), (1, ["1", "x\ny"]), (2, ["a"]), (2, ["1"])]


def test_states_that_change_nothing_are_left_out(spark):
    days = [(1, "A"), (2, "A"), (3, "B"), (4, "B"), (5, "A"), (6, None), (7, None)]
    rows = spark.createDataFrame([(1, v, DAY + dt.timedelta(n), DAY) for n, v in days], "k int, v string, updated_at timestamp_ntz, __data_loaded_at timestamp_ntz")
    for hot in (-1, 0):
        got = timeline.states(rows, ["k"], {"v": F.col("v")}, hot, changed=True).orderBy("since").collect()
        assert [((r.since - DAY).days, r.v) for r in got] == [(1, "A"), (3, "B"), (5, "A"), (6, None)]
