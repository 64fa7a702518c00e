"""Small hand-worked merge cases.

Each starts from one stored open row: key 1, value 'A', from 2024-01-01.  The
change time is the load time, so it is not tracked; now is 2024-03-01.
"""

from __future__ import annotations

import datetime as dt

import pytest

from lakehist.operators.merge import MergeOptions, merge_history

D = dt.datetime
OPEN = D(9999, 12, 1)
LIVE = OPEN
NOW = D(2024, 3, 1)
HIST = ("k long, v string, deleted_at timestamp_ntz, __data_loaded_at timestamp_ntz, __source_name string, "
        "__entity_name string, __effective_from_date timestamp_ntz, __effective_to_date timestamp_ntz, "
        "__is_active int")
FEED = ("k long, v string, deleted_at timestamp_ntz, __data_loaded_at timestamp_ntz, __source_name string, "
        "__entity_name string")
STORED = [(1, "A", LIVE, D(2024, 1, 1), "crm", "customer", D(2024, 1, 1), OPEN, 1)]
OPTS = MergeOptions(keys=("k",), change_col="__data_loaded_at", delete_col="deleted_at", now=NOW)


def row(k, v, at, deleted=LIVE):
    return (k, v, deleted, at, "crm", "customer")


def run(spark, batch, stored=STORED, opts=OPTS, hist_schema=HIST, feed_schema=FEED):
    hist = spark.createDataFrame(stored, hist_schema)
    feed = spark.createDataFrame(batch, feed_schema)
    result = merge_history(hist, feed, opts)
    got = sorted((r["k"], r["v"], r["__effective_from_date"], r["__effective_to_date"], r["__is_active"])
                 for r in result.final().collect())
    return got, result


def minute_before(t):
    return t - dt.timedelta(minutes=1)


CASES = {
    "update": ([row(1, "B", D(2024, 2, 1))],
               [(1, "A", D(2024, 1, 1), minute_before(D(2024, 2, 1)), 0), (1, "B", D(2024, 2, 1), OPEN, 1)]),
    "unchanged": ([row(1, "A", D(2024, 2, 1))], [(1, "A", D(2024, 1, 1), OPEN, 1)]),
    "two_updates": ([row(1, "B", D(2024, 1, 15)), row(1, "C", D(2024, 2, 1))],
                    [(1, "A", D(2024, 1, 1), minute_before(D(2024, 1, 15)), 0),
                     (1, "B", D(2024, 1, 15), minute_before(D(2024, 2, 1)), 0), (1, "C", D(2024, 2, 1), OPEN, 1)]),
    "new_key_twice": ([row(2, "X", D(2024, 1, 15)), row(2, "Y", D(2024, 2, 1))],
                      [(1, "A", D(2024, 1, 1), OPEN, 1), (2, "X", D(2024, 1, 15), minute_before(D(2024, 2, 1)), 0),
                       (2, "Y", D(2024, 2, 1), OPEN, 1)]),
    "same_instant": ([row(1, "B", D(2024, 1, 1))],
                     [(1, "A", D(2024, 1, 1), D(2024, 1, 1), 0), (1, "B", D(2024, 1, 1), OPEN, 1)]),
    "revert": ([row(1, "B", D(2024, 1, 15)), row(1, "A", D(2024, 2, 1))],
               [(1, "A", D(2024, 1, 1), minute_before(D(2024, 1, 15)), 0),
                (1, "A", D(2024, 2, 1), OPEN, 1), (1, "B", D(2024, 1, 15), minute_before(D(2024, 2, 1)), 0)]),
    "late": ([row(1, "B", D(2023, 12, 1))], [(1, "A", D(2024, 1, 1), OPEN, 1)]),
    "under_a_minute": ([row(1, "B", D(2024, 1, 1, 0, 0, 30))],
                       [(1, "A", D(2024, 1, 1), D(2024, 1, 1), 0), (1, "B", D(2024, 1, 1, 0, 0, 30), OPEN, 1)]),
    "delete_sent_twice": ([row(1, "A", D(2024, 2, 1), D(2024, 2, 1)), row(1, "A", D(2024, 2, 1), D(2024, 2, 1))],
                          [(1, "A", D(2024, 1, 1), D(2024, 2, 1), 0)]),
    "delete_then_return": ([row(1, "A", D(2024, 1, 15), D(2024, 1, 15)), row(1, "A", D(2024, 2, 1))],
                           [(1, "A", D(2024, 1, 1), D(2024, 1, 15), 0), (1, "A", D(2024, 2, 1), OPEN, 1)]),
    "future_delete": ([row(1, "A", D(2024, 2, 1), D(2099, 1, 1))], [(1, "A", D(2024, 1, 1), OPEN, 1)]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_golden_case(name, spark):
    batch, expected = CASES[name]
    got, _ = run(spark, batch)
    assert got == sorted(expected)


def test_null_change_time_is_rejected(spark):
    got, result = run(spark, [row(1, "B", None)])
    assert got == [(1, "A", D(2024, 1, 1), OPEN, 1)]
    assert result.rejected.count() == 1


def test_late_row_is_counted(spark):
    _, result = run(spark, [row(1, "B", D(2023, 12, 1))])
    assert result.late.count() == 1


def test_delete_copies_its_time_into_the_row(spark):
    hist = spark.createDataFrame(STORED, HIST)
    feed = spark.createDataFrame([row(1, "A", D(2024, 2, 1), D(2024, 2, 1))], FEED)
    (r,) = merge_history(hist, feed, OPTS).final().collect()
    assert r["deleted_at"] == D(2024, 2, 1) and r["__effective_to_date"] == D(2024, 2, 1)


def test_null_delete_time_on_stored_row_means_live(spark):
    stored = [(1, "A", None, D(2024, 1, 1), "crm", "customer", D(2024, 1, 1), OPEN, 1)]
    got, _ = run(spark, [row(2, "X", D(2024, 2, 1))], stored=stored)
    assert got == [(1, "A", D(2024, 1, 1), OPEN, 1), (2, "X", D(2024, 2, 1), OPEN, 1)]


def test_null_moving_between_columns_is_a_change(spark):
    hist_schema = HIST.replace("v string", "v string, w string")
    feed_schema = FEED.replace("v string", "v string, w string")
    stored = [(1, "A", None, LIVE, D(2024, 1, 1), "crm", "customer", D(2024, 1, 1), OPEN, 1)]
    batch = [(1, None, "A", LIVE, D(2024, 2, 1), "crm", "customer")]
    hist = spark.createDataFrame(stored, hist_schema)
    feed = spark.createDataFrame(batch, feed_schema)
    rows = merge_history(hist, feed, OPTS).final().collect()
    assert len(rows) == 2 and sum(r["__is_active"] for r in rows) == 1


def test_composite_key_parts_are_compared_separately(spark):
    hist_schema = HIST.replace("k long", "b int, c long")
    feed_schema = FEED.replace("k long", "b int, c long")
    stored = [(1, 23, "A", LIVE, D(2024, 1, 1), "crm", "customer", D(2024, 1, 1), OPEN, 1)]
    batch = [(12, 3, "A", LIVE, D(2024, 2, 1), "crm", "customer")]
    hist = spark.createDataFrame(stored, hist_schema)
    feed = spark.createDataFrame(batch, feed_schema)
    opts = MergeOptions(keys=("b", "c"), change_col="__data_loaded_at", delete_col="deleted_at", now=NOW)
    rows = merge_history(hist, feed, opts).final().collect()
    assert sorted((r["b"], r["c"], r["__is_active"]) for r in rows) == [(1, 23, 1), (12, 3, 1)]


def test_soft_delete_variant_starts_one_second_late(spark):
    opts = MergeOptions(keys=("k",), change_col="__data_loaded_at", soft_delete=True,
                        start_offset=dt.timedelta(seconds=1), now=NOW)
    stored = [(1, "A", LIVE, D(2024, 1, 1), "crm", "customer", D(2024, 1, 1, 0, 0, 1), OPEN, 1)]
    got, _ = run(spark, [row(1, "B", D(2024, 2, 1))], stored=stored, opts=opts)
    assert got == [(1, "A", D(2024, 1, 1, 0, 0, 1), minute_before(D(2024, 2, 1)), 0),
                   (1, "B", D(2024, 2, 1, 0, 0, 1), OPEN, 1)]


@pytest.mark.parametrize("name", ["two_updates", "revert", "delete_then_return", "new_key_twice"])
def test_golden_case_on_sliced_path(name, spark):
    """The hot-key path (time slices linked across slices) gives the same versions."""
    batch, expected = CASES[name]
    opts = MergeOptions(keys=("k",), change_col="__data_loaded_at", delete_col="deleted_at", now=NOW,
                        slice_seconds=3600, hot_key_rows=0)
    got, _ = run(spark, batch, opts=opts)
    assert got == sorted(expected)
