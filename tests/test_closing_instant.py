"""Rows that arrive exactly when a stored customer was closed, on both merge paths."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest

from lakehist.operators.merge import MergeOptions, merge_history

D = dt.datetime
OPEN, T = D(9999, 12, 1), D(2024, 2, 1)
FEED = "k long, v string, at timestamp_ntz, deleted_at timestamp_ntz, __data_loaded_at timestamp_ntz"
HISTORY = FEED + ", __effective_from_date timestamp_ntz, __effective_to_date timestamp_ntz, __is_active int"
OPTS = MergeOptions(keys=("k",), change_col="at", delete_col="deleted_at", now=D(2024, 3, 1))
CLOSED = (1, "A", T, T, T, T, T, 0)


@pytest.fixture(params=[0, None], ids=["sliced", "by_key"])
def merge(request, spark):
    opts = dataclasses.replace(OPTS, hot_key_rows=request.param)

    def run(stored, batch):
        result = merge_history(spark.createDataFrame(stored, HISTORY), spark.createDataFrame(batch, FEED), opts)
        return sorted(tuple(r) for r in result.final().collect())

    return run


def test_live_copy_does_not_reopen(merge):
    assert merge([CLOSED], [(1, "A", T, OPEN, D(2024, 2, 2))]) == [CLOSED]


def test_second_merge_adds_nothing(merge):
    batch = [(1, "A", T, OPEN, T), (1, "A", T, T, T)]
    once = merge([(2, "other", D(2024, 1, 1), OPEN, D(2024, 1, 1), D(2024, 1, 1), OPEN, 1)], batch)
    assert len(once) == 2 and merge(once, batch) == once


def test_other_state_ends_with_the_close(merge):
    later = D(2024, 2, 5)
    found = merge([CLOSED], [(1, "B", T, OPEN, D(2024, 2, 2)), (1, "B", later, OPEN, later)])
    assert found == sorted([CLOSED, (1, "B", T, T, D(2024, 2, 2), T, T, 0), (1, "B", later, OPEN, later, later, OPEN, 1)])


def test_customer_returns_with_the_same_values(merge):
    later = D(2024, 2, 5)
    assert merge([CLOSED], [(1, "A", later, OPEN, later)]) == sorted([CLOSED, (1, "A", later, OPEN, later, later, OPEN, 1)])
