"""Merge invariants on random small feeds."""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakehist.operators.merge import MergeOptions, merge_history

OPEN = dt.datetime(9999, 12, 1)
NOW = dt.datetime(2024, 3, 1)
BASE = dt.datetime(2024, 1, 1)
HIST = ("k long, v string, t timestamp_ntz, deleted_at timestamp_ntz, __data_loaded_at timestamp_ntz, "
        "__source_name string, __entity_name string, __effective_from_date timestamp_ntz, "
        "__effective_to_date timestamp_ntz, __is_active int")
FEED = ("k long, v string, t timestamp_ntz, deleted_at timestamp_ntz, __data_loaded_at timestamp_ntz, "
        "__source_name string, __entity_name string")
OPTS = MergeOptions(keys=("k",), change_col="t", delete_col="deleted_at", now=NOW)

event = st.tuples(
    st.integers(1, 3),                       # key
    st.sampled_from(["a", "b", None]),       # value
    st.integers(0, 40 * 24 * 60),            # change time, minutes after the base
    st.sampled_from([None, 0, 1]),           # delete: none, due at the change time, in the future
)


def to_rows(events, load):
    rows = []
    for k, v, minutes, delete in events:
        t = BASE + dt.timedelta(minutes=minutes, seconds=minutes % 7)
        deleted = {None: OPEN, 0: t, 1: dt.datetime(2099, 1, 1)}[delete]
        rows.append((k, v, t, deleted, load, "crm", "customer"))
    return rows


def merged(spark, history_rows, feed_rows):
    hist = spark.createDataFrame(history_rows, HIST)
    feed = spark.createDataFrame(feed_rows, FEED)
    return [tuple(r) for r in merge_history(hist, feed, OPTS).final().collect()]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(first=st.lists(event, min_size=1, max_size=8), second=st.lists(event, min_size=0, max_size=8))
def test_merge_invariants(spark, first, second):
    load1, load2 = dt.datetime(2024, 2, 10), dt.datetime(2024, 2, 20)
    h1 = merged(spark, [], to_rows(first, load1))
    h2 = merged(spark, h1, to_rows(second, load2))
    for hist in (h1, h2):
        open_per_key = collections.Counter(r[0] for r in hist if r[9] == 1)
        assert all(n == 1 for n in open_per_key.values())
        assert all(r[8] >= r[7] for r in hist)
        assert all((r[9] == 1) == (r[8] == OPEN) for r in hist)
    closed_before = collections.Counter(r for r in h1 if r[9] == 0)
    after = collections.Counter(h2)
    assert all(after[r] >= n for r, n in closed_before.items())
    h3 = merged(spark, h2, to_rows(second, load2))
    assert collections.Counter(h3) == after


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=st.lists(event, min_size=2, max_size=10, unique_by=lambda e: (e[0], e[2])), cut=st.floats(0.1, 0.9))
def test_splitting_an_ordered_feed_gives_the_same_versions(spark, events, cut):
    """Merging a feed in two time-ordered batches equals merging it at once."""
    rows = sorted(to_rows(events, dt.datetime(2024, 2, 10)), key=lambda r: r[2])
    i = max(1, int(len(rows) * cut))
    first, second = rows[:i], rows[i:]
    second = [r[:4] + (dt.datetime(2024, 2, 20),) + r[5:] for r in second]
    at_once = merged(spark, [], rows)
    in_two = merged(spark, merged(spark, [], first), second)
    assert _versions(in_two) == _versions(at_once)


def _versions(hist):
    """Key, value, change time and validity of each version (load times differ by construction)."""
    return sorted(((r[0], r[1], r[2], r[7], r[8], r[9]) for r in hist), key=repr)
