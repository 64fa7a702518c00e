"""The batch replay against a replay loop of the reference SQL over all load batches, and against merging batches one by one."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from lakehist.functions.columns import ts_lit
from lakehist.jobs import common
from lakehist.jobs import reference_sql as R
from lakehist.operators import sequence
from lakehist.plans import history
from lakehist.plans.history import replay_batches
from lakehist.sources import tables

ONE_BY_ONE = 5


def _duck_replay(con, loads):
    con.execute(f"CREATE OR REPLACE TABLE h AS {R.initial_load_sql(
        f'(SELECT * FROM customer_feed WHERE __data_loaded_at = TIMESTAMP \'{loads[0]}\')', f'TIMESTAMP \'{loads[0]}\'')}")
    for when in loads[1:]:
        t = f"TIMESTAMP '{when}'"
        feed = f"(SELECT * FROM customer_feed WHERE __data_loaded_at <= TIMESTAMP '{loads[-1]}')"
        step = R.merge_sql("h", feed, R.FEED_COLS, ["customer_id"], R.TRACKED, "deleted_at", now=t, upto=t)
        con.execute(f"CREATE OR REPLACE TABLE h2 AS {step}")
        con.execute("CREATE OR REPLACE TABLE h AS SELECT * FROM h2")
    return con.sql("SELECT * FROM h")


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _loads(feed):
    return [r[0] for r in feed.select("__data_loaded_at").distinct().orderBy("__data_loaded_at").collect()]


def test_replay_matches_reference_loop(spark, folder, duck):
    feed = common.table(spark, folder, "customer_feed")
    got = replay_batches(spark, feed, common.CUSTOMER, tables.run_folder(spark, "replay_test") + "/h")
    rel = _duck_replay(duck, _loads(feed))
    want = collections.Counter(tuple(r[rel.columns.index(c)] for c in got.columns) for r in rel.fetchall())
    assert _rows(got) == want


def test_hot_keys_and_a_restart_give_the_same_history(spark, folder):
    feed = common.table(spark, folder, "customer_feed")
    loads = _loads(feed)[:ONE_BY_ONE]
    # Merging one by one takes seconds a batch, so this compares the first batches only.
    part = feed.where(F.col("__data_loaded_at") <= ts_lit(loads[-1]))
    run = tables.run_folder(spark, "replay_paths")
    at_once = replay_batches(spark, part, common.CUSTOMER, f"{run}/at_once")
    one_by_one = replay_batches(spark, part, common.CUSTOMER, f"{run}/one_by_one", hot_key_rows=0)
    replay_batches(spark, part.where(F.col("__data_loaded_at") <= ts_lit(loads[2])), common.CUSTOMER, f"{run}/restarted")
    restarted = replay_batches(spark, part, common.CUSTOMER, f"{run}/restarted")
    assert _rows(at_once) == _rows(one_by_one) == _rows(restarted)


def test_many_tasks_share_a_large_key(spark, folder, monkeypatch):
    feed = common.table(spark, folder, "customer_feed").where("customer_id = 1000001")
    loads = _loads(feed)[:12]
    part = feed.where(F.col("__data_loaded_at") <= ts_lit(loads[-1]))
    run = tables.run_folder(spark, "replay_large_key")
    one_task = replay_batches(spark, part.coalesce(1), common.CUSTOMER, f"{run}/one_task")
    want = _rows(one_task)
    monkeypatch.setattr(sequence, "HOT_KEY_ROWS", 0)
    monkeypatch.setattr(history, "merge_into", None)  # No batch is merged on its own.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        shared = replay_batches(spark, part, common.CUSTOMER, f"{run}/shared")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert _rows(shared) == want
    assert shared.select("_metadata.file_name").distinct().count() > 1
