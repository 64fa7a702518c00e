"""History repair leaves no integrity problems; plans push marks down and stay in the JVM."""

from __future__ import annotations

from lakehist.jobs import common, history
from lakehist.operators import reports
from lakehist.plans import history as H


def test_repaired_history_passes_the_audit(spark, folder):
    repaired = history.history_repair(spark, folder)
    assert reports.integrity_audit(repaired, "customer_id").count() == 0
    stored_keys = common.table(spark, folder, "customer_history").select("customer_id").distinct()
    assert stored_keys.subtract(repaired.select("customer_id")).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_mark_reaches_the_parquet_scan(spark, folder):
    hist = common.table(spark, folder, "customer_history")
    feed = common.table(spark, folder, "customer_feed")
    batch = H.batch_rows(feed, hist, common.CUSTOMER, common.NOW)
    plan = batch._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "__data_loaded_at" in plan.split("PushedFilters")[1][:400]


def test_merge_plan_has_no_python_udf_or_cartesian_product(spark, folder):
    hist = common.table(spark, folder, "customer_history")
    feed = common.feed_as_history_columns(common.table(spark, folder, "customer_feed"), hist)
    plan = _plan(H.merge_feed(hist, feed, common.CUSTOMER, common.NOW).final())
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_merge_shuffles_only_keys_batch_and_open_rows(spark, folder):
    """Batch keys are broadcast; the hash shuffles are those of the batch, its keys and the window.

    The key set appears under each of its three broadcasts (adaptive execution
    runs it once); the others are the batch dedup, its tombstones, the newest
    closed row per affected key and the window.
    """
    hist = common.table(spark, folder, "customer_history")
    feed = common.feed_as_history_columns(common.table(spark, folder, "customer_feed"), hist)
    plan = _plan(H.merge_feed(hist, feed, common.CUSTOMER, common.NOW).final())
    assert plan.count("Exchange hashpartitioning") <= 7
    assert "BroadcastExchange" in plan
