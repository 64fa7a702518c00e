"""Timelines that combine the histories of two entities, such as customers and the contracts they hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehist.functions.columns import OPEN_END, null_safe_equal, ts_lit
from lakehist.operators import changes, sequence
from lakehist.operators.audits import is_active_contract, tidy_code
from lakehist.operators.sequence import repeats, slicer_for, with_neighbors, with_running

CONTRACT_KEY = ["branch_code", "contract_no"]


# A key with more rows than this is cut into time slices; a task that adds up its running totals holds them all.
LARGE_KEY_ROWS = 100_000


def states(feed: DataFrame, keys: Sequence[str], payload: dict[str, Column], hot_key_rows: int | None = None, changed: bool = False) -> DataFrame:
    """Each key's states: the payload, the instant ``since`` and the next state's instant ``until`` (NULL: none).

    Of a key's rows with one change time, the one that :func:`changes.latest_per_key` prefers is its state.
    With ``changed``, states with the payload of the state before them are left out, and there is no ``until``.
    """
    rows = changes.accepted_rows(feed, keys, "updated_at")
    rows = changes.latest_per_key(rows, [*keys, "updated_at"], changes.change_order("updated_at"))
    rows = rows.select(*keys, F.col("updated_at").alias("since"), F.struct(*[c.alias(n) for n, c in payload.items()]).alias("_state"))
    since = F.col("since")
    slices = slicer_for(rows, keys, since, hot_rows=hot_key_rows)
    if changed:
        return with_neighbors(rows, keys, [since], ["_state"], slices).where(~repeats(["_state"], "_prev")).select("_state.*", "since")
    rows = with_neighbors(rows, keys, [since], ["since"], slices)
    return rows.select("_state.*", "since", F.col("_next.since").alias("until"))


def customer_value(contracts: DataFrame, customers: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """Periods in which a customer's segment, active contracts and monthly fees in one currency stay the same.

    Every start and end of an active contract changes the customer's totals by
    its fee.  Changes at one instant are added up before any ordered scan, and
    the totals are running sums over them, so no contract is compared with
    another or with the customer's versions.
    """
    hot_key_rows = min(LARGE_KEY_ROWS, sequence.HOT_KEY_ROWS) if hot_key_rows is None else hot_key_rows
    held = states(contracts, CONTRACT_KEY, {
        "customer_id": F.col("customer_id"), "currency": F.coalesce(tidy_code("currency"), F.lit("")),
        "fee": F.coalesce("monthly_fee", F.lit(0)), "active": is_active_contract()}, hot_key_rows)
    held = held.where("active AND customer_id IS NOT NULL")
    step = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("contracts"), (F.col("fee") * sign).cast("decimal(20,2)").alias("fees"))
    steps = (held.select("customer_id", "currency", F.explode(F.array(step("since", 1), step("until", -1))).alias("s"))
             .select("customer_id", "currency", "s.*").where("at IS NOT NULL")
             .groupBy("customer_id", "currency", "at").agg(F.sum("contracts").alias("contracts"), F.sum("fees").alias("fees")))
    # Customers have few currencies; each gets the customer's changes of segment.
    segments = states(customers, ["customer_id"], {"customer_id": F.col("customer_id"), "segment": tidy_code("segment")}, hot_key_rows, changed=True)
    segments = steps.select("customer_id", "currency").distinct().join(segments, "customer_id").select(
        "customer_id", "currency", F.col("since").alias("at"), F.struct(F.col("since").alias("at"), "segment").alias("named"))
    events = steps.unionByName(segments, allowMissingColumns=True).groupBy("customer_id", "currency", "at").agg(
        F.coalesce(F.sum("contracts"), F.lit(0)).alias("contracts"), F.coalesce(F.sum("fees"), F.lit(0)).alias("fees"), F.max("named").alias("named"))

    keys, order = ["customer_id", "currency"], [F.col("at")]
    slices = slicer_for(events, keys, F.col("at"), hot_rows=hot_key_rows)
    totals = with_running(events.withColumnsRenamed({"contracts": "_dc", "fees": "_df", "named": "_dn"}), keys, order,
                          {"contracts": ("sum", F.col("_dc")), "fees": ("sum", F.col("_df")), "named": ("max", F.col("_dn"))}, slices)
    totals = totals.select(*keys, "at", "contracts", "fees", F.col("named.segment").alias("segment"))
    kept = ["contracts", "fees", "segment"]
    totals = with_neighbors(totals, keys, order, kept, slices)
    same = F.col("_prev").isNotNull() & null_safe_equal([F.col(c) for c in kept], [F.col(f"_prev.{c}") for c in kept])
    periods = with_neighbors(totals.where(~same).drop("_prev", "_next"), keys, order, ["at"], slices)
    return periods.where("contracts > 0").select(
        "customer_id", F.nullif("currency", F.lit("")).alias("currency"), "segment", F.col("contracts").cast("bigint"),
        F.col("fees").cast("decimal(20,2)").alias("monthly_fees"), F.col("at").alias("valid_from"),
        F.coalesce("_next.at", ts_lit(OPEN_END)).alias("valid_to"))
