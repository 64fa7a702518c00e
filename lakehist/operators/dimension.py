"""A dimension table from a change feed: cleaned values, and a version only where one of them changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehist.functions.columns import ACTIVE_COL, FROM_COL, LOAD_COL, ONE_MINUTE, OPEN_END, TO_COL, interval, ts_lit
from lakehist.operators import changes
from lakehist.operators.sequence import slicer_for, with_neighbors, with_running, with_slices


def tidy_text(text: Column) -> Column:
    """Text without surrounding white space of any script; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""), F.lit(""))


def dimension_versions(feed: DataFrame, keys: Sequence[str], change_col: str, cleaned: dict[str, Column], tie: str,
                       hot_key_rows: int | None = None) -> DataFrame:
    """Numbered versions of each key's cleaned values.

    ``cleaned`` maps output columns to expressions over the feed.  Rows that
    agree in all of them with the key's row before make no version.  Rows follow
    each other by change time, load time, the cleaned column ``tie`` and then all
    feed values.  Repeated deliveries count once; rows without a key or change
    time are left out.
    """
    accepted = changes.accepted_rows(feed, keys, change_col)
    # The accepted rows are at least as many as those left after removing repeats, and cheaper to count.
    rows, slices = with_slices(accepted, keys, slicer_for(accepted, keys, F.col(change_col), hot_rows=hot_key_rows))
    rows = changes.latest_delivery(rows)
    uncleaned = F.struct(*[F.col(c) for c in changes.delivered_values(feed.columns)])
    rows = rows.select(*keys, *([slices] if slices else []), F.col(change_col).alias("_at"), F.struct(LOAD_COL, cleaned[tie].alias("tie"), uncleaned.alias("values")).alias("_rank"),
                       F.struct(*[c.alias(name) for name, c in cleaned.items()]).alias("_state"))
    order = [F.col("_at"), F.col("_rank")]
    rows = with_neighbors(rows, keys, order, ["_state"], slices)
    same = F.col("_prev").isNotNull() & F.col("_prev._state").eqNullSafe(F.col("_state"))
    rows = with_neighbors(rows.where(~same).drop("_prev", "_next"), keys, order, ["_at"], slices)
    rows = with_running(rows, keys, order, {"version_no": ("sum", F.lit(1))}, slices)
    start, after = F.col("_at"), F.col("_next._at")
    end = F.when(after.isNull(), ts_lit(OPEN_END)).otherwise(F.greatest(after - interval(ONE_MINUTE), start))
    return rows.select(*keys, F.col("version_no").cast("int"), "_state.*", start.alias(FROM_COL), end.alias(TO_COL),
                       F.when(after.isNull(), 1).otherwise(0).cast("int").alias(ACTIVE_COL))
