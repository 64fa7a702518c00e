"""Per-key ordered scans that stay balanced when one key holds a large share of rows.

A plain window partitioned by key sends every row of a key to one task.  Here
keys with very many rows are cut into time slices: the window runs per (key,
slice), and only the first and last row of every slice go through a second,
small window over the key's slices to link neighbouring slices.  The number of
slices of a key is bounded by its time span divided by the slice width, not by
its row count, so the small window stays small however large the data grows.
All other keys have the slice NULL and need no links, so the rows read again to
find the links are those of the large keys alone.

Keys must be non-NULL.  ``order`` must be a total order within a key, and the
slice must not decrease along it (a slice derived from the leading time column
of the order satisfies this).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakehist.functions.columns import epoch_micros, null_safe_equal, value_lit

DEFAULT_SLICE_SECONDS = 3600
# A key with more rows than this in one scan is split into time slices.  Below
# it a plain window per key is cheaper (one shuffle instead of four).
HOT_KEY_ROWS = 1_000_000
# Name of the column in which callers keep the slices over several scans.
SLICE = "_slice"
# Keys to cut are listed in the query plan; if there are more than this, all keys are cut.
_LISTED_KEYS = 1_000


def time_slice(time: Column, seconds: int = DEFAULT_SLICE_SECONDS) -> Column:
    """Slice number of a timestamp; NULL times fall into the lowest slice."""
    micros = epoch_micros(time)
    return F.coalesce(F.floor(micros / F.lit(seconds * 1_000_000)), F.lit(-(2**62))).cast("long")


def heaviest_key_rows(df: DataFrame, keys: Sequence[str]) -> int:
    """Rows of the largest key group, from a map-side-combined count (one small job)."""
    return key_profile(df, keys)[0]


def key_profile(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """(rows of the largest key group, number of distinct keys), in one map-side-combined job."""
    top = df.groupBy(*keys).count().agg(F.max("count"), F.count(F.lit(1))).first()
    return int(top[0] or 0), int(top[1] or 0)


def slicer_for(df: DataFrame, keys: Sequence[str], time: Column, seconds: int | None = DEFAULT_SLICE_SECONDS,
               hot_rows: int | None = None, profile: tuple[int, int] | None = None) -> Column | None:
    """Time slices of the keys with more than hot_rows rows in ``df``, NULL for other keys; None if no key has so many.

    hot_rows defaults to HOT_KEY_ROWS; 0 slices every key and a negative value
    none.  All strategies give the same result; this only picks the cheapest
    one for the data at hand.  ``time`` is a column of the rows to scan.
    """
    hot_rows = HOT_KEY_ROWS if hot_rows is None else hot_rows
    if not seconds or hot_rows < 0:
        return None
    slices = time_slice(time, seconds)
    if hot_rows == 0:
        return slices
    if profile is not None and profile[0] <= hot_rows:
        return None
    hot = df.groupBy(*keys).count().where(F.col("count") > hot_rows).select(*keys).limit(_LISTED_KEYS + 1).collect()
    if len(hot) > _LISTED_KEYS:
        return slices
    if not hot:
        return None
    types = [df.schema[k].dataType for k in keys]
    is_hot = F.lit(False)
    for row in hot:
        is_hot = is_hot | null_safe_equal([F.col(k) for k in keys], [value_lit(v, t) for v, t in zip(row, types, strict=True)])
    return F.when(is_hot, slices)


def with_slices(df: DataFrame, keys: Sequence[str], slices: Column | None) -> tuple[DataFrame, str | None]:
    """The rows dealt out by key and slice, with the slices as a column that several scans can share.

    The scans, and groupings by the keys, the slice and more, then need no further shuffle.
    """
    if slices is None:
        return df.repartition(*keys), None
    return df.withColumn(SLICE, slices).repartition(*keys, SLICE), SLICE


def _order_struct(order: Sequence[Column]) -> Column:
    return F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
    slice_col: Column | str | None = None,
    prev_name: str = "_prev",
    next_name: str = "_next",
) -> DataFrame:
    """Add structs of the previous and next row's payload columns within each key.

    Both are NULL at the ends of a key.  With ``slice_col`` the scan is split by
    (key, slice) and linked across slices; without it one window per key is used.
    A slice column given by its name stays in the result.
    """
    pay = F.struct(*[F.col(c) for c in payload])
    base = df.withColumn("_ord", _order_struct(order)).withColumn("_pay", pay)
    if slice_col is None:
        w = Window.partitionBy(*keys).orderBy("_ord")
        return (base.withColumn(prev_name, F.lag("_pay").over(w))
                .withColumn(next_name, F.lead("_pay").over(w))
                .drop("_ord", "_pay"))

    base, part, scratch = _by_slice(base, keys, slice_col)
    w = Window.partitionBy(*part).orderBy("_ord")
    local = (base.withColumn("_lp", F.lag("_pay").over(w))
             .withColumn("_ln", F.lead("_pay").over(w))
             .withColumn("_is_first", F.lag(F.lit(1)).over(w).isNull())
             .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))
    # The ends are combined before the shuffle, so few rows are moved for them.
    ends = base.where(F.col(part[-1]).isNotNull()).groupBy(*part).agg(
        F.min_by("_pay", "_ord").alias("_first"), F.max_by("_pay", "_ord").alias("_last"))
    sw = Window.partitionBy(*keys).orderBy(part[-1])
    links = ends.select(*part,
                        F.lag("_last").over(sw).alias("_slice_prev"),
                        F.lead("_first").over(sw).alias("_slice_next"))
    joined = local.join(links, on=part, how="left")
    return (joined
            .withColumn(prev_name, F.when(F.col("_is_first"), F.col("_slice_prev")).otherwise(F.col("_lp")))
            .withColumn(next_name, F.when(F.col("_is_last"), F.col("_slice_next")).otherwise(F.col("_ln")))
            .drop("_ord", "_pay", "_lp", "_ln", "_is_first", "_is_last", "_slice_prev", "_slice_next", *scratch))


def repeats(columns: Sequence[str], neighbor: str) -> Column:
    """Whether the columns equal those of the neighbor, a struct of just these; NULL matches NULL.

    Whole structs are compared: with a condition for each of many fields, the
    planner derives so many more conditions that it runs out of time and memory.
    """
    return F.col(neighbor).isNotNull() & F.struct(*[F.col(c) for c in columns]).eqNullSafe(F.col(neighbor))


def _by_slice(base: DataFrame, keys: Sequence[str], slice_col: Column | str) -> tuple[DataFrame, list[str], list[str]]:
    """The rows with their slice, the columns of a (key, slice) group, and the slice column if it was added here."""
    if isinstance(slice_col, str):
        return base, [*keys, slice_col], []
    return base.withColumn("_own_slice", slice_col), [*keys, "_own_slice"], ["_own_slice"]


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    aggregates: dict[str, tuple[str, Column]],
    slice_col: Column | str | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Add running 'sum' or 'max' aggregates per key along ``order``.

    aggregates maps an output name to (kind, column).  With include_current the
    current row is counted, otherwise only rows before it.
    """
    upper = Window.currentRow if include_current else -1
    base = df.withColumn("_ord", _order_struct(order))
    fn = {"sum": F.sum, "max": F.max}
    if slice_col is None:
        w = Window.partitionBy(*keys).orderBy("_ord").rowsBetween(Window.unboundedPreceding, upper)
        return base.withColumns({n: fn[k](c).over(w) for n, (k, c) in aggregates.items()}).drop("_ord")

    base, part, scratch = _by_slice(base, keys, slice_col)
    w = Window.partitionBy(*part).orderBy("_ord").rowsBetween(Window.unboundedPreceding, upper)
    local = base.withColumns({f"_loc_{n}": fn[k](c).over(w) for n, (k, c) in aggregates.items()})
    totals = base.where(F.col(part[-1]).isNotNull()).groupBy(*part).agg(*[fn[k](c).alias(f"_tot_{n}") for n, (k, c) in aggregates.items()])
    sw = Window.partitionBy(*keys).orderBy(part[-1]).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(*part, *[fn[k](F.col(f"_tot_{n}")).over(sw).alias(f"_pri_{n}")
                                   for n, (k, c) in aggregates.items()])
    joined = local.join(prior, on=part, how="left")
    outs = {}
    for n, (k, _c) in aggregates.items():
        loc, pri = F.col(f"_loc_{n}"), F.col(f"_pri_{n}")
        if k == "sum":
            outs[n] = F.when(loc.isNull() & pri.isNull(), None).otherwise(F.coalesce(loc, F.lit(0)) + F.coalesce(pri, F.lit(0)))
        else:
            outs[n] = F.greatest(loc, pri)
    drop = ["_ord", *scratch, *[f"_loc_{n}" for n in aggregates], *[f"_pri_{n}" for n in aggregates]]
    return joined.withColumns(outs).drop(*drop)
