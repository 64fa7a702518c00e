"""Column-level helpers: literals, checksums, derived keys, validity bounds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

# Validity columns and audit columns shared by every history table.
FROM_COL = "__effective_from_date"
TO_COL = "__effective_to_date"
ACTIVE_COL = "__is_active"
LOAD_COL = "__data_loaded_at"
SOURCE_COL = "__source_name"
ENTITY_COL = "__entity_name"
SOFT_FLAG_COL = "__is_deleted"
SOFT_TIME_COL = "__deleted_at"
VALIDITY_COLS = (FROM_COL, TO_COL, ACTIVE_COL)
LINEAGE_COLS = (SOURCE_COL, ENTITY_COL)
SOFT_DELETE_COLS = (SOFT_FLAG_COL, SOFT_TIME_COL)

# The end bound of an open version, and the delete mark when nothing was deleted.
OPEN_END = dt.datetime(9999, 12, 1)
NO_DELETE_MARK = dt.datetime(1900, 1, 1)
ONE_MINUTE = dt.timedelta(minutes=1)
ONE_SECOND = dt.timedelta(seconds=1)


def ts_lit(value: dt.datetime | str, dtype: DataType | None = None) -> Column:
    """A timestamp literal of the column's type (timestamp without time zone by default).

    Values without a zone are cast from text, so the session time zone never
    shifts them; a zoned column gets the value as Python hands it over.
    """
    if isinstance(value, dt.datetime) and isinstance(dtype, TimestampType):
        return F.lit(value)
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast(dtype or TimestampNTZType())


def value_lit(value: object, dtype: DataType) -> Column:
    """A literal of a value collected from a column of the given type, typed like that column."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(value, dt.datetime):
        return ts_lit(value, dtype)
    return F.lit(value).cast(dtype)


def interval(delta: dt.timedelta) -> Column:
    return F.lit(delta)


def epoch_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp, computed without the session time zone."""
    return F.timestamp_diff("MICROSECOND", ts_lit("1970-01-01 00:00:00"), col)


def null_safe_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is equal, NULL matching NULL."""
    pairs = [a.eqNullSafe(b) for a, b in zip(left, right, strict=True)]
    return reduce(lambda x, y: x & y, pairs, F.lit(True))


def row_checksum(columns: Iterable[str]) -> Column:
    """MD5 hex of the columns' text joined by '|'; NULL columns are skipped."""
    return F.md5(F.concat_ws("|", *[F.col(c).cast("string") for c in columns]))


def composite_key(columns: Sequence[str]) -> Column:
    """One key column as is; several become the MD5 of their text joined with no separator.

    The result is NULL when any part is NULL.  Joining without a separator makes
    (1, 23) and (12, 3) collide, which is why merges compare the real columns.
    """
    if len(columns) == 1:
        return F.col(columns[0])
    return F.md5(F.concat(*[F.col(c).cast("string") for c in columns]))


def open_version(df: DataFrame, change_col: str, start_offset: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Stamp rows as open versions that start at their change time plus an offset."""
    dtype = df.schema[change_col].dataType
    start = F.col(change_col).cast(dtype)
    if start_offset:
        start = start + interval(start_offset)
    return df.withColumns({
        FROM_COL: start,
        TO_COL: ts_lit(OPEN_END, dtype),
        ACTIVE_COL: F.lit(1).cast("int"),
    })


def sanitize_name(name: str) -> str:
    """Column name for a raw header: each space becomes an underscore, nothing else changes."""
    return name.replace(" ", "_")


def history_layout(df: DataFrame, delete_col: str | None = None, soft_delete: bool = False) -> DataFrame:
    """Order history columns: business, delete, lineage, load time, then validity.

    Scratch columns starting with '_' but not '__' are dropped.
    """
    fixed = [c for c in ((delete_col,) if delete_col else ())]
    if soft_delete:
        fixed += [c for c in SOFT_DELETE_COLS if c in df.columns]
    audit = [*LINEAGE_COLS, LOAD_COL]
    tail = [*fixed, *audit, *VALIDITY_COLS]
    business = [c for c in df.columns if c not in tail and not (c.startswith("_") and not c.startswith("__"))]
    return df.select(*business, *[c for c in tail if c in df.columns])


def unique_names(names: Iterable[str]) -> list[str]:
    """Names in first-seen order, each once."""
    seen: dict[str, None] = {}
    for n in names:
        seen.setdefault(n, None)
    return list(seen)
