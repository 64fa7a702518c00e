"""Where the test tables lie, and comparison of a DataFrame's rows with a SQL statement's."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str, columns: list[str]) -> collections.Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return collections.Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    expected = rows_of_sql(con, sql, df.columns)
    got = rows_of_spark(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
