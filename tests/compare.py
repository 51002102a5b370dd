"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = ("accident_records", "accident_feed", "accident_csv_files")


def normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, int) and not isinstance(value, bool):
        return float(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df):
    return sorted((tuple(normal(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables, name)}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, sorted((tuple(normal(v) for v in r) for r in cur.fetchall()), key=_key)


def assert_same(df, tables: str, sql: str, tolerance: float = 0.0) -> None:
    columns, expected = rows_of_sql(tables, sql)
    assert df.columns == columns, (df.columns, columns)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        if tolerance:
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float):
                    assert abs(x - y) <= tolerance + 1e-9, (a, b)
                else:
                    assert x == y, (a, b)
        else:
            assert a == b, (a, b)
