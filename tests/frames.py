"""Row-set comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLE_NAMES = ["jobs", "search_responses", "posting_pages", "search_runs", "gazetteer", "metros"]


def duck_rows(base_dir: str, sql: str, tables=TABLE_NAMES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and hasattr(value, "timestamp"):
        if value.tzinfo is None:
            from datetime import timezone

            value = value.replace(tzinfo=timezone.utc)
        return value.timestamp()
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def normalise(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, duck_cols, duck_rows_, columns=None):
    columns = columns or spark_df.columns
    assert list(columns) == list(duck_cols), (columns, duck_cols)
    got = normalise(spark_df.select(*columns).collect())
    want = normalise(duck_rows_)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]} (got {sum(got.values())}, want {sum(want.values())})"
