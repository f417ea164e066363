"""Helpers to compare Spark results with DuckDB statements over the same parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("app_detail", "app_dates", "queue_history", "code_list", "holiday", "app_status", "custom_field",
          "requested_amount", "document_request", "app_party", "company", "stipulation", "queue_exit",
          "app_note", "published_review", "events")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, con, sql: str):
    got_rows = [tuple(r) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = res.fetchall()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got, want = bag(got_rows), bag(want_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"only in spark {extra}; only in oracle {missing}")
