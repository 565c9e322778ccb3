"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("card_feed", "bank_feed", "message_log", "txn_detail", "txn_batch_summary", "feed_registry",
          "account_moves", "fraud_reports")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def rows_of(values, digits: int) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in values)


def assert_same(spark_df, con, sql: str, digits: int = 10) -> None:
    rel = con.sql(sql)
    cols = rel.columns
    expected = rel.fetchall()
    got = [tuple(r) for r in spark_df.select(*[f"`{c}`" for c in cols]).collect()]
    e, g = rows_of(expected, digits), rows_of(got, digits)
    if e != g:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected\nmissing: {missing}\nunexpected: {extra}"
        )
