"""Order-insensitive comparison of Spark results with DuckDB reference statements."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["region_reports", "world_reports", "feed_messages", "upload_files", "item_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, ordered: bool = False) -> str | None:
    """None when both give the same rows (as multisets, or in order), else a short description."""
    cols, expected = duck_rows(con, sql)
    got = spark_rows(spark_df)
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return f"columns differ: {spark_df.columns} vs {cols}"
    if ordered:
        if got != expected:
            first = next((i for i, (a, b) in enumerate(zip(got, expected)) if a != b), min(len(got), len(expected)))
            return f"order or rows differ at {first}: {got[first:first + 2]} vs {expected[first:first + 2]}"
        return None
    a, b = Counter(got), Counter(expected)
    if a != b:
        extra, missing = a - b, b - a
        return (f"{len(got)} rows vs {len(expected)}; extra {sum(extra.values())}: {list(extra)[:3]}; "
                f"missing {sum(missing.values())}: {list(missing)[:3]}")
    return None
