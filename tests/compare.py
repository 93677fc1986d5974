"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["wise_sources", "exclusion_lines", "subject_docs", "vote_docs", "review_votes", "stage_hip",
          "stage_urat", "stage_ais", "stage_hip_main", "stage_iphas"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, digits: int = 6, show: int = 5) -> str:
    a, b = normalise(spark_result, digits), normalise(duck_result, digits)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a, only_b = sorted(sa - sb, key=repr)[:show], sorted(sb - sa, key=repr)[:show]
    return (f"spark {len(a)} rows, sql {len(b)} rows\n  only spark: {only_a}\n"
            f"  only sql: {only_b}")
