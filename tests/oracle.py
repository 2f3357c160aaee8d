"""Compare a Spark DataFrame with a DuckDB query over the same parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["banding", "sex_results", "tagging", "nest_sheet", "chick_weights", "events"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 1e-10, 6)  # exact halves round alike, whatever their last bit
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    import os

    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(spark_df, root: str, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(root, sql)
    if scols != dcols:
        return f"columns differ: spark={scols} duckdb={dcols}"
    a, b = Counter(srows), Counter(drows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"rows differ: spark={len(srows)} duckdb={len(drows)}; only spark {only_s}; only duckdb {only_d}"
