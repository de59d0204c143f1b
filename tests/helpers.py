"""Comparison helpers: normalise rows from Spark and DuckDB into comparable tuples."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["commit_lines", "issue_lines", "repo_lines", "repo_list"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(tables_dir, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    quoted = ", ".join(f'"{c}"' for c in columns)
    rel = con.execute(f"SELECT {quoted} FROM ({sql})")
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def diff(a, b, limit=5):
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in first: {only_a}\nonly in second: {only_b}"
