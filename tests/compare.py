"""Order-insensitive comparison of Spark results with DuckDB or Python rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("movies", "credits", "movie_docs", "cosine_edges", "edge_refresh", "baskets", "searches")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return Counter(norm(tuple(r)) for r in df.collect())


def duck_rows(base: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(norm(tuple(r[i] for i in idx)) for r in rel.fetchall())


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"only spark ({sum((a - b).values())}): {only_a}\nonly expected ({sum((b - a).values())}): {only_b}"
