"""Order-insensitive comparison of Spark results with embedded-SQL results."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import duckdb

TABLES = ("trail_events", "log_bodies", "log_deliveries", "noise_rules")


def _norm(v):
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, int):
        return ("f", float(v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("f", round(float(v), 6))
    return ("s", v)


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def spark_rows(df):
    return [tuple(r) for r in df.collect()], df.columns


def assert_same(spark_df, data_dir: str, sql: str):
    s_rows, s_cols = spark_rows(spark_df)
    d_rows, d_cols = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalize(s_rows), normalize(d_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; only spark {only_s}; only sql {only_d}")
