"""Row comparison between a Spark result and DuckDB reference SQL over the same input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = ("raw_events", "staged_lines", "products", "product_loads")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            target = path if os.path.isfile(path) else os.path.join(path, "*.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{target}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, con, sql: str, ordered: bool = False) -> tuple[bool, str]:
    """True when both sides hold the same rows (in the same order when ``ordered``)."""
    spark_rows = [tuple(r) for r in spark_df.collect()]
    duck_rows = con.execute(sql).fetchall()
    cols_spark = len(spark_df.columns)
    cols_duck = len(duck_rows[0]) if duck_rows else cols_spark
    if cols_spark != cols_duck:
        return False, f"column count {cols_spark} vs {cols_duck}"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in spark_rows]
        b = [tuple(_norm(v) for v in r) for r in duck_rows]
        return a == b, "" if a == b else f"order/content differs; first spark {a[:2]} duck {b[:2]}"
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return True, ""
    only_spark = list((a - b).elements())[:3]
    only_duck = list((b - a).elements())[:3]
    return False, f"{len(spark_rows)} vs {len(duck_rows)} rows; spark-only {only_spark}; duck-only {only_duck}"
