"""Comparison helpers: Spark results against DuckDB statements and brute-force versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "request_versions",
    "request_current",
    "request_backlog",
    "request_staging",
    "request_settled",
    "landing_lines",
    "run_schedule",
]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, expected_rows, columns=None):
    got = spark_df.collect()
    if columns is not None:
        assert list(spark_df.columns) == list(columns)
    g, e = bag(got), bag(expected_rows)
    missing = e - g
    extra = g - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def assert_matches_sql(spark_df, tables_dir, sql):
    cols, rows = duck(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert_same_bag(spark_df, rows)
