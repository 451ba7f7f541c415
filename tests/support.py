"""Helpers for comparing Spark results with DuckDB and with plain rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

LANDING_TABLES = ["launch_feed", "payload_feed", "rocket_feed", "launchpad_feed",
                  "raw_responses", "fetch_log"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in LANDING_TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def _key(row):
    return tuple((x is not None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(left: list[tuple], right: list[tuple], ordered: bool) -> None:
    lnorm = [tuple(_norm(x) for x in r) for r in left]
    rnorm = [tuple(_norm(x) for x in r) for r in right]
    if not ordered:
        lnorm = sorted(lnorm, key=_key)
        rnorm = sorted(rnorm, key=_key)
    assert len(lnorm) == len(rnorm), f"row counts differ: {len(lnorm)} vs {len(rnorm)}"
    for i, (a, b) in enumerate(zip(lnorm, rnorm)):
        assert a == b, f"row {i} differs:\n  spark : {a}\n  duckdb: {b}"


def assert_matches_sql(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, data_dir)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert_same_rows(srows, drows, ordered)
