"""Compares a Spark job's result with its reference SQL run by DuckDB."""

from __future__ import annotations

import collections
import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "alert_messages",
    "vitals_messages",
    "sensor_readings",
    "vitals_inserts",
    "vitals_extract",
    "db_changes",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 5)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> collections.Counter:
    pdf = pdf[columns]
    out = collections.Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_norm(None if (x is pd.NaT) else x) for x in rec)] += 1
    return out


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns, dtype=object)


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[int, list, list]:
    """Returns (row count, rows only in Spark, rows only in DuckDB)."""
    got = spark_rows(df)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = pd.DataFrame(cur.fetchall(), columns=names, dtype=object)
    cols = list(df.columns)
    assert sorted(cols) == sorted(names), (cols, names)
    g, w = rows_of(got, cols), rows_of(want, cols)
    only_g = list((g - w).elements())
    only_w = list((w - g).elements())
    return sum(g.values()), only_g[:5], only_w[:5]
