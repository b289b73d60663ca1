"""Comparison of Spark results with the same results stated in DuckDB SQL."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("custody_records", "offense_minimums", "published_population")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data folders (no default)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df: DataFrame, sql: str, data_dir: str, tol: float = 1e-9) -> list[str]:
    """Differences between ``df`` and the SQL result as multisets (empty when equal).

    Floats compare with a relative tolerance; row order is ignored.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    a = sorted([tuple(_norm(v) for v in r) for r in s_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in d_rows], key=_key)
    shown = 0
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(p, q, tol) for p, q in zip(x, y)):
            problems.append(f"row differs: spark {x} vs sql {y}")
            shown += 1
            if shown >= 5:
                break
    return problems


def _same(p, q, tol: float) -> bool:
    if isinstance(p, float) or isinstance(q, float):
        if p is None or q is None:
            return p is q
        return abs(float(p) - float(q)) <= tol * max(1.0, abs(float(p)), abs(float(q)))
    return p == q
