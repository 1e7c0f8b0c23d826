"""Run SQL with DuckDB over the Parquet tables and compare with Spark rows.

Rows are compared as multisets.  Floating values are compared with a relative
and absolute tolerance after both sides are sorted the same way, since
distributed sums may differ in the last bits.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(data_dir: str, sql: str):
    """Column names and rows of ``sql`` with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    try:
        for path in sorted(glob.glob(f"{data_dir}/*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        rel = con.sql(sql)
        return rel.columns, rel.fetchall()
    finally:
        con.close()


def _exact(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_exact(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_exact(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _coarse(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 3)
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_coarse(x) for x in v)
    return _exact(v)


def _close(x, y, rel_tol: float) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel_tol, abs_tol=rel_tol)
    if isinstance(x, (list, tuple)) or hasattr(x, "asDict"):
        return len(x) == len(y) and all(_close(a, b, rel_tol) for a, b in zip(x, y))
    return _exact(x) == _exact(y)


def same_rows(spark_rows, sql_rows, rel_tol: float = 1e-6) -> bool:
    """True when both row lists hold the same rows, floats within ``rel_tol``."""
    a = Counter(tuple(_exact(x) for x in r) for r in spark_rows)
    b = Counter(tuple(_exact(x) for x in r) for r in sql_rows)
    if a == b:
        return True
    if len(spark_rows) != len(sql_rows):
        return False
    def key(r):
        return repr(tuple(_coarse(x) for x in r))

    return all(_close(x, y, rel_tol)
               for ra, rb in zip(sorted(spark_rows, key=key), sorted(sql_rows, key=key))
               for x, y in zip(ra, rb))


def assert_matches_sql(df, data_dir: str, sql: str, rel_tol: float = 1e-6) -> None:
    """Assert ``df`` has the SQL result's column names and rows."""
    cols, expected = duck_rows(data_dir, sql)
    rows = df.collect()
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert same_rows(rows, expected, rel_tol), (
        f"{len(rows)} rows from Spark, {len(expected)} from SQL; "
        f"first Spark rows {rows[:3]}, first SQL rows {expected[:3]}")
