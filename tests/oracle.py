"""Compare a Spark result with a DuckDB result of reference SQL.

Rows are compared as multisets: both sides are sorted on every column, then
matched cell by cell, floats within a relative tolerance.
"""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("hotspot_detections", "detection_exports", "scenario_requests")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _key(row):
    def one(x):
        if x is None:
            return (0, 0, "")
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return (1, 0, round(float(x), 6))
        return (1, 1, str(x))
    return tuple(one(x) for x in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v.item() if isinstance(v, np.generic) else v) for v in rec))
    return sorted(out, key=_key)


def close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and the SQL's DuckDB result."""
    left = spark_df.toPandas()
    right = con.sql(sql).df()
    problems = []
    if list(left.columns) != list(right.columns):
        problems.append(f"columns {list(left.columns)} != {list(right.columns)}")
        return problems
    lrows, rrows = rows_of(left), rows_of(right)
    if len(lrows) != len(rrows):
        problems.append(f"row count {len(lrows)} != {len(rrows)}")
        return problems
    for lr, rr in zip(lrows, rrows):
        if not all(close(a, b) for a, b in zip(lr, rr)):
            problems.append(f"spark {lr}\n   duck  {rr}")
            if len(problems) >= limit:
                break
    return problems
