"""Compare a Spark DataFrame with a DuckDB query over the same raw tables."""

from __future__ import annotations

import math
import os

from drivefit.plans.tables import DELIVERIES
from drivefit.schemas import RAW_TABLES


def duckdb_connection(root: str):
    """A DuckDB connection with every raw table and later delivery of `root` registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    for table in (*RAW_TABLES, *DELIVERIES.values()):
        path = os.path.join(root, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def diff_rows(spark_rows, sql_rows, rel: float = 1e-9, ordered: bool = False) -> list[str]:
    """Differences between two row lists (as multisets unless `ordered`); empty when they agree."""
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in sql_rows]
    if len(left) != len(right):
        return [f"row count {len(left)} != {len(right)}"]
    if not ordered:
        left = sorted(left, key=lambda r: _sort_key(_norm(list(r))))
        right = sorted(right, key=lambda r: _sort_key(_norm(list(r))))
    problems = []
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) >= 5:
                break
    return problems


def sql_rows(con, sql: str) -> list[tuple]:
    rows = con.execute(sql).fetchall()
    return [tuple(v.tolist() if hasattr(v, "tolist") else v for v in r) for r in rows]
