"""Comparing Spark results with the same result stated in SQL and run on DuckDB."""

import math
import os

import duckdb

TABLES = ("trade_lines", "trade_records", "trade_feed")


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared test tables (``TEST_DATA_DIR`` holds them)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            key.append((0, repr(v)))
    return key


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(actual, expected, limit: int = 5):
    """Rows that differ between two result sets compared as multisets; empty when equal."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    if len(a) != len(e):
        return [f"row count {len(a)} != {len(e)}"]
    out = []
    for x, y in zip(a, e):
        if not _close(x, y):
            out.append(f"{x} != {y}")
            if len(out) >= limit:
                break
    return out


def compare_with_sql(df, sql: str, tables_dir: str):
    """Differences between a Spark DataFrame and a SQL statement of its result on the same tables."""
    names, expected = duckdb_rows(sql, tables_dir)
    if list(df.columns) != names:
        return [f"columns {df.columns} != {names}"]
    return diff_rows([tuple(r) for r in df.collect()], expected)
