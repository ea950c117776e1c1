"""Order-free comparison of query results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        items = [_norm(x) for x in v]
        if items and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return tuple(sorted(items, key=repr))
        return tuple(items)
    return v


def rows_of_arrow(table) -> list[tuple]:
    cols = table.column_names
    return [tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()]


def sorted_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def compare(con: duckdb.DuckDBPyConnection, sql: str, df) -> tuple[bool, str]:
    """Whether ``df`` holds the same multiset of rows and the same columns as ``sql``."""
    exp = con.sql(sql).arrow()
    exp = exp.read_all() if hasattr(exp, "read_all") else exp
    got = df.toArrow()
    if exp.column_names != got.column_names:
        return False, f"columns {exp.column_names} != {got.column_names}"
    a, b = sorted_rows(rows_of_arrow(exp)), sorted_rows(rows_of_arrow(got))
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(map(repr, a)), set(map(repr, b))
    return False, (f"{len(a)} vs {len(b)} rows; expected only {sorted(sa - sb)[:2]}; "
                   f"got only {sorted(sb - sa)[:2]}")
