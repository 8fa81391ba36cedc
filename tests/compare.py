"""Row-multiset comparison of a Spark DataFrame with rows from another engine."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:.9e}"))
        elif isinstance(v, (int, Decimal)):
            out.append((0, f"{Decimal(v):040.6f}"))
        elif isinstance(v, (date, datetime)):
            out.append((0, v.isoformat()))
        else:
            out.append((0, str(v)))
    return out


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int, Decimal)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def duck_rows(sql: str, tables_dir: str, tables=("plan_movements",)) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, other_cols, other_rows, rel=1e-9):
    """Assert equal column names and equal row multisets, doubles within ``rel``."""
    assert list(df.columns) == list(other_cols), (df.columns, other_cols)
    mine = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    theirs = sorted((tuple(_norm(v) for v in r) for r in other_rows), key=_sort_key)
    assert len(mine) == len(theirs), (len(mine), len(theirs))
    bad = [(a, b) for a, b in zip(mine, theirs) if not _close(a, b, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
