"""Comparing a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import numpy as np


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every ``<name>.parquet`` of a folder as a view ``<name>``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """Plain, comparable Python values: NaN as None, UTC-naive datetimes, tuples."""
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating, Decimal)):
        x = float(v)
        return None if math.isnan(x) else x
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(v):
    """Total order for mixed rows; floats coarsened so tiny differences sort alike."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    return (3, str(v))


def close(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str, cols: list[str]):
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    missing = [c for c in cols if c not in names]
    assert not missing, f"expected-result SQL lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_rows_equal(got: list[tuple], want: list[tuple], cols: list[str],
                      rel: float = 1e-9) -> None:
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected; columns {cols}"
    got = sorted(got, key=_sort_key)
    want = sorted(want, key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ; columns {cols}; first: {bad[:3]}"


def assert_same(df, con, sql: str, rel: float = 1e-9) -> None:
    cols, got = spark_rows(df)
    assert_rows_equal(got, duck_rows(con, sql, cols), cols, rel)
