"""The test tables in DuckDB, and comparison of query results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest

TABLES = ["hours_snapshots", "hours_history", "flight_history", "pay_codes", "hour_categories", "stations",
          "hours_forecast", "overtime_forecast", "budget_plan"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return [tuple(_norm(v) for v in r) for r in res]


def _float_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) if x is not None else (True, 0)
                 for x in row)


def assert_same_rows(actual, expected, rel=1e-9):
    """Multiset equality, floats compared with a relative tolerance."""
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(actual, key=lambda r: repr(_float_key(r)))
    e = sorted(expected, key=lambda r: repr(_float_key(r)))
    for i, (x, y) in enumerate(zip(a, e)):
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
                else:
                    assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9), \
                        f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
            else:
                assert u == v, f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
