"""Compare query results as multisets of rows, tolerant of float rounding."""

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["sessions", "sensor_readings", "sensors", "ingestion_log", "logger_exports", "spec_docs"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with the stored tables as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=False))
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted(((k, norm(x)) for k, x in v.items()), key=lambda kv: repr(kv[0])))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.6g}")) if math.isfinite(v) else ("f", v)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return ("v", v) if v is not None else ("", "")


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return repr(_coarse(row))


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """`actual` and `expected` hold the same rows (in the same order if `ordered`)."""
    a = [norm(tuple(r)) for r in actual]
    e = [norm(tuple(r)) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a.sort(key=_key)
        e.sort(key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y), f"row {i}: {x!r} != {y!r}"
