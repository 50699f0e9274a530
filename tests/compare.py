"""Row-set comparison of a Spark result with a DuckDB query of its expected result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("road_links", "trajectories", "position_messages", "raw_positions",
          "step_stats_log", "window_stats_log")


def duck(folder: str, parts: str = "") -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per stored table under ``folder``.

    ``parts`` names the files of tables that are folders.
    """
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet{parts}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_equal(actual, expected, ordered: bool = False) -> tuple[bool, str]:
    """Compare two row lists as multisets (or in order), floats approximately."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if len(a) != len(e):
        return False, f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_round_key)
        e = sorted(e, key=_round_key)
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"row {i}: {x} != {y}"
    return True, ""


def _round_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 6)
        out.append((v is None, type(v).__name__ if v is not None else "", v if v is not None else 0))
    return tuple(out)


def assert_matches(df, con, sql: str, ordered: bool = False) -> None:
    actual = [tuple(r) for r in df.collect()]
    expected = con.execute(sql).fetchall()
    ok, why = rows_equal(actual, expected, ordered)
    assert ok, why
