"""Compare a Spark result with plain SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["parse_log", "party_roster", "landing_lines", "metric_history", "class_catalog"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in (_approx(x) for x in row))


def _approx(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(left, right, rel=1e-9, abs_tol=1e-6):
    """Multiset equality with a tolerance on floats; returns (ok, message)."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    ls = sorted(left, key=_key)
    rs = sorted(right, key=_key)
    for a, b in zip(ls, rs):
        if len(a) != len(b):
            return False, f"widths differ: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"rows differ: {a} vs {b}"
            elif x != y:
                return False, f"rows differ: {a} vs {b}"
    return True, "ok"


def assert_matches_sql(df, folder, sql):
    con = duck(folder)
    assert df.columns == [column[0] for column in con.execute(sql).description]
    ok, message = same_rows(rows_of_spark(df), rows_of_sql(con, sql))
    assert ok, message
