"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from rentflow.sources.schemas import SCHEMAS


def duck(path: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per table under ``path``."""
    con = duckdb.connect()
    for name in SCHEMAS:
        file = os.path.join(path, f"{name}.parquet")
        if os.path.exists(file):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file}')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return ("n", value.normalize() if value == value else value)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", Decimal(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan", 0)
        return ("f", round(value, 9))
    if isinstance(value, dt.datetime):
        return ("t", value)
    if isinstance(value, dt.date):
        return ("d", value)
    if value is None:
        return ("", "")
    return ("s", str(value))


def rows_of(values) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in values]


def assert_same(spark_df, con, sql: str, ordered: bool = False, float_tol: float = 1e-9) -> int:
    """Assert a Spark DataFrame holds the same rows as ``sql`` in DuckDB; returns the row count."""
    got = rows_of(spark_df.collect())
    want = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    if not ordered:
        got = sorted(got, key=repr)
        want = sorted(want, key=repr)
    for i, (g, w) in enumerate(zip(got, want)):
        for j, (a, b) in enumerate(zip(g, w)):
            if a[0] == "f" or b[0] == "f":
                assert a[0] in ("f", "n") and b[0] in ("f", "n"), (i, j, g, w)
                assert math.isclose(float(a[1]), float(b[1]), rel_tol=float_tol, abs_tol=float_tol), (i, j, g, w)
            else:
                assert a == b, f"row {i} column {j}: spark {g} duckdb {w}"
    return len(got)
