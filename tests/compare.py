"""Compare a Spark result with an independent SQL statement of it."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

INPUT_TABLES = ["survey_rows", "provider_registry", "measure_catalog"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9):
    """Equal as multisets of rows; floats within tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: {len(ra)} columns, expected {len(re_)}"
        for j, (va, ve) in enumerate(zip(ra, re_)):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, f"row {i} col {j}: {va!r} != {ve!r}\n{ra}\n{re_}"
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), (
                        f"row {i} col {j}: {va!r} != {ve!r}\n{ra}\n{re_}"
                    )
            else:
                assert va == ve, f"row {i} col {j}: {va!r} != {ve!r}\n{ra}\n{re_}"


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con
