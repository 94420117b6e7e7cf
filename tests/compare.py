"""Helpers for tests: run reference SQL in DuckDB and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

SURVEY_TABLES = (
    "responses", "export_lines", "response_changes", "collectors",
    "instrument_items", "severity_bands", "codebook_entries",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SURVEY_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_equal(spark_rows, duck_rows, columns, tol=1e-9):
    """Compare two row lists as multisets; floats within ``tol`` (relative)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for c, u, v in zip(columns, x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{c}: {x} vs {y}"
                elif not math.isclose(u, v, rel_tol=tol, abs_tol=tol):
                    return False, f"{c}: {x} vs {y}"
            elif u != v:
                return False, f"{c}: {x} vs {y}"
    return True, ""


def check_against_sql(df, sql: str, folder: str):
    """Run ``sql`` in DuckDB over ``folder`` and compare with Spark DataFrame ``df``."""
    con = duck(folder)
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    assert duck_cols == df.columns, f"columns {df.columns} != {duck_cols}"
    ok, why = rows_equal([tuple(r) for r in df.collect()], duck_rows, df.columns)
    assert ok, why
