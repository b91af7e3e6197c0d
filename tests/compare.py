"""Multiset comparison of a Spark result with rows from DuckDB or hand-written lists."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from tabulon.sources.tables import table_path

HOUSING_AND_SHOPPER_TABLES = (
    "properties", "predictions", "shoppers", "flowers",
    "airconditioningtype", "architecturalstyletype", "buildingclasstype", "heatingorsystemtype",
    "propertylandusetype", "storytype", "typeconstructiontype",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in HOUSING_AND_SHOPPER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return _norm(float(v), digits)
    return v


def _key(row, digits):
    return tuple((0, "") if v is None else (1, repr(_norm(v, digits))) for v in row)


def same_rows(actual: list[tuple], expected: list[tuple], digits: int = 9) -> tuple[bool, str]:
    a = sorted(_key(r, digits) for r in actual)
    e = sorted(_key(r, digits) for r in expected)
    if len(a) != len(e):
        return False, f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        if x != y:
            return False, f"first difference: {x} vs {y}"
    return True, ""


def assert_same_rows(actual, expected, digits: int = 9):
    ok, why = same_rows([tuple(r) for r in actual], [tuple(r) for r in expected], digits)
    assert ok, why
