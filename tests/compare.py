"""Row comparison helpers for tests: exact decimals and dates, close doubles, any order."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb


def duckdb_rows(tables_dir: str, sql: str, names: tuple[str, ...] = ("order_lines", "dashboard_selections", "export_files")) -> list[tuple]:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, datetime.date):
        return ("date", v)
    if isinstance(v, decimal.Decimal):
        return ("num", v)
    if isinstance(v, float):
        return ("float", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", decimal.Decimal(v))
    return ("other", v)


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        kind, val = _norm(v)
        if val is None:
            out.append((0, ""))
        elif kind == "float":
            out.append((1, round(val, 6)))
        else:
            out.append((1, str(val)))
    return tuple(out)


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    ka, va = _norm(a)
    kb, vb = _norm(b)
    if ka == "float" or kb == "float":
        fa, fb = float(va), float(vb)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return va == vb


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a_sorted = sorted(actual, key=_sort_key)
    e_sorted = sorted(expected, key=_sort_key)
    for ra, re_ in zip(a_sorted, e_sorted):
        assert len(ra) == len(re_), (ra, re_)
        for va, ve in zip(ra, re_):
            assert same_value(va, ve, rel), f"row {ra} != expected {re_}"
