"""Row comparison helpers: Spark results against DuckDB or brute-force rows."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL with every Parquet table of ``data_dir`` as a view of its name."""
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def sorted_rows(rows) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((v is None, repr(type(v)) if v is None else "", v if v is not None else "") for v in r))


def assert_same_rows(actual, expected, rel_tol: float = 1e-9) -> None:
    """Multiset equality of two row lists; doubles compared with a relative tolerance."""
    a = sorted_rows(actual)
    e = sorted_rows(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is ve, (ra, re_)
                else:
                    assert abs(float(va) - float(ve)) <= rel_tol * max(1.0, abs(float(ve))), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
