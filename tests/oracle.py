"""Comparing Spark results with DuckDB over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime
import math

import duckdb

RAW_TABLES = ("patients", "encounters", "treatments", "diagnoses")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def assert_same_rows(got, want, rel=1e-9):
    """Rows equal as multisets; doubles compared with a relative tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"{x} against {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u == v, f"{x} against {y}"
                elif math.isnan(u) or math.isnan(v):
                    assert math.isnan(u) and math.isnan(v), f"{x} against {y}"
                else:
                    assert math.isclose(u, v, rel_tol=rel, abs_tol=rel), f"{x} against {y}"
            else:
                assert u == v, f"{x} against {y}"


def check_against_sql(df, folder: str, sql: str):
    assert_same_rows([tuple(r) for r in df.collect()], duck(folder).execute(sql).fetchall())
