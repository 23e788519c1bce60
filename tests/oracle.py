"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["claim_lines", "claim_docs", "repair_export", "claim_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), repr(v) if not isinstance(v, float) else f"{v:.6e}")
                 for v in row)


def _equal(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def assert_matches_sql(df, sql: str, data_dir: str, keys: list[str] | None = None, rel: float = 1e-9):
    """Assert the Spark DataFrame equals the statement's rows, in any order.

    With ``keys`` rows are paired by their key values (floats rounded for the
    pairing); otherwise both sides are sorted on every column.
    """
    expected = duck(data_dir).execute(sql).df()
    actual = df.toPandas()
    columns = list(actual.columns)
    assert columns == list(expected.columns), (columns, list(expected.columns))
    a_rows, e_rows = _rows(actual, columns), _rows(expected, columns)
    assert len(a_rows) == len(e_rows), f"{len(a_rows)} rows != expected {len(e_rows)}"
    if keys:
        idx = [columns.index(k) for k in keys]
        a_rows.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        e_rows.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        a_rows.sort(key=_sort_key)
        e_rows.sort(key=_sort_key)
    for ra, re_ in zip(a_rows, e_rows):
        for c, va, ve in zip(columns, ra, re_):
            assert _equal(va, ve, rel), f"column {c}: {va!r} != {ve!r}\nrow {ra}\nexpected {re_}"
