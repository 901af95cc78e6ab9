"""Compare a Spark result with a reference SQL statement run on DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("discussion_events", "event_messages", "publications", "authors", "publication_authors",
          "discussion_terms", "discussion_counts", "prior_trends")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, datetime.date) and isinstance(b, datetime.date):
        a = a if isinstance(a, datetime.datetime) else datetime.datetime(a.year, a.month, a.day)
        b = b if isinstance(b, datetime.datetime) else datetime.datetime(b.year, b.month, b.day)
    if hasattr(a, "tzinfo") and getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_matches(sdf, data_dir: str, sql: str, key: list[str] | None, tol: float = 1e-6) -> int:
    """Same rows by key and same values (doubles within ``tol``); returns the row count.

    With ``key=None`` the results are compared as multisets of rows.
    """
    got = sdf.toPandas()
    exp = duck(data_dir).execute(sql).df()
    assert sorted(got.columns) == sorted(exp.columns), (list(got.columns), list(exp.columns))
    exp = exp[list(got.columns)]
    assert len(got) == len(exp), (len(got), len(exp))
    if key is None:
        g = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_sort_key)
        e = sorted((tuple(_norm(v) for v in r) for r in exp.itertuples(index=False)), key=_sort_key)
        for a, b in zip(g, e):
            assert _close(list(a), list(b), tol), (a, b)
        return len(got)
    g = {tuple(_norm(r[k]) for k in key): r for r in got.to_dict("records")}
    e = {tuple(_norm(r[k]) for k in key): r for r in exp.to_dict("records")}
    assert len(g) == len(got), "duplicate keys in result"
    assert g.keys() == e.keys(), (sorted(set(g) - set(e))[:5], sorted(set(e) - set(g))[:5])
    for k, row in g.items():
        for c in got.columns:
            a, b = _norm(row[c]), _norm(e[k][c])
            assert _close(a, b, tol), (k, c, a, b)
    return len(got)
