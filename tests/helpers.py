"""Test helpers: run expected-result SQL on DuckDB and compare frames."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("district", "client", "account", "disp", "card", "loan", "standing_order", "trans",
          "feature_request", "mandate")


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    df = con.execute(sql).df()
    return df.astype(object).where(df.notna(), None)


def to_pandas(df) -> pd.DataFrame:
    rows = [tuple(r) for r in df.collect()]
    return pd.DataFrame.from_records(rows, columns=df.columns).astype(object) if rows else \
        pd.DataFrame({c: pd.Series([], dtype=object) for c in df.columns})


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    return v


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if type(a).__name__ == "date" and type(b).__name__ in ("datetime", "Timestamp"):
        b = b.date()
    if type(b).__name__ == "date" and type(a).__name__ in ("datetime", "Timestamp"):
        a = a.date()
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key=None, rel=1e-9):
    """Same columns and the same multiset of rows, floats within ``rel``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    sort_cols = list(key) if key else cols

    def rows(df):
        recs = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
        idx = [cols.index(c) for c in sort_cols]
        return sorted(recs, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in (r[i] for i in idx)))

    ra, rb = rows(actual), rows(expected)
    bad = []
    for x, y in zip(ra, rb):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            bad.append((x, y))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
