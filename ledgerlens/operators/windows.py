"""Time-window and top-1 operators.

These avoid windows over all rows of a possibly hot key (one account may hold
a large share of the ledger): top-1 per group is limited inside each map task
before the shuffle and grouped by bounded keys, and trailing windows are row
filters or bounded explodes against a short literal list of as-of dates.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import as_date


def trailing(df: DataFrame, date_col: str, as_of, days: int) -> DataFrame:
    """Rows dated ``as_of - days`` to ``as_of``, both inclusive; NULL dates drop out.

    A 30-day window therefore spans 31 calendar dates.
    """
    d = as_date(as_of)
    return df.filter(F.col(date_col).between(F.lit(d - _dt.timedelta(days=days)), F.lit(d)))


def as_of_span(as_of_dates: Sequence, days: int) -> tuple[_dt.date, _dt.date]:
    """Smallest date range covering every trailing window of ``as_of_dates``."""
    ds = [as_date(d) for d in as_of_dates]
    return min(ds) - _dt.timedelta(days=days), max(ds)


def assign_as_of(df: DataFrame, date_col: str, as_of_dates: Sequence, days: int,
                 out_col: str = "feature_date") -> DataFrame:
    """Tag each row with every as-of date whose trailing window contains it.

    One output row per (row, as-of date) with ``as_of - days <= date <= as_of``.
    With a single date this is a filter; with several it explodes against the
    literal date list, so a row is copied only into the windows it belongs to.
    """
    ds = sorted({as_date(d) for d in as_of_dates})
    if len(ds) == 1:
        return trailing(df, date_col, ds[0], days).withColumn(out_col, F.lit(ds[0]))
    arr = F.array(*[F.lit(d) for d in ds])
    c = F.col(date_col)
    hits = F.filter(arr, lambda a: (c >= F.date_sub(a, days)) & (c <= a))
    return df.filter(c.isNotNull()).withColumn(out_col, F.explode(hits))


def with_as_of(df: DataFrame, as_of_dates: Sequence, out_col: str = "feature_date") -> DataFrame:
    """Repeat every row once per as-of date (a generator over a short literal list)."""
    ds = sorted({as_date(d) for d in as_of_dates})
    if len(ds) == 1:
        return df.withColumn(out_col, F.lit(ds[0]))
    return df.withColumn(out_col, F.explode(F.array(*[F.lit(d) for d in ds])))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column | str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The whole row with the largest ``order`` per ``keys`` (top-1 per group).

    A rank-1 filter over a window per key: Spark plans it with a group limit
    on both sides of the shuffle, so each map task keeps one row per key
    before anything moves and a hot key is reduced where it is read.  Use it
    with keys whose groups are bounded (an account-day, a key's snapshot
    dates or batches).  Rows tied on ``order`` must be identical (repeated
    deliveries) for the result to be determined.
    """
    cols = list(columns or df.columns)
    order_col = F.col(order) if isinstance(order, str) else order
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(order_col.desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).select(*cols)
