"""Column expressions that turn raw banking date encodings into typed values.

The landing tables store dates as ``yyMMdd`` integers whose leading zeros were
lost (2005-03-12 arrives as ``50312``) and card stamps as ``yyMMdd HH:mm:ss``
text.  Two-digit years always mean 20yy.  Every parser here is total: a value
that cannot be read becomes NULL, never an error, so ANSI mode stays on.

All helpers return JVM-side Column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yymmdd_sql(column_sql: str, century_pivot: int | None = None) -> str:
    """SQL text parsing the integer expression ``column_sql`` as ``yyMMdd`` (20yy) into a DATE.

    ``try_make_timestamp_ntz`` returns NULL for an impossible calendar date,
    so the expression never raises and stays small: filters on the parsed
    date are inlined by the optimizer, and a compact expression keeps the
    generated code small enough to be compiled.
    """
    v = f"CAST({column_sql} AS BIGINT)"
    yy = f"{v} DIV 10000"
    century = "2000" if century_pivot is None else f"CASE WHEN {yy} >= {int(century_pivot)} THEN 1900 ELSE 2000 END"
    return (f"CASE WHEN {v} BETWEEN 0 AND 999999 THEN CAST(try_make_timestamp_ntz("
            f"{century} + {yy}, {v} DIV 100 % 100, {v} % 100, 0, 0, 0) AS DATE) END")


def parse_yymmdd(c: ColumnOrName, century_pivot: int | None = None) -> Column:
    """Parse a ``yyMMdd`` integer (or digit string) into a DATE, year 20yy.

    The value reads as if left-padded with zeros to six digits.  Values
    outside 0..999999 and impossible calendar dates give NULL.  With
    ``century_pivot``, two-digit years at or above the pivot are 19yy.
    Integer arithmetic only; no string formatting or pattern parsing per row.
    """
    if isinstance(c, str):
        return F.expr(yymmdd_sql(f"`{c}`", century_pivot))
    v = c.cast("long")
    yy = (v / 10000).cast("long")
    century = F.lit(2000) if century_pivot is None else \
        F.when(yy >= century_pivot, F.lit(1900)).otherwise(F.lit(2000))
    ts = F.try_make_timestamp_ntz(
        century + yy, (v / 100).cast("long") % 100, v % 100,
        F.lit(0), F.lit(0), F.lit(0))
    return F.when(v.between(0, 999999), ts.cast("date"))


def normalize_date(df, column: str, new_name: str | None = None):
    """Return ``df`` with ``column`` parsed to a DATE, renamed to ``new_name``.

    Idempotent: a column that is already a DATE is kept as is (only renamed),
    and a missing column leaves the frame unchanged.
    """
    if column not in df.columns:
        return df
    target = new_name or column
    dtype = df.schema[column].dataType
    parsed = _col(column) if isinstance(dtype, DateType) else parse_yymmdd(column)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        parsed = F.to_date(_col(column))
    cols = [parsed.alias(target) if c == column else F.col(c) for c in df.columns]
    return df.select(*cols)


def parse_yymmdd_hms(c: ColumnOrName) -> Column:
    """Parse ``yyMMdd HH:mm:ss`` text into TIMESTAMP_NTZ (no zone), year 20yy.

    Any other shape, including a bare ``yyMMdd``, gives NULL.
    """
    text = _col(c).cast("string")
    ok = text.rlike(r"^[0-9]{6} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    parsed = F.try_to_timestamp(F.concat(F.lit("20"), text), F.lit("yyyyMMdd HH:mm:ss"))
    return F.when(ok, parsed.cast("timestamp_ntz"))


def month_key(c: ColumnOrName) -> Column:
    """'yyyy-MM' text of a date column."""
    return F.date_format(_col(c), "yyyy-MM")


def quarter_key(c: ColumnOrName) -> Column:
    """'yyyy-Qn' text of a date column."""
    d = _col(c)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def days_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Signed whole days from ``earlier`` to ``later`` as BIGINT; NULL stays NULL."""
    return F.datediff(_col(later), _col(earlier)).cast("long")


def as_date(value) -> _dt.date:
    """Accept a ``date`` or ISO text and return a ``date``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def month_ends(first: _dt.date | str, last: _dt.date | str) -> list[_dt.date]:
    """Every month's last day from the month of ``first`` to that of ``last``."""
    first, last = as_date(first), as_date(last)
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - _dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out
