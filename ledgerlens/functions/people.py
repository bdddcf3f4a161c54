"""Birth-number decoding and age arithmetic.

A birth number is ``YYMMDD``; women add 50 to the month.  Two-digit years at or
above the pivot (default 54) are 19YY, the rest 20YY.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.dates import ColumnOrName, _col


def _parts(c: ColumnOrName):
    text = F.trim(_col(c).cast("string"))
    ok = text.rlike(r"^[0-9]{6}$")
    yy = F.substring(text, 1, 2).cast("int")
    mm = F.substring(text, 3, 2).cast("int")
    dd = F.substring(text, 5, 2).cast("int")
    return ok, yy, mm, dd


def birth_date(c: ColumnOrName, century_pivot: int = 54, month_offset: int | None = 50, trim: bool = True) -> Column:
    """Decode a birth number into a DATE; NULL for anything unreadable.

    ``month_offset`` undoes the female month shift; pass ``None`` to read the
    month as written (months above 12 then give NULL).  Without ``trim``, a
    number with spaces around it is unreadable.
    """
    ok, yy, mm, dd = _parts(c)
    if not trim:
        ok = ok & (F.length(_col(c)) == 6)
    year = F.when(yy >= century_pivot, yy + 1900).otherwise(yy + 2000)
    month = mm if month_offset is None else F.when(mm > month_offset, mm - month_offset).otherwise(mm)
    text = F.format_string("%04d-%02d-%02d", year, month, dd)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def birth_sex(c: ColumnOrName, month_offset: int = 50) -> Column:
    """'F' when the month carries the female offset, else 'M'; NULL if the date is invalid."""
    _, _, mm, _ = _parts(c)
    sex = F.when(mm > month_offset, F.lit("F")).otherwise(F.lit("M"))
    return F.when(birth_date(c, month_offset=month_offset).isNotNull(), sex)


def age_years(born: ColumnOrName, as_of: ColumnOrName) -> Column:
    """``floor(days from born to as_of / 365.25)`` as BIGINT; negative if born later."""
    return F.floor(F.datediff(_col(as_of), _col(born)) / F.lit(365.25)).cast("long")
