"""Loan arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.dates import ColumnOrName, _col


def paid_installment_ratio(age_days: ColumnOrName, duration: ColumnOrName) -> Column:
    """Elapsed share of the term: ``min(age / 30, duration) / duration``.

    0.0 for a zero duration, NULL when age or duration is NULL, negative for a
    loan that starts after the as-of date.  It measures elapsed time, not money
    actually paid.
    """
    age = _col(age_days).cast("double")
    dur = _col(duration).cast("double")
    ratio = F.try_divide(F.least(age / F.lit(30.0), dur), dur)
    return (
        F.when(age.isNull() | dur.isNull(), F.lit(None).cast("double"))
        .when(dur == 0, F.lit(0.0))
        .otherwise(ratio)
    )
