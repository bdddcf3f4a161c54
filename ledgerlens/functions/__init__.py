"""Scalar column expressions: date parsing, birth numbers, code values, loan math."""

from ledgerlens.functions.codes import BankCodes
from ledgerlens.functions.dates import (
    days_between,
    month_ends,
    month_key,
    normalize_date,
    parse_yymmdd,
    parse_yymmdd_hms,
    quarter_key,
)
from ledgerlens.functions.loans import paid_installment_ratio
from ledgerlens.functions.people import age_years, birth_date, birth_sex

__all__ = [
    "BankCodes",
    "age_years",
    "birth_date",
    "birth_sex",
    "days_between",
    "month_ends",
    "month_key",
    "normalize_date",
    "paid_installment_ratio",
    "parse_yymmdd",
    "parse_yymmdd_hms",
    "quarter_key",
]
