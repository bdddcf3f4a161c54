"""Typed views of the landing tables.

Dates become DATE columns with meaningful names (``opened_date``,
``start_date``, ``trans_date``), card stamps become TIMESTAMP_NTZ, money becomes
DOUBLE and the ``?`` tokens of the district extract become NULL.  No row is
dropped, merged or added.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_yymmdd, parse_yymmdd_hms
from ledgerlens.sources.raw import RawTables


def question_null(c: str) -> Column:
    """Text with '?' (after trimming) read as NULL."""
    t = F.trim(F.col(c))
    return F.when(t != "?", t)


def typed_district(raw: DataFrame) -> DataFrame:
    cols = []
    for name in raw.columns:
        if name == "A12":
            cols.append(question_null("A12").try_cast("double").alias("A12"))
        elif name == "A15":
            cols.append(question_null("A15").try_cast("int").alias("A15"))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def typed_account(raw: DataFrame) -> DataFrame:
    return raw.select(
        "account_id", "district_id", "frequency", parse_yymmdd("date").alias("opened_date")
    )


def typed_loan(raw: DataFrame) -> DataFrame:
    return raw.select(
        "loan_id",
        "account_id",
        parse_yymmdd("date").alias("start_date"),
        F.col("amount").cast("double").alias("amount"),
        F.col("duration").cast("int").alias("duration"),
        F.col("payments").cast("double").alias("payments"),
        "status",
    )


TRANS_COLUMNS = (
    "trans_id", "account_id", "trans_date", "type", "operation", "amount", "balance",
    "k_symbol", "bank", "account",
)


def typed_trans(raw: DataFrame) -> DataFrame:
    return raw.select(
        "trans_id",
        "account_id",
        parse_yymmdd("date").alias("trans_date"),
        "type",
        "operation",
        F.col("amount").cast("double").alias("amount"),
        F.col("balance").cast("double").alias("balance"),
        "k_symbol",
        "bank",
        "account",
    )


def typed_card(raw: DataFrame) -> DataFrame:
    return raw.select("card_id", "disp_id", "type", parse_yymmdd_hms("issued").alias("issued"))


def typed_standing_order(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id", "account_id", "bank_to", "account_to",
        F.col("amount").cast("double").alias("amount"), "k_symbol",
    )


TYPERS = {
    "district": typed_district,
    "client": lambda df: df,
    "account": typed_account,
    "disp": lambda df: df,
    "card": typed_card,
    "loan": typed_loan,
    "standing_order": typed_standing_order,
    "trans": typed_trans,
    "mandate": lambda df: df,
    "feature_request": lambda df: df,
}


def yymmdd_int(d: _dt.date) -> int:
    """The raw ``yyMMdd`` integer of a 20yy date (for scan-level range predicates)."""
    return (d.year % 100) * 10000 + d.month * 100 + d.day


def raw_date_range(lo: _dt.date, hi: _dt.date) -> Column:
    """Predicate on the raw ``date`` column covering every valid date in ``[lo, hi]``.

    For 20yy dates the integer ``yyMMdd`` is monotonic in the date, so this
    range keeps every row whose parsed date falls in ``[lo, hi]`` and lets the
    Parquet reader skip row groups by their min/max statistics.  It is a
    pre-filter only: callers still filter on the parsed date.
    """
    if lo.year // 100 != 20 or hi.year // 100 != 20:
        return F.lit(True)
    return F.col("date").between(yymmdd_int(lo), yymmdd_int(hi))


class TypedTables:
    """Typed views over :class:`RawTables`, built lazily and shared."""

    def __init__(self, raw: RawTables):
        self.raw = raw
        self._cache: dict[str, DataFrame] = {}

    @property
    def spark(self):
        return self.raw.spark

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = TYPERS[name](self.raw[name])
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TYPERS:
            raise AttributeError(name)
        return self[name]

    def trans_between(self, lo: _dt.date, hi: _dt.date) -> DataFrame:
        """Typed ledger rows with ``lo <= trans_date <= hi``, range pushed to the scan."""
        raw = self.raw["trans"].filter(raw_date_range(lo, hi))
        return typed_trans(raw).filter(F.col("trans_date").between(F.lit(lo), F.lit(hi)))


def typed_tables(spark, base: str) -> TypedTables:
    """Typed tables over the landing folder ``base``."""
    return TypedTables(RawTables(spark, base))
