"""Ledger building blocks: end-of-day rows and per account-day summaries.

The account-day summary is the reusable reduction of the ledger: every
trailing-window feature (counts, sums, end-of-day balance means) is computed
from it, so the raw ledger is aggregated once, with map-side partial
aggregation, before anything is joined or fanned out.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import CREDIT, DEBIT, SALARY, WITHDRAWAL
from ledgerlens.operators.windows import latest_per_key
from ledgerlens.sources.typed import TRANS_COLUMNS, TypedTables


def latest_daily_balance(trans: DataFrame) -> DataFrame:
    """The whole last posting (largest ``trans_id``) per account and parsed day."""
    dated = trans.filter(F.col("trans_date").isNotNull())
    return latest_per_key(dated, ["account_id", "trans_date"], "trans_id", TRANS_COLUMNS)


def _amount_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.col("amount")))


def daily_activity(trans: DataFrame, credit: str = CREDIT, debit: str = DEBIT,
                   salary: str = SALARY) -> DataFrame:
    """Per (account_id, trans_date): counts, directional sums and closing balance.

    Columns: ``n_rows`` (rows, repeats counted), ``n_amounts`` (non-null
    amounts), ``amount_sum``, ``credit_amount``, ``debit_amount``,
    ``other_amount``, ``salary_amount`` and ``closing_balance`` (balance of the
    day's largest ``trans_id``).  Rows with an unparsed date are ignored.
    """
    t = F.col("type")
    agg = trans.filter(F.col("trans_date").isNotNull()).groupBy("account_id", "trans_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("amount").alias("n_amounts"),
        F.sum("amount").alias("amount_sum"),
        _amount_if(t == credit).alias("credit_amount"),
        _amount_if(t == debit).alias("debit_amount"),
        _amount_if(~t.isin(credit, debit) | t.isNull()).alias("other_amount"),
        _amount_if(F.col("k_symbol") == salary).alias("salary_amount"),
        F.max_by("balance", "trans_id").alias("closing_balance"),
    )
    zero = F.lit(0.0)
    return agg.select(
        "account_id", "trans_date", "n_rows", "n_amounts",
        F.coalesce("amount_sum", zero).alias("amount_sum"),
        F.coalesce("credit_amount", zero).alias("credit_amount"),
        F.coalesce("debit_amount", zero).alias("debit_amount"),
        F.coalesce("other_amount", zero).alias("other_amount"),
        F.coalesce("salary_amount", zero).alias("salary_amount"),
        "closing_balance",
    )


def balance_segments(closing: DataFrame, end: _dt.date) -> DataFrame:
    """Per account, each closing-balance row with the day before the next posting.

    ``closing`` holds (account_id, trans_date, closing_balance, ...); the
    window runs over an account's posting days, bounded by the calendar.
    """
    w = Window.partitionBy("account_id").orderBy("trans_date")
    nxt = F.lead("trans_date").over(w)
    return closing.withColumn("seg_end", F.coalesce(F.date_sub(nxt, 1), F.lit(end)))


def account_daily_summary(tables: TypedTables) -> DataFrame:
    """Reusable per account-day table of the whole ledger."""
    return daily_activity(tables.trans).select(
        "account_id", "trans_date", "n_rows", "credit_amount", "debit_amount", "other_amount",
        "salary_amount", "closing_balance",
    )


def unique_trans(tables: TypedTables) -> DataFrame:
    """Typed ledger with one row per ``trans_id`` (repeated deliveries are identical copies)."""
    return tables.trans.dropDuplicates(["trans_id"])


def unique_flows(trans: DataFrame) -> DataFrame:
    """Dated amounts and balances with one row per ``trans_id``, the type as three flags.

    ``is_credit``, ``is_debit`` and ``is_withdrawal`` are null for a null type.
    All columns have a fixed width, so repeats are removed by a hash aggregate
    instead of a sort of the whole ledger.
    """
    kinds = {"is_credit": CREDIT, "is_debit": DEBIT, "is_withdrawal": WITHDRAWAL}
    return trans.filter(F.col("trans_date").isNotNull()).select(
        "trans_id", "account_id", "trans_date", "amount", "balance",
        *[(F.col("type") == code).alias(flag) for flag, code in kinds.items()],
    ).dropDuplicates(["trans_id"])
