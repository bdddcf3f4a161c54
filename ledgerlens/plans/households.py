"""Household snapshots: clients tied together by shared accounts and powers of attorney."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import ACTIVE_LOAN_STATUSES
from ledgerlens.functions.dates import as_date
from ledgerlens.operators.graph import connected_components
from ledgerlens.plans import defaults
from ledgerlens.plans.features import window_activity
from ledgerlens.plans.ledger import balance_segments, daily_activity
from ledgerlens.sources.typed import TypedTables, typed_tables


def households(spark: SparkSession, tables: TypedTables) -> tuple[DataFrame, DataFrame]:
    """The household of each client and of each account.

    Clients belong together when a chain of dispositions or mandates joins
    them; ``household_id`` is the smallest client id.  Links without a client
    or account are ignored.
    """
    links = tables.disp.select("client_id", "account_id").unionByName(
        tables.mandate.select("client_id", "account_id")).dropna().distinct()
    members = connected_components(spark, links, "client_id", "account_id", "household_id")
    return members, links.join(members, "client_id").groupBy("account_id").agg(F.min("household_id").alias("household_id"))


def household_features(spark: SparkSession, base: str, as_of=defaults.AS_OF) -> DataFrame:
    """One row per household: members, accounts, 30-day balances and flows, and active loans.

    Each account counts once for its household, however many members may use
    it, and nothing found gives 0.
    """
    d = as_date(as_of)
    tables = typed_tables(spark, base)
    members, accounts = households(spark, tables)

    activity = window_activity(tables, [d]).select(
        "account_id", "txn_count", "credit_amount", "debit_amount",
        F.try_divide("balance_sum", "balance_days").alias("avg_balance"))
    loans = tables.loan.filter(F.col("status").isin(*ACTIVE_LOAN_STATUSES)).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("amount").alias("loan_amount"))
    facts = accounts.join(activity, "account_id", "left").join(loans, "account_id", "left")

    def total(column: str, kind: str) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind)

    sums = facts.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        total("avg_balance", "double").alias("total_avg_balance_30d"),
        total("txn_count", "long").alias("txn_count_30d"),
        total("credit_amount", "double").alias("credit_amount_30d"),
        total("debit_amount", "double").alias("debit_amount_30d"),
        total("n_loans", "long").alias("active_loans"),
        total("loan_amount", "double").alias("active_loan_amount"))
    sizes = members.groupBy("household_id").agg(F.count(F.lit(1)).alias("n_clients"))
    return sizes.join(sums, "household_id").select(
        "household_id", F.lit(d).alias("feature_date"), "n_clients", "n_accounts", "total_avg_balance_30d",
        "txn_count_30d", "credit_amount_30d", "debit_amount_30d",
        (F.col("credit_amount_30d") - F.col("debit_amount_30d")).alias("net_cashflow_30d"),
        "active_loans", "active_loan_amount")


def joint_overdrafts(spark: SparkSession, base: str, end=defaults.CALENDAR_LAST, least: int = 2) -> DataFrame:
    """Periods in which ``least`` or more accounts of one household are overdrawn at the same time.

    One row per household and longest run of such days up to ``end``:
    ``n_accounts``, the accounts overdrawn on any of them, and
    ``lowest_total``, the lowest sum of a day's negative balances.  An
    account's balance holds until its next posting.

    Overdrawn days are added up by household and day, so accounts are never
    compared with each other, and a large household is spread over many tasks.
    """
    last = as_date(end)
    tables = typed_tables(spark, base)
    closing = daily_activity(tables.trans).filter(F.col("trans_date") <= F.lit(last)).select(
        "account_id", "trans_date", "closing_balance")
    _, accounts = households(spark, tables)
    red = balance_segments(closing, last).filter(F.col("closing_balance") < 0).join(accounts, "account_id").checkpoint()
    days = red.select("household_id", "account_id", "closing_balance",
                      F.explode(F.sequence("trans_date", "seg_end")).alias("day"))

    strained = days.groupBy("household_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("closing_balance").alias("total")).filter(F.col("n") >= least)
    by_day = Window.partitionBy("household_id").orderBy("day")
    strained = strained.withColumn("run", F.date_sub("day", F.row_number().over(by_day))).checkpoint()
    runs = strained.groupBy("household_id", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.min("total").alias("lowest_total"))
    involved = days.join(strained.select("household_id", "day", "run"), ["household_id", "day"]) \
        .select("household_id", "run", "account_id").distinct() \
        .groupBy("household_id", "run").agg(F.count(F.lit(1)).alias("n_accounts"))
    return runs.join(involved, ["household_id", "run"]).select(
        "household_id", "first_day", "last_day", "n_accounts", "lowest_total")
