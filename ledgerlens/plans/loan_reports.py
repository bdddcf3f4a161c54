"""Loan book reports: repayment progress, portfolio roll-ups, vintages and
active exposure per account."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import ACTIVE_LOAN_STATUSES, BAD_LOAN_STATUSES, LOAN_PAYMENT
from ledgerlens.functions.dates import as_date, quarter_key
from ledgerlens.plans import defaults
from ledgerlens.sources.typed import typed_tables


def loan_actual_repayment(spark: SparkSession, base: str, as_of=defaults.AS_OF) -> DataFrame:
    """Loan payments actually posted on each loan's account since its start.

    ``expected_payments`` is the number of whole 30-day periods elapsed,
    capped at the duration and never negative.
    """
    d = as_date(as_of)
    tt = typed_tables(spark, base)
    loans = tt.loan.select("loan_id", "account_id", "start_date", "amount", "duration")
    pays = tt.trans.filter((F.col("k_symbol") == LOAN_PAYMENT) & (F.col("trans_date") <= F.lit(d))) \
        .dropDuplicates(["trans_id"]).select("account_id", "trans_date", "amount")
    # One loan per account at most, so the per-loan sums are account sums over a date range.
    matched = loans.select("loan_id", "account_id", "start_date").join(pays, "account_id", "inner") \
        .filter(F.col("trans_date") >= F.col("start_date"))
    per_loan = matched.groupBy("loan_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("paid"), F.count(F.lit(1)).alias("n"))
    out = loans.join(per_loan, "loan_id", "left")
    paid = F.when(F.col("start_date").isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("paid"), F.lit(0.0)))
    age = F.datediff(F.lit(d), F.col("start_date"))
    expected = F.greatest(F.least(F.floor(age / 30), F.col("duration").cast("long")), F.lit(0).cast("long"))
    return out.select(
        "loan_id", paid.alias("paid_amount"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_payments"),
        F.when(F.col("amount").isNull() | (F.col("amount") == 0), F.lit(None).cast("double"))
        .otherwise(F.try_divide(paid, F.col("amount"))).alias("paid_share"),
        F.when(age.isNotNull(), expected).cast("long").alias("expected_payments"),
    )


def loan_portfolio_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Loan totals by status, start year and district with subtotals and a grand total.

    A rollup over (status, start_year, district_id); ``level`` counts the
    rolled-up columns: 0 for the finest set, 3 for the grand total.
    """
    tt = typed_tables(spark, base)
    loans = tt.loan.join(tt.account.select("account_id", "district_id"), "account_id", "left") \
        .select("status", F.year("start_date").alias("start_year"), "district_id", "amount", "duration")
    agg = loans.rollup("status", "start_year", "district_id").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n_loans"),
        F.sum("amount").alias("total_amount"),
        F.avg("duration").alias("avg_duration"),
    )
    return agg.select(
        F.bit_count("gid").cast("int").alias("level"), "status",
        F.col("start_year").cast("int"), F.col("district_id").cast("int"),
        "n_loans", "total_amount", "avg_duration",
    )


def loan_vintage_default_rates(spark: SparkSession, base: str) -> DataFrame:
    """Share of loans in trouble (status B or D exactly) per start quarter and duration."""
    loans = typed_tables(spark, base).loan.filter(F.col("start_date").isNotNull())
    bad = F.col("status").isin(*BAD_LOAN_STATUSES)
    agg = loans.groupBy(quarter_key("start_date").alias("start_quarter"), "duration").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.count(F.when(bad, 1)).alias("n_bad"),
        F.sum("amount").alias("principal"),
    )
    return agg.select("start_quarter", F.col("duration").cast("int"), "n_loans", "n_bad",
                      (F.col("n_bad") / F.col("n_loans")).alias("bad_share"), "principal")


def loan_features_by_status(spark: SparkSession, base: str,
                            statuses: Iterable[str] = ACTIVE_LOAN_STATUSES) -> DataFrame:
    """Per account: loans whose status is in ``statuses`` (exact match), principal and instalments."""
    loans = typed_tables(spark, base).loan.filter(F.col("status").isin(*list(statuses)))
    return loans.groupBy("account_id").agg(
        F.count_distinct("loan_id").alias("n_loans"),
        F.sum("amount").alias("principal"),
        F.sum("payments").alias("monthly_payments"),
    )
