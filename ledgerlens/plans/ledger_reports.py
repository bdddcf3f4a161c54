"""Ledger reports per account: daily tables, statements, pivots, dense series,
overdrafts, volatility, outliers and balance reconciliation.

Windows here are only ever partitioned by a key whose rows are bounded by
the calendar (an account's days or months), never by an account alone over
raw ledger rows: one account may hold a large share of the ledger.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import CREDIT
from ledgerlens.functions.dates import as_date, month_key
from ledgerlens.plans import defaults
from ledgerlens.plans.ledger import (
    account_daily_summary,
    balance_segments,
    daily_activity,
    latest_daily_balance,
    unique_flows,
    unique_trans,
)
from ledgerlens.sources.typed import typed_tables


def _zero(c) -> F.Column:
    return F.coalesce(c, F.lit(0.0))


# ---------------------------------------------------------------- daily tables

def latest_daily_balance_job(spark: SparkSession, base: str) -> DataFrame:
    """End-of-day ledger rows: the whole last posting per account and day."""
    return latest_daily_balance(typed_tables(spark, base).trans)


def account_daily_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Per account and day: postings, credit, debit, other, salary and closing balance."""
    return account_daily_summary(typed_tables(spark, base))


def trans_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """The raw ledger with repeated deliveries removed: one row per ``trans_id``."""
    return typed_tables(spark, base).raw.trans.dropDuplicates(["trans_id"])


# ---------------------------------------------------------------- monthly views

def monthly_account_statement(spark: SparkSession, base: str) -> DataFrame:
    """Monthly statement per account: opening and closing balance, flows and postings.

    Opening balance is the month's first posting (by date, then id) with its
    signed amount undone; closing is the balance of the month's last posting.
    """
    t = unique_flows(typed_tables(spark, base).trans)
    credit, debit = F.col("is_credit"), F.col("is_debit")
    signed = F.when(credit, F.col("amount")).otherwise(-F.col("amount"))
    daily = t.groupBy("account_id", "trans_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(credit, F.col("amount"))).alias("credits"),
        F.sum(F.when(debit, F.col("amount"))).alias("debits"),
        F.sum(F.when(~credit & ~debit, F.col("amount"))).alias("other_out"),
        F.min_by(F.col("balance") - signed, "trans_id").alias("opening_balance"),
        F.max_by("balance", "trans_id").alias("closing_balance"),
    )
    agg = daily.groupBy("account_id", month_key("trans_date").alias("month")).agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "credits", "debits", "other_out")],
        F.min_by("opening_balance", "trans_date").alias("opening_balance"),
        F.max_by("closing_balance", "trans_date").alias("closing_balance"),
    )
    return agg.select(
        "account_id", "month", "n_rows", _zero(F.col("credits")).alias("credits"),
        _zero(F.col("debits")).alias("debits"), _zero(F.col("other_out")).alias("other_out"),
        "opening_balance", "closing_balance",
    )


def trans_type_pivot_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per account and month, amounts by transaction type as columns.

    Types other than the three known codes (including stray case or spaces)
    land in ``other``.
    """
    t = unique_flows(typed_tables(spark, base).trans)
    known = {"credit": F.col("is_credit"), "debit": F.col("is_debit"), "withdrawal": F.col("is_withdrawal")}
    other = ~F.coalesce(known["credit"] | known["debit"] | known["withdrawal"], F.lit(False))
    return t.groupBy("account_id", month_key("trans_date").alias("month")).agg(
        *[_zero(F.sum(F.when(flag, F.col("amount")))).alias(name) for name, flag in (known | {"other": other}).items()])


def cashflow_volatility(spark: SparkSession, base: str, first_month: str = "2024-12",
                        last_month: str = "2025-11") -> DataFrame:
    """Mean and population standard deviation of each account's monthly net flow.

    Net is credits minus every other type; months without postings count as 0.
    """
    lo = _dt.date.fromisoformat(first_month + "-01")
    hi_first = _dt.date.fromisoformat(last_month + "-01")
    hi = (hi_first.replace(day=28) + _dt.timedelta(days=4)).replace(day=1) - _dt.timedelta(days=1)
    n_months = (hi.year - lo.year) * 12 + hi.month - lo.month + 1
    tt = typed_tables(spark, base)
    t = unique_flows(tt.trans_between(lo, hi))
    net = F.when(F.col("is_credit"), F.col("amount")).otherwise(-F.col("amount"))
    monthly = t.groupBy("account_id", month_key("trans_date").alias("month")).agg(
        _zero(F.sum(net)).alias("net"))
    per_account = Window.partitionBy("account_id")
    centred = monthly.withColumn("mean_net", F.sum("net").over(per_account) / F.lit(float(n_months)))
    agg = centred.groupBy("account_id").agg(
        F.first("mean_net").alias("mean_net"),
        F.count(F.lit(1)).alias("months_active"),
        F.sum((F.col("net") - F.col("mean_net")) ** 2).alias("ss"),
    )
    var = (F.col("ss") + (F.lit(n_months) - F.col("months_active")) * F.col("mean_net") ** 2) / F.lit(float(n_months))
    return agg.select("account_id", "mean_net", F.sqrt(var).alias("std_net"), "months_active")


# ---------------------------------------------------------------- activity

def dormant_accounts(spark: SparkSession, base: str, as_of=defaults.AS_OF, days: int = 90) -> DataFrame:
    """Accounts without a posting in ``[as_of - days, as_of]``, with their last posting."""
    d = as_date(as_of)
    tt = typed_tables(spark, base)
    daily = (
        tt.trans.filter(F.col("trans_date") <= F.lit(d)).groupBy("account_id", "trans_date")
        .agg(F.max_by("balance", "trans_id").alias("balance"))
    )
    last = daily.groupBy("account_id").agg(
        F.max("trans_date").alias("last_posting_date"), F.max_by("balance", "trans_date").alias("last_balance"))
    acc = tt.account.select("account_id").join(last, "account_id", "left")
    dormant = acc.filter(F.col("last_posting_date").isNull()
                         | (F.col("last_posting_date") < F.lit(d - _dt.timedelta(days=days))))
    return dormant.select(
        "account_id", "last_posting_date", "last_balance",
        F.datediff(F.lit(d), F.col("last_posting_date")).cast("long").alias("days_idle"),
    )


def top_accounts_by_turnover(spark: SparkSession, base: str, as_of=defaults.AS_OF,
                             days: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the highest trailing turnover in each district.

    The rank filter lets Spark keep a per-task top-k before the shuffle
    (window group limit), so a crowded district does not ship all its
    accounts to one task.
    """
    d = as_date(as_of)
    tt = typed_tables(spark, base)
    t = tt.trans_between(d - _dt.timedelta(days=days), d).dropDuplicates(["trans_id"])
    turnover = t.groupBy("account_id").agg(F.sum("amount").alias("turnover")).filter(F.col("turnover") > 0)
    ranked = turnover.join(tt.account.select("account_id", "district_id"), "account_id", "inner")
    w = Window.partitionBy("district_id").orderBy(F.col("turnover").desc(), F.col("account_id").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        .select("district_id", F.col("rank").cast("int").alias("rank"), "account_id", "turnover")
    )


def amount_outliers_zscore(spark: SparkSession, base: str, min_rows: int = 10,
                           threshold: float = 3.0) -> DataFrame:
    """Postings above ``mean + threshold * std`` of their account's own amounts.

    Per-account statistics are an aggregate (partial aggregation absorbs a hot
    account) joined back to the rows; adaptive execution splits a skewed join
    partition or broadcasts the statistics when they are small.
    """
    t = unique_trans(typed_tables(spark, base)).filter(F.col("amount").isNotNull())
    stats = t.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("amount").alias("mean_amount"),
        F.stddev_samp("amount").alias("std_amount"),
    ).filter((F.col("n") >= min_rows) & (F.col("std_amount") > 0))
    joined = t.select("trans_id", "account_id", "amount").join(stats, "account_id", "inner")
    return joined.filter(F.col("amount") > F.col("mean_amount") + threshold * F.col("std_amount")).select(
        "trans_id", "account_id", "amount", "mean_amount", "std_amount",
        ((F.col("amount") - F.col("mean_amount")) / F.col("std_amount")).alias("z"),
    )


def balance_chain_check(spark: SparkSession, base: str, tolerance: float = 0.005) -> DataFrame:
    """Postings whose balance does not follow from the previous balance and amount.

    Rows are ordered per account by (date, id).  The previous row is found
    inside each account-day, and the first row of a day takes the last
    balance of the account's previous posting day from a per-day summary, so
    no task ever sorts more than one account-day of ledger rows and the
    cross-day window runs over an account's posting days only.
    """
    t = (
        unique_trans(typed_tables(spark, base))
        .filter(F.col("trans_date").isNotNull() & F.col("amount").isNotNull())
    )
    in_day = Window.partitionBy("account_id", "trans_date").orderBy("trans_id")
    rows = t.withColumn("prev_in_day", F.lag("balance").over(in_day))
    day_last = t.groupBy("account_id", "trans_date").agg(F.max_by("balance", "trans_id").alias("last_balance"))
    carry = day_last.withColumn(
        "carry_in", F.lag("last_balance").over(Window.partitionBy("account_id").orderBy("trans_date"))
    ).select("account_id", "trans_date", "carry_in")
    chained = rows.join(carry, ["account_id", "trans_date"], "inner").withColumn(
        "previous_balance", F.coalesce("prev_in_day", "carry_in"))
    expected = F.when(F.col("type") == CREDIT, F.col("previous_balance") + F.col("amount")) \
        .otherwise(F.col("previous_balance") - F.col("amount"))
    return (
        chained.filter(F.col("previous_balance").isNotNull())
        .withColumn("expected_balance", expected)
        .filter(F.abs(F.col("balance") - F.col("expected_balance")) > tolerance)
        .select("trans_id", "account_id", "trans_date", "previous_balance", "expected_balance", "balance")
    )


# ---------------------------------------------------------------- dense daily series

def daily_balance_carry_forward(spark: SparkSession, base: str,
                                end=defaults.CALENDAR_LAST) -> DataFrame:
    """Dense daily balance per account from its first posting to ``end``.

    The closing balance of the latest posting day on or before each day is
    carried forward; ``posted`` says whether the account posted that day.
    """
    e = as_date(end)
    daily = daily_activity(typed_tables(spark, base).trans).filter(F.col("trans_date") <= F.lit(e))
    seg = balance_segments(daily.select("account_id", "trans_date", "closing_balance"), e)
    days = seg.select(
        "account_id", "trans_date", "closing_balance",
        F.explode(F.sequence("trans_date", "seg_end")).alias("day"),
    )
    return days.select(
        "account_id", "day", F.col("closing_balance").alias("balance"),
        (F.col("day") == F.col("trans_date")).alias("posted"),
    )


def account_rolling_30d_daily(spark: SparkSession, base: str, start=defaults.CALENDAR_FIRST,
                              end=defaults.CALENDAR_LAST, days: int = 30) -> DataFrame:
    """Trailing ``days`` activity per account for every day from its first posting to ``end``.

    Rolling values change only on posting days and on days when a posting has
    just left the window.  They are worked out for those days, by range frames
    over an account's days, and then hold until the next such day, so the
    dense frame is neither sorted nor shuffled.
    """
    s, e = as_date(start), as_date(end)
    daily = daily_activity(typed_tables(spark, base).trans).filter(F.col("trans_date") <= F.lit(e))
    posted = F.struct("trans_date", "n_rows", "amount_sum", "closing_balance")
    left = F.struct(
        F.date_add("trans_date", days + 1).alias("trans_date"), F.lit(0).cast("long").alias("n_rows"),
        F.lit(0.0).alias("amount_sum"), F.lit(None).cast("double").alias("closing_balance"))
    changes = daily.select("account_id", F.inline(F.array(posted, left))).filter(F.col("trans_date") <= F.lit(e))
    w = Window.partitionBy("account_id").orderBy(F.unix_date("trans_date")).rangeBetween(-days, 0)
    rolling = balance_segments(changes, e).select(
        "account_id", F.greatest("trans_date", F.lit(s)).alias("first"), "seg_end",
        F.sum("n_rows").over(w).cast("long").alias("txn_count"),
        F.sum("amount_sum").over(w).alias("amount_sum"),
        F.avg("closing_balance").over(w).alias("avg_closing_balance"),
    )
    # of two changes on one day, which have equal values, the first one's segment is empty
    return rolling.filter(F.col("first") <= F.col("seg_end")).select(
        "account_id", F.explode(F.sequence("first", "seg_end")).alias("day"),
        "txn_count", "amount_sum", "avg_closing_balance")


def overdraft_episodes(spark: SparkSession, base: str, as_of=defaults.AS_OF, days: int = 90) -> DataFrame:
    """Days in the red and the longest red run per account over the last ``days`` days.

    Works on balance segments (a posting day's closing balance until the next
    posting) rather than one row per calendar day.
    """
    d = as_date(as_of)
    start = d - _dt.timedelta(days=days - 1)
    daily = daily_activity(typed_tables(spark, base).trans).filter(F.col("trans_date") <= F.lit(d)) \
        .select("account_id", "trans_date", "closing_balance")
    anchor = (
        daily.filter(F.col("trans_date") < F.lit(start))
        .groupBy("account_id").agg(F.max_by("closing_balance", "trans_date").alias("closing_balance"))
        .select("account_id", F.lit(start).alias("trans_date"), "closing_balance", F.lit(0).alias("pri"))
    )
    inwin = daily.filter(F.col("trans_date") >= F.lit(start)).withColumn("pri", F.lit(1))
    pts = anchor.unionByName(inwin).groupBy("account_id", "trans_date").agg(
        F.max_by("closing_balance", "pri").alias("closing_balance"))
    seg = balance_segments(pts, d).withColumn("len", F.datediff("seg_end", "trans_date") + 1)
    neg = F.col("closing_balance") < 0
    w = Window.partitionBy("account_id").orderBy("trans_date").rowsBetween(Window.unboundedPreceding, 0)
    seg = seg.withColumn("island", F.sum(F.when(neg, 0).otherwise(1)).over(w))
    runs = seg.filter(neg).groupBy("account_id", "island").agg(F.sum("len").alias("run"))
    longest = runs.groupBy("account_id").agg(F.max("run").alias("longest_run"))
    per = seg.groupBy("account_id").agg(
        F.sum(F.when(neg, F.col("len")).otherwise(0)).cast("long").alias("negative_days"),
        F.min("closing_balance").alias("min_balance"),
    )
    return per.join(longest, "account_id", "left").select(
        "account_id", "negative_days",
        F.coalesce(F.col("longest_run"), F.lit(0)).cast("long").alias("longest_run"), "min_balance",
    )


# ---------------------------------------------------------------- approximate

def approx_distinct_accounts_daily(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active accounts per ledger day."""
    t = typed_tables(spark, base).trans.filter(F.col("trans_date").isNotNull())
    return t.groupBy("trans_date").agg(F.approx_count_distinct("account_id", rsd).cast("long").alias("active_accounts"))


def approx_amount_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and tail percentiles of amounts per raw type text."""
    t = unique_trans(typed_tables(spark, base)).filter(F.col("amount").isNotNull())
    ps = [0.25, 0.5, 0.75, 0.95, 0.99]
    agg = t.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", ps, accuracy).alias("q"),
    )
    names = ["p25", "p50", "p75", "p95", "p99"]
    return agg.select("type", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_partners(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct (bank, account) partners per account.

    The count is exact: most accounts have few partners, so their distinct
    pairs take far less room than a sketch for each account would.
    """
    t = typed_tables(spark, base).trans.filter(F.col("account").isNotNull())
    return t.select("account_id", "bank", "account").distinct().groupBy("account_id").agg(
        F.count(F.lit(1)).alias("distinct_partners"))
