"""Client-level reports: demographics, holder links, card holdings, salary
regularity, monthly cash flow, window roll-ups and households.

Account facts are always reduced per account (or account-month) before they
cross the client/account bridge.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import CARD_TYPES, CREDIT, DEBIT, SALARY
from ledgerlens.functions.dates import as_date, month_key
from ledgerlens.functions.people import age_years, birth_date, birth_sex
from ledgerlens.operators.bridge import holder_bridge
from ledgerlens.operators.graph import connected_components
from ledgerlens.plans import defaults
from ledgerlens.plans.ledger import unique_trans
from ledgerlens.sources.typed import typed_tables


def client_demographics(spark: SparkSession, base: str, as_of=defaults.AS_OF) -> DataFrame:
    """Birth date and sex decoded from the birth number, and age as of a date."""
    d = as_date(as_of)
    c = typed_tables(spark, base).client
    born = birth_date("birth_number")
    return c.select(
        "client_id", born.alias("birth_date"), birth_sex("birth_number").alias("sex"),
        age_years(born, F.lit(d)).alias("age_years"),
    )


def account_holder_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Distinct client-account links with role flags and the number of disp rows."""
    return holder_bridge(typed_tables(spark, base).disp)


def card_holdings_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Per client in ``disp``: distinct cards by type held through their dispositions."""
    tt = typed_tables(spark, base)
    held = tt.disp.select("disp_id", "client_id").join(tt.card.select("card_id", "disp_id", "type"), "disp_id") \
        .dropDuplicates(["client_id", "card_id"])
    piv = held.groupBy("client_id").pivot("type", list(CARD_TYPES)).agg(F.count(F.lit(1)))
    total = held.groupBy("client_id").agg(F.count(F.lit(1)).alias("total"))
    clients = tt.disp.select("client_id").distinct()
    out = clients.join(piv, "client_id", "left").join(total, "client_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("client_id", *[F.coalesce(F.col(t), zero).cast("long").alias(t) for t in CARD_TYPES],
                      F.coalesce("total", zero).cast("long").alias("total"))


def salary_regularity(spark: SparkSession, base: str, first_month: str = "2024-12",
                      last_month: str = "2025-11") -> DataFrame:
    """Months with a salary credit over the period, total and mean monthly salary per client."""
    lo = _dt.date.fromisoformat(first_month + "-01")
    hi_first = _dt.date.fromisoformat(last_month + "-01")
    hi = (hi_first.replace(day=28) + _dt.timedelta(days=4)).replace(day=1) - _dt.timedelta(days=1)
    tt = typed_tables(spark, base)
    sal = tt.trans_between(lo, hi).filter((F.col("k_symbol") == SALARY) & (F.col("type") == CREDIT)) \
        .dropDuplicates(["trans_id"])
    per_acc = sal.groupBy("account_id", month_key("trans_date").alias("month")).agg(F.sum("amount").alias("amount"))
    links = holder_bridge(tt.disp).select("client_id", "account_id")
    per_client_month = per_acc.join(links, "account_id").groupBy("client_id", "month").agg(
        F.sum("amount").alias("amount"))
    agg = per_client_month.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("salary_months"), F.sum("amount").alias("salary_total"))
    return agg.select("client_id", "salary_months", "salary_total",
                      (F.col("salary_total") / F.col("salary_months")).alias("mean_monthly_salary"))


def client_cashflow_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly credit, debit, other and net flow per client over all linked accounts."""
    tt = typed_tables(spark, base)
    t = unique_trans(tt).filter(F.col("trans_date").isNotNull())
    typ = F.col("type")
    per_acc = t.groupBy("account_id", month_key("trans_date").alias("month")).agg(
        F.coalesce(F.sum(F.when(typ == CREDIT, F.col("amount"))), F.lit(0.0)).alias("credit"),
        F.coalesce(F.sum(F.when(typ == DEBIT, F.col("amount"))), F.lit(0.0)).alias("debit"),
        F.coalesce(F.sum(F.when(~typ.isin(CREDIT, DEBIT), F.col("amount"))), F.lit(0.0)).alias("other"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    links = holder_bridge(tt.disp).select("client_id", "account_id")
    agg = per_acc.join(links, "account_id").groupBy("client_id", "month").agg(
        F.sum("credit").alias("credit"), F.sum("debit").alias("debit"), F.sum("other").alias("other"),
        F.sum("n_rows").alias("n_rows"))
    return agg.select("client_id", "month", "credit", "debit", "other",
                      (F.col("credit") - F.col("debit")).alias("net"), F.col("n_rows").cast("long"))


def client_account_rollup(spark: SparkSession, base: str, as_of=defaults.AS_OF, days: int = 30) -> DataFrame:
    """Each account's trailing-window totals given in full to every linked client."""
    d = as_date(as_of)
    tt = typed_tables(spark, base)
    w = tt.trans_between(d - _dt.timedelta(days=days), d)
    typ = F.col("type")
    per_acc = w.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum"),
        F.coalesce(F.sum(F.when(typ == CREDIT, F.col("amount"))), F.lit(0.0)).alias("credit_amount"),
        F.coalesce(F.sum(F.when(typ == DEBIT, F.col("amount"))), F.lit(0.0)).alias("debit_amount"),
    )
    links = holder_bridge(tt.disp).select("client_id", "account_id")
    return links.join(per_acc, "account_id", "inner").select(
        "client_id", "account_id", "n_rows", "amount_sum", "credit_amount", "debit_amount")


def household_components(spark: SparkSession, base: str) -> DataFrame:
    """Households: connected components of clients linked through shared accounts.

    ``household_id`` is the smallest client id of the component.
    """
    tt = typed_tables(spark, base)
    edges = tt.disp.filter(F.col("client_id").isNotNull() & F.col("account_id").isNotNull()) \
        .select("client_id", "account_id").distinct()
    labels = connected_components(spark, edges, "client_id", "account_id")
    members = edges.join(labels, "client_id")
    sizes = members.groupBy("component").agg(
        F.count_distinct("client_id").alias("household_size"),
        F.count_distinct("account_id").alias("n_accounts"),
    )
    return labels.join(sizes, "component").select(
        "client_id", F.col("component").alias("household_id"), "household_size", "n_accounts")
