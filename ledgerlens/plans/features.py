"""Client, account and loan feature snapshots as of one or many dates.

Every builder takes a list of as-of dates and returns one row per
(entity, feature_date).  A single snapshot is the one-date case; a month-end
backfill is the many-date case and still reads the ledger once: each
account-day row is copied only into the trailing windows that contain it.

Output order is the key, ``feature_date``, then the features.  Counts are
BIGINT and money is DOUBLE; narrowing to declared feature-store types happens
only when a feature view is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.codes import BankCodes
from ledgerlens.functions.dates import as_date, days_between
from ledgerlens.functions.loans import paid_installment_ratio
from ledgerlens.functions.people import age_years, birth_date
from ledgerlens.operators.bridge import holder_bridge
from ledgerlens.operators.windows import as_of_span, assign_as_of, with_as_of
from ledgerlens.plans.ledger import daily_activity
from ledgerlens.sources.typed import TypedTables

WINDOW_DAYS = 30

CUSTOMER_FEATURES = (
    "customer_age_years", "customer_tenure_days", "customer_num_accounts",
    "customer_num_owner_accounts", "customer_num_disponent_accounts", "customer_has_card_flag",
    "customer_num_cards", "customer_card_recency_days", "customer_avg_account_balance_30d",
    "customer_max_account_balance_30d", "customer_total_txn_count_30d",
    "customer_total_txn_amount_30d", "customer_avg_txn_amount_30d",
    "customer_credit_txn_amount_30d", "customer_debit_txn_amount_30d",
    "customer_net_cashflow_30d", "customer_salary_inflow_30d", "customer_loan_count_active",
    "customer_total_loan_amount_active", "customer_standing_order_amount_monthly",
)
ACCOUNT_FEATURES = (
    "account_tenure_days", "account_txn_count_30d", "account_txn_amount_sum_30d",
    "account_avg_balance_30d", "account_standing_order_amount_sum",
)
LOAN_FEATURES = (
    "loan_age_days", "loan_amount", "loan_duration_months", "loan_monthly_payment_amount",
    "loan_paid_installment_ratio",
)
# Features whose "nothing found" value is 0 rather than NULL.
CUSTOMER_ZERO_DEFAULTS = tuple(
    f for f in CUSTOMER_FEATURES
    if f not in ("customer_age_years", "customer_tenure_days", "customer_card_recency_days")
)
ACCOUNT_ZERO_DEFAULTS = ACCOUNT_FEATURES[1:]


def _dates(as_of_dates) -> list:
    if not isinstance(as_of_dates, (list, tuple, set)):
        as_of_dates = [as_of_dates]
    return sorted({as_date(d) for d in as_of_dates})


def window_activity(tables: TypedTables, as_of_dates: Sequence, days: int = WINDOW_DAYS,
                    codes: BankCodes = BankCodes()) -> DataFrame:
    """Per (account_id, feature_date): trailing-window sums of the account-day summary.

    Columns: ``txn_count``, ``n_amounts``, ``amount_sum``, ``credit_amount``,
    ``debit_amount``, ``salary_amount``, ``balance_sum``, ``balance_days``,
    ``balance_max``.  Only accounts with window rows appear.
    """
    ds = _dates(as_of_dates)
    lo, hi = as_of_span(ds, days)
    daily = daily_activity(tables.trans_between(lo, hi), codes.credit, codes.debit, codes.salary)
    tagged = assign_as_of(daily, "trans_date", ds, days)
    return tagged.groupBy("account_id", "feature_date").agg(
        F.sum("n_rows").alias("txn_count"),
        F.sum("n_amounts").alias("n_amounts"),
        F.sum("amount_sum").alias("amount_sum"),
        F.sum("credit_amount").alias("credit_amount"),
        F.sum("debit_amount").alias("debit_amount"),
        F.sum("salary_amount").alias("salary_amount"),
        F.sum("closing_balance").alias("balance_sum"),
        F.count("closing_balance").alias("balance_days"),
        F.max("closing_balance").alias("balance_max"),
    )


def standing_order_totals(tables: TypedTables) -> DataFrame:
    """Per account: sum of non-null standing-order amounts, repeated rows counted."""
    return tables.standing_order.groupBy("account_id").agg(F.sum("amount").alias("order_amount"))


def _stack(parts: Sequence[DataFrame], key: str) -> DataFrame:
    """Union frames that each fill some columns, dealt out by ``key`` and date; missing columns become NULL.

    Hardly any frame repeats a key and date.  Reducing them before the shuffle
    would only hold a whole file's rows, once for each date, in one task's memory.
    """
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.repartition(key, "feature_date")


def account_features(tables: TypedTables, as_of_dates, days: int = WINDOW_DAYS,
                     activity: DataFrame | None = None) -> DataFrame:
    """One row per account row and as-of date.

    ``account_tenure_days`` (days since opening, NULL if unparsed),
    ``account_txn_count_30d`` (window rows, repeats counted),
    ``account_txn_amount_sum_30d``, ``account_avg_balance_30d`` (mean over
    window days with postings of the closing balance) and
    ``account_standing_order_amount_sum``.  No activity gives 0.

    The account rows, window activity and standing orders are stacked and
    reduced in one aggregation per (account, date); no join is needed.
    Account ids are unique, so each account row gives one output row.
    """
    ds = _dates(as_of_dates)
    act = activity if activity is not None else window_activity(tables, ds, days)
    orders = with_as_of(standing_order_totals(tables), ds)
    spine = with_as_of(tables.account.select("account_id", "opened_date"), ds)
    out = _stack([
        spine.select("account_id", "feature_date", "opened_date", F.lit(True).alias("_row")),
        act.select("account_id", "feature_date", "txn_count", "amount_sum", "balance_sum", "balance_days"),
        orders.select("account_id", "feature_date", "order_amount"),
    ], "account_id").groupBy("account_id", "feature_date").agg(
        F.max("_row").alias("_row"), F.max("opened_date").alias("opened_date"),
        F.sum("txn_count").alias("txn_count"), F.sum("amount_sum").alias("amount_sum"),
        F.sum("balance_sum").alias("balance_sum"), F.sum("balance_days").alias("balance_days"),
        F.sum("order_amount").alias("order_amount"),
    ).filter(F.col("_row"))
    return out.select(
        "account_id", "feature_date",
        days_between("feature_date", "opened_date").alias("account_tenure_days"),
        F.coalesce("txn_count", F.lit(0)).cast("long").alias("account_txn_count_30d"),
        F.coalesce("amount_sum", F.lit(0.0)).alias("account_txn_amount_sum_30d"),
        F.coalesce(F.try_divide("balance_sum", "balance_days"), F.lit(0.0)).alias("account_avg_balance_30d"),
        F.coalesce("order_amount", F.lit(0.0)).alias("account_standing_order_amount_sum"),
    )


def loan_features(tables: TypedTables, as_of_dates) -> DataFrame:
    """One row per loan row (any status) and as-of date; a pure projection, no shuffle."""
    ds = _dates(as_of_dates)
    loans = with_as_of(tables.loan, ds)
    age = days_between("feature_date", "start_date")
    return loans.select(
        "loan_id", "feature_date",
        age.alias("loan_age_days"),
        F.col("amount").alias("loan_amount"),
        F.col("duration").cast("double").alias("loan_duration_months"),
        F.col("payments").alias("loan_monthly_payment_amount"),
        paid_installment_ratio(age, "duration").alias("loan_paid_installment_ratio"),
    )


def customer_features(tables: TypedTables, as_of_dates, days: int = WINDOW_DAYS,
                      codes: BankCodes = BankCodes(), exclude_future: bool = False,
                      activity: DataFrame | None = None) -> DataFrame:
    """One row per client row and as-of date with the 20 client features.

    Links are the distinct (client, account) pairs of ``disp``.  Account
    facts (window activity, active loans, standing orders) are stacked and
    reduced to one row per (account, date), crossed over the links once, and
    stacked again with the client rows, link roles and card holdings for a
    single aggregation per (client, date).  Client ids are unique, so each
    client row gives one output row.
    A shared account counts in full for each holder.

    With ``exclude_future`` nothing dated after the as-of date counts:
    accounts opened later (or with an unknown opening) leave the client's
    links, and later or undated cards and loans are ignored.  Other cards
    count through the client's dispositions, whenever the account opened.
    """
    ds = _dates(as_of_dates)
    fd = F.col("feature_date")
    account = tables.account.select("account_id", "opened_date")

    links = with_as_of(holder_bridge(tables.disp, codes).join(account, "account_id", "left"), ds)
    if exclude_future:
        links = links.filter(F.col("opened_date") <= fd)

    act = activity if activity is not None else window_activity(tables, ds, days, codes)
    loans = with_as_of(tables.loan.filter(F.col("status").isin(*codes.active_loan_statuses)), ds)
    if exclude_future:
        loans = loans.filter(F.col("start_date") <= fd)
    # loan_id is unique, so per-account loan counts add up to distinct loans per client.
    account_facts = _stack([
        act.select("account_id", "feature_date", "balance_sum", "balance_days", "balance_max", "txn_count",
                   "n_amounts", "amount_sum", "credit_amount", "debit_amount", "salary_amount"),
        loans.select("account_id", "feature_date", F.lit(1).cast("long").alias("n_loans"),
                     F.col("amount").alias("loan_amount")),
        with_as_of(standing_order_totals(tables), ds).select("account_id", "feature_date", "order_amount"),
    ], "account_id").groupBy("account_id", "feature_date").agg(
        *[F.sum(c).alias(c) for c in ("balance_sum", "balance_days", "txn_count", "n_amounts", "amount_sum",
                                       "credit_amount", "debit_amount", "salary_amount", "n_loans",
                                       "loan_amount", "order_amount")],
        F.max("balance_max").alias("balance_max"))
    attributed = account_facts.join(links.select("client_id", "account_id", "feature_date"),
                                    ["account_id", "feature_date"], "inner").drop("account_id")

    # Cards reach clients through their own dispositions; card_id and disp_id are unique.
    cards = with_as_of(tables.disp.select("disp_id", "client_id").join(
        tables.card.select("card_id", "disp_id", "issued"), "disp_id", "inner"), ds)
    if exclude_future:
        cards = cards.filter(F.to_date("issued") <= fd)

    born = birth_date("birth_number", month_offset=None, trim=False)
    spine = with_as_of(tables.client.select("client_id", born.alias("born")), ds)
    stacked = _stack([
        spine.select("client_id", "feature_date", "born", F.lit(True).alias("_row")),
        links.select("client_id", "feature_date", F.lit(1).cast("long").alias("n_links"),
                     F.col("is_owner").cast("long").alias("n_owner"),
                     F.col("is_disponent").cast("long").alias("n_disponent"), "opened_date"),
        cards.select("client_id", "feature_date", "card_id", "issued"),
        attributed,
    ], "client_id")
    out = stacked.groupBy("client_id", "feature_date").agg(
        F.max("_row").alias("_row"), F.max("born").alias("born"),
        F.sum("n_links").alias("n_links"), F.sum("n_owner").alias("n_owner"),
        F.sum("n_disponent").alias("n_disponent"), F.min("opened_date").alias("first_opened"),
        F.count("card_id").alias("n_cards"), F.max("issued").alias("last_issued"),
        *[F.sum(c).alias(c) for c in ("balance_sum", "balance_days", "txn_count", "n_amounts", "amount_sum",
                                       "credit_amount", "debit_amount", "salary_amount", "n_loans",
                                       "loan_amount", "order_amount")],
        F.max("balance_max").alias("balance_max")).filter(F.col("_row"))

    zero_l, zero_d = F.lit(0).cast("long"), F.lit(0.0)
    n_cards = F.coalesce("n_cards", zero_l)
    credit = F.coalesce("credit_amount", zero_d)
    debit = F.coalesce("debit_amount", zero_d)
    return out.select(
        "client_id", "feature_date",
        age_years("born", fd).alias("customer_age_years"),
        days_between(fd, "first_opened").alias("customer_tenure_days"),
        F.coalesce("n_links", zero_l).alias("customer_num_accounts"),
        F.coalesce("n_owner", zero_l).alias("customer_num_owner_accounts"),
        F.coalesce("n_disponent", zero_l).alias("customer_num_disponent_accounts"),
        F.when(n_cards > 0, 1).otherwise(0).cast("long").alias("customer_has_card_flag"),
        n_cards.alias("customer_num_cards"),
        days_between(fd, F.to_date("last_issued")).alias("customer_card_recency_days"),
        F.coalesce(F.try_divide("balance_sum", "balance_days"), zero_d).alias("customer_avg_account_balance_30d"),
        F.coalesce("balance_max", zero_d).alias("customer_max_account_balance_30d"),
        F.coalesce("txn_count", zero_l).cast("long").alias("customer_total_txn_count_30d"),
        F.coalesce("amount_sum", zero_d).alias("customer_total_txn_amount_30d"),
        F.coalesce(F.try_divide("amount_sum", "n_amounts"), zero_d).alias("customer_avg_txn_amount_30d"),
        credit.alias("customer_credit_txn_amount_30d"),
        debit.alias("customer_debit_txn_amount_30d"),
        (credit - debit).alias("customer_net_cashflow_30d"),
        F.coalesce("salary_amount", zero_d).alias("customer_salary_inflow_30d"),
        F.coalesce("n_loans", zero_l).cast("long").alias("customer_loan_count_active"),
        F.coalesce("loan_amount", zero_d).alias("customer_total_loan_amount_active"),
        F.coalesce("order_amount", zero_d).alias("customer_standing_order_amount_monthly"),
    )
