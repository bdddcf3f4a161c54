"""Plan shape: no Python evaluation, no Cartesian products, date ranges reach the scan."""

import contextlib
import datetime as dt
import io

import pytest

from ledgerlens.plans.features import account_features, customer_features
from ledgerlens.plans.landing import by_month
from ledgerlens.plans.ledger_reports import (
    account_rolling_30d_daily,
    balance_chain_check,
    cashflow_volatility,
    dormant_accounts,
    monthly_account_statement,
    top_accounts_by_turnover,
    trans_type_pivot_monthly,
)
from ledgerlens.sources.typed import typed_tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("build", [
    lambda s, b: customer_features(typed_tables(s, b), [dt.date(2025, 11, 30)]),
    lambda s, b: account_features(typed_tables(s, b), [dt.date(2025, 11, 30)]),
    balance_chain_check,
])
def test_no_python_or_cartesian(spark, sf0001, build):
    plan = _plan(build(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_window_range_is_pushed_to_the_ledger_scan(spark, sf0001):
    plan = _plan(account_features(typed_tables(spark, sf0001), [dt.date(2025, 11, 30)]))
    assert "GreaterThanOrEqual(date,251031), LessThanOrEqual(date,251130)" in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf0001):
    plan = top_accounts_by_turnover(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_end_of_day_rows_are_limited_before_the_shuffle(spark, sf0001):
    from ledgerlens.plans.ledger import latest_daily_balance

    plan = _plan(latest_daily_balance(typed_tables(spark, sf0001).trans))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("report", [
    monthly_account_statement, trans_type_pivot_monthly, cashflow_volatility, dormant_accounts])
def test_ledger_reports_do_not_sort_the_ledger_to_aggregate(spark, sf0001, report):
    plan = _plan(report(spark, sf0001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_rolling_activity_is_made_dense_after_its_windows(spark, sf0001):
    plan = account_rolling_30d_daily(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("explode(sequence(") < plan.index("Window [")


def test_ledger_is_dealt_out_by_month_before_it_is_written(spark, sf0001):
    plan = by_month(typed_tables(spark, sf0001).trans)._jdf.queryExecution().optimizedPlan().toString()
    assert "RebalancePartitions [month" in plan


@pytest.mark.parametrize("build, key", [(customer_features, "client_id"), (account_features, "account_id")])
def test_snapshots_of_many_dates_are_dealt_out_before_they_are_reduced(spark, sf0001, build, key):
    dates = [dt.date(2025, 10, 31), dt.date(2025, 11, 30)]
    plan = build(typed_tables(spark, sf0001), dates)._jdf.queryExecution().optimizedPlan().toString()
    assert f"RepartitionByExpression [{key}" in plan
