"""Hand-computed feature cases over small hand-built landing tables."""

import datetime as dt

import pytest

from builders import landing
from ledgerlens.plans.features import account_features, customer_features, loan_features
from ledgerlens.sources.typed import typed_tables

AS_OF = dt.date(2024, 2, 10)


def _t(tid, acc, date, typ, amount, balance, k=None):
    return {"trans_id": tid, "account_id": acc, "date": date, "type": typ, "amount": amount,
            "balance": balance, "k_symbol": k}


@pytest.fixture(scope="module")
def bank(spark):
    return typed_tables(spark, landing(
        spark,
        client=[{"client_id": 1, "birth_number": "230210", "district_id": 1},
                {"client_id": 2, "birth_number": "800101", "district_id": 1},
                {"client_id": 3, "birth_number": None, "district_id": 1}],
        account=[{"account_id": 10, "district_id": 1, "date": 240101},
                 {"account_id": 11, "district_id": 1, "date": 240105},
                 {"account_id": 12, "district_id": 1, "date": 240301}],
        disp=[{"disp_id": 1, "client_id": 1, "account_id": 10, "type": "OWNER"},
              {"disp_id": 2, "client_id": 1, "account_id": 10, "type": "DISPONENT"},
              {"disp_id": 3, "client_id": 1, "account_id": 11, "type": "OWNER"},
              {"disp_id": 4, "client_id": 2, "account_id": 10, "type": "owner"},
              {"disp_id": 5, "client_id": 2, "account_id": 12, "type": "OWNER"}],
        card=[{"card_id": 7, "disp_id": 1, "type": "gold", "issued": "240201 00:00:00"},
              {"card_id": 8, "disp_id": 5, "type": "classic", "issued": "240301 00:00:00"}],
        loan=[{"loan_id": 1, "account_id": 10, "date": 230101, "amount": 10, "duration": 12, "payments": 1.0, "status": "A"},
              {"loan_id": 2, "account_id": 11, "date": 230101, "amount": 20, "duration": 12, "payments": 1.0, "status": "B"},
              {"loan_id": 3, "account_id": 12, "date": 240301, "amount": 30, "duration": 0, "payments": 1.0, "status": "C"}],
        standing_order=[{"order_id": 1, "account_id": 10, "bank_to": "AB", "account_to": "1", "amount": 50.0},
                        {"order_id": 1, "account_id": 10, "bank_to": "AB", "account_to": "1", "amount": 50.0}],
        trans=[_t(9, 10, 240201, "CREDIT", 100.0, 100.0, "SALARY"), _t(10, 10, 240201, "DEBIT", 30.0, 200.0),
               _t(11, 10, 240202, "OTHER", 5.0, 600.0), _t(12, 11, 240203, "CREDIT", None, -50.0),
               _t(13, 10, 240110, "CREDIT", 1000.0, 9.0), _t(14, 10, 240211, "CREDIT", 1000.0, 9.0),
               _t(15, 10, 241315, "CREDIT", 1000.0, 9.0)],
    ))


def test_account_features_window_and_means(bank):
    rows = {r["account_id"]: r for r in account_features(bank, [AS_OF]).collect()}
    a = rows[10]
    # 01-10 and 02-11 fall outside [01-11, 02-10]; an unparsed date never counts.
    assert a["account_txn_count_30d"] == 3
    assert a["account_txn_amount_sum_30d"] == pytest.approx(135.0)
    # closing balances: 02-01 -> 200 (largest id), 02-02 -> 600
    assert a["account_avg_balance_30d"] == pytest.approx(400.0)
    assert a["account_standing_order_amount_sum"] == pytest.approx(100.0)
    assert rows[12]["account_tenure_days"] == -20 and rows[12]["account_txn_count_30d"] == 0


def test_customer_features_cases(bank):
    rows = {r["client_id"]: r for r in customer_features(bank, [AS_OF]).collect()}
    c1 = rows[1]
    assert c1["customer_age_years"] == 0
    assert (c1["customer_num_accounts"], c1["customer_num_owner_accounts"], c1["customer_num_disponent_accounts"]) == (2, 2, 1)
    assert c1["customer_has_card_flag"] == 1 and c1["customer_num_cards"] == 1 and c1["customer_card_recency_days"] == 9
    # account 10 closes days at 200 and 600, account 11 at -50: pooled mean over account-days
    assert c1["customer_avg_account_balance_30d"] == pytest.approx(750.0 / 3)
    assert c1["customer_max_account_balance_30d"] == pytest.approx(600.0)
    assert c1["customer_total_txn_count_30d"] == 4
    assert c1["customer_total_txn_amount_30d"] == pytest.approx(135.0)
    assert c1["customer_avg_txn_amount_30d"] == pytest.approx(45.0)
    assert c1["customer_net_cashflow_30d"] == pytest.approx(70.0)
    assert c1["customer_salary_inflow_30d"] == pytest.approx(100.0)
    assert c1["customer_loan_count_active"] == 1 and c1["customer_total_loan_amount_active"] == pytest.approx(10.0)
    c2 = rows[2]
    # 'owner' is neither role; account 10 is still linked and shared in full.
    assert (c2["customer_num_accounts"], c2["customer_num_owner_accounts"]) == (2, 1)
    assert c2["customer_total_txn_amount_30d"] == pytest.approx(135.0)
    c3 = rows[3]
    assert c3["customer_tenure_days"] is None and c3["customer_card_recency_days"] is None
    assert c3["customer_num_accounts"] == 0 and c3["customer_standing_order_amount_monthly"] == 0.0


def test_point_in_time_excludes_future(bank):
    rows = {r["client_id"]: r for r in customer_features(bank, [AS_OF], exclude_future=True).collect()}
    c2 = rows[2]
    assert c2["customer_num_accounts"] == 1 and c2["customer_num_cards"] == 0
    assert c2["customer_loan_count_active"] == 1 and c2["customer_total_loan_amount_active"] == pytest.approx(10.0)


def test_many_dates_equal_single_dates(bank):
    dates = [dt.date(2024, 1, 31), AS_OF, dt.date(2024, 2, 29)]
    for build in (customer_features, account_features, loan_features):
        many = sorted(build(bank, dates).collect())
        single = sorted(r for d in dates for r in build(bank, [d]).collect())
        assert many == single


def test_loan_ratio_cases(bank):
    rows = {r["loan_id"]: r for r in loan_features(bank, [AS_OF]).collect()}
    assert rows[1]["loan_paid_installment_ratio"] == pytest.approx(1.0)
    assert rows[3]["loan_paid_installment_ratio"] == 0.0 and rows[3]["loan_age_days"] == -20
