"""Code values of the banking extract, compared exactly (case and spaces matter).

A value with stray case or spaces (``'owner'``, ``'DEBIT '``) matches none of
these; the data-quality jobs count such rows as bad codes.
"""

from __future__ import annotations

from dataclasses import dataclass

# Disposition roles.
OWNER = "OWNER"
DISPONENT = "DISPONENT"
DISP_TYPES = (OWNER, DISPONENT)

# Ledger directions.
CREDIT = "CREDIT"
DEBIT = "DEBIT"
WITHDRAWAL = "WITHDRAWAL"
TRANS_TYPES = (CREDIT, DEBIT, WITHDRAWAL)

# Ledger purposes used by features.
SALARY = "SALARY"
LOAN_PAYMENT = "LOAN_PAYMENT"

# Loan statuses: A finished and repaid, B finished unpaid, C running and sound,
# D running in debt.
LOAN_STATUSES = ("A", "B", "C", "D")
ACTIVE_LOAN_STATUSES = ("A", "C")
BAD_LOAN_STATUSES = ("B", "D")

# Card products.
CARD_TYPES = ("classic", "junior", "gold")

# Standing-order purposes.
ORDER_PURPOSES = ("INSURANCE", "HOUSEHOLD", "LEASING", "LOAN_PAYMENT")


@dataclass(frozen=True)
class BankCodes:
    """The code values a feature build compares against; override per source."""

    owner: str = OWNER
    disponent: str = DISPONENT
    credit: str = CREDIT
    debit: str = DEBIT
    salary: str = SALARY
    active_loan_statuses: tuple[str, ...] = ACTIVE_LOAN_STATUSES
