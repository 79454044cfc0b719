"""Base sums and counts from which all measures are derived.

They are additive, so they can be pre-aggregated by customer, branch or day and then rolled up.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellermart.functions import rules
from tellermart.functions.derivations import yearly_interest
from tellermart.measures.calendar import CALENDAR, Period
from tellermart.sources.schemas import (
    BRANCHES,
    CARDS,
    CUSTOMERS,
    FLAGS,
    LOANS,
    PERFORMANCE,
    TRANSACTIONS,
    Table,
)

Expression = Callable[[], Column]


@dataclass(frozen=True)
class Total:
    """A conditional sum over a table's rows, which is null if no rows match.

    If ``counts_days`` is set, it counts the days with a matching row instead.
    """

    name: str
    table: Table
    value: Expression
    conditions: tuple[Expression, ...] = ()
    period: Period = Period.CURRENT
    counts_days: bool = False

    def over(self, period: Period, counts_days: bool = False) -> Total:
        """Return a copy evaluated over ``period`` instead of each group's own dates."""
        name = f"{self.name}_{period.name.lower()}{'_days' if counts_days else ''}"
        return replace(self, name=name, period=period, counts_days=counts_days)

    def contribution(self) -> Column:
        """Return the per-row value to sum, or null if the row does not meet the conditions."""
        value = self.value()
        for condition in self.conditions:
            value = F.when(condition(), value)
        return value


def _sum(name: str, table: Table, column: str, *conditions: Expression) -> Total:
    return Total(name, table, lambda: F.col(column), conditions)


def _count(name: str, table: Table, *conditions: Expression) -> Total:
    return Total(name, table, lambda: F.lit(1), conditions)


def _mean(table: Table, column: str, *conditions: Expression) -> tuple[Total, Total]:
    return (
        _sum(f"{column}_sum", table, column, *conditions),
        _count(
            f"{column}_count", table, lambda: F.col(column).isNotNull(), *conditions
        ),
    )


TRANSACTION_COUNT = _count("transactions", TRANSACTIONS)
DEPOSITS = _sum("deposits", TRANSACTIONS, "amount", rules.is_deposit)
WITHDRAWALS = _sum("withdrawals", TRANSACTIONS, "amount", rules.is_withdrawal)
COMPLETED_TRANSACTIONS = _count("completed", TRANSACTIONS, rules.is_completed)
DIGITAL_TRANSACTIONS = _count(
    "digital", TRANSACTIONS, rules.is_completed, rules.is_digital
)
MARKED_FRAUD = _count("marked_fraud", TRANSACTIONS, rules.is_marked_fraud)

LOAN_BALANCE = _sum("loan_balance", LOANS, "outstanding_balance", rules.is_active_loan)
NPL_BALANCE = _sum("npl_balance", LOANS, "outstanding_balance", rules.is_npl)
INTEREST = Total("interest", LOANS, yearly_interest, (rules.is_active_loan,))
ACTIVE_LOANS = _count("active_loans", LOANS, rules.is_active_loan)
DELINQUENT_LOANS = _count(
    "delinquent_loans", LOANS, rules.is_active_loan, rules.is_delinquent
)

FLAG_COUNT = _count("flags", FLAGS)
CONFIRMED_FLAGS = _count("confirmed", FLAGS, rules.is_confirmed)
FALSE_POSITIVES = _count("false_positives", FLAGS, rules.is_false_positive)
FRAUD_LOSS = _sum("fraud_loss", FLAGS, "loss_amount")

CUSTOMER_COUNT = _count("customers", CUSTOMERS)
ACTIVE_CUSTOMERS = _count("active_customers", CUSTOMERS, rules.is_active)
HIGH_RISK_CUSTOMERS = _count(
    "high_risk_customers", CUSTOMERS, rules.is_active, rules.is_high_risk
)
CREDIT_SCORE = _mean(CUSTOMERS, "credit_score")
PRODUCTS = _mean(CUSTOMERS, "num_products")

ACTIVE_CARDS = _count("active_cards", CARDS, rules.is_active)
HIGH_UTIL_CARDS = _count(
    "high_util_cards", CARDS, rules.is_active, rules.is_high_utilization
)
CREDIT_LIMIT = _mean(CARDS, "credit_limit", rules.is_active)
CARD_BALANCE = _mean(CARDS, "current_balance", rules.is_active)

BRANCH_COUNT = _count("branches", BRANCHES)
EXPENSES = _sum("expenses", PERFORMANCE, "operating_expenses")
BRANCH_DEPOSITS = _sum("branch_deposits", PERFORMANCE, "actual_deposits")
DEPOSIT_TARGET = _sum("target", PERFORMANCE, "deposit_target")
EMPLOYEE_MONTHS = _sum("employee_months", PERFORMANCE, "num_employees")
NEW_ACCOUNTS = _sum("new_accounts", PERFORMANCE, "new_accounts_opened")
ORIGINATIONS = _sum("originations", PERFORMANCE, "loan_originations")
CSAT = _mean(PERFORMANCE, "csat_score")
SLA = _mean(PERFORMANCE, "sla_adherence_rate")

DAY_COUNT = _count("days", CALENDAR)

# Totals over columns whose missing values are imputed from other records.
IMPUTED_TOTALS = frozenset({INTEREST, *CREDIT_SCORE})
