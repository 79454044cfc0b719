"""Named measure definitions, each a formula over additive totals.

Sums and counts default to 0 on empty input, as do rates with no denominator. Averages with no
values are null, as are sums over a comparison period with no rows. Measures with a ``_text``
suffix are formatted percentage strings.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellermart.functions import ratings
from tellermart.functions.aggregates import MONEY_TYPE
from tellermart.functions.derivations import estimated_revenue
from tellermart.functions.ratio import Ratio
from tellermart.measures import totals as t
from tellermart.measures.calendar import Period
from tellermart.measures.totals import Total


@dataclass(frozen=True)
class Measure:
    """A measure defined by a formula that takes one column per total."""

    totals: tuple[Total, ...]
    formula: Callable[..., Column]

    def column(self) -> Column:
        """Return the measure's column expression for a DataFrame containing its totals."""
        return self.formula(*(F.col(total.name) for total in self.totals))


@dataclass(frozen=True)
class Quotient:
    """An exact ratio of totals that can be formatted as a number, percentage or rating."""

    totals: tuple[Total, ...]
    formula: Callable[..., Ratio] = Ratio

    def shown(self, formatter: Callable[[Ratio], Column]) -> Measure:
        """Return a measure that applies ``formatter`` to the ratio."""
        return Measure(self.totals, lambda *columns: formatter(self.formula(*columns)))

    def number(self) -> Measure:
        """Return a measure that evaluates the ratio as a double."""
        return self.shown(Ratio.value)

    def text(self, decimals: int, signed: bool = False) -> Measure:
        """Return a measure that formats the ratio as a percentage string."""
        return self.shown(lambda ratio: ratio.percent_text(decimals, signed))


def _or_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0))


def _count(total: Total) -> Measure:
    return Measure((total,), _or_zero)


def _amount(total: Total, data_type: str = MONEY_TYPE) -> Measure:
    return Measure((total,), lambda amount: _or_zero(amount).cast(data_type))


def _period_amount(total: Total, period: Period) -> Measure:
    return Measure((total.over(period),), lambda amount: amount.cast(MONEY_TYPE))


def _rate(*totals: Total, formula: Callable[..., Ratio] = Ratio) -> Quotient:
    return Quotient(totals, lambda *columns: formula(*columns).or_zero())


def _revenue_per(divisor: Total) -> Quotient:
    return _rate(
        t.BRANCH_DEPOSITS,
        divisor,
        formula=lambda deposits, units: Ratio(estimated_revenue(deposits), units),
    )


def _deposit_growth(period: Period) -> Quotient:
    return _rate(
        t.DEPOSITS,
        t.DEPOSITS.over(period),
        formula=lambda current, prior: Ratio(_or_zero(current) - prior, prior),
    )


LOAN_TO_DEPOSIT = _rate(t.LOAN_BALANCE, t.DEPOSITS)
NET_INTEREST_MARGIN = _rate(
    t.INTEREST,
    t.LOAN_BALANCE,
    t.DEPOSITS,
    formula=lambda interest, loans, deposits: Ratio(
        interest, _or_zero(loans) + _or_zero(deposits)
    ),
)
COST_TO_INCOME = _rate(
    t.EXPENSES,
    t.BRANCH_DEPOSITS,
    formula=lambda expenses, deposits: Ratio(expenses, estimated_revenue(deposits)),
)
NPL_RATIO = _rate(t.NPL_BALANCE, t.LOAN_BALANCE)
DELINQUENCY = _rate(t.DELINQUENT_LOANS, t.ACTIVE_LOANS)
DETECTION_PRECISION = _rate(t.CONFIRMED_FLAGS, t.FLAG_COUNT)
FRAUD_RATE = _rate(t.MARKED_FRAUD, t.COMPLETED_TRANSACTIONS)
HIGH_RISK_SHARE = _rate(t.HIGH_RISK_CUSTOMERS, t.ACTIVE_CUSTOMERS)
ATTAINMENT = _rate(t.BRANCH_DEPOSITS, t.DEPOSIT_TARGET)
DIGITAL_ADOPTION = _rate(t.DIGITAL_TRANSACTIONS, t.COMPLETED_TRANSACTIONS)
CSAT = Quotient(t.CSAT)
SLA = Quotient(t.SLA)
MONTHLY_GROWTH = _deposit_growth(Period.PRIOR_MONTH)
DAILY_DEPOSITS = Quotient(
    (
        t.DEPOSITS.over(Period.TRAILING_QUARTER),
        t.DEPOSITS.over(Period.TRAILING_QUARTER, counts_days=True),
    )
)

MEASURES = {
    # Finance
    "total_deposits": _amount(t.DEPOSITS),
    "total_withdrawals": _amount(t.WITHDRAWALS),
    "net_cash_flow": Measure(
        (t.DEPOSITS, t.WITHDRAWALS),
        lambda inflow, outflow: (_or_zero(inflow) - _or_zero(outflow)).cast(MONEY_TYPE),
    ),
    "loan_balance": _amount(t.LOAN_BALANCE),
    "loan_to_deposit": LOAN_TO_DEPOSIT.number(),
    "loan_to_deposit_text": LOAN_TO_DEPOSIT.text(1),
    "interest_income": _amount(t.INTEREST, "decimal(38,6)"),
    "est_nim": NET_INTEREST_MARGIN.number(),
    "est_nim_text": NET_INTEREST_MARGIN.text(2),
    "total_opex": _amount(t.EXPENSES),
    "est_revenue": Measure(
        (t.BRANCH_DEPOSITS,), lambda deposits: estimated_revenue(_or_zero(deposits))
    ),
    "cost_to_income": COST_TO_INCOME.number(),
    "cost_to_income_text": COST_TO_INCOME.text(1),
    "revenue_per_branch": _revenue_per(t.BRANCH_COUNT).number(),
    "revenue_per_employee": _revenue_per(t.EMPLOYEE_MONTHS).number(),
    # Risk
    "npl_balance": _amount(t.NPL_BALANCE),
    "npl_ratio": NPL_RATIO.number(),
    "npl_ratio_text": NPL_RATIO.text(2),
    "npl_status": NPL_RATIO.shown(ratings.npl_status),
    "npl_color": NPL_RATIO.shown(ratings.npl_color),
    "delinquent_loans": _count(t.DELINQUENT_LOANS),
    "active_loans": _count(t.ACTIVE_LOANS),
    "delinquency_rate": DELINQUENCY.number(),
    "delinquency_rate_text": DELINQUENCY.text(2),
    "total_flags": _count(t.FLAG_COUNT),
    "confirmed_cases": _count(t.CONFIRMED_FLAGS),
    "total_fraud_loss": _amount(t.FRAUD_LOSS),
    "detection_precision": DETECTION_PRECISION.number(),
    "detection_precision_text": DETECTION_PRECISION.text(1),
    "false_positive_rate": _rate(t.FALSE_POSITIVES, t.FLAG_COUNT).number(),
    "fraud_txn_rate": FRAUD_RATE.number(),
    "high_risk_customers": _count(t.HIGH_RISK_CUSTOMERS),
    "active_customers": _count(t.ACTIVE_CUSTOMERS),
    "high_risk_share": HIGH_RISK_SHARE.number(),
    # Operations
    "total_branches": _count(t.BRANCH_COUNT),
    "total_actual_deposits": _amount(t.BRANCH_DEPOSITS),
    "total_deposit_target": _amount(t.DEPOSIT_TARGET),
    "attainment": ATTAINMENT.number(),
    "attainment_text": ATTAINMENT.text(1),
    "attainment_color": ATTAINMENT.shown(ratings.attainment_color),
    "total_new_accounts": _count(t.NEW_ACCOUNTS),
    "total_loan_originations": _count(t.ORIGINATIONS),
    "avg_csat": CSAT.number(),
    "csat_status": CSAT.shown(ratings.csat_status),
    "csat_color": CSAT.shown(ratings.csat_color),
    "avg_sla": SLA.number(),
    "avg_sla_text": SLA.text(1),
    "total_txns": _count(t.TRANSACTION_COUNT),
    "digital_txns": _count(t.DIGITAL_TRANSACTIONS),
    "completed_txns": _count(t.COMPLETED_TRANSACTIONS),
    "digital_adoption_rate": DIGITAL_ADOPTION.number(),
    "digital_adoption_text": DIGITAL_ADOPTION.text(1),
    # Customers and cards
    "total_customers": _count(t.CUSTOMER_COUNT),
    "avg_credit_score": Quotient(t.CREDIT_SCORE).number(),
    "avg_products": Quotient(t.PRODUCTS).number(),
    "high_util_cards": _count(t.HIGH_UTIL_CARDS),
    "active_cards": _count(t.ACTIVE_CARDS),
    "high_util_rate": _rate(t.HIGH_UTIL_CARDS, t.ACTIVE_CARDS).number(),
    "avg_credit_limit": Quotient(t.CREDIT_LIMIT).number(),
    "avg_card_balance": Quotient(t.CARD_BALANCE).number(),
    # Time intelligence
    "mom_growth": MONTHLY_GROWTH.number(),
    "mom_growth_text": MONTHLY_GROWTH.text(1, signed=True),
    "ytd_deposits": _period_amount(t.DEPOSITS, Period.YEAR_TO_DATE),
    "py_deposits": _period_amount(t.DEPOSITS, Period.PRIOR_YEAR),
    "yoy_growth": _deposit_growth(Period.PRIOR_YEAR).number(),
    "rolling_3m_avg": DAILY_DEPOSITS.number(),
    "ytd_fraud_loss": _period_amount(t.FRAUD_LOSS, Period.YEAR_TO_DATE),
}
