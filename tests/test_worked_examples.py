"""Run each report on a small synthetic dataset and compare with hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from typing import NamedTuple

import pytest

from tellermart.catalog import discover_all_queries
from tellermart.sources.schemas import (
    BRANCHES,
    CARDS,
    CUSTOMER_UPDATES,
    CUSTOMERS,
    FLAGS,
    LOAN_UPDATES,
    LOANS,
    PERFORMANCE,
    TRANSACTIONS,
)
from tests.support.rows import (
    branch,
    branch_month,
    card,
    customer,
    flag,
    loan,
    write_tables,
)
from tests.support.rows import transaction as txn

LATER_DATE = "2026-03-09"
AUTO = "Auto Loan"
THEFT = "Identity Theft"
MODEL = "ML Model"
MASS = "Mass Market"


class Example(NamedTuple):
    """A query's input tables and its expected rows after applying the `where` filter."""

    tables: dict
    rows: list[tuple]
    where: str = "true"
    options: dict | None = None


FRAUD_CASES = [
    flag("F1", flag_date="2025-03-30", loss_amount=7),
    flag("F2", flag_date="2025-03-31"),
    flag("F3", flag_date="2026-01-05", loss_amount=30),
    flag("F4", flag_date="2026-02-15"),
    flag(
        "F5",
        flag_date="2026-02-16",
        loss_amount=-10,
        investigation_status="False Positive",
    ),
    flag(
        "F6",
        transaction_id="gone",
        loss_amount=0,
        investigation_status="confirmed fraud",
    ),
]
BURST_TABLES = {
    CUSTOMERS: [
        customer("C1", account_open_date="2026-01-01"),
        customer("C2", account_open_date="2026-01-14"),
        customer("C3", account_open_date="2026-01-15"),
    ],
    TRANSACTIONS: [
        *(
            txn(f"A{n}", transaction_date="2026-03-30", status="Failed")
            for n in range(4)
        ),
        txn("day 90", transaction_date="2026-04-01"),
        txn("day 91", transaction_date="2026-04-02"),
        *(txn(f"B{n}", customer_id="C2") for n in (0, 1, 2, 3, 3)),
        txn("too late", customer_id="C2", transaction_date="2026-02-13"),
    ],
    FLAGS: [flag("F1"), flag("F2", customer_id="C2")],
}
LOAN_UPDATE_TABLES = {
    CUSTOMERS: [customer()],
    LOANS: [loan("L1"), loan("L2"), loan("L3", days_past_due=40)],
    LOAN_UPDATES: [
        loan("L1", days_past_due=95, is_npl=1, updated_at="2026-04-05 23:59"),
        loan("L3", loan_status="Paid Off", updated_at="2026-04-06"),
    ],
}
DIRTY_TABLES = {
    CUSTOMERS: [
        customer("C1", age=17, state="CA", occupation=" "),
        customer("C1", created_at=LATER_DATE, occupation=None),
        customer("C2", age=100, is_active=0, state="Texas", occupation="NULL"),
    ],
    BRANCHES: [branch()],
    TRANSACTIONS: [
        txn("T1", amount="500000.01", branch_id=None, channel="ATM "),
        txn("T1", customer_id="nobody", created_at=LATER_DATE, channel=None),
        txn("T2", customer_id="nobody", amount=500_000, currency=""),
    ],
    LOANS: [
        loan("L1", customer_id="C2", outstanding_balance=-1, loan_status="Default"),
        loan("L2", customer_id="nobody", loan_amount=0),
    ],
    CARDS: [
        card("K1", utilization_rate="1.0001"),
        card("K2"),
        card("K2", created_at=LATER_DATE),
    ],
    PERFORMANCE: [
        branch_month(1),
        branch_month(2, deposit_target=3_000, num_employees=0),
    ],
    FLAGS: [flag("F1", transaction_id="gone")],
}

EXAMPLES = {
    "kpi_ldr_monthly": Example(
        {
            LOANS: [
                loan("L1", outstanding_balance=-80),
                loan("L2", loan_status="Written Off"),
                loan("L3", origination_date="2026-01-31"),
                loan("L4", origination_date="2025-12-01"),
            ],
            TRANSACTIONS: [
                txn("T1"),
                txn("T1", amount=5, created_at=LATER_DATE),
                txn("T2", status="Pending"),
                txn("T3", transaction_date="2026-01-01", amount=0),
            ],
        },
        [
            ("2026-01", 1_000, 0, None, "Below Target — Underutilized"),
            ("2026-02", 80, 100, 80, "Within Target"),
        ],
    ),
    "kpi_revenue_by_product": Example(
        {
            LOANS: [
                loan("L1"),
                loan("L2", interest_rate="0.0801", loan_status="Paid Off"),
                loan("L3", interest_rate=None, outstanding_balance=-2_000),
                loan("L4", loan_type="Mortgage"),
                loan("L5", loan_type="Boat", interest_rate=None),
            ]
        },
        [
            (AUTO, 2, 4_000, 3_000, 0.05755, 180.2, 75),
            ("Mortgage", 1, 2_000, 1_000, 0.05, 50, 25),
        ],
    ),
    "kpi_delinquency_product_region": Example(
        {
            CUSTOMERS: [customer(is_active=0)],
            LOANS: [
                loan("L1", days_past_due=29, loan_status="30-59 DPD"),
                loan("L2", days_past_due=30, outstanding_balance=-4_000),
                loan("L3", loan_status="Written Off"),
                loan("L4", days_past_due=60, loan_status="Paid Off"),
                loan("L5", days_past_due=60, customer_id="nobody"),
            ],
        },
        [(AUTO, "South", 3, 1, 4_000, 6_000, 33.33, 66.67)],
    ),
    "kpi_npl_ratio": Example(
        {
            LOANS: [
                loan("L1", outstanding_balance=982),
                loan("L2", outstanding_balance=-18, is_npl=1, loan_status="Paid Off"),
                loan("L3", loan_type="Mortgage", outstanding_balance=0),
            ]
        },
        [
            (AUTO, 2, 4_000, 1_000, 18, 1.8, "Within Threshold"),
            ("Mortgage", 1, 2_000, 0, 0, None, "ALERT — Exceeds 1.8% NPL Target"),
        ],
    ),
    "kpi_fraud_trend_12m": Example(
        {FLAGS: FRAUD_CASES},
        [
            ("2025-03", THEFT, MODEL, 1, 1, 100, 40, 40, 100),
            ("2026-01", THEFT, MODEL, 1, 1, 100, 30, 30, 100),
            ("2026-02", THEFT, MODEL, 3, 1, 300, 30, 10, 33.33),
        ],
    ),
    "kpi_fraud_ytd": Example(
        {FLAGS: [*FRAUD_CASES, flag("F7", flag_date="2026-03-01", loss_amount=1)]},
        [
            ("2025-03", 2025, 2, 2, 47, 47, 1),
            ("2026-01", 2026, 1, 1, 30, 30, 1),
            ("2026-02", 2026, 3, 1, 30, 60, 1),
            ("2026-03", 2026, 1, 1, 1, 61, 3),
        ],
    ),
    "kpi_high_risk_concentration": Example(
        {
            CUSTOMERS: [
                customer("C1", credit_score=601, annual_income="0.01", is_active=0),
                customer("C2"),
                customer("C3", credit_score=None, annual_income=None, risk_tier=9),
            ]
        },
        [
            (2, MASS, "South", 1, 700, 50_000, 50),
            (9, MASS, "South", 1, 650, 25_000.01, 50),
        ],
    ),
    "kpi_rolling_3m_volume": Example(
        {
            CUSTOMERS: [customer()],
            TRANSACTIONS: [
                txn("T1", transaction_date="2025-01-31", amount=10, is_fraud_flag=1),
                txn("T2", transaction_date="2025-06-01", amount=30),
                txn("T3", transaction_date="2025-07-01", amount=20),
                txn("T4"),
                txn("T5", customer_id="nobody"),
            ],
        },
        [
            ("South", "2025-01", 1, 10, 1, 10, None, None),
            ("South", "2025-06", 1, 30, 0, 20, 10, 20),
            ("South", "2025-07", 1, 20, 0, 20, 30, -10),
            ("South", "2026-02", 1, 100, 0, 50, 20, 80),
        ],
    ),
    "kpi_target_scorecard": Example(
        {
            CUSTOMERS: [customer("C1"), customer("C2", risk_tier=4)],
            LOANS: [
                loan(outstanding_balance=800, interest_rate="0.072", days_past_due=30)
            ],
            TRANSACTIONS: [
                txn("T1", amount=1_000),
                txn("T2", status="Failed", is_fraud_flag=1),
            ],
            PERFORMANCE: [branch_month(operating_expenses="18.56", csat_score=None)],
        },
        [
            ("nim", 0.032, True),
            ("ldr", 0.8, True),
            ("cost_to_income", 0.58, True),
            ("npl_ratio", 0, True),
            ("delinquency", 1, False),
            ("fraud_rate", 1, False),
            ("high_risk", 0.5, False),
            ("attainment", 1, True),
            ("digital", 0, False),
            ("sla", 0.95, True),
            ("csat", None, None),
        ],
    ),
    "kpi_acquisition_monthly": Example(
        {
            CUSTOMERS: [
                customer("C1", account_open_date="2025-12-31"),
                customer("C2", account_open_date="2026-02-01"),
                customer("C3", account_open_date="2026-01-15", region="West"),
            ]
        },
        [
            ("South", "2025-12", 1, 0, None, None),
            ("South", "2026-01", 0, 1, 0, False),
            ("South", "2026-02", 1, 1, 100, True),
            ("West", "2026-01", 1, 0, None, None),
            ("West", "2026-02", 0, 1, 0, False),
        ],
    ),
    "kpi_card_watchlist": Example(
        {
            CUSTOMERS: [customer()],
            CARDS: [
                card(rate, utilization_rate=rate) for rate in ("0.7", "0.8", "0.8001")
            ],
        },
        [("0.8", "C1", MASS, 2, "South", "Standard", 1_000, 500, 80, "Current", 454)],
    ),
    "kpi_relationship_health": Example(
        {
            CUSTOMERS: [customer("C1", num_products=4), customer("C2", num_products=1)],
            LOANS: [loan(key, loan_status="Default") for key in ("L1", "L2")],
        },
        [("South", MASS, 2, 2.5, True, 50, 1, 50, False)],
    ),
    "kpi_nim_monthly": Example(
        {
            LOANS: [
                loan("L1", origination_date="2026-01-31", interest_rate="0.032"),
                loan("L2", origination_date="2026-03-01", interest_rate="0.068"),
                loan("L3", loan_status="Paid Off"),
            ],
            TRANSACTIONS: [
                txn("T1", transaction_date="2025-12-31"),
                txn("T2", amount=600),
            ],
        },
        [
            ("2025-12", 100, 0, 0, 0, False, None, 100 / 2_100),
            ("2026-01", 0, 1_000, 32, 0.032, True, 0, 0.05),
            ("2026-02", 600, 1_000, 32, 0.02, False, 0.032, 100 / 2_600),
        ],
    ),
    "kpi_revenue_by_business_line": Example(
        {
            LOANS: [loan()],
            CARDS: [
                card("K1", annual_fee=10),
                card("K2", annual_fee=8, card_type="Rewards"),
                card("K3", annual_fee=99, payment_status="Closed"),
            ],
            PERFORMANCE: [branch_month(n, report_month=f"2025-0{n}") for n in (3, 4)],
        },
        [
            ("loans", AUTO, 1_000, 50, 50, 50, 50),
            ("cards", "Standard", 500, 10, 18, 10, 18),
            ("cards", "Rewards", 500, 8, 18, 8, 18),
            ("deposits", "All", 1_000, 32, 32, 32, 32),
        ],
    ),
    "kpi_regional_efficiency_monthly": Example(
        {
            CUSTOMERS: [customer()],
            TRANSACTIONS: [txn("T1", channel="Mobile App"), txn("T2", channel=None)],
            PERFORMANCE: [
                branch_month(1),
                branch_month(2, sla_adherence_rate="0.89"),
                branch_month(
                    3, region="West", num_employees=0, sla_adherence_rate=None
                ),
            ],
        },
        [
            ("South", "2026-02", 1, 20, 64, 3.2, 1.6, 4.8, 0.92, True, 0.5),
            ("West", "2026-02", 1, 0, 32, 0, 0, 4.8, None, None, 0),
        ],
    ),
    "branch_cost_overruns": Example(
        {
            BRANCHES: [branch(branch_name="A", branch_type="B")],
            PERFORMANCE: [
                branch_month(1, report_month="2025-10", operating_expenses=32),
                branch_month(2, report_month="2025-11", operating_expenses="18.56"),
                branch_month(3, report_month="2025-12", operating_expenses=20),
                branch_month(4, operating_expenses=24),
                branch_month(5, branch_id="B2", actual_deposits=0),
            ],
        },
        [
            ("B1", "2025-10", "A", "B", "South", 32, 32, 13.44, 1, 1, 1),
            ("B1", "2025-12", "A", "B", "South", 20, 32, 1.44, 0.625, 1, 1),
            ("B1", "2026-02", "A", "B", "South", 24, 32, 5.44, 0.75, 2, 2),
            ("B2", "2026-02", None, None, None, 16, 0, 16, None, 1, 1),
        ],
    ),
    "kpi_churn_monthly": Example(
        {
            CUSTOMERS: [customer("C1"), customer("C2")],
            CUSTOMER_UPDATES: [
                customer("C1", is_active=0, updated_at="2026-04-02"),
                customer("C1", region="West", updated_at="2026-04-30 23:00"),
                customer("C2", is_active=0, region="West", updated_at="2026-04-10"),
                customer("C3", is_active=0, updated_at="2026-06-01"),
            ],
        },
        [
            ("2026-04", "region", "South", 2, 1, 50, False),
            ("2026-04", "total", "All", 2, 1, 50, False),
            *((f"2026-0{month}", "region", "West", 1, 0, 0, True) for month in (5, 6)),
            *((f"2026-0{month}", "total", "All", 1, 0, 0, True) for month in (5, 6)),
        ],
    ),
    "customer_value_tiers": Example(
        {
            CUSTOMERS: [
                customer("C1", account_open_date="2024-03-31"),
                *(
                    customer(key, account_open_date="2026-04-01")
                    for key in ("C2", "C3", "C4")
                ),
                customer("C5", is_active=0),
            ],
            LOANS: [loan("L1"), loan("L2", loan_status="Written Off")],
            CARDS: [
                card("K1", annual_fee=5),
                card("K2", customer_id="C2", annual_fee=5),
            ],
            TRANSACTIONS: [
                txn(day, transaction_date=day) for day in ("2025-03-31", "2025-04-01")
            ],
        },
        [
            ("C1", MASS, 2, 50, 5, 3.2, 58.2, 24, 116.4, 1, 1),
            ("C2", MASS, 2, 0, 5, 0, 5, 0, 0, 2, 2),
            *((key, MASS, 2, 0, 0, 0, 0, 0, 0, 3, 4) for key in ("C3", "C4")),
        ],
    ),
    "digital_onboarding_targets": Example(
        {
            CUSTOMERS: [customer("0", is_active=0), *map(customer, "1234")],
            TRANSACTIONS: [
                *(
                    txn(f"D{n}", customer_id="1", channel="Mobile App")
                    for n in range(10)
                ),
                *(txn(f"B{n}", customer_id=key) for n, key in enumerate("0000444123")),
            ],
        },
        [("4", "South", 1, 3, 0.5, 4, 0.65), ("1", "South", 2, 1, 0.5, 4, 0.7)],
    ),
    "drill_risk_records": Example(
        {
            CUSTOMERS: [
                customer("C1", region="Southeast", risk_tier=3),
                customer("C2"),
            ],
            LOANS: [
                loan("L1", days_past_due=30, is_npl=1, outstanding_balance=-5),
                loan("L2", days_past_due=30, customer_id="C2"),
            ],
            CARDS: [
                card("K1", utilization_rate="0.81"),
                card("K2", utilization_rate="0.8"),
            ],
            TRANSACTIONS: [txn("T1"), txn("T2", transaction_date="2024-12-31")],
            FLAGS: [flag(f"F{n}", transaction_id=f"T{n}") for n in (1, 2, 3)],
        },
        [
            ("delinquency_by_type", AUTO, "L1", 5, "Current", "C1", MASS, 3, "TX"),
            ("state_npl", "TX", "L1", 5, "Current", "C1", MASS, 3, "TX"),
            (
                "loss_by_category",
                THEFT,
                "F1",
                40,
                "Confirmed Fraud",
                "C1",
                MASS,
                3,
                "TX",
            ),
            ("high_util_by_segment", MASS, "K1", 500, "Current", "C1", MASS, 3, "TX"),
        ],
    ),
    "scheduled_reports_run": Example(
        {
            CUSTOMERS: [customer()],
            BRANCHES: [branch()],
            PERFORMANCE: [branch_month(1), branch_month(2, report_month="2026-03")],
            LOANS: [
                loan(day, origination_date=day) for day in ("2026-03-01", "2026-03-02")
            ],
            FLAGS: [flag(key, flag_date="2026-03-02") for key in ("F1", "F2")],
        },
        [
            ("report_fraud_summary", "2026-02-28", 0, 0, 0),
            ("report_fraud_summary", "2026-03-01", 0, 0, 0),
            ("report_fraud_summary", "2026-03-02", 1, 2, 200),
            ("report_loan_risk", "2026-03-01", 1, 1, 1_000),
            ("report_branch_performance", "2026-02-28", 1, 1, 1_000),
        ],
        options={"start": date(2026, 2, 28), "end": date(2026, 3, 2)},
    ),
    "fraud_flagged_accounts_30d": Example(
        {
            FLAGS: [
                flag("F1", flag_date="2026-01-01"),
                flag("F2", flag_date="2026-01-30", flag_category="Structuring"),
                flag(
                    "F3",
                    flag_date="2026-01-31",
                    flag_category="Structuring",
                    customer_id="C2",
                ),
            ]
        },
        [
            ("2026-01-30", "category", THEFT, 1, 100, 1, 0, 0, True),
            ("2026-01-30", "category", "Structuring", 1, 100, 1, 0, 0, True),
            ("2026-01-30", "total", "All", 2, 200, 1, 1, 0, True),
            ("2026-01-31", "category", "Structuring", 2, 200, 2, 0, 0, True),
            ("2026-01-31", "total", "All", 2, 200, 2, 0, 1, True),
        ],
        "report_date >= '2026-01-30'",
    ),
    "fraud_monthly_by_category": Example(
        {FLAGS: FRAUD_CASES[3:]}, [("2026-02", THEFT, 3, 300, 30, 1, 1, 100 / 3)]
    ),
    "fraud_loss_by_category": Example({FLAGS: FRAUD_CASES}, [(THEFT, 117, 4, 29.25)]),
    "fraud_detection_summary": Example(
        {
            FLAGS: [
                *FRAUD_CASES[:5],
                flag("F7", detection_method="Tip", investigation_status="Pending"),
            ]
        },
        [
            (MODEL, 5, 4, 107, 80, 20, 20, True, 1),
            ("Tip", 1, 0, 40, 0, 100, 0, False, 2),
        ],
    ),
    "fraud_loss_by_transaction_type": Example(
        {
            FLAGS: FRAUD_CASES,
            TRANSACTIONS: [txn(), txn("T2", transaction_type="Transfer", amount=300)],
        },
        [
            ("Deposit", 1, 100, 4, 117, 50, 25, 100),
            ("Transfer", 1, 300, 0, 0, 50, 75, 0),
        ],
    ),
    "fraud_detection_lag": Example(
        {FLAGS: FRAUD_CASES, TRANSACTIONS: [txn()]}, [(MODEL, 5, 3, 5.5, 5.5, 6, 50)]
    ),
    "velocity_opening_cohorts": Example(
        BURST_TABLES,
        [
            ("2026-01-01", 2, 1, 0.5, 40),
            ("2026-01-14", 2, 0, 0, 0),
            ("2026-01-15", 1, 0, 0, 0),
        ],
    ),
    "stream_velocity_alerts": Example(BURST_TABLES, [("C1", "2026-04-01", 90, 5, 500)]),
    "weekly_delinquency_trend": Example(
        LOAN_UPDATE_TABLES,
        [
            ("2026-04-05", AUTO, "South", 3, 2, 1, 200 / 3),
            ("2026-04-12", AUTO, "South", 2, 1, 0, 50),
        ],
        "week_end <= '2026-04-12'",
    ),
    "loan_roll_rates": Example(
        LOAN_UPDATE_TABLES,
        [
            (AUTO, "Current", "Current", 1, 1_000, 50),
            (AUTO, "Current", "90+ DPD", 1, 1_000, 50),
            (AUTO, "30-59 DPD", "Paid Off", 1, 1_000, 100),
        ],
    ),
    "npl_change_by_state": Example(LOAN_UPDATE_TABLES, [("TX", 3, 0, 2, 1, 0, 50, 50)]),
    "dq_row_counts": Example(
        DIRTY_TABLES,
        [
            (name, 3, 2, 1)
            for name in ("bank_customers", "bank_transactions", "credit_cards")
        ],
        "repeated_rows > 0",
    ),
    "dq_duplicate_keys": Example(
        DIRTY_TABLES,
        [
            ("bank_customers", "C1", 2, 2),
            ("bank_transactions", "T1", 2, 2),
            ("credit_cards", "K2", 2, 1),
            ("branch_performance", "B1/2026-02", 2, 2),
        ],
    ),
    "dq_value_anomalies": Example(
        DIRTY_TABLES,
        [
            ("bad_age", "C1", 17),
            ("outlier_amount", "T1", 500_000.01),
            ("negative_balance", "L1", -1),
            ("over_limit", "K1", 1.0001),
        ],
    ),
    "dq_check_constraints": Example(
        DIRTY_TABLES,
        [
            ("bank_customers", "age", 3, 1),
            ("loans", "loan_amount", 2, 1),
            ("credit_cards", "utilization_rate", 3, 1),
        ],
        "violations > 0",
    ),
    "dq_domain_values": Example(
        DIRTY_TABLES,
        [
            ("bank_transactions", "channel", "ATM ", 1),
            ("bank_transactions", "currency", "", 1),
        ],
    ),
    "dq_foreign_keys": Example(
        DIRTY_TABLES,
        [
            ("bank_transactions", "customer_id", "bank_customers", 3, 0, 2, 1),
            ("bank_transactions", "branch_id", "branches", 3, 1, 0, 0),
            ("loans", "customer_id", "bank_customers", 2, 0, 1, 1),
            ("risk_fraud_flags", "transaction_id", "bank_transactions", 1, 0, 1, 1),
        ],
        "null_rows + orphan_rows > 0",
    ),
    "dq_referential_exceptions": Example(
        DIRTY_TABLES,
        [
            ("loan_inactive_customer", "L1", "C2"),
            ("loan_missing_customer", "L2", "nobody"),
            ("transaction_missing_customer", "T2", "nobody"),
            ("flag_missing_transaction", "F1", "gone"),
        ],
    ),
    "dq_null_profile": Example(
        DIRTY_TABLES,
        [("bank_customers", "occupation", 3, 1, 1, False, True)],
        "column_name = 'occupation'",
    ),
    "dq_text_lengths": Example(
        DIRTY_TABLES, [("bank_customers", "state", 3, 2, 5, 1)], "violations > 0"
    ),
    "dq_derived_columns": Example(
        DIRTY_TABLES,
        [
            ("is_npl", "L1", 1, None),
            ("utilization_rate", "K1", 0.5, None),
            ("deposit_attainment", "2", 0.3333, None),
            ("region", "C1", None, "West"),
        ],
    ),
    "dq_scorecard": Example(
        DIRTY_TABLES,
        [
            ("bank_transactions", "total_rows", 2),
            ("bank_transactions", "outlier_amount", 1),
            ("bank_transactions", "orphan_customer", 1),
            ("bank_transactions", "duplicates_removed", 1),
        ],
        "table_name = 'bank_transactions' AND row_count > 0",
    ),
}


def normalize_rows(rows):
    """Return sorted rows with numbers as rounded floats and dates as ISO strings."""

    def normalize_value(value):
        if isinstance(value, int | float | Decimal) and not isinstance(value, bool):
            return round(float(value), 9)
        return value.isoformat() if isinstance(value, date) else value

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by query name."""

    def run_example(name, data_dir):
        tables, _, where, options = EXAMPLES[name]
        df = discover_all_queries()[name](
            spark, write_tables(data_dir, tables), **options or {}
        )
        return df.where(where).collect()

    selected = [item for item in request.session.items if item.module is request.module]
    names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(8) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert normalize_rows(results[name].result()) == normalize_rows(EXAMPLES[name].rows)
