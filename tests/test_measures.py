"""Measures match aggregates computed from row-level data across groupings and slicers."""

from datetime import date

import pytest

from tellermart import TableStore, policy
from tellermart.crosscheck import with_shared_ctes
from tellermart.dashboards import queries as dashboards
from tellermart.measures.definitions import MEASURES
from tellermart.measures.evaluation import evaluate
from tellermart.measures.model import ATTRIBUTES, FOREIGN_KEYS, Between
from tellermart.measures.queries import measures_any_slice
from tellermart.sources import schemas
from tests.support import rows
from tests.support.comparison import assert_same_rows, records, run_sql, values


@pytest.fixture(scope="module")
def cleaned(awkward_mart):
    return awkward_mart.cleaned()


@pytest.fixture(scope="module")
def two_of_each(spark):
    second_txn = rows.transaction(
        "T2", customer_id="C2", branch_id="B2", transaction_date="2026-03-01"
    )
    tables = {
        schemas.CUSTOMERS: [rows.customer(), rows.customer("C2", region="West")],
        schemas.BRANCHES: [rows.branch(), rows.branch("B2")],
        schemas.TRANSACTIONS: [rows.transaction(), second_txn],
        schemas.LOANS: [rows.loan()],
        schemas.CARDS: [rows.card()],
        schemas.PERFORMANCE: [rows.branch_month()],
        schemas.FLAGS: [rows.flag()],
    }
    return rows.mart(spark, tables)


def make_deposits_mart(spark, amounts):
    deposits = [
        rows.transaction(day, transaction_date=day, amount=amounts[day])
        for day in amounts
    ]
    return rows.mart(spark, {schemas.TRANSACTIONS: deposits}).cleaned()


def test_all_measures_match_hand_calculated_values(spark, tmp_path):
    tables = {
        schemas.CUSTOMERS: [
            rows.customer("C1", risk_tier=4, credit_score=600, num_products=1),
            rows.customer("C2"),
            rows.customer("C3", is_active=0, credit_score=None, num_products=3),
        ],
        schemas.BRANCHES: [rows.branch("B1"), rows.branch("B2")],
        schemas.TRANSACTIONS: [
            rows.transaction("T1", amount=3_000, is_fraud_flag=1, channel="Mobile App"),
            rows.transaction("T2", amount=1_000),
            rows.transaction("T3", amount=300, transaction_type="ATM Withdrawal"),
            rows.transaction("T4", status="Failed"),
            rows.transaction("T5", amount=2_000, transaction_date="2026-01-31"),
            rows.transaction("T6", amount=5_000, transaction_date="2025-02-28"),
        ],
        schemas.LOANS: [
            rows.loan("L1", outstanding_balance=2_940),
            rows.loan("L2", outstanding_balance=-60, is_npl=1, days_past_due=95),
            rows.loan("L3", loan_status="Paid Off", days_past_due=40),
        ],
        schemas.CARDS: [
            rows.card("K1", utilization_rate="0.81", credit_limit=3_000),
            rows.card("K2", utilization_rate=None, current_balance=100),
            rows.card("K3", utilization_rate=1, is_active=0),
        ],
        schemas.PERFORMANCE: [rows.branch_month(deposit_target=800)],
        schemas.FLAGS: [
            rows.flag("F1"),
            rows.flag("F2", investigation_status="False Positive", loss_amount=5),
            rows.flag("F3", transaction_id="T5"),
        ],
    }
    february = {"year_month": "2026-02"}
    result_df = measures_any_slice(
        spark, rows.write_tables(tmp_path, tables), by=[], slicers=february
    )
    assert records(result_df) == [
        {
            "total_deposits": 4_000,
            "total_withdrawals": 300,
            "net_cash_flow": 3_700,
            "loan_balance": 3_000,
            "loan_to_deposit": 0.75,
            "loan_to_deposit_text": "75.0%",
            "interest_income": 150,
            "est_nim": 150 / 7_000,
            "est_nim_text": "2.14%",
            "total_opex": 16,
            "est_revenue": 32,
            "cost_to_income": 0.5,
            "cost_to_income_text": "50.0%",
            "revenue_per_branch": 16,
            "revenue_per_employee": 3.2,
            "npl_balance": 60,
            "npl_ratio": 0.02,
            "npl_ratio_text": "2.00%",
            "npl_status": "⚠️ Approaching Limit",
            "npl_color": "#D4A017",
            "delinquent_loans": 1,
            "active_loans": 2,
            "delinquency_rate": 0.5,
            "delinquency_rate_text": "50.00%",
            "total_flags": 2,
            "confirmed_cases": 1,
            "total_fraud_loss": 45,
            "detection_precision": 0.5,
            "detection_precision_text": "50.0%",
            "false_positive_rate": 0.5,
            "fraud_txn_rate": 1 / 3,
            "high_risk_customers": 1,
            "active_customers": 2,
            "high_risk_share": 0.5,
            "total_branches": 2,
            "total_actual_deposits": 1_000,
            "total_deposit_target": 800,
            "attainment": 1.25,
            "attainment_text": "125.0%",
            "attainment_color": "#1E8449",
            "total_new_accounts": 3,
            "total_loan_originations": 2,
            "avg_csat": 4,
            "csat_status": "👍 Good",
            "csat_color": "#D4A017",
            "avg_sla": 0.95,
            "avg_sla_text": "95.0%",
            "total_txns": 4,
            "digital_txns": 1,
            "completed_txns": 3,
            "digital_adoption_rate": 1 / 3,
            "digital_adoption_text": "33.3%",
            "total_customers": 3,
            "avg_credit_score": 650,
            "avg_products": 2,
            "high_util_cards": 1,
            "active_cards": 2,
            "high_util_rate": 0.5,
            "avg_credit_limit": 2_000,
            "avg_card_balance": 300,
            "mom_growth": 1,
            "mom_growth_text": "+100.0%",
            "ytd_deposits": 6_000,
            "py_deposits": 5_000,
            "yoy_growth": -0.2,
            "rolling_3m_avg": 3_000,
            "ytd_fraud_loss": 85,
        }
    ]


def test_grouped_row_matches_equivalent_slicer_result(cleaned):
    group_key = {"risk_tier": 3, "branch_region": "West", "cal_year": 2026}
    grouped = records(evaluate(cleaned, list(MEASURES), list(group_key)))
    [sliced] = records(evaluate(cleaned, list(MEASURES), slicers=group_key))
    assert sliced["total_txns"] > 0
    assert_same_rows(
        [row for row in grouped if group_key.items() <= row.items()],
        [group_key | sliced],
    )


def test_facts_with_unmatched_customer_branch_or_date_are_retained(
    cleaned, awkward_dir
):
    reference_sql = """
        SELECT
            risk_tier,
            coalesce(branch_type, '(Blank)') AS branch_type,
            if(year(transaction_date) BETWEEN 2023 AND 2026, year(transaction_date), NULL)
                AS cal_year,
            count(*) AS total_txns,
            (
                SELECT count(*)
                FROM first_cards LEFT JOIN first_customers holder USING (customer_id)
                WHERE first_cards.is_active = 1
                    AND holder.risk_tier IS NOT DISTINCT FROM payer.risk_tier
            ) AS active_cards
        FROM first_transactions
        LEFT JOIN first_customers payer USING (customer_id)
        LEFT JOIN branches USING (branch_id)
        GROUP BY 1, 2, 3
    """
    group_cols = ["risk_tier", "branch_type", "cal_year"]
    assert_same_rows(
        evaluate(
            cleaned,
            ["total_txns", "active_cards"],
            group_cols,
            calendar_span=policy.CALENDAR_SPAN,
        ),
        run_sql(awkward_dir, with_shared_ctes(reference_sql)),
    )


def test_grouped_totals_sum_to_grand_total(cleaned):
    tables_by_measure = {
        "active_loans": [schemas.LOANS],
        "active_cards": [schemas.CARDS],
        "total_new_accounts": [schemas.PERFORMANCE],
        "total_flags": [
            schemas.FLAGS,
            schemas.TRANSACTIONS,
            *FOREIGN_KEYS[schemas.FLAGS],
        ],
    }
    for measure, tables in tables_by_measure.items():
        group_cols = [
            name for name, attribute in ATTRIBUTES.items() if attribute.table in tables
        ]
        grouped_df = evaluate(cleaned, [measure], group_cols)
        assert (
            grouped_df.groupBy().sum(measure).first()
            == evaluate(cleaned, [measure]).first()
        )


def test_mom_growth_compares_periods_at_same_grain(spark):
    mart = make_deposits_mart(
        spark, {"2026-01-28": 10, "2026-01-31": 30, "2026-02-28": 20}
    )
    daily_df = evaluate(mart, ["mom_growth"], ["calendar_date"])
    monthly_df = evaluate(mart, ["mom_growth"], ["year_month"])
    assert values(daily_df, "calendar_date", "mom_growth")[date(2026, 2, 28)] == 1
    assert values(monthly_df, "year_month", "mom_growth")["2026-02"] == -0.5


def test_ytd_includes_dates_before_slicer_start(spark):
    mart = make_deposits_mart(
        spark, {"2026-01-05": 10, "2026-02-10": 20, "2026-02-20": 40}
    )
    slicers = {"calendar_date": Between(date(2026, 2, 1), date(2026, 2, 15))}
    assert evaluate(
        mart, ["total_deposits", "ytd_deposits"], slicers=slicers
    ).first() == (20, 30)


def test_calendar_covers_every_transaction_year(spark):
    mart = make_deposits_mart(
        spark, {"1901-05-05": 1, "2026-01-05": 30, "2027-01-05": 70}
    )
    measures = ["total_deposits", "py_deposits"]
    assert evaluate(mart, measures, slicers={"cal_year": 2027}).first() == (70, 30)
    monthly_df = evaluate(mart, ["total_deposits"], ["year_month"])
    assert dict(monthly_df.collect()) == {"1901-05": 1, "2026-01": 30, "2027-01": 70}


@pytest.mark.parametrize(
    ("own", "on_calendar", "value"),
    [
        ("transaction_date", "calendar_date", date(2026, 2, 10)),
        ("transaction_month", "year_month", "2026-02"),
        ("transaction_quarter", "year_quarter", "2026Q1"),
    ],
)
def test_transaction_date_attributes_shift_like_calendar_attributes(
    spark, own, on_calendar, value
):
    mart = make_deposits_mart(
        spark, {"2025-02-10": 5, "2026-01-10": 10, "2026-02-10": 20}
    )
    measures = ["py_deposits", "ytd_deposits", "mom_growth", "total_deposits"]
    grouped = sorted(evaluate(mart, measures, [own]).collect())
    assert grouped == sorted(evaluate(mart, measures, [on_calendar]).collect())
    sliced = evaluate(mart, measures, slicers={own: value}).first()
    assert sliced[:2] == (5, 30) and (value, *sliced) in grouped


@pytest.mark.parametrize(
    ("measure", "by_customer", "by_branch", "by_month"),
    [
        ("total_deposits", (100, 100), (100, 100), (100, 100)),
        ("loan_balance", (1_000,), (1_000,), (1_000, 1_000)),
        ("active_cards", (1,), (1, 1), (1, 1)),
        ("cost_to_income", (0.5, 0.5), (0.5,), (0.5, 0.5)),
        ("total_fraud_loss", (40,), (40,), (40,)),
        ("total_customers", (1, 1), (2, 2), (2, 2)),
        ("total_branches", (2, 2), (1, 1), (2, 2)),
    ],
)
def test_single_measure_repeats_across_unrelated_dimensions(
    two_of_each, measure, by_customer, by_branch, by_month
):
    expected = {
        "customer_region": zip(["South", "West"], by_customer),
        "branch_id": zip(["B1", "B2"], by_branch),
        "year_month": zip(["2026-02", "2026-03"], by_month),
    }
    for attribute, expected_rows in expected.items():
        result_df = evaluate(two_of_each, [measure], [attribute], {"cal_month": [2, 3]})
        assert sorted(result_df.collect()) == list(expected_rows)


def test_related_groups_repeat_for_each_unrelated_dimension_value(two_of_each):
    group_cols = ["customer_region", "branch_id", "cal_year"]
    assert sorted(evaluate(two_of_each, ["active_cards"], group_cols).collect()) == [
        ("South", "B1", 2026, 1),
        ("South", "B2", 2026, 1),
    ]


def test_calendar_span_is_configurable(spark):
    mart = make_deposits_mart(spark, {"2030-06-01": 10})
    span = (date(2030, 1, 1), date(2031, 12, 31))
    yearly_df = evaluate(mart, ["py_deposits"], ["cal_year"], calendar_span=span)
    assert dict(yearly_df.collect()) == {2030: None, 2031: 10}


@pytest.mark.parametrize(
    ("measures", "by", "message"),
    [
        (["profit"], [], "unknown: profit"),
        (["loan_balance"], ["planet"], "unknown: planet"),
    ],
)
def test_unknown_measures_and_attributes_are_rejected(cleaned, measures, by, message):
    with pytest.raises(ValueError, match=message):
        evaluate(cleaned, measures, by)


def test_dashboard_refresh_overwrites_page(spark, awkward_dir, output_dir):
    dashboards.dashboard_executive(spark, awkward_dir, output_dir)
    dashboards.dashboard_executive(
        spark, awkward_dir, output_dir, start=date(2026, 3, 15)
    )
    page_df = TableStore(spark, output_dir).read("executive")
    months = [row.label for row in page_df.collect() if row.tile == "monthly_actual"]
    assert sorted(months) == ["2026-03", "2026-04"]
