"""KPI and report tests using hand-calculated values and non-default parameters."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tellermart import TableStore, defaults
from tellermart.functions import ratings
from tellermart.functions.ratio import Ratio
from tellermart.kpis import financial, geography, operations
from tellermart.kpis.weighting import Weighting
from tellermart.operators.rollup import aggregate_by_customer_attributes
from tellermart.reports import queries as reports
from tellermart.reports.customers import build_account_review, account_reviews
from tellermart.sources.schemas import (
    CUSTOMERS,
    FLAGS,
    LOANS,
    PERFORMANCE,
    TRANSACTIONS,
)
from tests.support import rows
from tests.support.comparison import assert_same_rows, values
from tests.support.plans import get_physical_plan


@pytest.mark.parametrize(
    ("rating", "first_words"),
    [
        (
            ratings.liquidity_status,
            {699: "Below", 700: "Within", 800: "Within", 801: "Above"},
        ),
        (ratings.efficiency_status, {580: "Efficient", 581: "Above", None: "Above"}),
        (ratings.npl_alert, {18: "Within", 19: "ALERT", None: "ALERT"}),
        (ratings.npl_color, {18: ratings.GREEN, 25: ratings.AMBER, 26: ratings.RED}),
        (
            ratings.performance_flag,
            {899: "Underperforming", 900: "On", 1051: "Outperforming"},
        ),
        (
            ratings.attainment_color,
            {899: ratings.RED, 900: ratings.AMBER, 1050: ratings.GREEN},
        ),
        (ratings.csat_status, {2999: "🔴", 3000: "⚠️", 3800: "👍", 4300: "✅"}),
    ],
)
def test_ratings_change_exactly_at_thresholds(spark, rating, first_words):
    per_mille = F.explode(F.array(*map(F.lit, first_words))).alias("per_mille")
    ratio = Ratio(F.col("per_mille"), F.lit(1000))
    rated_df = spark.range(1).select(per_mille).withColumn("rating", rating(ratio))
    assert {value: text.split()[0] for value, text in rated_df.collect()} == first_words


@pytest.mark.parametrize(
    ("weighting", "balance", "loss", "tier"),
    [(Weighting.PAIRED, 3 * 30, 2 * 80, (6 * 1 + 5) / 7), (Weighting.ONCE, 30, 80, 3)],
)
def test_state_heatmap_applies_weighting_mode(spark, weighting, balance, loss, tier):
    tables = {
        CUSTOMERS: [
            rows.customer("C1", risk_tier=1),
            rows.customer("idle", risk_tier=5),
        ],
        LOANS: [
            rows.loan("L1", outstanding_balance=10),
            rows.loan("L2", outstanding_balance=-20),
        ],
        TRANSACTIONS: [rows.transaction("T1"), rows.transaction("T2")],
        FLAGS: [rows.flag("F1"), rows.flag("F2", customer_id="idle")],
    }
    state = geography.state_heatmap(
        rows.mart(spark, tables).cleaned(), weighting
    ).first()
    assert (state.total_customers, state.total_loans, state.fraud_flags) == (2, 2, 2)
    assert (state.total_loan_balance, state.total_fraud_loss) == (balance, loss)
    assert state.avg_risk_tier == pytest.approx(tier)


def test_lookback_windows_are_relative_to_as_of_date(spark):
    days = ["2025-02-27", "2025-02-28", "2025-09-01"]
    transactions = [rows.transaction(day, transaction_date=day) for day in days]
    split_df = operations.digital_split_by_month(
        rows.mart(spark, {TRANSACTIONS: transactions}), date(2025, 8, 31), months=6
    )
    assert values(split_df, "report_month", "total_txn_count") == {
        "2025-02": 1,
        "2025-09": 1,
    }

    performance_rows = [
        rows.branch_month(n, report_month=f"2025-0{n}") for n in (1, 2, 3)
    ]
    costs_df = financial.cost_to_income_by_region(
        rows.make_dataframe(spark, PERFORMANCE, performance_rows), date(2026, 2, 15)
    )
    assert costs_df.first()[1:] == (32, 64, Decimal("50.00"), "Efficient")


@pytest.mark.parametrize(
    ("report", "column", "value"),
    [
        (reports.report_branch_performance, "region", "West"),
        (reports.report_loan_risk, "loan_type", "Mortgage"),
        (reports.loan_early_warning_extract, "loan_type", "Auto Loan"),
        (reports.report_fraud_summary, "detection_method", "ML Model"),
    ],
)
def test_optional_filter_returns_only_matching_rows(
    spark, awkward_dir, report, column, value
):
    unfiltered_df = report(spark, awkward_dir)
    filtered_df = report(spark, awkward_dir, **{column: value})
    assert 0 < filtered_df.count() < unfiltered_df.count()
    assert_same_rows(filtered_df, unfiltered_df.where(F.col(column) == value))


def test_month_without_zero_padding_is_rejected(spark, awkward_dir):
    with pytest.raises(ValueError, match="2026-3"):
        reports.report_branch_performance(spark, awkward_dir, end_month="2026-3")


def test_record_is_attributed_to_customer_from_first_load(spark):
    loans = [
        rows.loan("moved-away", customer_id="C1"),
        rows.loan("moved-away", customer_id="C2", created_at="2026-03-09"),
        rows.loan("moved-here", customer_id="C2"),
        rows.loan("moved-here", customer_id="C1", created_at="2026-03-09"),
    ]
    review = build_account_review(
        rows.mart(spark, {LOANS: loans}), "C1", defaults.AS_OF
    )
    assert [loan.loan_id for loan in review["loan"].collect()] == ["moved-away"]
    assert review["customer"].isEmpty()


def test_multi_customer_review_equals_union_of_individual_reviews(spark, awkward_mart):
    ids = [defaults.PROFILE_CUSTOMER, "C7"]
    customer_ids_df = spark.createDataFrame(
        [[key] for key in ids], "customer_id string"
    )
    first, second = (
        build_account_review(awkward_mart, key, defaults.AS_OF) for key in ids
    )
    for name, section_df in account_reviews(
        awkward_mart, customer_ids_df, defaults.AS_OF
    ).items():
        assert_same_rows(section_df, first[name].unionByName(second[name]))


def test_persisted_review_has_five_sections_and_no_customer_names(
    spark, awkward_dir, output_dir
):
    overview_df = reports.report_customer_profile(spark, awkward_dir, output_dir)
    store = TableStore(spark, output_dir)
    row_counts = {name: store.read(name).count() for name in store.tables}
    assert row_counts == dict(overview_df.groupBy("section").count().collect())
    assert (len(row_counts), row_counts["transaction"]) == (5, 10)
    assert not {"first_name", "last_name"} & set(store.read("customer").columns)


def test_monthly_totals_by_region_shuffle_facts_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts_df = spark.range(30).selectExpr("id % 3 AS customer_id", "id % 2 AS month")
    customers_df = spark.range(2).selectExpr("id AS customer_id", "'South' AS region")
    totals_df = aggregate_by_customer_attributes(
        facts_df, customers_df, ["region", "month"], n=F.count("*")
    )
    nodes = get_physical_plan(totals_df).splitlines()
    assert (
        len([node for node in nodes if "Exchange" in node and "customer_id" in node])
        == 2
    )
    assert values(totals_df, "month", "n") == {0: 10, 1: 10}
