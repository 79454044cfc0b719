"""Standard reporting tables built from the measures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions.aggregates import MONEY_TYPE
from tellermart.mart import Mart
from tellermart.measures import totals
from tellermart.measures.definitions import MEASURES, Measure
from tellermart.measures.evaluation import evaluate
from tellermart.measures.model import NOT_NULL
from tellermart.measures.totals import Total
from tellermart.operators.reshape import union_by_name, union_with_source


def transactions_by_region(mart: Mart) -> DataFrame:
    """Return cash flow, digital adoption and fraud rate by customer region."""
    measures = [
        "total_deposits",
        "total_withdrawals",
        "net_cash_flow",
        "completed_txns",
        "digital_txns",
        "digital_adoption_rate",
        "digital_adoption_text",
        "fraud_txn_rate",
    ]
    df = evaluate(mart, measures, ["customer_region"])
    return df.withColumnRenamed("customer_region", "region")


def loans_by_branch(mart: Mart) -> DataFrame:
    """Return balance, delinquency and the non-performing loan ratio by originating branch."""
    measures = [
        "active_loans",
        "loan_balance",
        "delinquent_loans",
        "npl_balance",
        "npl_ratio",
        "npl_ratio_text",
        "delinquency_rate",
        "delinquency_rate_text",
        "npl_status",
        "npl_color",
    ]
    return evaluate(mart, measures, ["branch_id"])


def flags_by_category(mart: Mart) -> DataFrame:
    """Return fraud cases and outcomes by category, ranked by flag count, with a grand total."""
    measures = [
        "total_flags",
        "confirmed_cases",
        "total_fraud_loss",
        "detection_precision",
        "detection_precision_text",
        "false_positive_rate",
    ]
    breakdowns = {
        "category": evaluate(mart, measures, ["flag_category"]),
        "total": evaluate(mart, measures).withColumn(
            "flag_category", F.lit(policy.ALL)
        ),
    }
    rank = F.rank().over(Window.partitionBy("breakdown").orderBy(F.desc("total_flags")))
    return union_with_source(breakdowns, "breakdown").withColumn(
        "volume_rank", F.when(F.col("breakdown") == "category", rank)
    )


def customers_and_cards_by_segment(mart: Mart) -> DataFrame:
    """Return customer risk and card utilization by segment."""
    measures = [
        "active_customers",
        "high_risk_customers",
        "high_risk_share",
        "avg_credit_score",
        "avg_products",
        "active_cards",
        "high_util_cards",
        "high_util_rate",
        "avg_credit_limit",
        "avg_card_balance",
    ]
    return evaluate(mart, measures, ["customer_segment"], {"customer_id": NOT_NULL})


def branches_by_region_and_type(mart: Mart) -> DataFrame:
    """Return cost, revenue, attainment and service measures by branch region and type."""
    measures = [
        "total_opex",
        "total_actual_deposits",
        "total_deposit_target",
        "total_new_accounts",
        "total_loan_originations",
        "est_revenue",
        "cost_to_income",
        "revenue_per_branch",
        "revenue_per_employee",
        "attainment",
        "avg_csat",
        "avg_sla",
        "attainment_color",
        "csat_color",
        "csat_status",
    ]
    df = evaluate(
        mart, measures, ["branch_region", "branch_type"], {"branch_id": NOT_NULL}
    )
    return df.withColumnRenamed("branch_region", "region")


def margin_by_region_and_quarter(mart: Mart) -> DataFrame:
    """Compare each region's loans to its deposits, overall and for each quarter with deposits."""
    slicers = {"customer_id": NOT_NULL}
    quarterly_df = evaluate(
        mart,
        _totals_as_measures(totals.DEPOSITS),
        ["customer_region", "transaction_quarter"],
        slicers,
    )
    loan_measures = _totals_as_measures(totals.LOAN_BALANCE, totals.INTEREST)
    regions_df = evaluate(
        mart,
        loan_measures | _totals_as_measures(totals.CUSTOMER_COUNT),
        ["customer_region"],
        slicers,
    )

    # Rows from ``regions_df`` have no quarter and become the all-time rows.
    window = Window.partitionBy("customer_region")
    deposits = F.col(totals.DEPOSITS.name)
    window_cols = {name: F.sum(name).over(window) for name in loan_measures}
    window_cols[totals.DEPOSITS.name] = F.coalesce(
        deposits, F.sum(deposits).over(window)
    )
    measures = [
        "total_deposits",
        "loan_balance",
        "interest_income",
        "loan_to_deposit",
        "est_nim",
    ]
    return (
        union_by_name([regions_df, quarterly_df.where(deposits.isNotNull())])
        .withColumns(window_cols)
        .select(
            F.col("customer_region").alias("region"),
            F.coalesce("transaction_quarter", F.lit(policy.ALL)).alias("report_period"),
            *(MEASURES[name].column().alias(name) for name in measures),
        )
    )


def deposits_by_day(mart: Mart) -> DataFrame:
    """Return deposits and their three-month rolling daily average for every calendar day."""
    by = [
        "calendar_date",
        "cal_year",
        "cal_month",
        "month_name",
        "quarter_name",
        "year_month",
    ]
    measures = {
        "deposits": _amount_or_null(totals.DEPOSITS),
        "rolling_3m_avg": "rolling_3m_avg",
    }
    return _evaluate_on_full_calendar(mart, measures, by)


def deposits_by_month(mart: Mart) -> DataFrame:
    """Return deposits for every calendar month, with year-to-date and prior-period comparisons."""
    comparisons = [
        "ytd_deposits",
        "py_deposits",
        "mom_growth",
        "mom_growth_text",
        "yoy_growth",
    ]
    measures = {"deposits": _amount_or_null(totals.DEPOSITS)} | {
        name: name for name in comparisons
    }
    return _evaluate_on_full_calendar(mart, measures, ["year_month"])


def fraud_loss_by_transaction_month(mart: Mart) -> DataFrame:
    """Return fraud losses and year-to-date totals for every calendar month, by transaction date."""
    measures = {
        "flag_count": "total_flags",
        "fraud_loss": _amount_or_null(totals.FRAUD_LOSS),
        "ytd_fraud_loss": "ytd_fraud_loss",
    }
    return _evaluate_on_full_calendar(mart, measures, ["year_month"])


def _totals_as_measures(*base_totals: Total) -> dict[str, Measure]:
    """Wrap each total in a pass-through measure, keyed by the total's name."""
    return {total.name: Measure((total,), lambda value: value) for total in base_totals}


def _amount_or_null(total: Total) -> Measure:
    return Measure((total,), lambda amount: amount.cast(MONEY_TYPE))


def _evaluate_on_full_calendar(
    mart: Mart, measures: dict[str, str | Measure], by: list[str]
) -> DataFrame:
    """Evaluate measures with a temporary day count so periods with no facts still get a row."""
    all_measures = measures | _totals_as_measures(totals.DAY_COUNT)
    df = evaluate(
        mart, all_measures, by, {"calendar_date": NOT_NULL}, policy.CALENDAR_SPAN
    )
    return df.drop(totals.DAY_COUNT.name)
