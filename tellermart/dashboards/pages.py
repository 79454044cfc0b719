"""Long-format datasets for the dashboard pages, with one row per displayed value."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.dashboards.tiles import Tile, evaluate_page
from tellermart.mart import Mart
from tellermart.measures.model import NOT_NULL, Between, Slicers

_ACTIVE_LOAN_FILTER = {"is_active_loan": 1}
_KNOWN_CUSTOMER_FILTER = {"is_active_customer": NOT_NULL}


def executive(mart: Mart, slicers: Slicers) -> DataFrame:
    """Return headline KPI cards, deposits vs. target, loan mix, attainment and risk tiers."""
    tiles = [
        _build_cards_tile("total_deposits"),
        _build_cards_tile("loan_balance", "npl_ratio"),
        _build_cards_tile(fraud_loss="total_fraud_loss"),
        _build_cards_tile(csat="avg_csat"),
        _build_chart_tile("monthly_actual", "total_actual_deposits", "report_month"),
        _build_chart_tile("monthly_target", "total_deposit_target", "report_month"),
        _build_chart_tile(
            "loans_by_type", "loan_balance", "loan_type", where=_ACTIVE_LOAN_FILTER
        ),
        _build_chart_tile("attainment_by_region", "attainment", "reported_region"),
        _build_chart_tile("risk_tiers", "total_customers", "risk_tier"),
    ]
    return _build_labelled_page(mart, tiles, slicers)


def risk(mart: Mart, slicers: Slicers, as_of: date) -> DataFrame:
    """Return credit and fraud KPI cards with their breakdowns.

    The recent flags and year-to-date loss cards cover periods ending at ``as_of``. A date slicer
    further filters both, as it does every other fraud flag measure.
    """
    recent_filter = {
        "flag_date": Between(as_of - timedelta(policy.RECENT_FLAG_DAYS - 1), as_of)
    }
    ytd_filter = {"transaction_date": Between(date(as_of.year, 1, 1), as_of)}
    tiles = [
        _build_cards_tile("npl_ratio", "delinquency_rate"),
        _build_cards_tile("high_risk_share"),
        Tile("cards", {"flags_30d": "total_flags"}, where=recent_filter),
        Tile("cards", {"fraud_loss_ytd": "total_fraud_loss"}, where=ytd_filter),
        _build_chart_tile(
            "delinquency_by_type",
            "delinquency_rate",
            "loan_type",
            where=_ACTIVE_LOAN_FILTER,
        ),
        _build_chart_tile("loss_by_category", "total_fraud_loss", "flag_category"),
        _build_chart_tile("fraud_trend", "total_flags", "flag_month", "flag_category"),
        _build_chart_tile(
            "state_npl", "npl_ratio", "customer_state", where=_KNOWN_CUSTOMER_FILTER
        ),
        _counts(
            "high_util_by_segment",
            "high_util_cards",
            "customer_segment",
            _KNOWN_CUSTOMER_FILTER,
        ),
    ]
    return _build_labelled_page(mart, tiles, slicers)


def branch_operations(mart: Mart, slicers: Slicers) -> DataFrame:
    """Return service KPI cards, the branch ranking, new accounts by region and cost vs. revenue."""
    service = {"csat": "avg_csat", "sla": "avg_sla"}
    sales = {
        "new_accounts": "total_new_accounts",
        "loan_originations": "total_loan_originations",
    }
    ranking = {
        "attainment": "attainment",
        "revenue_per_employee": "revenue_per_employee",
    }
    tiles = [
        _build_cards_tile(**sales, **service),
        _build_cards_tile(digital_adoption="digital_adoption_rate"),
        Tile("ranking", ranking | service, ["branch_id"]),
        _build_chart_tile(
            "new_accounts", "total_new_accounts", "report_month", "branch_region"
        ),
        Tile("cost", {"opex": "total_opex", "revenue": "est_revenue"}, ["branch_type"]),
    ]
    return evaluate_page(mart, tiles, slicers).select(
        "tile",
        F.coalesce(F.get("labels", 0), F.lit("all")).alias("label"),
        F.coalesce(F.get("labels", 1), "series").alias("series"),
        "value",
    )


def customer_insights(mart: Mart, slicers: Slicers) -> DataFrame:
    """Return customer KPI cards, the segment mix and a credit card utilization histogram."""
    tiles = [
        _build_cards_tile(
            "avg_credit_score", "avg_products", customers="total_customers"
        ),
        _build_cards_tile("high_util_rate"),
        _build_cards_tile(digital_adoption="digital_adoption_rate"),
        _build_chart_tile("segments", "total_customers", "customer_segment"),
        _counts(
            "utilization",
            "active_cards",
            "utilization_band",
            {"utilization_band": NOT_NULL},
        ),
    ]
    return _build_labelled_page(mart, tiles, slicers)


def _build_labelled_page(
    mart: Mart, tiles: Sequence[Tile], slicers: Slicers
) -> DataFrame:
    """Evaluate a page, labelling KPI cards by series name and bars by their group-by values."""
    label = F.when(F.size("labels") > 0, F.concat_ws("/", "labels")).otherwise(
        F.col("series")
    )
    return evaluate_page(mart, tiles, slicers).select(
        "tile", label.alias("label"), "value"
    )


def _build_cards_tile(*measures: str, **aliased_measures: str) -> Tile:
    return Tile("cards", {name: name for name in measures} | aliased_measures)


def _build_chart_tile(
    name: str, measure: str, *group_by: str, where: Slicers | None = None
) -> Tile:
    return Tile(name, {measure: measure}, group_by, where or {})


def _counts(name: str, measure: str, group_by: str, where: Slicers) -> Tile:
    return Tile(name, {measure: measure}, [group_by], where, shows_zeros=False)
