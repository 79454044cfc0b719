"""Named queries that refresh the dashboards. A slicer set to None applies no filter."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellermart import defaults
from tellermart.dashboards import drill_through, pages
from tellermart.mart import Mart
from tellermart.measures.model import NOT_NULL, Between, Slicers
from tellermart.reports.customers import account_reviews, sort_review_sections
from tellermart.sources.store import open_output_store


def dashboard_executive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regions: Sequence[str] | None = None,
    states: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write the executive page.

    The region, state and date filters apply both to customers and their transactions and to
    branch-reported metrics.
    """
    first_month, last_month = (f"{day:%Y-%m}" if day else None for day in (start, end))
    slicers = {
        "customer_region": regions,
        "reported_region": regions,
        "customer_state": states,
        "reported_state": states,
        "customer_segment": segments,
        "transaction_date": _range(start, end),
        "report_month": _range(first_month, last_month),
    }
    page = pages.executive(Mart.open(spark, data_dir), slicers)
    return open_output_store(spark, output_dir).replace("executive", page)


def dashboard_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = defaults.AS_OF,
    start: date | None = None,
    end: date | None = None,
    loan_types: Sequence[str] | None = None,
    risk_tiers: Sequence[int] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Write the risk page.

    The date range filters fraud flags by transaction date.
    """
    slicers = _risk_slicers(start, end, loan_types, risk_tiers, regions)
    page = pages.risk(Mart.open(spark, data_dir), slicers, as_of)
    return open_output_store(spark, output_dir).replace("risk", page)


def dashboard_branch_operations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regions: Sequence[str] | None = defaults.OPERATIONS_REGIONS,
    states: Sequence[str] | None = None,
    branch_types: Sequence[str] | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Write the branch operations page."""
    slicers = {
        "branch_region": regions,
        "branch_state": states,
        "branch_type": branch_types,
        "report_month": months,
        "transaction_month": months,
    }
    page = pages.branch_operations(Mart.open(spark, data_dir), slicers)
    return open_output_store(spark, output_dir).replace("branch_operations", page)


def dashboard_customer_insights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments: Sequence[str] | None = None,
    risk_tiers: Sequence[int] | None = None,
    regions: Sequence[str] | None = None,
    digital: Sequence[int] | None = (1,),
) -> DataFrame:
    """Write the customer insights page, filtered to digital customers by default."""
    slicers = {
        "customer_segment": segments,
        "risk_tier": risk_tiers,
        "customer_region": regions,
        "is_digital_customer": digital,
    }
    page = pages.customer_insights(Mart.open(spark, data_dir), slicers)
    return open_output_store(spark, output_dir).replace("customer_insights", page)


def drill_branch_months(
    spark: SparkSession, data_dir: str, branch_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return monthly detail for the given branches (all by default)."""
    return drill_through.branch_months(
        Mart.open(spark, data_dir), branch_ids or NOT_NULL
    )


def drill_segment_risk(
    spark: SparkSession, data_dir: str, segments: Sequence[str] | None = None
) -> DataFrame:
    """Return risk detail by tier for the given customer segments (all by default)."""
    return drill_through.segment_risk(Mart.open(spark, data_dir), segments or NOT_NULL)


def drill_risk_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = defaults.AS_OF,
    start: date | None = defaults.FRAUD_REPORT_START,
    end: date | None = defaults.AS_OF,
    loan_types: Sequence[str] | None = None,
    risk_tiers: Sequence[int] | None = defaults.DRILL_RISK_TIERS,
    regions: Sequence[str] | None = defaults.DRILL_REGIONS,
    tile: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Write the risk page's drill-through records and their customers' account reviews."""
    mart = Mart.open(spark, data_dir)
    slicers = _risk_slicers(start, end, loan_types, risk_tiers, regions)
    detail_records = drill_through.risk_records(mart, slicers, tile, label)
    with open_output_store(spark, output_dir).commit() as commit:
        records = commit.replace("risk_records", detail_records)
        commit.replace_all(sort_review_sections(account_reviews(mart, records, as_of)))
    return records


def _risk_slicers(
    start: date | None,
    end: date | None,
    loan_types: Sequence[str] | None,
    risk_tiers: Sequence[int] | None,
    regions: Sequence[str] | None,
) -> Slicers:
    return {
        "transaction_date": _range(start, end),
        "loan_type": loan_types,
        "risk_tier": risk_tiers,
        "customer_region": regions,
    }


def _range(low: object | None, high: object | None) -> Between | None:
    return None if low is None and high is None else Between(low, high)
