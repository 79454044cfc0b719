"""Publishing the fifteen KPI reports for a date."""

from datetime import date
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.catalog import Query
from tellermart.kpis import queries as kpis
from tellermart.operators.reshape import row_counts, sort_by_columns
from tellermart.session import run_concurrently
from tellermart.sources.store import Commit, MarkerValue, TableStore

# The published reports, and the order in which each presents its rows.
REPORTS = {
    kpis.kpi_ldr_monthly: ["report_month:desc"],
    kpis.kpi_revenue_by_product: ["est_annual_interest_income:desc"],
    kpis.kpi_cost_to_income_region: ["cost_to_income_ratio_pct:desc"],
    kpis.kpi_delinquency_product_region: ["delinquency_rate_pct:desc"],
    kpis.kpi_npl_ratio: ["npl_ratio_pct:desc"],
    kpis.kpi_fraud_trend_12m: ["flag_month:desc", "total_confirmed_loss:desc"],
    kpis.kpi_high_risk_concentration: ["risk_tier:desc", "customer_count:desc"],
    kpis.kpi_branch_attainment_6m: ["avg_attainment_pct:desc", "branch_id"],
    kpis.kpi_digital_split_monthly: ["report_month:desc"],
    kpis.kpi_segment_summary: ["customer_segment", "risk_tier"],
    kpis.kpi_high_util_cards: ["utilization_pct:desc", "card_id"],
    kpis.kpi_rolling_3m_volume: ["region", "report_month:desc"],
    kpis.kpi_fraud_ytd: ["flag_month:desc"],
    kpis.kpi_branch_quartiles: ["avg_attainment:desc", "branch_id"],
    kpis.kpi_state_heatmap: ["npl_ratio_pct:desc"],
}


def open_kpi_store(output: TableStore, as_of: date) -> TableStore:
    """Where the reports for a date are published. Each date has a store of its own."""
    return output.child(f"kpis/{as_of}")


def publish_kpis(
    store: TableStore, cleaned_dir: str, as_of: date, **marks: MarkerValue
) -> DataFrame:
    """Replace all reports at once, from a stored clean mart. Returns their row counts."""

    def publish(commit: Commit, report: Query) -> DataFrame:
        dated = {"as_of": as_of} if "as_of" in signature(report).parameters else {}
        rows = report(store.spark, cleaned_dir, **dated)
        return commit.replace(report.__name__, sort_by_columns(rows, REPORTS[report]))

    with store.commit(**marks) as commit:
        jobs = {report.__name__: partial(publish, commit, report) for report in REPORTS}
        written = run_concurrently(store.spark, jobs)
    return row_counts(written, "kpi").select(
        "kpi", F.lit(as_of).alias("as_of"), "row_count"
    )
