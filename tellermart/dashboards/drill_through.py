"""Drill-through datasets for a branch, a customer segment or a bar on the risk page."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart.functions import rules
from tellermart.mart import Mart
from tellermart.measures.evaluation import evaluate
from tellermart.measures.model import NOT_NULL, Selection, Slicers, passes_slicers
from tellermart.operators.joins import lookup, sparse_lookup
from tellermart.operators.reshape import union_by_name
from tellermart.sources.schemas import (
    CARDS,
    CUSTOMERS,
    FLAGS,
    LOANS,
    TRANSACTIONS,
    Table,
)


class BarChartSpec(NamedTuple):
    """Source table, row predicate and label column for a bar chart on the risk page."""

    table: Table
    counts: Callable[[], Column]
    label: str


RISK_TILES = {
    "delinquency_by_type": BarChartSpec(
        LOANS, lambda: rules.is_active_loan() & rules.is_delinquent(), "loan_type"
    ),
    "state_npl": BarChartSpec(LOANS, rules.is_npl, "state"),
    "loss_by_category": BarChartSpec(FLAGS, lambda: F.lit(True), "flag_category"),
    "high_util_by_segment": BarChartSpec(
        CARDS,
        lambda: rules.is_active() & rules.is_high_utilization(),
        "customer_segment",
    ),
}
_AMOUNT_AND_STATUS = {
    LOANS: ("outstanding_balance", "loan_status"),
    FLAGS: ("loss_amount", "investigation_status"),
    CARDS: ("current_balance", "payment_status"),
}
_CUSTOMER_COLUMNS = ("customer_id", "customer_segment", "risk_tier", "state")


def branch_months(mart: Mart, branch_ids: Selection = NOT_NULL) -> DataFrame:
    """Return performance measures for the selected branches in each month they reported."""
    measures = [
        "total_actual_deposits",
        "total_deposit_target",
        "attainment",
        "attainment_color",
        "total_new_accounts",
        "total_loan_originations",
        "cost_to_income",
        "revenue_per_employee",
        "avg_csat",
        "avg_sla",
    ]
    group_by = [
        "branch_id",
        "branch_city",
        "branch_state",
        "branch_type",
        "report_month",
    ]
    return evaluate(mart, measures, group_by, {"branch_id": branch_ids})


def segment_risk(mart: Mart, segments: Selection = NOT_NULL) -> DataFrame:
    """Return loan, card and fraud risk measures for the selected segments by risk tier."""
    measures = [
        "total_customers",
        "active_customers",
        "loan_balance",
        "npl_ratio",
        "npl_status",
        "delinquency_rate",
        "high_util_rate",
        "total_flags",
        "total_fraud_loss",
    ]
    group_by = ["customer_segment", "risk_tier"]
    return evaluate(mart, measures, group_by, {"customer_segment": segments})


def risk_records(
    mart: Mart, slicers: Slicers, tile: str | None = None, label: str | None = None
) -> DataFrame:
    """Return the loan, fraud flag and card records underlying the risk page's bar charts.

    Records without a matching customer are excluded. Use ``tile`` and ``label`` to filter to a
    single chart or bar.
    """
    if tile is not None and tile not in RISK_TILES:
        raise ValueError(f"unknown tile {tile}; choose from {', '.join(RISK_TILES)}")
    mart, tiles = mart.corrected(), [tile] if tile else list(RISK_TILES)
    tables = dict.fromkeys(RISK_TILES[name].table for name in tiles)
    records = union_by_name(_get_tile_records(mart, table, slicers) for table in tables)
    customers = mart.select(
        CUSTOMERS, *_CUSTOMER_COLUMNS, where=passes_slicers(CUSTOMERS, slicers)
    )
    label_col = F.coalesce(
        *(F.when(F.col("tile") == x, F.col(RISK_TILES[x].label)) for x in tiles)
    )
    return (
        lookup(records.where(F.col("tile").isin(tiles)), customers, "customer_id")
        .select(
            "tile",
            label_col.alias("label"),
            "record_id",
            "amount",
            "status",
            *_CUSTOMER_COLUMNS,
        )
        .where(rules.optional_filter("label", label))
    )


def _get_tile_records(mart: Mart, table: Table, slicers: Slicers) -> DataFrame:
    """Filter a table by its slicers and return one row per record and matching ``tile``."""
    specs = {name: spec for name, spec in RISK_TILES.items() if spec.table is table}
    tiles = F.array_compact(
        F.array(*(F.when(spec.counts(), name) for name, spec in specs.items()))
    )
    amount_col, status_col = _AMOUNT_AND_STATUS[table]
    records = mart[table].where(passes_slicers(table, slicers))
    if table is FLAGS and slicers.get("transaction_date") is not None:
        transaction_filter = passes_slicers(TRANSACTIONS, slicers)
        transaction_keys = mart.select(
            TRANSACTIONS, TRANSACTIONS.key, where=transaction_filter
        )
        records = sparse_lookup(
            records, transaction_keys, TRANSACTIONS.key, "left_semi"
        )
    return records.select(
        F.explode(tiles).alias("tile"),
        F.col(table.key).alias("record_id"),
        F.col(amount_col).cast("decimal(18,2)").alias("amount"),
        F.col(status_col).alias("status"),
        "customer_id",
        *(spec.label for spec in specs.values() if spec.label in table.columns),
    )
