"""Tests for each dashboard's slicers, using synthetic data that varies on every sliced dimension."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tellermart import TableStore
from tellermart.dashboards import queries
from tellermart.sources import schemas
from tests.support import rows

WEST = {"region": "West", "state": "CA"}
BANK_TABLES = {
    schemas.CUSTOMERS: [
        rows.customer("C1"),
        rows.customer(
            "C2", customer_segment="Affluent", risk_tier=5, credit_score=500, **WEST
        ),
        rows.customer("C3", is_digital_customer=0, credit_score=800),
    ],
    schemas.BRANCHES: [
        rows.branch("B1"),
        rows.branch("B2", branch_type="In-Store", **WEST),
    ],
    schemas.PERFORMANCE: [
        rows.branch_month(1),
        rows.branch_month(
            2, branch_id="B2", report_month="2025-05", csat_score=2, **WEST
        ),
    ],
    schemas.TRANSACTIONS: [
        rows.transaction("T1"),
        rows.transaction(
            "T2", customer_id="C2", branch_id="B2", transaction_date="2025-05-05"
        )
        | {"amount": 7, "channel": "Mobile App"},
    ],
    schemas.LOANS: [
        rows.loan("L1"),
        rows.loan(
            "L2", customer_id="C2", loan_type="Mortgage", is_npl=1, days_past_due=90
        ),
        rows.loan(
            "L3",
            customer_id="C2",
            outstanding_balance=3_000,
            origination_date="2026-03-01",
        ),
    ],
    schemas.CARDS: [
        rows.card("K1"),
        rows.card("K2", customer_id="C2", utilization_rate="0.9"),
    ],
    schemas.FLAGS: [
        rows.flag("F1", flag_date="2026-03-02"),
        rows.flag("F2", flag_date="2026-03-01", loss_amount=2),
        *(
            rows.flag(day, flag_date=day, transaction_id="T2", customer_id="C2")
            for day in ("2026-03-30", "2026-03-31")
        ),
    ],
}


@pytest.fixture(scope="module")
def bank(tmp_path_factory):
    return rows.write_tables(tmp_path_factory.mktemp("bank"), BANK_TABLES)


def cards(dashboard, *kpi_names):
    kpi_values = {
        row[-2]: row.value for row in dashboard.collect() if row.tile == "cards"
    }
    return tuple(kpi_values[name] for name in kpi_names)


@pytest.mark.parametrize(
    ("slicer", "expected"),
    [
        ({}, (107, 5_000, 122, 3)),
        ({"regions": ["West"]}, (7, 4_000, 80, 2)),
        ({"states": ["TX"]}, (100, 1_000, 42, 4)),
        ({"segments": ["Affluent"]}, (7, 4_000, 80, 3)),
        ({"start": date(2025, 6, 1)}, (100, 5_000, 42, 4)),
        ({"end": date(2025, 5, 5)}, (7, 5_000, 80, 2)),
        ({"regions": ["Nowhere"]}, (0, 0, 0, None)),
    ],
)
def test_executive_dashboard_slicers(spark, bank, slicer, expected):
    dashboard = queries.dashboard_executive(spark, bank, **slicer)
    assert (
        cards(dashboard, "total_deposits", "loan_balance", "fraud_loss", "csat")
        == expected
    )


@pytest.mark.parametrize(
    ("slicer", "expected"),
    [
        ({}, (0.2, 1 / 3, 3, 42)),
        ({"start": date(2026, 1, 1)}, (0.2, 1 / 3, 1, 42)),
        ({"start": date(2025, 1, 1), "end": date(2025, 6, 30)}, (0.2, 1 / 3, 2, 0)),
        ({"loan_types": ["Mortgage"]}, (1, 1 / 3, 3, 42)),
        ({"risk_tiers": [5]}, (0.25, 1, 2, 0)),
        ({"regions": ["South"]}, (0, 0, 1, 42)),
    ],
)
def test_risk_dashboard_slicers(spark, bank, slicer, expected):
    dashboard = queries.dashboard_risk(spark, bank, **slicer)
    assert (
        cards(dashboard, "npl_ratio", "high_risk_share", "flags_30d", "fraud_loss_ytd")
        == expected
    )


@pytest.mark.parametrize(
    ("slicer", "expected"),
    [
        ({}, (6, 3, 0.5)),
        ({"regions": ["South"]}, (3, 4, 0)),
        ({"states": ["CA"]}, (3, 2, 1)),
        ({"branch_types": ["Full Service"]}, (3, 4, 0)),
        ({"months": ["2025-05"]}, (3, 2, 1)),
    ],
)
def test_branch_operations_dashboard_slicers(spark, bank, slicer, expected):
    dashboard = queries.dashboard_branch_operations(
        spark, bank, **{"regions": None} | slicer
    )
    assert cards(dashboard, "new_accounts", "csat", "digital_adoption") == expected


@pytest.mark.parametrize(
    ("slicer", "expected"),
    [
        ({}, (2, 600, 0.5, 0.5)),
        ({"segments": ["Affluent"]}, (1, 500, 1, 1)),
        ({"risk_tiers": [2]}, (1, 700, 0, 0)),
        ({"regions": ["South"], "digital": None}, (2, 750, 0, 0)),
        ({"digital": [0]}, (1, 800, 0, 0)),
    ],
)
def test_customer_insights_dashboard_slicers(spark, bank, slicer, expected):
    dashboard = queries.dashboard_customer_insights(spark, bank, **slicer)
    kpi_names = ("customers", "avg_credit_score", "high_util_rate", "digital_adoption")
    assert cards(dashboard, *kpi_names) == expected


def test_drill_through_returns_matching_records_and_writes_reviews_newest_first(
    spark, bank, output_dir
):
    selection = {"tile": "delinquency_by_type", "label": "Mortgage", "regions": None}
    records = queries.drill_risk_records(spark, bank, output_dir, **selection)
    assert [row.record_id for row in records.collect()] == ["L2"]

    def read_ids_in_file_order(section):
        [section_dir] = TableStore(spark, output_dir).paths(section)
        files = sorted(Path(section_dir).glob("*.parquet"))
        return [
            key
            for file in files
            for key in pq.read_table(file)[f"{section}_id"].to_pylist()
        ]

    section_ids = map(
        read_ids_in_file_order, ["customer", "loan", "card", "transaction", "flag"]
    )
    assert list(section_ids) == [
        ["C2"],
        ["L3", "L2"],
        ["K2"],
        ["T2"],
        ["2026-03-31", "2026-03-30"],
    ]
    assert queries.drill_risk_records(
        spark, bank, loan_types=["Auto Loan"], **selection
    ).isEmpty()
