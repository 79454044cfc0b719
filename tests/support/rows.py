"""Row and table factories for tests. All names, IDs and amounts are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampNTZType

from tellermart import Mart
from tellermart.feeds.extract_lines import FIELDS
from tellermart.sources.parquet import get_parquet_name
from tellermart.sources.schemas import FEED_TABLES, MART_TABLES, Table

LOADED = "2026-03-01 04:00"


def customer(customer_id: str = "C1", **changes: object) -> dict:
    return {
        "customer_id": customer_id,
        "first_name": "Ada",
        "last_name": "Example",
        "age": 40,
        "state": "TX",
        "region": "South",
        "occupation": "Teacher",
        "annual_income": 50_000,
        "credit_score": 700,
        "customer_segment": "Mass Market",
        "risk_tier": 2,
        "account_open_date": "2020-01-15",
        "is_digital_customer": 1,
        "num_products": 2,
        "is_active": 1,
        "created_at": LOADED,
        "updated_at": None,
    } | changes


def branch(branch_id: str = "B1", **changes: object) -> dict:
    return {
        "branch_id": branch_id,
        "branch_name": "Main Street",
        "city": "Testville",
        "state": "TX",
        "region": "South",
        "branch_type": "Full Service",
        "num_employees": 10,
        "open_year": 2010,
        "monthly_deposit_target": 1_000,
        "is_active": 1,
        "created_at": LOADED,
    } | changes


def transaction(transaction_id: str = "T1", **changes: object) -> dict:
    return {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "branch_id": "B1",
        "transaction_date": "2026-02-10",
        "transaction_type": "Deposit",
        "channel": "Branch",
        "amount": 100,
        "status": "Completed",
        "is_fraud_flag": 0,
        "currency": "USD",
        "created_at": LOADED,
    } | changes


def loan(loan_id: str = "L1", **changes: object) -> dict:
    return {
        "loan_id": loan_id,
        "customer_id": "C1",
        "loan_type": "Auto Loan",
        "origination_date": "2026-02-03",
        "loan_amount": 2_000,
        "outstanding_balance": 1_000,
        "interest_rate": "0.05",
        "term_months": 60,
        "loan_status": "Current",
        "days_past_due": 0,
        "is_npl": 0,
        "branch_originated": "B1",
        "created_at": LOADED,
        "updated_at": None,
    } | changes


def card(card_id: str = "K1", **changes: object) -> dict:
    return {
        "card_id": card_id,
        "customer_id": "C1",
        "card_type": "Standard",
        "credit_limit": 1_000,
        "current_balance": 500,
        "utilization_rate": "0.5",
        "open_date": "2025-01-01",
        "payment_status": "Current",
        "reward_points": 0,
        "is_active": 1,
        "annual_fee": 0,
        "created_at": LOADED,
    } | changes


def branch_month(perf_id: int = 1, **changes: object) -> dict:
    return {
        "perf_id": perf_id,
        "branch_id": "B1",
        "report_month": "2026-02",
        "actual_deposits": 1_000,
        "deposit_target": 1_000,
        "deposit_attainment": 1,
        "new_accounts_opened": 3,
        "loan_originations": 2,
        "operating_expenses": 16,
        "num_employees": 10,
        "revenue_per_employee": "3.20",
        "csat_score": "4.0",
        "sla_adherence_rate": "0.95",
        "state": "TX",
        "region": "South",
    } | changes


def flag(flag_id: str = "F1", **changes: object) -> dict:
    return {
        "flag_id": flag_id,
        "transaction_id": "T1",
        "customer_id": "C1",
        "flag_date": "2026-02-12",
        "flag_category": "Identity Theft",
        "flagged_amount": 100,
        "investigation_status": "Confirmed Fraud",
        "loss_amount": 40,
        "detection_method": "ML Model",
        "created_at": LOADED,
    } | changes


def make_csv_line(transaction_id: str = "N1", **changes: object) -> str:
    row = transaction(transaction_id, **changes)
    return ",".join(str(row[name]) for name in FIELDS)


def make_extract_lines(
    file_name: str, received_at: str, lines: Iterable[str]
) -> list[dict]:
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "received_at": received_at,
            "raw_line": line,
        }
        for line_no, line in enumerate([",".join(FIELDS), *lines], 1)
    ]


def to_arrow(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with ``table``'s schema. Dates, timestamps and decimals may be strings."""
    typed_rows = [
        {name: _cast_value(value, table.columns[name]) for name, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(table.schema.toNullable()))


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows), table.schema.toNullable())


def mart(spark: SparkSession, rows_by_table: Mapping[Table, Iterable[dict]]) -> Mart:
    """Build a mart from the given rows. Omitted tables are empty."""
    return Mart.of(
        {
            table: make_dataframe(spark, table, rows_by_table.get(table, []))
            for table in MART_TABLES
        }
    )


def write_tables(data_dir: Path, rows_by_table: Mapping[Table, Iterable[dict]]) -> str:
    """Write all ten tables as Parquet and return the directory path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in MART_TABLES + FEED_TABLES:
        pq.write_table(
            to_arrow(table, rows_by_table.get(table, [])),
            data_dir / get_parquet_name(table),
        )
    return str(data_dir)


def _cast_value(value: object, data_type: DataType) -> object:
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(value)
    if isinstance(value, str) and isinstance(data_type, DateType):
        return date.fromisoformat(value)
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    return value
