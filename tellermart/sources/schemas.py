"""Schemas for the seven mart tables and the three incremental feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: ordered columns, nullable columns and defaults for missing values."""

    name: str
    columns: Mapping[str, DataType] = field(repr=False)
    optional: tuple[str, ...] = field(default=(), repr=False)
    defaults: Mapping[str, object] = field(default_factory=dict, repr=False)

    @property
    def key(self) -> str:
        """The primary key column, which is always the first column."""
        return next(iter(self.columns))

    @property
    def schema(self) -> StructType:
        """The Spark schema used to read the table."""
        return StructType(
            [
                StructField(name, data_type, name in self.optional)
                for name, data_type in self.columns.items()
            ]
        )


CUSTOMERS = Table(
    "bank_customers",
    {
        "customer_id": StringType(),
        "first_name": StringType(),
        "last_name": StringType(),
        "age": IntegerType(),
        "state": StringType(),
        "region": StringType(),
        "occupation": StringType(),
        "annual_income": DecimalType(14, 2),
        "credit_score": IntegerType(),
        "customer_segment": StringType(),
        "risk_tier": IntegerType(),
        "account_open_date": DateType(),
        "is_digital_customer": IntegerType(),
        "num_products": IntegerType(),
        "is_active": IntegerType(),
        "created_at": TimestampNTZType(),
        "updated_at": TimestampNTZType(),
    },
    optional=(
        "first_name",
        "last_name",
        "age",
        "occupation",
        "annual_income",
        "credit_score",
        "updated_at",
    ),
    defaults={"is_digital_customer": 0, "num_products": 1, "is_active": 1},
)

BRANCHES = Table(
    "branches",
    {
        "branch_id": StringType(),
        "branch_name": StringType(),
        "city": StringType(),
        "state": StringType(),
        "region": StringType(),
        "branch_type": StringType(),
        "num_employees": IntegerType(),
        "open_year": IntegerType(),
        "monthly_deposit_target": DecimalType(18, 2),
        "is_active": IntegerType(),
        "created_at": TimestampNTZType(),
    },
    defaults={"is_active": 1},
)

TRANSACTIONS = Table(
    "bank_transactions",
    {
        "transaction_id": StringType(),
        "customer_id": StringType(),
        "branch_id": StringType(),
        "transaction_date": DateType(),
        "transaction_type": StringType(),
        "channel": StringType(),
        "amount": DecimalType(18, 2),
        "status": StringType(),
        "is_fraud_flag": IntegerType(),
        "currency": StringType(),
        "created_at": TimestampNTZType(),
    },
    optional=("branch_id", "channel"),
    defaults={"status": "Completed", "is_fraud_flag": 0, "currency": "USD"},
)

LOANS = Table(
    "loans",
    {
        "loan_id": StringType(),
        "customer_id": StringType(),
        "loan_type": StringType(),
        "origination_date": DateType(),
        "loan_amount": DecimalType(18, 2),
        "outstanding_balance": DecimalType(18, 2),
        "interest_rate": DecimalType(6, 4),
        "term_months": IntegerType(),
        "loan_status": StringType(),
        "days_past_due": IntegerType(),
        "is_npl": IntegerType(),
        "branch_originated": StringType(),
        "created_at": TimestampNTZType(),
        "updated_at": TimestampNTZType(),
    },
    optional=("interest_rate", "term_months", "branch_originated", "updated_at"),
    defaults={"loan_status": "Current", "days_past_due": 0, "is_npl": 0},
)

CARDS = Table(
    "credit_cards",
    {
        "card_id": StringType(),
        "customer_id": StringType(),
        "card_type": StringType(),
        "credit_limit": DecimalType(12, 2),
        "current_balance": DecimalType(12, 2),
        "utilization_rate": DecimalType(5, 4),
        "open_date": DateType(),
        "payment_status": StringType(),
        "reward_points": IntegerType(),
        "is_active": IntegerType(),
        "annual_fee": DecimalType(8, 2),
        "created_at": TimestampNTZType(),
    },
    optional=("utilization_rate",),
    defaults={
        "current_balance": 0,
        "payment_status": "Current",
        "reward_points": 0,
        "is_active": 1,
        "annual_fee": 0,
    },
)

PERFORMANCE = Table(
    "branch_performance",
    {
        "perf_id": LongType(),
        "branch_id": StringType(),
        "report_month": StringType(),
        "actual_deposits": DecimalType(18, 2),
        "deposit_target": DecimalType(18, 2),
        "deposit_attainment": DecimalType(6, 4),
        "new_accounts_opened": IntegerType(),
        "loan_originations": IntegerType(),
        "operating_expenses": DecimalType(18, 2),
        "num_employees": IntegerType(),
        "revenue_per_employee": DecimalType(14, 2),
        "csat_score": DecimalType(3, 1),
        "sla_adherence_rate": DecimalType(5, 4),
        "state": StringType(),
        "region": StringType(),
    },
    optional=("revenue_per_employee", "csat_score", "sla_adherence_rate"),
    defaults={"new_accounts_opened": 0, "loan_originations": 0},
)

FLAGS = Table(
    "risk_fraud_flags",
    {
        "flag_id": StringType(),
        "transaction_id": StringType(),
        "customer_id": StringType(),
        "flag_date": DateType(),
        "flag_category": StringType(),
        "flagged_amount": DecimalType(18, 2),
        "investigation_status": StringType(),
        "loss_amount": DecimalType(18, 2),
        "detection_method": StringType(),
        "created_at": TimestampNTZType(),
    },
    defaults={"investigation_status": "Pending", "loss_amount": 0},
)

EXTRACT_LINES = Table(
    "transaction_extract_lines",
    {
        "file_name": StringType(),
        "line_no": IntegerType(),
        "received_at": TimestampNTZType(),
        "raw_line": StringType(),
    },
)
LOAN_UPDATES = Table("loan_updates", LOANS.columns, LOANS.optional)
CUSTOMER_UPDATES = Table("customer_updates", CUSTOMERS.columns, CUSTOMERS.optional)

MART_TABLES = (CUSTOMERS, BRANCHES, TRANSACTIONS, LOANS, CARDS, PERFORMANCE, FLAGS)
FEED_TABLES = (EXTRACT_LINES, LOAN_UPDATES, CUSTOMER_UPDATES)

# Tables whose records may be loaded more than once. Deduplication keeps the earliest load.
RELOADED_TABLES = (CUSTOMERS, TRANSACTIONS, LOANS, CARDS)

# Audit columns added by the mart; source systems don't send them.
AUDIT_COLUMNS = ("perf_id", "created_at", "updated_at")
