"""Star schema model for the measures: attributes, relationships and slicers."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellermart.measures.calendar import CALENDAR
from tellermart.sources.schemas import (
    BRANCHES,
    CARDS,
    CUSTOMERS,
    FLAGS,
    LOANS,
    PERFORMANCE,
    TRANSACTIONS,
    Table,
)


class Attribute(NamedTuple):
    """A SQL expression over one table's columns, used for grouping or filtering."""

    table: Table
    expression: str

    def column(self) -> Column:
        """Return the attribute as a column expression on its table."""
        return F.expr(self.expression)


ATTRIBUTES = {
    "customer_id": Attribute(CUSTOMERS, "customer_id"),
    "customer_region": Attribute(CUSTOMERS, "region"),
    "customer_state": Attribute(CUSTOMERS, "state"),
    "customer_segment": Attribute(CUSTOMERS, "customer_segment"),
    "risk_tier": Attribute(CUSTOMERS, "risk_tier"),
    "occupation": Attribute(CUSTOMERS, "occupation"),
    "num_products": Attribute(CUSTOMERS, "num_products"),
    "account_open_year": Attribute(CUSTOMERS, "year(account_open_date)"),
    "is_digital_customer": Attribute(CUSTOMERS, "is_digital_customer"),
    "is_active_customer": Attribute(CUSTOMERS, "is_active"),
    "branch_id": Attribute(BRANCHES, "branch_id"),
    "branch_name": Attribute(BRANCHES, "branch_name"),
    "branch_city": Attribute(BRANCHES, "city"),
    "branch_state": Attribute(BRANCHES, "state"),
    "branch_region": Attribute(BRANCHES, "region"),
    "branch_type": Attribute(BRANCHES, "branch_type"),
    "is_active_branch": Attribute(BRANCHES, "is_active"),
    "calendar_date": Attribute(CALENDAR, "calendar_date"),
    "cal_year": Attribute(CALENDAR, "year(calendar_date)"),
    "cal_month": Attribute(CALENDAR, "month(calendar_date)"),
    "month_name": Attribute(CALENDAR, "date_format(calendar_date, 'MMM')"),
    "quarter_name": Attribute(CALENDAR, "date_format(calendar_date, 'QQQ')"),
    "year_month": Attribute(CALENDAR, "date_format(calendar_date, 'yyyy-MM')"),
    "year_quarter": Attribute(CALENDAR, "date_format(calendar_date, 'yyyyQQQ')"),
    "transaction_date": Attribute(TRANSACTIONS, "transaction_date"),
    "transaction_month": Attribute(TRANSACTIONS, "txn_month"),
    "transaction_quarter": Attribute(TRANSACTIONS, "txn_quarter"),
    "transaction_type": Attribute(TRANSACTIONS, "transaction_type"),
    "channel": Attribute(TRANSACTIONS, "channel"),
    "loan_type": Attribute(LOANS, "loan_type"),
    "loan_status": Attribute(LOANS, "loan_status"),
    "is_active_loan": Attribute(LOANS, "cast(loan_status != 'Paid Off' AS int)"),
    "origination_month": Attribute(LOANS, "orig_month"),
    "card_type": Attribute(CARDS, "card_type"),
    "payment_status": Attribute(CARDS, "payment_status"),
    "utilization_band": Attribute(
        CARDS, "cast(floor(utilization_rate * 10) * 10 AS int)"
    ),
    "report_month": Attribute(PERFORMANCE, "report_month"),
    "reported_region": Attribute(PERFORMANCE, "region"),
    "reported_state": Attribute(PERFORMANCE, "state"),
    "flag_date": Attribute(FLAGS, "flag_date"),
    "flag_month": Attribute(FLAGS, "date_format(flag_date, 'yyyy-MM')"),
    "flag_category": Attribute(FLAGS, "flag_category"),
    "detection_method": Attribute(FLAGS, "detection_method"),
    "investigation_status": Attribute(FLAGS, "investigation_status"),
}

# Calendar equivalents of the transaction date attributes. Time intelligence measures use these
# because they must also read transactions outside a group's own date range.
CALENDAR_DATE_ATTRIBUTES = {
    "transaction_date": ATTRIBUTES["calendar_date"],
    "transaction_month": ATTRIBUTES["year_month"],
    "transaction_quarter": ATTRIBUTES["year_quarter"],
}

# Each fact table's dimensions and their foreign key columns. A flag also inherits all attributes
# of its transaction, including the branch and date.
FOREIGN_KEYS: Mapping[Table, Mapping[Table, str]] = {
    TRANSACTIONS: {
        CUSTOMERS: "customer_id",
        BRANCHES: "branch_id",
        CALENDAR: "transaction_date",
    },
    LOANS: {CUSTOMERS: "customer_id", BRANCHES: "branch_originated"},
    CARDS: {CUSTOMERS: "customer_id"},
    PERFORMANCE: {BRANCHES: "branch_id"},
    FLAGS: {
        CUSTOMERS: "customer_id",
        BRANCHES: "branch_id",
        CALENDAR: "transaction_date",
    },
}


@dataclass(frozen=True)
class Between:
    """An inclusive range for a slicer. A bound of None leaves that side unbounded."""

    low: object = None
    high: object = None


# Matches all non-null values, which excludes facts with no matching dimension record.
NOT_NULL = Between()

Selection = Between | Collection | str | int
Slicers = Mapping[str, Selection | None]


def matches_selection(selection: Selection, value: Column) -> Column:
    """Return a predicate matching ``value`` against a range, collection or single value."""
    if isinstance(selection, Between):
        meets_lower_bound = (
            F.lit(True) if selection.low is None else value >= selection.low
        )
        meets_upper_bound = (
            F.lit(True) if selection.high is None else value <= selection.high
        )
        return value.isNotNull() & meets_lower_bound & meets_upper_bound
    if isinstance(selection, Collection) and not isinstance(selection, str):
        return value.isin(list(selection))
    return value == selection


def passes_slicers(
    table: Table, slicers: Slicers, attributes: Mapping[str, Attribute] = ATTRIBUTES
) -> Column:
    """Return a predicate for rows that match all active slicers on the table's own attributes."""
    predicate = F.lit(True)
    for name, selection in slicers.items():
        if selection is not None and attributes[name].table is table:
            predicate &= matches_selection(selection, attributes[name].column())
    return predicate
