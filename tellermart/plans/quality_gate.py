"""Quality gate: clean the mart and write it along with its data quality reports."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tellermart.cleaning.corrections import correct
from tellermart.cleaning.layout import MONTH_COLUMN, repartition_by_month_and_customer
from tellermart.mart import Mart, Stage
from tellermart.quality import exceptions
from tellermart.quality.keys import find_duplicate_keys
from tellermart.quality.scorecard import build_quality_scorecard
from tellermart.session import run_concurrently
from tellermart.sources.schemas import CUSTOMERS, MART_TABLES, TRANSACTIONS, Table
from tellermart.sources.store import Commit, MarkerValue, TableStore

SCORECARD_TABLE = "scorecard"


def run_quality_gate(
    store: TableStore,
    mart: Mart,
    run_time: datetime,
    new_transactions_df: DataFrame | None = None,
    marks: Mapping[str, MarkerValue] | None = None,
) -> None:
    """Commit the cleaned mart, its exception reports and its scorecard.

    Transactions are cleaned independently, so they can be written incrementally. If the store
    already holds all other transactions, pass ``new_transactions_df`` to append only the new ones.
    """
    with store.commit(stage=Stage.CLEANED.name, **(marks or {})) as commit:
        cleaned_mart = _write_tables(
            commit, mart.cleaned(run_time), new_transactions_df
        )
        commit.replace_all(
            {
                "repeated_customers": find_duplicate_keys(mart.customers, CUSTOMERS),
                "account_anomalies": exceptions.account_anomalies(mart),
                "loans_without_active_customer": exceptions.loans_without_active_customer(
                    cleaned_mart
                ),
                "flags_without_transaction": exceptions.flags_without_transaction(
                    cleaned_mart
                ),
                SCORECARD_TABLE: build_quality_scorecard(mart, cleaned_mart),
            }
        )


def _write_tables(
    commit: Commit, cleaned_mart: Mart, new_transactions_df: DataFrame | None
) -> Mart:
    """Write every table, even those that need no cleaning, so the store holds a complete mart."""

    def write_table(table: Table) -> None:
        if table is not TRANSACTIONS:
            commit.replace(table.name, cleaned_mart.whole(table))
        elif new_transactions_df is None:
            full_df = repartition_by_month_and_customer(
                cleaned_mart.whole(table), cleaned_mart.as_stored()[table]
            )
            commit.replace(table.name, full_df, MONTH_COLUMN)
        else:
            incremental_df = repartition_by_month_and_customer(
                correct(table, new_transactions_df), new_transactions_df
            )
            commit.append(table.name, incremental_df, MONTH_COLUMN)

    tables = [table for table in MART_TABLES if table in cleaned_mart]
    run_concurrently(
        cleaned_mart.spark,
        {table.name: partial(write_table, table) for table in tables},
    )
    return Mart.of({table: commit.read(table.name) for table in tables}, Stage.CLEANED)
