"""Nightly refresh: merge the feeds, run the quality gate and publish the KPIs.

Each stage commits its tables together with a checkpoint. A rerun skips committed stages unless
the feeds have delivered new data for them. A failed stage prevents all downstream stages from
publishing.
"""

from datetime import date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.feeds.transaction_merge import merge_files
from tellermart.feeds.upsert import UpsertJob
from tellermart.functions.dates import timestamp_literal
from tellermart.mart import Mart, Stage
from tellermart.measures.evaluation import evaluate
from tellermart.plans.kpi_batch import open_kpi_store, publish_kpis
from tellermart.plans.quality_gate import run_quality_gate
from tellermart.session import run_concurrently
from tellermart.sources.schemas import (
    CUSTOMERS,
    LOANS,
    MART_TABLES,
    TRANSACTIONS,
    Table,
)
from tellermart.sources.store import MarkerValue, TableStore

CLEANED_MART = "mart"


class Feeds(NamedTuple):
    """All records delivered by the three daily feeds."""

    transaction_lines: DataFrame
    loan_updates: DataFrame
    customer_updates: DataFrame


def run_nightly_refresh(
    output_store: TableStore,
    loaded_mart: Mart,
    feeds: Feeds,
    run_time: datetime,
    accept_new_customers: bool = False,
) -> DataFrame:
    """Refresh the mart with data received before ``run_time`` and return key metrics.

    The as-of date is the day before ``run_time``. A transaction must reference a customer in the
    loaded mart or, with ``accept_new_customers``, one added by the customer feed.
    """
    as_of = run_time.date() - timedelta(days=1)
    run_time_iso = run_time.isoformat()
    cleaned_store = output_store.child(CLEANED_MART)
    last_run = cleaned_store.marks.get("run_time", "")
    if run_time_iso < last_run:
        raise ValueError(
            f"the mart was refreshed at {last_run} and can't go back to {run_time_iso}"
        )

    merged_stores = _merge_feeds(
        output_store, loaded_mart, feeds, run_time, accept_new_customers
    )
    versions = " ".join(str(store.version) for store in merged_stores.values())
    checkpoint = {"run_time": run_time_iso, "merged_versions": versions}
    if not checkpoint.items() <= cleaned_store.marks.items():
        _clean_mart(cleaned_store, loaded_mart, merged_stores, run_time, checkpoint)
    kpi_store = open_kpi_store(output_store, as_of)
    if not checkpoint.items() <= kpi_store.marks.items():
        publish_kpis(kpi_store, cleaned_store.location, as_of, **checkpoint)
    return _compute_key_metrics(
        Mart.open(output_store.spark, cleaned_store.location), as_of
    )


def _merge_feeds(
    output_store: TableStore,
    loaded_mart: Mart,
    feeds: Feeds,
    run_time: datetime,
    accept_new_customers: bool,
) -> dict[Table, TableStore]:
    """Merge the feeds concurrently, each into its own store."""
    stores = {
        table: output_store.child(f"merged/{table.name}")
        for table in (TRANSACTIONS, LOANS, CUSTOMERS)
    }
    base_mart = loaded_mart.deduplicated()
    lines_df = feeds.transaction_lines.where(
        F.col("received_at") < timestamp_literal(run_time)
    )
    loan_upsert = UpsertJob(stores[LOANS], LOANS)
    customer_upsert = UpsertJob(stores[CUSTOMERS], CUSTOMERS, checked=True)
    jobs = {
        "loans": partial(
            loan_upsert.run, base_mart.loans, feeds.loan_updates, [run_time]
        ),
        "customers": partial(
            customer_upsert.run, base_mart.customers, feeds.customer_updates, [run_time]
        ),
    }
    merged_customers_df = jobs.pop("customers")() if accept_new_customers else None
    jobs["transactions"] = partial(
        merge_files, stores[TRANSACTIONS], base_mart, lines_df, merged_customers_df
    )
    run_concurrently(output_store.spark, jobs)
    return stores


def _clean_mart(
    store: TableStore,
    loaded_mart: Mart,
    merged_stores: dict[Table, TableStore],
    run_time: datetime,
    checkpoint: dict[str, MarkerValue],
) -> None:
    """Run the quality gate on the merged tables, writing transactions incrementally if possible."""
    tables = {table: loaded_mart[table] for table in MART_TABLES}
    for table, source_store in merged_stores.items():
        tables[table] = source_store.read(table.name).select(*table.columns)

    source_store = merged_stores[TRANSACTIONS]
    parts = source_store.tables[TRANSACTIONS.name].parts
    last_cleaned_part = store.marks.get("last_part")
    new_transactions_df = None
    if last_cleaned_part in parts:
        appended_df = source_store.read(TRANSACTIONS.name, after_part=last_cleaned_part)
        new_transactions_df = appended_df.select(*TRANSACTIONS.columns)
    updated_checkpoint = checkpoint | {"last_part": parts[-1]}
    mart = Mart.of(tables, Stage.DEDUPLICATED)
    run_quality_gate(store, mart, run_time, new_transactions_df, updated_checkpoint)


def _compute_key_metrics(cleaned_mart: Mart, as_of: date) -> DataFrame:
    metrics = {
        "customer_count": "total_customers",
        "active_customers": "active_customers",
        "transaction_count": "total_txns",
        "total_deposits": "total_deposits",
        "active_loans": "active_loans",
        "loan_balance": "loan_balance",
        "npl_balance": "npl_balance",
    }
    return evaluate(cleaned_mart, metrics).select(F.lit(as_of).alias("as_of"), *metrics)
