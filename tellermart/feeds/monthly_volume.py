"""Incrementally maintain the monthly count and volume of completed transactions."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.feeds.arrivals import pending_batches
from tellermart.functions import rules
from tellermart.functions.dates import month_label
from tellermart.operators.dedup import first_loads
from tellermart.operators.joins import prefilter
from tellermart.operators.reshape import sum_by_keys, union_by_name
from tellermart.sources.schemas import TRANSACTIONS
from tellermart.sources.store import MarkerValue, TableStore

VOLUME_TABLE = "monthly_volume"
COUNTED_TABLE = "counted_transactions"


def monthly_volume(transactions: DataFrame) -> DataFrame:
    """Aggregate completed transactions by month, with a count of those loaded after month close."""
    closing_day = F.date_add(F.last_day("transaction_date"), 1)
    return (
        transactions.where(rules.is_completed())
        .groupBy(F.trunc("transaction_date", "month").alias("txn_month"))
        .agg(
            F.count("*").alias("txn_count"),
            F.sum("amount").alias("txn_volume"),
            F.count_if(F.col("created_at").cast("date") > closing_day).alias(
                "late_count"
            ),
        )
        .withColumn("txn_month", month_label("txn_month"))
    )


def apply_load(store: TableStore, batch: DataFrame, **marks: MarkerValue) -> None:
    """Add a batch to the monthly totals, skipping transactions delivered by an earlier batch.

    If a duplicate arrives out of order with an earlier timestamp, it replaces the counted version.
    """
    key = TRANSACTIONS.key
    batch = batch.select(key, "transaction_date", "amount", "status", "created_at")
    counted = batch.limit(0)
    if COUNTED_TABLE in store.tables:
        counted = first_loads(prefilter(store.read(COUNTED_TABLE), batch, key), key)
    existing = counted.select(key, F.struct(*batch.columns).alias("replaces"))
    keep_existing = F.col("replaces.created_at") <= F.col("created_at")
    new = (
        first_loads(batch, key)
        .join(existing, key, "left")
        .where(~keep_existing.eqNullSafe(True))
    )
    with store.commit(**marks) as commit:
        inserted = commit.append(COUNTED_TABLE, new)
        replaced = monthly_volume(inserted.select("replaces.*"))
        retractions = replaced.withColumns(
            {name: -F.col(name) for name in replaced.columns[1:]}
        )
        changes = [monthly_volume(inserted), retractions]
        if VOLUME_TABLE in store.tables:
            changes.append(store.read(VOLUME_TABLE))
        volume = sum_by_keys(union_by_name(changes), "txn_month")
        commit.replace(VOLUME_TABLE, volume.where(F.col("txn_count") > 0))


def refresh(
    store: TableStore, transactions: DataFrame, cutoffs: Iterable[datetime]
) -> DataFrame:
    """Apply the pending batches that end at ``cutoffs`` and return the stored table."""
    for batch, marks in pending_batches(store, transactions, TRANSACTIONS.key, cutoffs):
        apply_load(store, batch, **marks)
    return store.read(VOLUME_TABLE)
